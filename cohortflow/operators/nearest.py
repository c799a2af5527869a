"""Exact nearest neighbours of all points in a few dimensions.

Space is cut into cells that hold about ``CELL_POINTS`` points each.  The points of
its own cell give every place a radius within which its nearest neighbours must lie.
Only the cells that this radius reaches are searched, each in one task, so no pairs of
all points are formed.  A third of all points may stand in one place: that place is
searched once, and ``k + 1`` of its points are enough to serve as neighbours, since
anyone who finds them has ``k`` others at the same distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.sources.staging import Staging

CELL_POINTS = 2_000
SAMPLE_POINTS = 200_000  # about as many points, chosen by hash, place the cuts
PAIRS_AT_ONCE = 1 << 21

Cell = tuple  # (number,) of a cell, or (axis, cut, cell below it, cell from it on)


def cut_cells(sample: np.ndarray, cells: int) -> Cell:
    """Halve the sample along its widest axis until there are so many cells."""
    numbers = iter(range(2 * cells + 1))

    def cut(points: np.ndarray, cells: int) -> Cell:
        spread = np.ptp(points, axis=0) if len(points) else np.zeros(1)
        if cells < 2 or not spread.max():
            return (next(numbers),)
        axis = int(spread.argmax())
        values = points[:, axis]
        at = np.median(values)
        if at == values.min():
            at = values[values > at].min()
        below = values < at
        return axis, float(at), cut(points[below], cells // 2), cut(points[~below], cells - cells // 2)

    return cut(sample, cells)


def cells_within(tree: Cell, points: np.ndarray, radius: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each cell with the indices of the points that are no further from it than
    their radius (Euclidean).  With a negative radius, a point's own cell alone."""
    own = radius < 0

    def visit(cell: Cell, rows: np.ndarray, gaps: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        if not len(rows):
            return
        if len(cell) == 1:
            yield cell[0], rows
            return
        axis, at, below, above = cell
        beyond = points[rows, axis] - at
        for side, outside in ((below, beyond >= 0), (above, beyond < 0)):
            further = gaps.copy()
            further[outside, axis] = np.maximum(further[outside, axis], np.abs(beyond[outside]))
            near = ~outside | ~own[rows] & ((further**2).sum(axis=1) <= radius[rows] ** 2 * (1 + 1e-9))
            yield from visit(side, rows[near], further[near])

    yield from visit(tree, np.arange(len(points)), np.zeros(points.shape))


def _nearest(places: np.ndarray, points: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices and distances of the ``k`` points nearest to each place, in runs."""
    run = max(1, PAIRS_AT_ONCE // len(points))
    for first in range(0, len(places), run):
        squares = sum((places[first : first + run, None, axis] - points[None, :, axis]) ** 2 for axis in range(points.shape[1]))
        found = np.argpartition(squares, k - 1, axis=1)[:, :k] if k < len(points) else np.tile(np.arange(len(points)), (len(squares), 1))
        yield found, np.sqrt(np.take_along_axis(squares, found, axis=1))


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """``id, rank, neighbour, distance``: for each point the ``k`` others at the
    smallest Euclidean distances, nearest first; fewer if there are fewer others.

    ``points`` has different values in ``id`` (text) and places without NULLs or NaNs,
    all of the same length, in ``place`` (doubles).  Of equally distant points any may
    be taken."""
    staging = Staging(points.sparkSession, "nearest")
    points = staging.write(points.select("id", "place"))
    # the limit on the row number is applied before the shuffle too
    at_place = Window.partitionBy("place").orderBy("id")
    few = staging.write(points.withColumn("n", F.row_number().over(at_place)).where(F.col("n") <= k + 1).drop("n"))
    total = max(1, few.count())
    sample = few.where(F.pmod(F.xxhash64("id"), F.lit(total)) < SAMPLE_POINTS).select("place").toPandas()["place"]
    tree = cut_cells(np.array(sample.tolist(), float), 1 + total // CELL_POINTS)

    @F.pandas_udf("array<int>")
    def cells(places: pd.Series, radius: pd.Series) -> pd.Series:
        found: list[list[int]] = [[] for _ in places]
        if len(places):
            for cell, rows in cells_within(tree, np.stack(places.to_list()), radius.to_numpy()):
                for row in rows.tolist():
                    found[row].append(cell)
        return pd.Series(found)

    def radii(members: pd.DataFrame) -> pd.DataFrame:
        standing = np.stack(members["place"].to_list())
        places = np.unique(standing, axis=0)
        if len(standing) <= k:
            radius = np.full(len(places), np.inf)
        else:
            radius = np.concatenate([d.max(axis=1) for _, d in _nearest(places, standing, k + 1)])
        return pd.DataFrame({"place": list(places), "radius": radius})

    def search(places: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if not len(places) or not len(members):
            return pd.DataFrame({"place": [], "neighbour": [], "distance": []})
        ids, standing = members["id"].to_numpy(), np.stack(members["place"].to_list())
        runs = list(_nearest(np.stack(places["place"].to_list()), standing, k + 1))
        found, distances = (np.concatenate(part) for part in zip(*runs))
        return pd.DataFrame(
            {"place": places["place"].repeat(found.shape[1]).to_numpy(), "neighbour": ids[found.ravel()], "distance": distances.ravel()}
        )

    members = staging.write(few.withColumn("cell", cells("place", F.lit(-1.0))[0]))
    searched = members.groupBy("cell").applyInPandas(radii, "place array<double>, radius double")
    searched = searched.select("place", F.explode(cells("place", "radius")).alias("cell"))
    found = searched.groupBy("cell").cogroup(members.groupBy("cell")).applyInPandas(search, "place array<double>, neighbour string, distance double")
    closest = Window.partitionBy("place").orderBy("distance", "neighbour")
    best = found.withColumn("n", F.row_number().over(closest)).where(F.col("n") <= k + 1)
    lists = staging.write(best.groupBy("place").agg(F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias("near")))
    others = F.slice(F.filter("near", lambda n: n.neighbour != F.col("id")), 1, k)
    ranked = points.join(lists, "place").select("id", F.posexplode(others).alias("n", "near"))
    return ranked.select("id", (F.col("n") + 1).alias("rank"), "near.neighbour", "near.distance")
