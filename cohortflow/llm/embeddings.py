"""Near-duplicate embeddings by an inverted multi-index.

Each half of the vectors has a codebook of its own, and the pairs of codes form a
grid of cells.  A vector is listed in the cells nearest to it, found in the order of
the multi-sequence traversal: the distance to a cell is the sum of the distances in
the two halves.  Vectors that share a cell are compared by exact cosine, in the first
cell that they share.  How many cells a vector visits is set on a sample: vectors are
paired with made-up partners that lie exactly at the limit, the hardest to find, and
the traversal goes on until the target share of these pairs has a cell in common.

A cell with many vectors is cut into tiles, and every pair of its tiles is a piece of
work of its own.  Comparing returns a count for each vector and a spanning forest of
the links, never all pairs.  Equal vectors are compared once, whatever their number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.simhash import join_trees
from cohortflow.operators.components import connected_components
from cohortflow.sources.staging import Staging

SIMILARITY = 0.95
TARGET_RECALL = 0.995  # of pairs exactly at the limit; nearer ones are found more often
FIT_ROWS = 20_000  # vectors that the codebooks and the number of visits are fitted on
CELL_ROWS = 1024  # vectors in a cell, on average
MAX_CODES = 1024  # of each half
TILE_ROWS = 8192
BLOCK_ROWS = 1024  # rows and columns of one matrix product


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    vectors = np.asarray(vectors, np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def codebook(points: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``points`` by k-means, started from evenly spaced rows."""
    centres = points[np.linspace(0, len(points) - 1, codes).astype(int)]
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=codes)[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances less the length of each point, which ranks alike."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


@dataclass
class MultiIndex:
    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """The numbers of the ``visits`` nearest cells of each vector, nearest first.

        A cell can be the n-th of the traversal only if the product of its two
        places among the codes of the halves is at most n, so only those are summed.
        """
        half, codes = self.first.shape[1], len(self.second)
        visits = min(self.visits, codes**2)
        a, b = distances(vectors[:, :half], self.first), distances(vectors[:, half:], self.second)
        order_a, order_b = a.argsort(axis=1, kind="stable"), b.argsort(axis=1, kind="stable")
        i, j = np.array([(i, j) for i in range(min(visits, codes)) for j in range(min(visits // (i + 1), codes))]).T
        away = np.take_along_axis(a, order_a[:, i], 1) + np.take_along_axis(b, order_b[:, j], 1)
        chosen = away.argsort(axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(order_a[:, i] * codes + order_b[:, j], chosen, 1)


def fit_index(sample: np.ndarray, rows: int, similarity: float = SIMILARITY, recall: float = TARGET_RECALL, cell_rows: int = CELL_ROWS) -> MultiIndex:
    """Codebooks for a table of ``rows`` vectors, and as many visits as find the
    share ``recall`` of pairs at ``similarity``.  ``sample`` has rows of length one."""
    half = (sample.shape[1] + 1) // 2
    codes = int(np.clip(round((rows / cell_rows) ** 0.5), 1, min(MAX_CODES, len(sample))))
    index = MultiIndex(codebook(sample[:, :half], codes), codebook(sample[:, half:], codes))
    tried = sample[:: max(1, len(sample) // 2000)]
    away = np.random.default_rng(0).normal(size=tried.shape)
    away -= (away * tried).sum(axis=1, keepdims=True) * tried
    partners = similarity * tried + (1 - similarity**2) ** 0.5 * away / np.maximum(np.sqrt((away**2).sum(axis=1, keepdims=True)), 1e-12)
    while True:
        cells, others = index.nearest_cells(tried), index.nearest_cells(partners)
        if (cells[:, :, None] == others[:, None, :]).any(axis=(1, 2)).mean() >= recall or index.visits >= codes**2:
            return index
        index.visits += 1


def cell_links(left: pd.DataFrame, right: pd.DataFrame | None, cell: int, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare the vectors of two tiles of a cell (None: ``left`` with itself):
    ``(links, a, b)`` with the number of linked vectors of each row of ``left``, then
    of ``right``, and links ``a[i]``, ``b[i]`` between rows that connect all of them.

    Pairs that share a cell of a smaller number were compared there.
    """
    tiles = [left] if right is None else [left, right]
    vectors = [unit_rows(np.stack(t["vector"])) for t in tiles]
    earlier = [np.stack(t["cells"]) for t in tiles]
    cells = np.unique(np.concatenate([e.ravel() for e in earlier]))
    cells = cells[cells < cell]
    weights = np.concatenate([t["copies"].to_numpy() for t in tiles])
    shift = 0 if right is None else len(left)
    x, y = vectors[0], vectors[-1]
    links, parent = np.zeros(len(weights), np.int64), np.arange(len(weights))
    for i in range(0, len(x), BLOCK_ROWS):
        for j in range(i if right is None else 0, len(y), BLOCK_ROWS):
            a, b = np.nonzero(x[i : i + BLOCK_ROWS] @ y[j : j + BLOCK_ROWS].T >= similarity)
            if right is None and i == j:
                a, b = a[a < b], b[a < b]
            if not len(a):
                continue
            rows, columns = np.unique(a), np.unique(b)
            listed = [(e[at][:, :, None] == cells).any(axis=1).astype(np.float32) for e, at in ((earlier[0], i + rows), (earlier[-1], j + columns))]
            new = (listed[0] @ listed[1].T == 0)[np.searchsorted(rows, a), np.searchsorted(columns, b)]
            a, b = a[new] + i, b[new] + j + shift
            links += np.bincount(a, weights[b], len(links)).astype(np.int64) + np.bincount(b, weights[a], len(links)).astype(np.int64)
            parent = join_trees(parent, a, b)
    linked = np.flatnonzero(parent != np.arange(len(parent)))
    return links, linked, parent[linked]


def _compare(listed: DataFrame, similarity: float, parts: int) -> DataFrame:
    """``listed(cell, tile, tiles, node, copies, cells, vector)`` -> ``(node, links,
    other)``: how many vectors a node is linked with, or one link of the forest.

    A group is a pair of tiles.  The number of partitions is stated, since the work
    lies in the comparisons and not in the bytes that adaptive execution goes by."""
    sides = listed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    pairs = sides.select("cell", F.least("tile", "with").alias("a"), F.greatest("tile", "with").alias("b"), "tile", "node", "copies", "cells", "vector")

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        cell, a, b = key
        rows = rows.sort_values("tile", kind="stable")
        left, right = rows[rows["tile"] == a], None if a == b else rows[rows["tile"] == b]
        if left.empty or right is not None and right.empty:
            return pd.DataFrame({"node": [], "links": [], "other": []}, dtype=np.int64)
        links, linked, root = cell_links(left, right, cell, similarity)
        nodes, some = rows["node"].to_numpy(), np.flatnonzero(links)
        return pd.DataFrame(
            {
                "node": np.concatenate([nodes[some], nodes[linked]]),
                "links": np.concatenate([links[some], np.zeros(len(linked), np.int64)]),
                "other": np.concatenate([nodes[some], nodes[root]]),
            }
        )

    return pairs.repartition(parts, "cell", "a", "b").groupBy("cell", "a", "b").applyInPandas(compare, "node long, links long, other long")


def linked_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", similarity: float = SIMILARITY, recall: float = TARGET_RECALL, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Link vectors whose cosine is at least ``similarity``: ``(id_col, n_links,
    component_id, kept)`` with one row per row of ``vectors``.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable by links, and ``kept`` tells whether it is the row's own.
    Rows without an id link with nothing, and neither do vectors that are NULL, empty,
    all zero or of another length than most, or hold a NULL or a value that is not
    finite.  Different vectors under one id count as one.  Other columns are not read.
    """
    spark = vectors.sparkSession
    staging = Staging(spark, "embeddings")
    vector = F.col(vector_col)
    usable = F.col(id_col).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    # two hashes make one key of 128 bits
    key = [F.when(usable, F.xxhash64(F.lit(n), vector)).alias(f"key{n}") for n in (1, 2)]
    rows = vectors.select(F.col(id_col).alias("id"), vector.alias("vector"), F.size(vector).alias("length"), *key)
    length = rows.where("key1 IS NOT NULL").groupBy("length").count().orderBy(F.desc("count"), "length").first()
    lone = F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept")
    if length is None:
        return rows.select(F.col("id").alias(id_col), *lone)
    alike = rows.where(F.col("length") == length["length"]).where("key1 IS NOT NULL")
    distinct = staging.write(alike.groupBy("key1", "key2").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.min_by("vector", "id").alias("vector")))
    sample = distinct.orderBy(F.xxhash64("key1"), "key2").limit(FIT_ROWS).select("vector").toArrow()
    fitted = unit_rows(np.array(sample["vector"].to_pylist(), np.float64))
    index = fit_index(fitted, distinct.count(), similarity, recall, cell_rows)

    @F.pandas_udf("array<int>")
    def visited(batch: pd.Series) -> pd.Series:
        return pd.Series(list(index.nearest_cells(unit_rows(np.stack(batch))).astype(np.int32)))

    placed = staging.write(distinct.withColumn("cells", visited("vector")))
    listed = placed.select("node", "copies", "cells", "vector", F.explode("cells").alias("cell"))
    # one row per cell, at most MAX_CODES squared
    sizes = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("node"), "tiles").cast("int").alias("tile")
    tiles = listed.join(sizes, "cell").select("cell", tile, "tiles", "node", "copies", "cells", "vector")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    found = staging.write(_compare(tiles, similarity, parts))
    links = found.groupBy("node").agg(F.sum("links").alias("others"))
    groups = connected_components(found.where("links = 0").select(F.col("node").alias("a"), F.col("other").alias("b")))
    known = placed.select("key1", "key2", "node", "copies").join(links, "node", "left").join(groups, "node", "left")
    of_key = known.select("key1", "key2", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    joined = rows.select("id", "key1", "key2").join(of_key, ["key1", "key2"], "left")
    component: Column = F.coalesce("component_id", "id")
    return joined.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )
