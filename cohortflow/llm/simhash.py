"""Near-duplicate groups by SimHash, compared exactly in tiles.

Every text gets a 64-bit fingerprint.  Distinct fingerprints are dealt to tiles
by the number of one bits in their two halves; two tiles are compared only if
these counts allow a pair within the radius.  A task compares two tiles block
by block with numpy (exclusive-or, then bit counts), again leaving out blocks
whose bit counts per byte are too far apart.  It returns a spanning forest of
the links it found, never all pairs, so a group of thousands of near copies
costs one row per member.  Connected components of these links are the groups.

The comparison is complete: every pair of distinct fingerprints within the
radius is either compared or excluded by a bound.  Its work grows with the
square of the number of distinct fingerprints, divided by what the bounds save.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.names import spare_name
from cohortflow.operators.components import connected_components
from cohortflow.sources.staging import Staging

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
TILE_ROWS = 1 << 17  # fingerprints in a tile, 1 MB
BLOCK_ROWS = 512  # rows and columns of one numpy comparison
HASH_BLOCK = 1 << 16  # shingles whose bits are held at once


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are separated by ASCII white space.  A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:count], ends[-count:]
    ones = np.zeros(64, np.int64)
    for at in range(0, count, HASH_BLOCK):
        spans = zip(starts[at : at + HASH_BLOCK].tolist(), ends[at : at + HASH_BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of SimHash fingerprints as signed longs; NULL text counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def as_hex(fingerprints: Column | str) -> Column:
    """Sixteen lower-case hex digits of a fingerprint."""
    return F.lower(F.lpad(F.hex(fingerprints), 16, "0"))


def join_trees(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the trees of ``a[i]`` and ``b[i]``; every node points to its root."""
    while True:
        root_a, root_b = parent[a], parent[b]
        apart = root_a != root_b
        if not apart.any():
            return parent
        a, b, root_a, root_b = a[apart], b[apart], root_a[apart], root_b[apart]
        parent[np.maximum(root_a, root_b)] = np.minimum(root_a, root_b)
        while not np.array_equal(up := parent[parent], parent):
            parent = up


def _blocks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values ordered by their bit counts, and for each block of them the least
    and greatest bit count of every byte."""
    quarters = np.bitwise_count(values.view("<u2").reshape(-1, 4))
    values = values[np.lexsort(quarters.T)]
    counts = np.bitwise_count(values.view(np.uint8).reshape(-1, 8)).astype(np.int16)
    starts = np.arange(0, len(values), BLOCK_ROWS)
    return values, np.minimum.reduceat(counts, starts), np.maximum.reduceat(counts, starts)


def tile_links(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of ``left`` and ``right`` (unsigned,
    distinct; None: ``left`` with itself) that lie within ``radius`` bits."""
    x, x_least, x_most = _blocks(left)
    y, y_least, y_most = (x, x_least, x_most) if right is None else _blocks(right)
    nodes, shift = (x, 0) if right is None else (np.concatenate([x, y]), len(x))
    parent = np.arange(len(nodes))
    for i in range(len(x_least)):
        gap = np.maximum(np.maximum(x_least[i] - y_most, y_least - x_most[i]), 0).sum(axis=1)
        for j in np.flatnonzero(gap <= radius):
            if right is None and j < i:
                continue
            rows, columns = x[i * BLOCK_ROWS :][:BLOCK_ROWS], y[j * BLOCK_ROWS :][:BLOCK_ROWS]
            near = np.bitwise_count(rows[:, None] ^ columns[None, :]) <= radius
            a, b = np.nonzero(near)
            parent = join_trees(parent, a + i * BLOCK_ROWS, b + j * BLOCK_ROWS + shift)
    linked = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[linked], nodes[parent[linked]]


def fingerprint_links(fingerprints: DataFrame, radius: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``fingerprints(fingerprint long)``, distinct -> ``(a, b)``: links that
    connect exactly the fingerprints reachable by steps of ``radius`` bits."""
    cells = fingerprints.select(
        "fingerprint",
        F.bit_count(F.shiftrightunsigned("fingerprint", 32)).alias("high"),
        F.bit_count(F.col("fingerprint").bitwiseAND((1 << 32) - 1)).alias("low"),
    )
    # at most 33 x 33 cells exist, whatever the size of the table
    sizes = cells.groupBy("high", "low").agg(F.ceil(F.count(F.lit(1)) / tile_rows).alias("parts"))
    tiles = (
        cells.join(F.broadcast(sizes), ["high", "low"])
        .groupBy("high", "low", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    tiles = Staging(fingerprints.sparkSession, "simhash-tiles").write(tiles)
    steps = [(a, b) for a in range(radius + 1) for b in range(-radius, radius + 1) if a + abs(b) <= radius and (a, b) >= (0, 0)]
    near = F.explode(F.array(*[F.struct(F.lit(a).alias("up"), F.lit(b).alias("across")) for a, b in steps])).alias("step")
    left = tiles.select("high", "low", F.col("part").alias("left_part"), F.col("members").alias("left"), near).select(
        (F.col("high") + F.col("step.up")).alias("high"),
        (F.col("low") + F.col("step.across")).alias("low"),
        "left_part",
        "left",
        ((F.col("step.up") == 0) & (F.col("step.across") == 0)).alias("same_cell"),
    )
    pairs = left.join(tiles.withColumnRenamed("members", "right"), ["high", "low"]).where("NOT same_cell OR left_part <= part")
    # the work lies in the comparisons, not in the bytes that adaptive execution goes by
    spark = fingerprints.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    pairs = pairs.repartition(tasks, "high", "low", "left_part", "part", F.size("left"))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(lefts: pd.Series, rights: pd.Series, same: pd.Series) -> pd.Series:
        def of(left, right, alone) -> list[dict]:
            a, b = tile_links(np.array(left, np.int64).view("<u8"), None if alone else np.array(right, np.int64).view("<u8"), radius)
            return [{"a": x, "b": y} for x, y in zip(a.view(np.int64).tolist(), b.view(np.int64).tolist())]

        return pd.Series([of(*row) for row in zip(lefts, rights, same)])

    alone = F.col("same_cell") & (F.col("left_part") == F.col("part"))
    return pairs.select(F.explode(links("left", F.when(~alone, F.col("right")), alone)).alias("link")).select("link.a", "link.b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most
    ``radius`` bits: ``(id_col, fingerprint long, component_id)`` with one row
    per row of ``docs``.

    ``component_id`` is the smallest id of the group.  NULL and empty texts
    have fingerprint 0 and are grouped like any other.  Repeated rows repeat;
    a NULL id stays NULL and never names a group that has another id.  Other
    columns of ``docs`` are not read.
    """
    staging = Staging(docs.sparkSession, "simhash")
    prints = staging.write(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")))
    firsts = staging.write(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    # a fingerprint is known by its smallest id, so the smallest of a component names it
    node = F.struct(F.col("first_id").isNull().alias("unnamed"), "first_id", "fingerprint")
    links = fingerprint_links(firsts.select("fingerprint"), radius)
    for side in ("a", "b"):
        named = firsts.select(F.col("fingerprint").alias(side), node.alias("node"))
        links = links.join(named, side).drop(side).withColumnRenamed("node", f"node_{side}")
    groups = connected_components(links.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
    groups = groups.select("node.fingerprint", "component.first_id", F.lit(True).alias("linked"))
    members = firsts.join(groups.withColumnRenamed("first_id", "component_id"), "fingerprint", "left")
    members = members.select("fingerprint", F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("first_id")).alias("component_id"))
    return prints.join(members, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the near copies: of each group one row stays, with all its
    columns.  It is one with the smallest id; a NULL id counts as the largest.

    Rows are told apart by a stored key, so ids may repeat or be missing.
    """
    row = spare_name(docs, "row")
    keyed = Staging(docs.sparkSession, "rows").write(docs.withColumn(row, F.monotonically_increasing_id()))
    place = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(row).alias("row"))
    found = near_duplicates(keyed.select(place.alias("place"), F.col(text_col).alias("text")), "place", "text")
    copies = found.where(F.col("place.row") != F.col("component_id.row")).select(F.col("place.row").alias(row))
    return keyed.join(copies, row, "left_anti").select(*docs.columns)
