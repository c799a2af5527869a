"""The trie of conversations: which of them begin with the same turns.

A prefix of a conversation is known by 128 bits, the exclusive-or of a hash of each
turn with its place.  So the prefixes of a long conversation can be found piece by
piece, each piece starting from the hashes of those before it.

Every task builds a z-fast trie of its pieces.  It keeps compacted nodes, each for a
run of turns without a branch, in a table by their handle: the prefix whose length,
of all lengths in the run, is divisible by the largest power of two.  A fat binary
search over these handles finds the deepest node that a new piece goes through in a
number of steps that grows with the logarithm of its length.  Batch after batch is
inserted; then the runs are expanded to one row per prefix, which Spark adds up over
tasks.

What a conversation shares with those of smaller ids ends at the first prefix of which
it is the smallest member.  From this place follow the sums over subtrees: every
conversation adds the tokens it shares to all prefixes above them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.sources.staging import Staging

PIECE_TURNS = 512
TRIE_TURNS = 500_000  # prefixes that a task holds before it passes its trie on
IDS_TOGETHER = 4096  # conversation ids that are joined to one text before hashing
WORD = r"[^\x20\x09-\x0D]+"


def numbered_turns(turns: DataFrame, **kept: Column) -> DataFrame:
    """``(conv_id, place, ...)``: the turns of each conversation numbered from 1 by
    ``turn``, those without a number first; equal numbers go by role, then text.

    Further columns are ``kept``, else role and text.  Sorted ranges of turns are
    numbered by themselves, so a conversation may reach over many of them.
    """
    kept = kept or {"role": F.col("role"), "text": F.col("text")}
    in_order = turns.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    # the upper bits of this number tell the range, the lower ones the row in it
    rows = in_order.select("conv_id", F.monotonically_increasing_id().alias("row"), *[c.alias(name) for name, c in kept.items()])
    rows = Staging(turns.sparkSession, "turns").write(rows).withColumn("range", F.shiftright("row", 33))
    ranges = rows.groupBy("conv_id", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("conv_id", "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return rows.join(ranges, ["conv_id", "range"]).select("conv_id", (F.col("row") + F.col("shift")).alias("place"), *kept)


def pieces(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Up to ``PIECE_TURNS`` turns in a row: ``(conv_id, piece, x, y, words, start_x,
    start_y, last)``, with two hashes and the number of words of each turn, and the
    hashes of all turns before.  Place 0 is the start that all conversations share."""
    content = {f"hash{n}": F.xxhash64(F.lit(n), "role", "text") for n in (1, 2)}
    numbered = numbered_turns(turns, **content, words=F.regexp_count("text", F.lit(WORD)).cast("long"))
    hashed = numbered.select("conv_id", "place", F.xxhash64("place", "hash1").alias("x"), F.xxhash64("hash2", "place").alias("y"), "words")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    zero = [F.lit(0).cast("long").alias(c) for c in ("place", "x", "y", "words")]
    placed = hashed.unionByName(ids.distinct().select("conv_id", *zero))
    cut = placed.groupBy("conv_id", F.floor(F.col("place") / PIECE_TURNS).alias("piece")).agg(
        F.sort_array(F.collect_list(F.struct("place", "x", "y", "words"))).alias("t"), F.bit_xor("x").alias("all_x"), F.bit_xor("y").alias("all_y")
    )
    in_order = Window.partitionBy("conv_id").orderBy("piece")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    start = [F.coalesce(F.bit_xor(f"all_{c}").over(before), F.lit(0)).alias(f"start_{c}") for c in "xy"]
    return cut.select("conv_id", "piece", "t.x", "t.y", "t.words", *start, F.lead("piece").over(in_order).isNull().alias("last"))


def prefixes(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The two hashes of every prefix in a batch of pieces, one piece after the
    other, and where each piece begins."""
    begins = np.concatenate([[0], np.cumsum(batch["x"].map(len).to_numpy())])
    found = []
    for c in "xy":
        running = np.concatenate([[0], np.bitwise_xor.accumulate(np.concatenate(batch[c].to_list()))])
        found.append(running[1:] ^ np.repeat(running[begins[:-1]] ^ batch[f"start_{c}"].to_numpy(), np.diff(begins)))
    return np.stack(found, axis=1), begins


def two_fattest(low: int, high: int) -> int:
    """The number above ``low``, up to ``high``, that the largest power of two divides."""
    return high & (-1 << (low ^ high).bit_length() - 1)


class ZFastTrie:
    """A compacted trie of paths.  A path is a list of keys, each of which stands for
    all of the path up to it, so equal keys mean equal prefixes."""

    def __init__(self) -> None:
        self.handles: dict[bytes, int] = {}
        self.children: dict[bytes, int] = {}  # by the first key of their run
        self.paths: list[list[bytes]] = []  # one path through each node
        self.above: list[int] = []  # where a node's run begins and ends
        self.ends: list[int] = []
        self.parents: list[int] = []
        self.members: list[list] = []  # conversations that end here: number, smallest id

    def _node(self, path: list[bytes], above: int, end: int, parent: int) -> int:
        self.paths.append(path)
        self.ends.append(end)
        self.members.append([0, None])
        self.above.append(above)
        self.parents.append(parent)
        self._place(len(self.paths) - 1, above, parent)
        return len(self.paths) - 1

    def _place(self, node: int, above: int, parent: int) -> None:
        self.above[node], self.parents[node] = above, parent
        path = self.paths[node]
        self.children[path[above]] = node
        self.handles[path[two_fattest(above, self.ends[node]) - 1]] = node

    def deepest(self, path: list[bytes]) -> int:
        """The deepest node whose run ends on the path, by fat binary search; -1: none."""
        found, low, high = -1, 0, len(path)
        while low < high:
            at = two_fattest(low, high)
            node = self.handles.get(path[at - 1])
            if node is not None and self.ends[node] <= len(path) and self.paths[node][self.ends[node] - 1] == path[self.ends[node] - 1]:
                found, low = node, self.ends[node]
            else:
                high = at - 1
        return found

    def insert(self, path: list[bytes], member: int) -> None:
        node = self.deepest(path)
        at = self.ends[node] if node >= 0 else 0
        if at < len(path) and (exit_node := self.children.get(path[at])) is not None:
            # the path leaves the trie within this run: cut the run there
            other, low, high = self.paths[exit_node], at + 1, min(len(path), self.ends[exit_node])
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if other[middle - 1] == path[middle - 1] else (low, middle - 1)
            node, at = self._node(other, at, low, node), low
            self._place(exit_node, at, node)
        if at < len(path):
            node = self._node(path, at, len(path), node)
        count, least = self.members[node]
        self.members[node] = [count + 1, member if least is None else min(least, member)]

    def expand(self) -> Iterator[tuple[list[bytes], int, int, int, int]]:
        """Every run as ``(path, above, end, members, smallest member)``."""
        for node in sorted(range(len(self.ends)), key=self.ends.__getitem__, reverse=True):
            (count, least), parent = self.members[node], self.parents[node]
            if parent >= 0:
                known, lowest = self.members[parent]
                self.members[parent] = [known + count, least if lowest is None else min(lowest, least)]
            yield self.paths[node], self.above[node], self.ends[node], count, least


def task_tries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces -> one row per prefix and trie: ``(x, y, up_x, up_y, depth, words,
    members, conv_id)``, where ``up`` is the prefix without its last turn."""
    trie, held = ZFastTrie(), 0
    origins: dict[int, tuple[bytes, int, np.ndarray]] = {}  # of each path: the prefix before it, its depth, its words

    def table() -> pd.DataFrame:
        keys, ups, columns = [], [], []
        for path, above, end, count, least in trie.expand():
            before, depth, words = origins[id(path)]
            keys += path[above:end]
            ups += path[above - 1 : end - 1] if above else [before, *path[: end - 1]]
            columns.append(np.stack([np.arange(above, end) + depth, words[above:end], np.full(end - above, count), np.full(end - above, least)], axis=1))
        pairs = np.frombuffer(b"".join(k + u for k, u in zip(keys, ups)), np.int64).reshape(-1, 4)
        rest = np.concatenate(columns) if columns else np.zeros((0, 4), np.int64)
        return pd.DataFrame(np.concatenate([pairs, rest], axis=1), columns=["x", "y", "up_x", "up_y", "depth", "words", "members", "conv_id"])

    for batch in batches:
        hashes, begins = prefixes(batch)
        text = hashes.tobytes()
        starts = np.stack([batch["start_x"], batch["start_y"]], axis=1)
        for n, (conv_id, piece, words) in enumerate(zip(batch["conv_id"].tolist(), batch["piece"].tolist(), batch["words"])):
            path = [text[at : at + 16] for at in range(16 * begins[n], 16 * begins[n + 1], 16)]
            origins[id(path)] = starts[n].tobytes(), piece * PIECE_TURNS, words
            nodes = len(trie.paths)
            trie.insert(path, conv_id)
            if len(trie.paths) == nodes or trie.paths[-1] is not path:
                del origins[id(path)]  # no node keeps this path
            else:
                held += len(path)
        if held > TRIE_TURNS:
            yield table()
            trie, held = ZFastTrie(), 0
            origins.clear()
    yield table()


def shared_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces with the number of ``shared`` turns, the shared words of ``later``
    pieces and whether the conversation ends a branch -> what it adds to each prefix."""
    for batch in batches:
        hashes, begins = prefixes(batch)
        sizes = np.diff(begins)
        place = np.arange(begins[-1]) - np.repeat(begins[:-1], sizes)
        words = np.where(place < np.repeat(batch["shared"].to_numpy(), sizes), np.concatenate(batch["words"].to_list()), 0)
        upto = np.concatenate([[0], np.cumsum(words)])
        saved = np.repeat(upto[begins[1:]] + batch["later"].to_numpy(), sizes) - upto[:-1]
        yield pd.DataFrame({"x": hashes[:, 0], "y": hashes[:, 1], "saved": saved, "leaves": np.repeat(batch["leaf"].to_numpy().astype(np.int64), sizes)})


def end_digests(ends: DataFrame) -> DataFrame:
    """``ends(x, y, conv_id)`` -> ``(x, y, ends_sha256)``: the digest of the ids in
    numerical order.  Ids are joined in groups first, so that the task which has to
    read them all in order reads few rows."""
    together = F.concat_ws(",", F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")))
    joined = ends.groupBy("x", "y", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("part")).agg(together.alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, running = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(batch["x"].tolist(), batch["y"].tolist(), batch["ids"]):
                if (x, y) == current:
                    running.update(b",")
                else:
                    done += [(*current, running.hexdigest())] if current else []
                    current, running = (x, y), hashlib.sha256()
                running.update(ids.encode())
            yield pd.DataFrame(done, columns=["x", "y", "ends_sha256"])
        yield pd.DataFrame([(*current, running.hexdigest())] if current else [], columns=["x", "y", "ends_sha256"])

    return joined.repartition("x", "y").sortWithinPartitions("x", "y", "part").mapInPandas(digest, "x long, y long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` -> one row per distinct prefix.

    ``conv_id`` is the smallest conversation that starts with it, ``depth`` its number
    of turns and ``parent_conv_id`` the ``conv_id`` of the prefix one turn shorter.
    ``n_convs`` conversations start with it, ``n_children`` prefixes are one turn longer
    and ``n_leaves`` of those that start with it have none longer.  ``saved_tokens`` are
    the words that need no second pass if conversations share their prefixes, from this
    one on.  ``ends_sha256`` digests the ids of the conversations that end here.

    Conversations without turns are named in ``conversations``; they are members of the
    empty prefix, which every table with a conversation has.  NULL roles and texts count
    as empty, repeated turns repeat, turns without a conversation id are left out, and
    other columns are not read.  Equal turn numbers are ordered by role, then text.
    """
    staging = Staging(turns.sparkSession, "trie")
    filled = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    cut = staging.write(pieces(filled, conversations))
    partial = cut.mapInPandas(task_tries, "x long, y long, up_x long, up_y long, depth long, words long, members long, conv_id long")
    same = [F.max(c).alias(c) for c in ("up_x", "up_y", "depth", "words")]
    nodes = staging.write(partial.groupBy("x", "y").agg(*same, F.sum("members").alias("n_convs"), F.min("conv_id").alias("conv_id")))
    children = nodes.where("depth > 0").groupBy(F.col("up_x").alias("x"), F.col("up_y").alias("y")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = staging.write(nodes.join(children, ["x", "y"], "left").na.fill(0, ["n_children"]))

    own = nodes.groupBy("conv_id").agg(F.min("depth").alias("own_from"), F.max((F.col("n_children") == 0).cast("int")).alias("leaf"))
    shared = F.greatest(F.lit(0), F.least(F.size("words"), F.coalesce("own_from", F.lit(2**62)) - F.col("piece") * PIECE_TURNS)).cast("int")
    later = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(1, Window.unboundedFollowing)
    known = cut.join(own, "conv_id", "left").withColumn("shared", shared).withColumn("leaf", F.coalesce("leaf", F.lit(0)))
    known = known.withColumn("here", F.aggregate(F.slice("words", 1, F.col("shared")), F.lit(0).cast("long"), lambda a, b: a + b))
    known = known.withColumn("later", F.coalesce(F.sum("here").over(later), F.lit(0))).select("x", "y", "words", "start_x", "start_y", "shared", "later", "leaf")
    sums = known.mapInPandas(shared_turns, "x long, y long, saved long, leaves long").groupBy("x", "y").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))

    end = [F.aggregate(c, F.col(f"start_{c}"), lambda a, b: a.bitwiseXOR(b)).alias(c) for c in "xy"]
    digests = end_digests(cut.where("last").select(*end, "conv_id"))
    parents = nodes.select(F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conv_id").alias("parent_conv_id"), F.lit(True).alias("above"))
    whole = nodes.join(sums, ["x", "y"]).join(digests, ["x", "y"], "left").join(parents, ["up_x", "up_y"], "left")
    parent = F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id")
    none = F.lit(hashlib.sha256().hexdigest())
    return whole.select("conv_id", "depth", parent, "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256"))
