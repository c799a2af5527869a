"""Finding benchmark items inside documents.

Around every word sequence that a document shares with an item, windows of the
item's size get SimHash fingerprints, taken from prefix sums of shingle bits.  A
window without any shared shingle has similarity zero, so nothing is lost by
leaving it out.  A multi-index over the items' fingerprints finds all of them
within the radius: of eight bytes, at least one differs by no more than an eighth
of the radius.  The radius of an item grows with the weight of its repeated shingles.  Each candidate is then verified by its exact weighted similarity,
the shingle counts that window and item share over those that either has.

The index of a benchmark travels with the code of the tasks.  A benchmark beyond
``INDEX_CHARS`` is split into several indexes, each applied to all documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 20  # bits, at least; two texts of similarity 0.8 without repeated shingles differ by ten on average
DEVIATIONS = 3.6  # by which the radius of an item exceeds the bits that differ on average
INDEX_CHARS = 8_000_000
WINDOWS_AT_ONCE = 1 << 14
MATCH_TYPE = "array<struct<item_id:long,similarity:double,first_word:long,n_words:long>>"


class Shingles:
    """The word shingles of a lower-cased text, cut out when asked for."""

    def __init__(self, text: str | None, width: int = SHINGLE_WORDS):
        words = (text or "").encode().lower().split()
        self.n_words, self.width = len(words), min(width, len(words))
        self.joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends + 1])[: len(words)]
        self.count = len(words) - self.width + 1 if words else 0
        self.starts, self.ends = starts[: self.count].tolist(), ends[self.width - 1 :].tolist() if words else []

    def cut(self, first: int, last: int) -> list[bytes]:
        return [self.joined[a:b] for a, b in zip(self.starts[first:last], self.ends[first:last])]

    def found_in(self, known: dict[bytes, list[int]]) -> list[int]:
        joined = self.joined
        return [n for n, (a, b) in enumerate(zip(self.starts, self.ends)) if joined[a:b] in known]


def window_fingerprints(shingles: list[bytes], starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of ``size`` shingles from each start, by prefix sums of bits."""
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    ones = sums[starts + size] - sums[starts]
    return np.packbits(2 * ones > size, axis=1, bitorder="little").view("<u8").ravel()


def item_radius(shingles: Counter, similarity: float = SIMILARITY) -> int:
    """The bits by which a window of that similarity to an item may differ from it.

    A fingerprint bit is the sign of a sum over the shingles, weighted by how often they
    occur.  So two texts differ in as many bits as the angle between their weights says.
    It is widest if the shingles repeated most are replaced by others repeated as often."""
    weights = sorted(shingles.values(), reverse=True)
    may_differ = int(sum(weights) * (1 - similarity) / (1 + similarity) + 1e-9)
    kept, replaced = [], []
    for weight in weights:
        lost = min(weight, may_differ)
        may_differ -= lost
        kept.append(weight - lost)
        replaced.append(lost)
    before, kept, replaced = (np.array(w, float) for w in (weights, kept, replaced))
    cosine = before @ kept / np.sqrt((before @ before) * (kept @ kept + replaced @ replaced))
    share = np.arccos(min(1.0, cosine)) / np.pi
    return min(64, int(np.ceil(64 * share + DEVIATIONS * np.sqrt(64 * share * (1 - share)))))


@dataclass
class Item:
    item_id: int
    shingles: Counter
    size: int  # shingles, repeats included
    n_words: int


class BenchmarkIndex:
    """Items by shingle and, within the radius, by fingerprint."""

    def __init__(self, items: list[tuple[int, str | None]], radius: int = RADIUS, similarity: float = SIMILARITY):
        self.similarity, self.items = similarity, []
        self.by_width: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
        prints = []
        for item_id, text in items:
            s = Shingles(text)
            if not s.count:
                continue
            cut = s.cut(0, s.count)
            for shingle in set(cut):
                self.by_width[s.width][shingle].append(len(self.items))
            self.items.append(Item(item_id, Counter(cut), s.count, s.n_words))
            prints.append(window_fingerprints(cut, np.zeros(1, np.int64), s.count)[0])
        self.prints = np.array(prints, "<u8")
        self.sizes = np.array([i.size for i in self.items], np.int64)
        self.radii = np.array([max(radius, item_radius(i.shingles, similarity)) for i in self.items], np.int64)
        flips = {n: [sum(1 << b for b in bits) for k in range(n + 1) for bits in combinations(range(8), k)] for n in set((self.radii // 8).tolist())}
        self.blocks: list[dict[int, np.ndarray]] = []
        for values in self.prints.view(np.uint8).reshape(-1, 8).T:
            near = defaultdict(list)
            for n, value in enumerate(values.tolist()):
                for flip in flips[self.radii[n] // 8]:
                    near[value ^ flip].append(n)
            self.blocks.append({value: np.array(found) for value, found in near.items()})

    def near(self, fingerprint: np.uint64, size: int) -> np.ndarray:
        """Items of that size with a fingerprint within their radius."""
        found = [self.blocks[n][b] for n, b in enumerate(int(fingerprint).to_bytes(8, "little")) if b in self.blocks[n]]
        if not found:
            return np.zeros(0, np.int64)
        found = np.unique(np.concatenate(found))
        found = found[self.sizes[found] == size]
        return found[np.bitwise_count(self.prints[found] ^ fingerprint) <= self.radii[found]]

    def matches(self, text: str | None) -> list[dict]:
        """The best window of every item that the text contains."""
        best: dict[int, tuple[float, int]] = {}
        for width, known in self.by_width.items():
            doc = Shingles(text, width)
            if doc.width < width:
                continue
            for size, starts in self._windows(doc, known):
                first = int(starts[0])
                cut = doc.cut(first, int(starts[-1]) + size)
                window = min(size, len(cut))  # a text shorter than the item is one window
                for start, fingerprint in zip((starts - first).tolist(), window_fingerprints(cut, starts - first, window)):
                    for n in self.near(fingerprint, size):
                        shared = (Counter(cut[start : start + window]) & self.items[n].shingles).total()
                        rank = (shared / (window + size - shared), -start - first)
                        if rank[0] >= self.similarity and rank > best.get(n, (0, 0)):
                            best[n] = rank
        return [
            {"item_id": self.items[n].item_id, "similarity": s, "first_word": -at, "n_words": self.items[n].n_words} for n, (s, at) in sorted(best.items())
        ]

    def _windows(self, doc: Shingles, known: dict[bytes, list[int]]) -> Iterator[tuple[int, np.ndarray]]:
        """Item sizes and starts of windows of that size that share a shingle
        with an item of that size, in runs of bounded length."""
        hits = defaultdict(list)
        for at in doc.found_in(known):
            for size in {self.items[n].size for n in known[doc.joined[doc.starts[at] : doc.ends[at]]]}:
                hits[size].append(at)
        for size, places in hits.items():
            if size > doc.count:
                yield size, np.zeros(1, np.int64)
                continue
            edges = np.zeros(doc.count + 1, np.int64)
            np.add.at(edges, np.maximum(np.array(places) - size + 1, 0), 1)
            np.add.at(edges, np.array(places) + 1, -1)
            starts = np.flatnonzero(np.cumsum(edges)[: doc.count - size + 1] > 0)
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1):
                for at in range(0, len(run), WINDOWS_AT_ONCE):
                    yield size, run[at : at + WINDOWS_AT_ONCE]


def benchmark_matches(text: Column | str, benchmark: DataFrame, item_col: str = "item_id", item_text: str = "text") -> Column:
    """Array column with the benchmark items that a text contains, each with its
    similarity, first word and length.  Items without words match nothing; one without
    an id is found like any other."""
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars // INDEX_CHARS

    def matcher(part: int) -> Column:
        rows = [tuple(r) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()]
        rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
        built: list[BenchmarkIndex] = []

        @F.pandas_udf(MATCH_TYPE)
        def of(texts: pd.Series) -> pd.Series:
            if not built:
                built.append(BenchmarkIndex(rows))
            return texts.map(built[0].matches)

        return of(text)

    return F.concat(*[matcher(part) for part in range(parts)])


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item that it contains: ``(id_col,
    item_id, similarity, first_word, n_words)``.

    Clean, empty and NULL texts give no row; repeated rows repeat; other columns
    are not read.
    """
    found = docs.select(F.col(id_col), F.explode(benchmark_matches(F.coalesce(F.col(text_col), F.lit("")), benchmark)).alias("match"))
    return found.select(id_col, "match.*")


def without_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    return docs.where(F.size(benchmark_matches(F.coalesce(F.col(text_col), F.lit("")), benchmark)) == 0)
