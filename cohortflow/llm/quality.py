"""Quality rules with an isolation forest on the statistics behind them.

Every text is reduced to counts (words, symbols, repeated lines, repeated
eight-word windows and a few more).  Fixed limits on these reject the clearest
junk.  The rest is judged by an isolation forest: trees of random splits on the
statistics' rates, grown on a bounded sample of labelled good documents.  Split
values are drawn over the range of all labelled documents, so whatever differs
from good text is cut off after few splits; a short mean path marks an anomaly.
The threshold comes from the labelled rows as well.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = re.compile(r"[#*$%&|<>]")
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks", "n_bare_marks", "n_stutters", "n_distinct_words")
FIT_ROWS = 20_000  # labelled documents that the forest and its threshold are fitted on
TREES = 200
SAMPLE = 256  # good documents per tree
DEPTH = 8  # log2 of SAMPLE
MAX_GOOD_REJECTED = 0.005  # share of labelled good documents that the threshold may cost


def repeat_words(words: list[str], window: int = WINDOW_WORDS) -> int:
    """Words covered by windows of ``window`` words (a power of two) that occur
    twice or more.  Windows are numbered by doubling: equal pairs of numbered
    half windows get equal numbers."""
    if len(words) <= window:
        return 0
    numbers: dict[str, int] = {}
    ranks = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    width = 1
    while width < window:
        pairs = ranks[:-width] * (len(words) + 1) + ranks[width:]
        ranks = np.unique(pairs, return_inverse=True)[1]
        width *= 2
    repeated = np.bincount(ranks)[ranks] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:-window] += repeated
    edges[window:] -= repeated
    return int(np.count_nonzero(np.cumsum(edges)))


def text_counts(text: str | None) -> tuple[int, ...]:
    """The statistics named in ``COUNTS``; all zero for NULL and empty texts."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    letters = sum(map(len, words))
    upper = sum(map(str.isupper, words))
    digits = len(re.findall(r"\d", text))
    marks = len(re.findall(r"[!?|]{2}|\*\*|##|\$\$|%%|&&", text))
    bare_marks = len(re.findall(r"(?<!\S)[^\w\s]+(?!\S)", text))
    stutters = sum(map(str.__eq__, words, words[1:]))
    symbols = len(SYMBOLS.findall(text))
    dup_lines = len(lines) - len(set(lines))
    return (len(words), letters, symbols, dup_lines, repeat_words(words), len(lines), upper, digits, marks, bare_marks, stutters, len(set(words)))


def statistics(text: Column | str) -> Column:
    """Struct column with the statistics in ``COUNTS`` as longs."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=list(COUNTS))

    return of(text)


def rates(counts: pd.DataFrame) -> np.ndarray:
    """Features of the forest: the statistics relative to the text's size."""
    c = counts[list(COUNTS)].fillna(0).astype(float)
    words, lines = c.n_words.clip(lower=1), c.n_lines.clip(lower=1)
    parts = [np.log1p(c.n_words), c.word_chars / words, c.n_dup_lines / lines, c.n_distinct_words / words**0.9]
    parts += [c[n] / words for n in ("n_symbols", "n_repeat_words", "n_upper", "n_digits", "n_marks", "n_bare_marks", "n_stutters")]
    return np.column_stack(parts)


@dataclass
class IsolationForest:
    """Complete binary trees in heap order; ``depths`` holds the path length of
    each leaf, ``threshold`` the mean path below which a text is anomalous."""

    features: np.ndarray
    values: np.ndarray
    depths: np.ndarray
    threshold: float = 0.0

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for features, values, depths in zip(self.features, self.values, self.depths):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > values[node])
            total += depths[node - len(features)]
        return total / len(self.features)


def _rest_depth(size: int) -> float:
    """The mean path length that further random splits of ``size`` rows add."""
    return 0.0 if size < 2 else 2 * (np.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size


def grow_forest(good: np.ndarray, everything: np.ndarray, seed: int = 0) -> IsolationForest:
    """Grow trees on samples of ``good``, with split values drawn from the range
    that the rows of ``everything`` still cover at each node."""
    rng = np.random.default_rng(seed)
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    forest = IsolationForest(np.zeros((TREES, inner), np.int64), np.zeros((TREES, inner)), np.zeros((TREES, leaves)))
    for tree in range(TREES):
        nodes = {0: (good[rng.integers(0, len(good), SAMPLE)], everything[rng.integers(0, len(everything), SAMPLE)], 0)}
        for node in range(inner):
            own, others, depth = nodes.pop(node)
            both = np.concatenate([own, others])
            spread = np.flatnonzero(np.ptp(both, axis=0) > 0) if len(both) else []
            if len(own) < 2 or len(spread) == 0:  # isolated: all below has this depth
                forest.values[tree, node] = np.inf
                nodes[2 * node + 1] = nodes[2 * node + 2] = (own, others, depth)
                continue
            feature = rng.choice(spread)
            value = rng.uniform(both[:, feature].min(), both[:, feature].max())
            forest.features[tree, node], forest.values[tree, node] = feature, value
            for child, side in ((1, False), (2, True)):
                nodes[2 * node + child] = (own[(own[:, feature] > value) == side], others[(others[:, feature] > value) == side], depth + 1)
        for leaf in range(leaves):
            own, _, depth = nodes[inner + leaf]
            forest.depths[tree, leaf] = depth + _rest_depth(len(own))
    return forest


def fit_forest(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> IsolationForest | None:
    """Fit on at most ``FIT_ROWS`` labelled documents (1: good, 0: poor), taken
    by a hash of their id.  None if no good document is labelled: there is
    nothing to compare with, and only the fixed limits apply."""
    chosen = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("good"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS))
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id").select("id", "good", statistics("text").alias("s"))
    rows = sample.select("id", "good", "s.*").toPandas().sort_values(["id", *COUNTS])
    passed = rows[~base_failed(rows)]
    good, poor = rates(passed[passed.good == 1]), rates(passed[passed.good == 0])
    if not len(good):
        return None
    forest = grow_forest(good, rates(rows))
    forest.threshold = _threshold(forest.path_lengths(good), forest.path_lengths(poor))
    return forest


def _threshold(good: np.ndarray, poor: np.ndarray) -> float:
    """The path length that best tells poor from good documents, among those
    that reject at most ``MAX_GOOD_REJECTED`` of the good ones."""
    cuts = np.unique(np.concatenate([good, poor]))
    cuts = np.concatenate([[0.0], (cuts[1:] + cuts[:-1]) / 2])
    lost = np.searchsorted(np.sort(good), cuts) / len(good)
    caught = np.searchsorted(np.sort(poor), cuts) / max(1, len(poor))
    gain = np.where(lost <= MAX_GOOD_REJECTED, caught - lost, -1)
    best = np.flatnonzero(gain == gain.max())
    return float(cuts[best[len(best) // 2]])


def base_failed(counts: pd.DataFrame) -> pd.Series:
    return (counts.n_words < MIN_WORDS) | (100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words)


def judge(text: Column | str, forest: IsolationForest | None) -> Column:
    """Struct column: the statistics, ``base_failed`` and ``kept``."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([text_counts(t) for t in texts], columns=list(COUNTS))
        out["base_failed"] = base_failed(out)
        out["kept"] = ~out.base_failed
        if forest is not None and len(out):
            out["kept"] &= forest.path_lengths(rates(out)) >= forest.threshold
        return out

    return of(text)


def document_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the statistics and the verdict.

    NULL and empty texts have no words and fail.  Labels of unknown documents
    and NULL labels are ignored; other columns are not read.
    """
    forest = fit_forest(docs, labels, id_col, text_col)
    return docs.select(F.col(id_col), judge(text_col, forest).alias("s")).select(id_col, "s.*")


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that the rules or the forest reject."""
    forest = fit_forest(docs, labels, id_col, text_col)
    return docs.where(judge(text_col, forest)["kept"])
