"""Toxicity scores learned from confirmed toxic and unlabelled documents.

Only toxic documents are confirmed; all others are a mixture of clean and toxic
text.  A linear classifier over the words of a document and their beginnings,
which inflected forms share, is trained with numpy on
the non-negative positive-unlabelled risk: the risk of calling text clean is
measured on the unlabelled documents, less the part that the toxic ones among
them cause, which the class prior and the confirmed documents tell.  Where
over-fitting makes this difference negative, the step goes the other way.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6, 7)  # characters
CACHED_WORDS = 500_000
HASHED_TRAITS = 8192
FIT_TOXIC = 2_000  # confirmed documents that the classifier is fitted on
FIT_UNLABELLED = 8_000  # unlabelled documents beside them
FEATURES = 400  # traits with a weight
STEPS = 400
LEARNING_RATE = 0.05
PENALTY = 0.0005  # on squared weights
DECISION = 0.7


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def forms(word: str) -> list[str]:
    """The word itself, marked by a closing blank, and its beginnings."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if n <= len(word))]


def traits(text: str | None) -> set[str]:
    """What the classifier can weigh in a text."""
    return {form for word in words_of(text) for form in forms(word)}


class KnownForms(dict):
    """The weighted forms of a word, looked up once."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = tuple(f for f in forms(word) if f in self.weights)
        return self[word]


@dataclass
class WordClassifier:
    """Weights of traits, present or not, and a constant."""

    constant: float
    weights: dict[str, float] = field(default_factory=dict)

    def scores(self, texts: Iterable[str | None]) -> list[float]:
        known = KnownForms(self.weights)
        found = [{f for word in words_of(t) for f in known[word]} for t in texts]
        return [float(1 / (1 + np.exp(-self.constant - sum(self.weights[f] for f in sorted(fs))))) for fs in found]


def without_near_copies(docs: list[str]) -> list[str]:
    """Documents less those that share four fifths of their traits with an
    earlier one, so that copied text does not count as evidence many times."""
    rows = np.zeros((len(docs), HASHED_TRAITS), np.float32)
    for row, doc in enumerate(docs):
        rows[row, [crc32(t.encode()) % HASHED_TRAITS for t in traits(doc)]] = 1
    sizes, shared = rows.sum(axis=1), rows @ rows.T
    alike = np.tril(shared >= 0.8 * (sizes[:, None] + sizes[None, :] - shared), -1).any(axis=1)
    return [doc for doc, copy in zip(docs, alike) if not copy]


def telling_traits(toxic: list[str], unlabelled: list[str]) -> list[str]:
    """Traits whose presence tells toxic documents apart, in few or all of them:
    the largest difference of presence in standard errors."""
    inside, outside = Counter(t for d in toxic for t in traits(d)), Counter(t for d in unlabelled for t in traits(d))

    def gain(word: str) -> float:
        p, q = inside[word] / len(toxic), outside[word] / max(1, len(unlabelled))
        return (p - q) / np.sqrt((p * (1 - p) + 0.5 / len(toxic)) / len(toxic) + q * (1 - q) / max(1, len(unlabelled)))

    return sorted(inside, key=lambda w: (-gain(w), w))[:FEATURES]


def fit_positive_unlabelled(toxic: list[str], unlabelled: list[str], prior: float) -> WordClassifier:
    """Minimise the non-negative risk over the given texts."""
    prior = min(max(prior, 1e-4), 0.5)
    constant = float(np.log(prior / (1 - prior)))
    if not toxic:
        return WordClassifier(constant)
    toxic = without_near_copies(toxic)
    chosen = telling_traits(toxic, unlabelled)
    place = {t: n for n, t in enumerate(chosen)}

    def matrix(docs: list[str]) -> np.ndarray:
        out = np.zeros((len(docs), len(chosen) + 1), np.float32)
        out[:, -1] = 1
        for row, doc in enumerate(docs):
            out[row, [place[t] for t in traits(doc) if t in place]] = 1
        return out

    p, u = matrix(toxic), matrix(unlabelled or [""])
    weights = np.zeros(len(chosen) + 1, np.float32)
    weights[-1] = constant
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        zp, zu = p @ weights, u @ weights
        hit_p, hit_u = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        clean_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        clean_slope = hit_u @ u / len(u) - prior * (hit_p @ p) / len(p)
        slope = prior * ((hit_p - 1) @ p) / len(p) + clean_slope if clean_risk >= 0 else -clean_slope
        slope[:-1] += PENALTY * prior * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return WordClassifier(float(weights[-1]), {t: float(x) for t, x in zip(chosen, weights)})


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> WordClassifier:
    """Fit on rows for which ``learn``, an expression over the id column, holds:
    at most ``FIT_TOXIC`` confirmed and ``FIT_UNLABELLED`` other documents, both
    taken by a hash of the id.  The class prior is the labelled toxic share.
    Without any confirmed document every score is that of a missing signal."""

    @F.pandas_udf("string")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: " ".join(sorted(words_of(t))))

    known = labels.where(learn).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("toxic"))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    rank = F.xxhash64("id")
    confirmed = F.broadcast(known.where("toxic = 1").orderBy(rank, "id").select("id").limit(FIT_TOXIC))
    texts = docs.where(learn).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    others = F.broadcast(texts.select("id").orderBy(rank, "id").limit(FIT_UNLABELLED))
    toxic, unlabelled = (
        [r.words for r in texts.join(ids, "id", "left_semi").select("id", distinct_words("text").alias("words")).sort("id", "words").collect()]
        for ids in (confirmed, others)
    )
    return fit_positive_unlabelled(toxic, unlabelled, share)


def toxicity(text: Column | str, classifier: WordClassifier) -> Column:
    """Column of scores from 0 to 1; NULL and empty texts get the score of a
    text without telling words."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(classifier.scores(texts), dtype=float)

    return of(text)


def document_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score, predicted)`` for every row of ``docs``; ``predicted`` is
    1 from a score of ``DECISION``.  Labels of unknown documents and NULL labels
    are ignored; other columns are not read."""
    classifier = fit_toxicity(docs, labels, learn, id_col, text_col)
    scored = docs.select(F.col(id_col), toxicity(text_col, classifier).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= DECISION).cast("int"))
