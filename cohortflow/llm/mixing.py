"""Mixing documents to target weights of their domains.

A document may belong to several domains: a classifier trained on a labelled
table gives it a posterior probability for each.  Its rate says how often it is
taken.  The rates solve a least-squares problem: the expected tokens of every
domain (rate times length times posterior, summed over all documents) should be
the target, and no rate may fall below a limit of zero or more.

It is solved by projected gradient steps, each one sum over the documents.  With
tokens as the metric, a document's rate depends only on its posteriors and on the
gradients so far, a few numbers per step.  So the steps move no documents, and the
final rates are a function that applies to any row without a join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.names import spare_name
from cohortflow.sources.staging import Staging

FIT_ROWS = 4_000  # labelled documents that the classifier is fitted on
FEATURES = 600
STEPS = 300
TOLERANCE = 0.001  # relative change of the totals at which the steps end


@dataclass
class DomainClassifier:
    """Softmax regression on the shares of telling words in a text."""

    domains: list[str]
    places: dict[str, int]
    weights: np.ndarray

    def known(self, words: list[str]) -> list[int]:
        return [n for w in words if (n := self.places.get(w)) is not None]

    def posteriors(self, words: list[str]) -> np.ndarray:
        """The probabilities of the domains; the last weights are constants."""
        found = self.known(words)
        z = self.weights[-1] + (self.weights[found].mean(axis=0) if found else 0)
        return softmax(z[None, :])[0]


def softmax(z: np.ndarray) -> np.ndarray:
    odds = np.exp(z - z.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def fit_domains(words: list[str], shares: np.ndarray, domains: list[str]) -> DomainClassifier:
    """Fit on labelled texts, each a row with the shares of the telling ``words``
    among those it has."""
    names = sorted(set(domains))
    model = DomainClassifier(names, {w: n for n, w in enumerate(words)}, np.zeros((len(words) + 1, len(names))))
    rows = np.column_stack([shares, np.ones(len(shares))])
    truth = (np.array(domains)[:, None] == np.array(names)[None, :]).astype(float)
    scale = np.sqrt((rows**2).mean(axis=0)) + 1e-6
    scaled = rows / scale
    step = 4 / np.linalg.norm(scaled.T @ scaled / len(rows), 2)
    for _ in range(STEPS):
        model.weights += step * (scaled.T @ (truth - softmax(rows @ model.weights)) / len(rows)) / scale[:, None]
    return model


def _learn_domains(labelled: DataFrame) -> DomainClassifier | None:
    """Fit on ``labelled(text, domain)``.  Spark chooses the words that are in the most
    texts and counts them, so a row of ``FEATURES`` numbers a text reaches the driver."""

    @F.pandas_udf("array<string>")
    def different_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(set(t.lower().split())))

    in_texts = labelled.select(F.explode(different_words("text")).alias("word")).groupBy("word").count()
    words = [r.word for r in in_texts.orderBy(F.desc("count"), "word").limit(FEATURES).collect()]
    places = {w: n for n, w in enumerate(words)}

    @F.pandas_udf("array<double>")
    def shares(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            found = [n for w in text.lower().split() if (n := places.get(w)) is not None]
            rows.append(np.bincount(found, minlength=len(places)) / max(1, len(found)) if found else np.zeros(len(places)))
        return pd.Series(rows, dtype=object)

    rows = labelled.select("domain", shares("text").alias("shares")).toPandas().sort_values("domain", kind="stable")
    if rows.empty:
        return None
    return fit_domains(words, np.array(rows["shares"].to_list(), float).reshape(len(rows), len(words)), rows["domain"].to_list())


@dataclass
class Rates:
    """How often to take a document, from its posteriors."""

    least: float
    gradients: list[np.ndarray] = field(default_factory=list)

    def of(self, posteriors: np.ndarray) -> np.ndarray:
        rate = np.full(len(posteriors), max(1.0, self.least))
        for gradient in self.gradients:
            rate = np.maximum(self.least, rate - posteriors @ gradient)
        return rate


@dataclass
class Mixture:
    classifier: DomainClassifier
    rates: Rates
    expected: dict[str, float]
    targets: dict[str, float]


def _describe(text: Column | str, classifier: DomainClassifier, rates: Rates) -> Column:
    """Struct column with a text's rate, words and posteriors."""

    @F.pandas_udf("rate double, n_tokens long, posteriors array<double>")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").lower().split()
            posteriors = classifier.posteriors(words)
            rows.append((rates.of(posteriors[None, :])[0], len(words), posteriors))
        return pd.DataFrame(rows, columns=["rate", "n_tokens", "posteriors"])

    return of(text)


def fit_mixture(
    docs: DataFrame, labelled: DataFrame, weights: dict[str, float], least_rate: float = 1.0, id_col: str = "doc_id", text_col: str = "text", domain_col: str = "domain"
) -> Mixture | None:
    """Fit the classifier on ``labelled(text, domain)``, at most ``FIT_ROWS`` of
    its rows taken by a hash of their text, then the rates on all of ``docs``.

    With ``least_rate`` 1 no document is lost: targets grow until the domain that
    is most over-represented fits at its present size.  With 0 the total stays and
    domains shrink as well.  Domains without tokens or weight are left as they
    are.  None if nothing is labelled or no text has words.
    """
    rank = F.xxhash64("text", "domain")
    known = labelled.select(F.col(text_col).alias("text"), F.col(domain_col).alias("domain")).where("text IS NOT NULL AND domain IS NOT NULL")
    chosen = known.select(rank.alias("rank")).distinct().orderBy("rank").limit(FIT_ROWS)
    staging = Staging(docs.sparkSession, "mixture")
    fitted_on = staging.write(known.join(F.broadcast(chosen), rank == F.col("rank"), "left_semi").distinct())
    classifier = _learn_domains(fitted_on)
    staging.drop(fitted_on)
    if classifier is None:
        return None
    table = staging.write(docs.select(_describe(text_col, classifier, Rates(least_rate)).alias("d")).select("d.*"))
    rates = Rates(least_rate)

    def taken() -> Column:
        @F.pandas_udf("array<double>")  # made anew each time: a function is sent with the rates it saw first
        def of(tokens: pd.Series, posteriors: pd.Series) -> pd.Series:
            shares = np.array(posteriors.tolist()).reshape(len(tokens), len(classifier.domains))
            return pd.Series(list(shares * (tokens.to_numpy() * rates.of(shares))[:, None]))

        return of("n_tokens", "posteriors")

    def totals(rows: Column) -> np.ndarray:
        sums = [F.sum(F.col("t")[n]) for n in range(len(classifier.domains))]
        return np.array([x or 0.0 for x in table.select(rows.alias("t")).agg(*sums).first()])

    present = totals(F.transform("posteriors", lambda p: p * F.col("n_tokens")))
    wanted = np.array([weights.get(d, 0.0) for d in classifier.domains])
    fixed = (wanted <= 0) | (present <= 0)
    if fixed.all():
        return None
    wanted = np.where(fixed, 0, wanted) / wanted[~fixed].sum()
    size = (present[~fixed] / wanted[~fixed]).max() if least_rate >= 1 else present[~fixed].sum()
    targets = np.where(fixed, present, wanted * size)
    expected, before = totals(taken()), np.zeros(len(targets))
    while np.abs((expected - before) / np.maximum(targets, 1)).max() > TOLERANCE:
        rates.gradients.append((expected - targets) / np.maximum(present, 1))
        expected, before = totals(taken()), expected
    return Mixture(classifier, rates, dict(zip(classifier.domains, expected.tolist())), dict(zip(classifier.domains, targets.tolist())))


def document_rates(docs: DataFrame, mixture: Mixture | None, id_col: str = "doc_id", text_col: str = "text", mix: str = "_mix") -> DataFrame:
    """``docs`` with a struct column named ``mix``: ``rate``, ``copies``, ``n_tokens``
    and ``posteriors``.

    ``copies`` is the rate rounded up or down by a hash of the id, so that the
    expected number is the rate and a rerun takes the same documents.  An empty
    text is classified like one without telling words.  Without a mixture every
    rate is 1.
    """
    if mixture is None:
        return docs.withColumn(mix, F.struct(F.lit(1.0).alias("rate"), F.lit(1).alias("copies"), F.lit(None).cast("long").alias("n_tokens"), F.array().cast("array<double>").alias("posteriors")))

    chance = F.pmod(F.xxhash64(F.col(id_col), F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    copies = F.floor(F.col(f"{mix}.rate") + chance).cast("int").alias("copies")
    described = docs.withColumn(mix, _describe(text_col, mixture.classifier, mixture.rates))
    return described.withColumn(mix, F.struct(f"{mix}.rate", copies, f"{mix}.n_tokens", f"{mix}.posteriors"))


def mixed(docs: DataFrame, mixture: Mixture | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every row repeated, or left out, as its rate says."""
    mix = spare_name(docs, "mix")
    rated = document_rates(docs, mixture, id_col, text_col, mix)
    copies = F.col(f"{mix}.copies")
    return rated.withColumn(mix, F.explode(F.sequence(F.lit(1), F.when(copies > 0, copies)))).select(*docs.columns)
