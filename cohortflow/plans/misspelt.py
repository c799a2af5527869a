"""People registered under several patient keys whose numbers are misspelt.

Pairs of registrations are compared if a hospital or health-card number agrees but for
one character.  Each field of a pair is equal, nearly equal, different or unknown, and a
pair is judged by how much likelier its pattern is for one person than for two.  How often
two people agree is counted on random pairs; how often one person's records agree is
learned from the compared pairs by expectation maximisation.  Only the counts of the
patterns, at most a few hundred, reach the driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.sources.staging import Staging

SPELT = ("nhc", "cip", "fecha_nacimiento")  # compared letter by letter
STATED = ("sexo", "municipio_residencia")  # equal or not
FIELDS = SPELT + STATED
MAX_HOLDERS = 20  # a number of more patients than this is a placeholder and names nobody
UNKNOWN, DIFFERENT, NEAR, EQUAL = range(4)
ROUNDS = 200


def _level(a: Column, b: Column, spelt: bool) -> Column:
    """How well two texts agree.  They are near if one character is replaced, added or
    missing, or two have changed places."""
    level = F.when(a.isNull() | b.isNull(), UNKNOWN).when(a == b, EQUAL)
    if spelt:
        letters = [F.array_sort(F.split(x, "")) for x in (a, b)]
        edits = F.levenshtein(a, b, 2)  # -1 beyond two
        level = level.when((edits == 1) | (edits == 2) & (letters[0] == letters[1]), NEAR)
    return level.otherwise(DIFFERENT)


def _patterns(pairs: DataFrame) -> DataFrame:
    """``pairs(a, b)`` of records with the level of each field."""
    return pairs.withColumns({f: _level(F.col(f"a.{f}"), F.col(f"b.{f}"), f in SPELT) for f in FIELDS})


def _spellings(number: Column) -> Column:
    """A number as it is and without each of its characters: two numbers that are one
    edit apart share at least one of these."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(number)), lambda n: F.concat(F.substr(number, F.lit(1), n - 1), F.substr(number, n + 1)))
    return F.array_distinct(F.concat(F.array(number), shorter))


def _without_placeholders(records: DataFrame, number: str) -> DataFrame:
    shared = records.where(F.col(number).isNotNull()).groupBy(number).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MAX_HOLDERS)
    known = records.join(shared.withColumnRenamed(number, "shared"), F.col(number) == F.col("shared"), "left")
    return known.withColumn(number, F.when(F.col("n").isNull(), F.col(number))).drop("shared", "n")


def _learn(compared: dict[tuple, int], random_pairs: dict[tuple, int], all_pairs: float) -> dict[tuple, float]:
    """The probability of being one person for each pattern of the compared pairs."""
    patterns, counts = np.array(list(compared)), np.array(list(compared.values()), float)
    apart = np.full((len(FIELDS), 4), 0.5)
    for pattern, n in random_pairs.items():
        apart[np.arange(len(FIELDS)), pattern] += n
    same = np.tile([0.0, 0.1, 0.3, 0.6], (len(FIELDS), 1))
    for shares in (apart, same):
        shares[:, UNKNOWN] = 0
        shares /= shares.sum(axis=1, keepdims=True)
        shares[:, UNKNOWN] = 1  # an unknown value speaks neither way
    matches, before = counts.sum() / 2, 0.0
    fields = np.arange(len(FIELDS))
    for _ in range(ROUNDS):
        odds = matches / all_pairs * (same[fields, patterns] / apart[fields, patterns]).prod(axis=1)
        probability = odds / (1 + odds)
        matches, before = float(counts @ probability), matches
        for field in fields:
            found = np.bincount(patterns[:, field], counts * probability, 4)[DIFFERENT:] + [0.01, 0.01, 0.01]
            same[field, DIFFERENT:] = found / found.sum()
        if abs(matches - before) < 1e-6 * before:
            break
    return dict(zip(compared, probability.tolist()))


def candidate_pairs(known: DataFrame) -> DataFrame:
    """``a, b``: every two records of different patients that share a number but for
    one character, or hospital numbers as near on the same day of birth or in the same town."""

    def keys(number: str, spellings: Column, *same: str) -> Column:
        """A key for each spelling, together with fields that have to be equal."""
        hashed = F.transform(spellings, lambda s: F.xxhash64(F.lit(number), s, *[x for f in same for x in (F.lit(f), F.col(f))]))
        filled = reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in (number, *same)])
        return F.when(filled, hashed).otherwise(F.array().cast("array<bigint>"))

    # hospital numbers lie close together: a misspelt one needs the same day of birth or town
    near_nhc = [keys("nhc", _spellings(F.col("nhc")), f) for f in ("fecha_nacimiento", "municipio_residencia")]
    shared = F.array_distinct(F.concat(keys("cip", _spellings(F.col("cip"))), keys("nhc", F.array("nhc")), *near_nhc))
    keyed = known.select(F.explode(shared).alias("key"), F.struct("pid", *FIELDS).alias("a"))
    others = keyed.select("key", F.col("a").alias("b"))
    # a record has dozens of keys, which the size of the table does not tell: never broadcast them
    return keyed.hint("merge").join(others, "key").where(F.col("a.pid") < F.col("b.pid")).select("a", "b").distinct()


def link_misspelt_patients(patients: DataFrame) -> DataFrame:
    """``pid_a, pid_b, probability`` for every two patient keys that are more likely
    than not to be one person; ``pid_a`` is the smaller text.

    ``patients`` are typed registrations.  A patient with several is judged by the pair
    that agrees best.  Keys without any number, and rows without a key, are not linked.
    Numbers of more than ``MAX_HOLDERS`` patients count as unknown, so no group of
    compared records grows with the table."""
    staging = Staging(patients.sparkSession, "misspelt")
    texts = [F.nullif(F.col(f).cast("string"), F.lit("")).alias(f) for f in FIELDS]
    records = staging.write(patients.where("pid IS NOT NULL").select("pid", *texts).distinct())
    known = staging.write(reduce(_without_placeholders, ("nhc", "cip"), records))
    record = F.struct("pid", *FIELDS)
    compared = staging.write(_patterns(candidate_pairs(known)).select(F.col("a.pid").alias("pid_a"), F.col("b.pid").alias("pid_b"), *FIELDS))

    # each record with the next one in the order of a hash: as many random pairs as records
    parts = int(patients.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_chance = Window.partitionBy(F.pmod(F.xxhash64("pid"), F.lit(parts))).orderBy(F.xxhash64("pid", F.lit("order")), "pid")
    strangers = known.select(record.alias("a"), F.lead(record).over(by_chance).alias("b")).where("a.pid != b.pid")

    def counts(table: DataFrame) -> dict[tuple, int]:
        return {tuple(r)[:-1]: r[-1] for r in table.groupBy(*FIELDS).count().collect()}

    found, size = counts(compared), known.count()
    learned = _learn(found, counts(_patterns(strangers)), size * (size - 1) / 2) if found else {}
    likely = [(*pattern, p) for pattern, p in learned.items() if p > 0.5]
    model = patients.sparkSession.createDataFrame(likely, ", ".join(f"{f} int" for f in FIELDS) + ", probability double")
    return compared.join(F.broadcast(model), list(FIELDS)).groupBy("pid_a", "pid_b").agg(F.max("probability").alias("probability"))
