"""Linking misspelt registrations.  All people and their numbers are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cohortflow.plans import misspelt

SCHEMA = "pid string, nhc int, cip string, fecha_nacimiento date, sexo string, municipio_residencia string"


def people(n: int) -> list[tuple]:
    rng = random.Random(8)
    day = lambda: dt.date(1930, 1, 1) + dt.timedelta(rng.randrange(15000))
    return [(f"p{i:03}", 1_000_000 + 7 * i, "".join(rng.choices("BCDFGHJK", k=4)) + str(rng.randrange(10**9, 10**10)), day(), rng.choice(["Male", "Female"]), rng.choice("ABCDEFGH")) for i in range(n)]


def test_misspelt_people_are_linked(spark):
    rows = people(400)
    copies = []
    for n, (pid, nhc, cip, born, sex, town) in enumerate(rows[:60]):
        edited = [cip[:5] + cip[6:], cip[:6] + "0" + cip[6:], cip[:4] + cip[5] + cip[4] + cip[6:], "Z" + cip[1:]][n % 4]
        copies.append((f"x{pid}", nhc + 1000 if n % 2 else nhc, edited if n % 3 else cip, born, sex, town))
    # one number stands for "unknown" in many registrations, and says nothing about who it is
    placeholder = [(f"q{p}", 9_999_999, None, b, s, t) for p, _, _, b, s, t in people(700)[400:]]
    odd = [(None, *rows[0][1:]), ("empty", None, "", None, None, None), ("empty 2", None, "", None, None, None)]
    table = spark.createDataFrame((rows + copies + placeholder + odd) * 2, SCHEMA)
    found = misspelt.link_misspelt_patients(table).collect()
    assert sorted((r.pid_a, r.pid_b) for r in found) == [(p[0], f"x{p[0]}") for p in rows[:60]]
    assert all(0.5 < r.probability <= 1 for r in found)


@pytest.mark.parametrize("rows", [[], people(1), people(30)])
def test_nothing_alike_gives_no_links(spark, rows):
    assert misspelt.link_misspelt_patients(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_spellings_meet_after_any_edit(spark):
    rng = random.Random(9)
    pairs = []
    for _ in range(300):
        a = "".join(rng.choices("0123", k=rng.randint(2, 9)))
        at = rng.randrange(len(a))
        pairs.append((a, rng.choice([a[:at] + "7" + a[at + 1 :], a[:at] + a[at + 1 :], a[:at] + "7" + a[at:], a[:at] + a[at + 1 : at + 2] + a[at] + a[at + 2 :]])))
    table = spark.createDataFrame(pairs, "a string, b string")
    meet = F.arrays_overlap(misspelt._spellings(F.col("a")), misspelt._spellings(F.col("b")))
    near = misspelt._level(F.col("a"), F.col("b"), True) >= misspelt.NEAR
    assert table.where(~meet | ~near).count() == 0


def test_compared_pairs_are_found_without_a_broadcast(spark):
    known = spark.createDataFrame(people(30), SCHEMA).withColumns({f: F.col(f).cast("string") for f in misspelt.FIELDS})
    plan = misspelt.candidate_pairs(known)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
