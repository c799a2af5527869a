"""The text parsers against plain Python statements of their rules, on
random strings built from the characters the forms contain."""

from __future__ import annotations

import calendar
import datetime as dt
import random
import re

from pyspark.sql import functions as F

from cohortflow.functions.cleaning import parse_date, parse_double, parse_int

ALPHABET = "0123456789-+.,eE /: \tNSaO"


def random_texts(n: int, seed: int) -> list[str]:
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        k = rnd.randrange(0, 12)
        out.append("".join(rnd.choice(ALPHABET) for _ in range(k)))
    # Shapes the rules care about, with random digits.
    for _ in range(n // 2):
        d, m, y = rnd.randrange(0, 40), rnd.randrange(0, 15), rnd.randrange(0, 30000)
        out.append(f"{' ' * rnd.randrange(2)}{d:0{rnd.randrange(1, 3)}d}-{' ' * rnd.randrange(2)}{m}-{y}{rnd.choice(['', 'x', ' 1'])}")
        out.append(f"{rnd.choice(['', ' ', '-', '+'])}{rnd.randrange(0, 10**rnd.randrange(1, 12))}{rnd.choice(['', '.', '.5', 'e3', 'E-2', ' '])}")
    return out


def py_int(s):
    t = s.strip(" \t\n\x0b\f\r")
    if not re.fullmatch(r"-?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def py_double(s):
    t = s.strip(" \t\n\x0b\f\r")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


def py_date(s):
    m = re.match(r" *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})", s)
    if not m:
        return None
    d, mo, y = (int(g) for g in m.groups())
    if y == 0 or not 1 <= mo <= 12 or not 1 <= d <= calendar.monthrange(y, mo)[1]:
        return None
    return dt.date(y, mo, d)


def spark_values(spark, fn, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string")
    return {r.i: r.v for r in df.select("i", fn(F.col("x")).alias("v")).collect()}


def test_integers_follow_the_rule(spark):
    texts = random_texts(3000, 1)
    got = spark_values(spark, parse_int, texts)
    assert [got[i] for i in range(len(texts))] == [py_int(t) for t in texts]


def test_doubles_follow_the_rule(spark):
    texts = random_texts(3000, 2)
    got = spark_values(spark, parse_double, texts)
    assert [got[i] for i in range(len(texts))] == [py_double(t) for t in texts]


def test_dates_follow_the_rule(spark):
    texts = random_texts(3000, 3)
    got = spark_values(spark, parse_date, texts)
    assert [got[i] for i in range(len(texts))] == [py_date(t) for t in texts]
