"""Left joins in which a NULL key matches a NULL key.

The registry joins visits on nullable keys and must keep undated visits, so
every key is compared with ``<=>``.  Catalyst still plans ``<=>`` keys as an
equi-join (hash or sort-merge on the coalesced key and its null flag), so the
join keeps its normal physical strategies, including AQE skew splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
    how: str = "left",
) -> DataFrame:
    """Left join on ``on`` with NULL-safe key equality.  All matches are kept
    (rows multiply); the right keys are dropped and other clashing names get
    suffixes."""
    on = list(on)
    l, r = left.alias("_l"), right.alias("_r")
    cond = None
    for k in on:
        term = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = term if cond is None else cond & term
    clash = (set(left.columns) & set(right.columns)) - set(on)
    out = [F.col(f"_l.{c}").alias(c + suffixes[0] if c in clash else c) for c in left.columns]
    out += [F.col(f"_r.{c}").alias(c + suffixes[1] if c in clash else c) for c in right.columns if c not in on]
    return l.join(r, cond, how).select(*out)


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``left`` with no exactly equal key in ``right``."""
    keys = right.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(on)]).distinct()
    cond = None
    for i, k in enumerate(on):
        term = left[k] == keys[f"_k{i}"]
        cond = term if cond is None else cond & term
    return left.join(keys, cond, "left_anti")


def null_safe_anti_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key, NULL equal to NULL, no row of ``right`` has."""
    keys = right.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(on)])
    return left.join(keys, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(on)], "left_anti")


def with_missing_keys(rows: DataFrame, others: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """``rows`` and, once each, the keys that only the other tables have: what a
    left join of all distinct keys with ``rows`` gives.  The rows themselves are
    not shuffled, so a key with very many rows costs no more than others."""
    keys = rows.select(*on, F.lit(True).alias("_own"))
    for other in others:
        keys = keys.unionByName(other.select(*on, F.lit(False).alias("_own")))
    missing = keys.groupBy(*on).agg(F.bool_or("_own").alias("_own")).where("NOT _own").drop("_own")
    return rows.select(*on, *[c for c in rows.columns if c not in on]).unionByName(missing, allowMissingColumns=True)
