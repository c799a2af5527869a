"""Clinical scores over cleaned ALSFRS-R assessments.

All sums propagate NULL and every comparison is three-valued, as in SQL: a
condition that is NULL does not hold and falls through to the next branch.
Integer sums use ``try_add`` so that absurd item values give NULL instead of
failing the job under ANSI mode.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 13 ALSFRS-R items in form order.
ITEMS = (
    "lenguaje",
    "salivacion",
    "deglucion",
    "escritura",
    "cortar_sin_peg",
    "cortar_con_peg",
    "vestido",
    "cama",
    "caminar",
    "subir_escaleras",
    "disnea",
    "ortopnea",
    "insuf_resp",
)

BULBAR_ITEMS = ("lenguaje", "salivacion", "deglucion")
UPPER_ITEMS = ("escritura", "cortar_sin_peg")


def _sum(*cols: Column | str) -> Column:
    cs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return reduce(F.try_add, cs)


def _any(*conds: Column) -> Column:
    return reduce(lambda a, b: a | b, conds)


def bmi(imc: Column | str, peso: Column | str, estatura: Column | str) -> Column:
    """Recorded BMI if present, else weight / (height in m)^2 rounded to two
    decimals; NULL when an input is NULL or the height is 0."""
    imc, peso, estatura = (F.col(c) if isinstance(c, str) else c for c in (imc, peso, estatura))
    return F.coalesce(imc, F.round(F.try_divide(peso, F.pow(estatura / 100.0, 2)), 2))


def alsfrs_subscores(portador_peg: Column | str = "portador_peg") -> dict[str, Column]:
    """The four ALSFRS-R subscores and the total.  The fine-motor subscore uses
    the with-PEG cutting item for PEG carriers, the without-PEG one otherwise,
    and is NULL while carrier status is unknown."""
    peg = F.col(portador_peg) if isinstance(portador_peg, str) else portador_peg
    bulbar = _sum(*BULBAR_ITEMS)
    fmotor = F.when(peg == F.lit(True), _sum("escritura", "vestido", "cortar_con_peg")).when(
        peg == F.lit(False), _sum("escritura", "vestido", "cortar_sin_peg")
    )
    gmotor = _sum("cama", "caminar", "subir_escaleras")
    resp = _sum("disnea", "ortopnea", "insuf_resp")
    return {
        "alsfrs_bulbar": bulbar,
        "alsfrs_fmotor": fmotor,
        "alsfrs_gmotor": gmotor,
        "alsfrs_resp": resp,
        "alsfrs_total": _sum(bulbar, fmotor, gmotor, resp),
    }


def bulbar_deficit() -> Column:
    """Three-valued: any bulbar item below 4 on this row."""
    return _any(*[F.col(c) < 4 for c in BULBAR_ITEMS])


def upper_deficit() -> Column:
    """Three-valued: writing or cutting (without PEG) below 4 on this row."""
    return _any(*[F.col(c) < 4 for c in UPPER_ITEMS])


def three_valued_any(cond: Column) -> Column:
    """Aggregate: TRUE if ``cond`` holds on any row, else NULL if it is NULL on
    any row, else FALSE (also for no rows)."""
    return (
        F.when(F.bool_or(cond), F.lit(True))
        .when(F.count_if(cond.isNull()) > 0, F.lit(None).cast("boolean"))
        .otherwise(F.lit(False))
    )


def table_any(df: DataFrame) -> DataFrame:
    """One row: whether anyone in ``df`` shows a bulbar and an arm deficit."""
    return df.agg(
        three_valued_any(bulbar_deficit()).alias("bulbar_any"),
        three_valued_any(upper_deficit()).alias("upper_any"),
    )


def kings_stage(bulbar: Column, upper: Column, indicacion_peg: Column | str = "indicacion_peg") -> Column:
    """King's clinical stage: ``4B`` for respiratory failure, ``4A`` for an
    indicated PEG, else the number of involved regions as text."""
    peg = F.col(indicacion_peg) if isinstance(indicacion_peg, str) else indicacion_peg
    lower = F.col("caminar") < 4
    regions = _sum(bulbar.cast("int"), upper.cast("int"), lower.cast("int"))
    return (
        F.when((F.col("disnea") == 0) | (F.col("insuf_resp") < 4), F.lit("4B"))
        .when(peg == F.lit(True), F.lit("4A"))
        .otherwise(regions.cast("string"))
    )


def deficit_terms(df: DataFrame, has_empty: Column | None = None) -> Column:
    """Scalar struct ``(b, u)``: three-valued "anyone in ``df`` shows a bulbar
    (arm) deficit".  ``has_empty`` (a boolean scalar) adds rows whose items
    are all NULL, which turn a FALSE into NULL.  Evaluated once as a scalar
    subquery over partial aggregates."""
    b, u = bulbar_deficit(), upper_deficit()
    agg = df.agg(
        F.bool_or(b).alias("bt"), (F.count_if(b.isNull()) > 0).alias("bn"),
        F.bool_or(u).alias("ut"), (F.count_if(u.isNull()) > 0).alias("un"),
    )
    empty = F.lit(False) if has_empty is None else has_empty

    def term(t: str, n: str) -> Column:
        return (
            F.when(F.col(t), F.lit(True))
            .when(F.col(n) | empty, F.lit(None).cast("boolean"))
            .otherwise(F.lit(False))
        )

    return agg.select(F.struct(term("bt", "bn").alias("b"), term("ut", "un").alias("u"))).scalar()


def with_kings_stage(df: DataFrame, scope: str = "table", out: str = "kings_c", terms: Column | None = None) -> DataFrame:
    """Add the King's stage.

    ``scope='table'`` judges bulbar and arm involvement once over all rows of
    ``df`` (anyone in the table), which is how the registry has always staged;
    only lower-limb involvement varies by row.  ``terms`` may supply those two
    table-wide values (see :func:`deficit_terms`) when they can be computed
    from a smaller input.  ``scope='visit'`` judges them on each row, the
    clinically intended per-visit stage.  The table-wide terms are a scalar
    subquery, so no join or cross product is needed.
    """
    if scope == "visit":
        return df.withColumn(out, kings_stage(bulbar_deficit(), upper_deficit()))
    if scope != "table":
        raise ValueError(f"unknown scope {scope!r}")
    terms = deficit_terms(df) if terms is None else terms
    return df.withColumn(out, kings_stage(terms.getField("b"), terms.getField("u")))


def mitos_stage() -> Column:
    """MiToS stage: the number of lost functional domains (0-4), NULL when any
    domain is unknown."""
    c = F.col
    walking = (c("caminar") <= 1) | (c("vestido") <= 1)
    swallowing = c("deglucion") <= 1
    communication = (c("lenguaje") <= 1) | (c("escritura") <= 1)
    breathing = (c("disnea") <= 1) | (c("insuf_resp") <= 2)
    return _sum(*[d.cast("int") for d in (walking, swallowing, communication, breathing)])
