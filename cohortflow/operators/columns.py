"""Column selection, renaming, per-column transforms and reordering.

Selectors are resolved against ``df.columns`` on the driver (metadata only, no
Spark job), so unknown columns of a wider source pass through untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Selector = Callable[[Sequence[str]], list[str]]


def names(*cols: str) -> Selector:
    """Exactly these columns, in the given order; each must exist."""

    def pick(columns: Sequence[str]) -> list[str]:
        missing = [c for c in cols if c not in columns]
        if missing:
            raise KeyError(f"columns not found: {missing}")
        return list(cols)

    return pick


def starts_with(prefix: str) -> Selector:
    """Columns whose name starts with ``prefix``, ignoring case."""
    return lambda columns: [c for c in columns if c.lower().startswith(prefix.lower())]


def ends_with(suffix: str) -> Selector:
    """Columns whose name ends with ``suffix``, ignoring case."""
    return lambda columns: [c for c in columns if c.lower().endswith(suffix.lower())]


def span(first: str, last: str) -> Selector:
    """The inclusive positional range of columns from ``first`` to ``last``."""

    def pick(columns: Sequence[str]) -> list[str]:
        i, j = list(columns).index(first), list(columns).index(last)
        return list(columns[i : j + 1])

    return pick


def everything() -> Selector:
    return lambda columns: list(columns)


def union(*sels: Selector) -> Selector:
    """Columns chosen by any selector, in table order."""

    def pick(columns: Sequence[str]) -> list[str]:
        chosen = {c for s in sels for c in s(columns)}
        return [c for c in columns if c in chosen]

    return pick


def intersect(*sels: Selector) -> Selector:
    """Columns chosen by every selector, in table order."""

    def pick(columns: Sequence[str]) -> list[str]:
        sets = [set(s(columns)) for s in sels]
        return [c for c in columns if all(c in s for s in sets)]

    return pick


def but(sel: Selector) -> Selector:
    """The complement of a selector."""

    def pick(columns: Sequence[str]) -> list[str]:
        excluded = set(sel(columns))
        return [c for c in columns if c not in excluded]

    return pick


def _resolve(df: DataFrame, sel: Selector | str | Sequence[str]) -> list[str]:
    if isinstance(sel, str):
        sel = names(sel)
    elif not callable(sel):
        sel = names(*sel)
    return sel(df.columns)


def keep(df: DataFrame, sel: Selector | str | Sequence[str]) -> DataFrame:
    """Keep only the chosen columns, in table order."""
    return df.select(*[F.col(c) for c in _resolve(df, sel)])


def drop(df: DataFrame, sel: Selector | str | Sequence[str]) -> DataFrame:
    """Drop the chosen columns."""
    return df.drop(*_resolve(df, sel))


def rename(df: DataFrame, mapping: Mapping[str, str], strict: bool = True) -> DataFrame:
    """Rename in place.  Spark silently ignores missing names, so by default a
    missing source column is an error."""
    if strict:
        missing = [c for c in mapping if c not in df.columns]
        if missing:
            raise KeyError(f"cannot rename missing columns: {missing}")
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def transform(df: DataFrame, sel: Selector | str | Sequence[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply one ``Column -> Column`` function to every chosen column."""
    cols = _resolve(df, sel)
    if not cols:
        return df
    return df.withColumns({c: fn(F.col(c)) for c in cols})


def relocate(
    df: DataFrame,
    sel: Selector | str | Sequence[str],
    before: Selector | str | None = None,
    after: Selector | str | None = None,
) -> DataFrame:
    """Move the chosen columns before the first or after the last anchor
    column (or to the front when no anchor is given).  The anchor may itself
    be among the moved columns."""
    columns = df.columns
    moved = _resolve(df, sel)
    if before is not None:
        anchor = _resolve(df, before)
        where = min(columns.index(c) for c in anchor)
        lhs, rhs = columns[:where], columns[where:]
    elif after is not None:
        anchor = _resolve(df, after)
        where = max(columns.index(c) for c in anchor) + 1
        lhs, rhs = columns[:where], columns[where:]
    else:
        lhs, rhs = [], columns
    order = [c for c in lhs if c not in moved] + moved + [c for c in rhs if c not in moved]
    return df.select(*[F.col(c) for c in order])


def to_end(df: DataFrame, sel: Selector | str | Sequence[str]) -> DataFrame:
    """Move the chosen columns after every other column."""
    return relocate(df, sel, after=everything())
