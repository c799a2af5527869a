"""Column-cleaning expressions for hand-typed form text.

Every function here maps a text ``Column`` to a cleaned ``Column`` using only
built-in Spark SQL expressions, so cleaning runs inside whole-stage codegen on
the executors and never falls back to Python.  The ``try_*`` family is used
throughout so that results do not depend on the ANSI setting of the session.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values the forms use for "no answer".
MISSING_MARKERS = ("-", "NS/NC")

# Day-month-year as typed on the forms: optional spaces, 1-2 digit day, '-',
# optional spaces, 1-2 digit month, '-', optional spaces, 1-4 digit year.
# Text after the year is ignored, as the form readers did.
DATE_PATTERN = r"^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})"

# A whole number: optional minus sign and ASCII digits, white space around it.
INTEGER_PATTERN = r"^\s*(-?[0-9]+)\s*$"

# A plain decimal number with '.' as the decimal mark and optional exponent.
DOUBLE_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# Characters that may not touch a keyword for it to count as a whole word.
WORD_CHAR = r"[\p{L}\p{Nd}_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_missing(c: Column | str, empty: bool = False) -> Column:
    """NULL for the missing-value markers ``-`` and ``NS/NC`` (and ``''`` with
    ``empty=True``).  Matching is exact: no trimming and no case folding."""
    c = _col(c)
    markers = list(MISSING_MARKERS) + ([""] if empty else [])
    return F.when(~c.isin(*markers), c)


def is_marker(c: Column | str, empty: bool = True) -> Column:
    """TRUE when the text is one of the missing-value markers."""
    c = _col(c)
    markers = list(MISSING_MARKERS) + ([""] if empty else [])
    return c.isin(*markers)


def parse_date(c: Column | str) -> Column:
    """Lenient day-month-year text to ``DATE``; anything else is NULL.

    The year takes up to four digits (``202`` is year 202, ``20219`` reads as
    2021).  Impossible days, months outside 1-12 and year 0 are NULL.  There
    is no plausibility check, so far-future years stay.
    """
    c = _col(c)
    day = F.regexp_extract(c, DATE_PATTERN, 1)
    month = F.regexp_extract(c, DATE_PATTERN, 2)
    year = F.regexp_extract(c, DATE_PATTERN, 3)
    iso = F.concat_ws("-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(c.rlike(DATE_PATTERN) & (F.lpad(year, 4, "0") != "0000"), F.try_to_date(iso, "yyyy-MM-dd"))


def parse_bool(c: Column | str, true: Sequence[str], false: Sequence[str]) -> Column:
    """Three-valued boolean from exact vocabularies; everything else is NULL."""
    c = _col(c)
    return F.when(c.isin(*true), F.lit(True)).when(c.isin(*false), F.lit(False))


YES_NO = (("Sí",), ("No",))
CHECKBOX = (("TRUE",), ("FALSE",))


def parse_yes_no(c: Column | str) -> Column:
    """``Sí``/``No`` (precomposed accent, exact case) to TRUE/FALSE."""
    return parse_bool(c, *YES_NO)


def parse_checkbox(c: Column | str) -> Column:
    """``TRUE``/``FALSE`` check-box text to a boolean."""
    return parse_bool(c, *CHECKBOX)


def parse_int(c: Column | str) -> Column:
    """Trimmed whole-number text to a 32-bit integer; anything else is NULL.

    ``4.0``, ``1e1``, inner spaces and values outside the 32-bit range are
    rejected.  There is no range check beyond that (``5`` and ``-1`` pass).
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c, F.lit(" \t\n\x0b\f\r")).try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """Trimmed plain decimal text (``.`` as decimal mark) to a double.

    Decimal commas, units, ``Inf``/``NaN``, hexadecimal and type suffixes such
    as ``1d`` are rejected, which a bare cast would accept.
    """
    c = _col(c)
    number = F.regexp_extract(c, DOUBLE_PATTERN, 1)
    return F.when(c.rlike(DOUBLE_PATTERN), number.try_cast("double"))


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Exact whole-value substitution; unlisted values pass through."""
    c = _col(c)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def categorize(
    c: Column | str,
    levels: Sequence[str] | None = None,
    labels: Mapping[str, str] | None = None,
) -> Column:
    """Category cleaning: markers and ``''`` become NULL, then an optional
    closed vocabulary (``levels``; anything else is NULL) and an optional
    relabelling of the kept levels."""
    c = clean_missing(c, empty=True)
    if levels is not None:
        c = F.when(c.isin(*levels), c)
    if labels is not None:
        lookup = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
        c = F.try_element_at(lookup, c)
    return c


def level_rank(c: Column | str, levels: Sequence[str]) -> Column:
    """1-based position of the value in an ordered vocabulary, NULL if NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.array_position(F.array(*[F.lit(v) for v in levels]), c).cast("int"))


def split_parts(c: Column | str, limit: int = 3) -> Column:
    """Split at ``@`` into at most ``limit`` parts; the last keeps further ``@``."""
    return F.split(_col(c), "@", limit)


def any_part_equals(parts: Column, values: Iterable[str]) -> Column:
    """TRUE if any part equals one of ``values`` exactly."""
    terms = [F.array_contains(parts, F.lit(v)) for v in values]
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def any_part_matches(parts: Column, pattern: str) -> Column:
    """TRUE if the unanchored regex matches any part."""
    return F.exists(parts, lambda p: p.rlike(pattern))


def classify(parts: Column, rules: Sequence[tuple[Sequence[str], str | None, str]]) -> Column:
    """First rule that any part meets gives its label; no rule gives NULL.

    Each rule is ``(equal_values, contains_regex_or_None, label)``.  Rule order
    decides, not the order of the parts.
    """
    out = None
    for equals, contains, label in rules:
        cond = None
        if equals:
            cond = any_part_equals(parts, equals)
        if contains:
            m = any_part_matches(parts, contains)
            cond = m if cond is None else (cond | m)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def word_pattern(word_regex: str) -> str:
    """Case-insensitive whole-word regex: the match may not touch a Unicode
    letter, digit or ``_`` on either side."""
    return rf"(?iu)(?<!{WORD_CHAR})(?:{word_regex})(?!{WORD_CHAR})"


def has_word(c: Column | str, word_regex: str) -> Column:
    """TRUE when ``word_regex`` occurs as a whole word, ignoring case."""
    return _col(c).rlike(word_pattern(word_regex))
