"""Harmonisation of registry fields: each function maps a raw text column to
its cleaned, registry-standard value (see :mod:`cohortflow.functions.vocab`)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.functions import vocab as V
from cohortflow.functions.cleaning import (
    _col,
    categorize,
    classify,
    clean_missing,
    has_word,
    level_rank,
    recode,
    split_parts,
)
from cohortflow.functions.text import fold_ascii


def categorize_open(c: Column | str) -> Column:
    """Open category: markers and ``''`` become NULL, other text stays."""
    return categorize(c)


def sex(c: Column | str) -> Column:
    """``Hombre``/``Mujer`` to ``Male``/``Female``; anything else NULL."""
    return categorize(c, levels=tuple(V.SEX_LABELS), labels=V.SEX_LABELS)


def education(c: Column | str) -> Column:
    """Education answer onto the eight ordered levels."""
    return categorize(recode(c, V.EDUCATION_RECODE), levels=V.EDUCATION_LEVELS)


def education_rank(c: Column | str) -> Column:
    """Rank 1-8 of a harmonised education level."""
    return level_rank(c, V.EDUCATION_LEVELS)


def employment(c: Column | str) -> Column:
    """Employment at onset; open vocabulary."""
    return categorize(recode(c, V.EMPLOYMENT_RECODE))


def gene_result(c: Column | str) -> Column:
    """C9orf72 / SOD1 result restricted to ``Normal`` or ``Alterado``."""
    return categorize(c, levels=V.GENE_RESULT_LEVELS)


def municipality(c: Column | str) -> Column:
    """Municipality: markers to NULL (``''`` kept), the first ``L'`` gap
    closed, six exact repairs, then folded to ASCII."""
    c = clean_missing(c)
    c = F.regexp_replace(c, r"(?sU)^(.*?)L'\s+", "$1L'")
    return fold_ascii(recode(c, V.MUNICIPALITY_RECODE))


def cognition(c: Column | str) -> Column:
    """Cognitive study result onto the seven classes."""
    return categorize(recode(c, V.COGNITION_RECODE), levels=V.COGNITION_LEVELS)


def phenotype(c: Column | str) -> Column:
    """Phenotype to short codes; open vocabulary."""
    return categorize(recode(c, V.PHENOTYPE_RECODE))


def dysphagia(c: Column | str) -> Column:
    """Dysphagia answer to ``No``, ``Solidos``, ``Liquidos`` or ``Mixta``."""
    return categorize(recode(c, V.DYSPHAGIA_RECODE), levels=V.DYSPHAGIA_LEVELS)


def peg_usage(c: Column | str) -> Column:
    """Feeding-tube use onto its four ordered levels."""
    return categorize(recode(c, V.PEG_USAGE_RECODE), levels=V.PEG_USAGE_LEVELS)


def peg_usage_rank(c: Column | str) -> Column:
    """Rank 1-4 of a harmonised feeding-tube use level."""
    return level_rank(c, V.PEG_USAGE_LEVELS)


def onset_pattern(parts: Column) -> Column:
    """Body region where weakness began, from the split onset field."""
    return categorize(classify(parts, V.ONSET_PATTERN_RULES), levels=V.ONSET_PATTERN_LEVELS)


def neuron_involvement(parts: Column) -> Column:
    """Initial motor neuron involvement, from the split onset field."""
    return categorize(classify(parts, V.NEURON_INVOLVEMENT_RULES), levels=V.NEURON_INVOLVEMENT_LEVELS)


def neuron_predominance(parts: Column) -> Column:
    """Predominant motor neuron at onset, from the split onset field."""
    return categorize(classify(parts, V.NEURON_PREDOMINANCE_RULES), levels=V.NEURON_PREDOMINANCE_LEVELS)


def onset_parts(c: Column | str) -> Column:
    """The onset distribution field split into at most three parts."""
    return split_parts(clean_missing(c))


def gene_atxn2(c: Column | str) -> Column:
    """ATXN2 result: both words must be in the same ``@`` part."""
    parts = split_parts(_col(c))

    def both(word: str):
        return F.exists(parts, lambda p: has_word(p, V.WORD_ATXN2) & has_word(p, word))

    return F.when(both(V.WORD_NORMAL), F.lit("Normal")).when(both(V.WORD_INTERMEDIATE), F.lit("Alterado"))


def gene_kennedy(c: Column | str) -> Column:
    """Kennedy (SBMA) result from the whole note, not split into parts."""
    c = _col(c)
    kennedy = has_word(c, V.WORD_KENNEDY)
    return (
        F.when(kennedy & has_word(c, V.WORD_NORMAL), F.lit("Normal"))
        .when(kennedy & has_word(c, V.WORD_POSITIVE), F.lit("Alterado"))
    )


def below_threshold(c: Column | str, text: str) -> Column:
    """TRUE when a reading is exactly the device's below-threshold text."""
    return _col(c) == F.lit(text)
