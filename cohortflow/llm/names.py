"""Names for temporary columns beside those of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
