"""Loading raw form tables as text, and the correction inputs.

Every form column is text as typed, so tables are read with an all-text
schema.  Parquet supplies its column names from the file footer (metadata,
not type inference); CSV is read with a header and no inference; JDBC
sources are read through Spark's partitioned JDBC reader.  Non-text stored
columns are cast to text so that cleaning sees exactly what was typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five raw form tables of the registry.
FORM_TABLES = ("pacientes", "datos_clinicos", "datos_antro", "fun_res", "esc_val_ela")

PATCHES_SCHEMA = T.StructType(
    [
        T.StructField("patch_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_id", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("noted_at", T.TimestampType()),
    ]
)

EXCLUSIONS_SCHEMA = T.StructType(
    [
        T.StructField("pid", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("excluded_at", T.TimestampType()),
    ]
)


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of a named table stored as ``<root>/<name>.<fmt>``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def text_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Load a whole table with every column as text, names and order kept,
    values unchanged (NULL stays NULL, ``''`` stays ``''``)."""
    return _read_text(spark, path, fmt, options)


def _read_text(spark: SparkSession, path: str, fmt: str, options: dict[str, str] | None) -> DataFrame:
    options = dict(options or {})
    if fmt == "csv":
        options.setdefault("header", "true")
        options.setdefault("inferSchema", "false")
        options.setdefault("nullValue", "\u0000")
        options.setdefault("emptyValue", "")
        return spark.read.options(**options).csv(path)
    if fmt == "jdbc":
        stored = spark.read.format("jdbc").options(**options).load()
    else:
        stored = spark.read.format(fmt).options(**options).load(path)
        if all(isinstance(f.dataType, T.StringType) for f in stored.schema.fields):
            return spark.read.format(fmt).options(**options).schema(text_schema(stored.columns)).load(path)
    return stored.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in stored.columns])


def read_form_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw form table from ``<root>/<name>.<fmt>``."""
    return read_table(spark, table_path(root, name, fmt), fmt)


def read_patches(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Keyed cell corrections: ``patch_id, table_name, row_id, column_name,
    value, noted_at``; a NULL value sets the cell to NULL."""
    return spark.read.format(fmt).schema(PATCHES_SCHEMA).load(path)


def read_exclusions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Patients removed from the diagnosed cohort: ``pid, reason, excluded_at``."""
    return spark.read.format(fmt).schema(EXCLUSIONS_SCHEMA).load(path)
