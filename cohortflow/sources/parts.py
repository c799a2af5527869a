"""Stored tables whose parts are replaced one by one.

Every write has a folder ``data/run=<id>`` of its own, with one folder for each part
that it wrote.  A list names, for every part of the table, the run that holds it.  The
list is published as a new version once the parts are complete: readers see the table
before or after a write, never in between, and parts that a write leaves alone
are neither read nor moved.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortflow.sources import store
from cohortflow.sources.staging import delete_folder

_made: dict[str, set[str]] = {}  # parts written by this process, by table
_lists: dict[str, list[dict[str, str]]] = {}  # the newest lists published by this process, by table


def listed_parts(spark: SparkSession, folder: str) -> tuple[T.StructType, dict[str, str]]:
    """The schema of a table and, for each part, the run that holds it."""
    rows = spark.read.parquet(store.current(spark, f"{folder}/lists")).collect()  # one row a part
    schema = next(r["schema"] for r in rows if r["part"] is None)
    return T.StructType.fromJson(json.loads(schema)), {r["part"]: r["run"] for r in rows if r["part"] is not None}


def read_parts(spark: SparkSession, folder: str, fmt: str = "parquet", options: Mapping[str, str] | None = None) -> DataFrame:
    """The current rows of a table, with the columns that it is divided by."""
    schema, parts = listed_parts(spark, folder)
    if not parts:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).options(**(options or {})).option("basePath", f"{folder}/data").format(fmt)
    return reader.load([f"{folder}/data/{run}/{part}" for part, run in parts.items()]).select(*schema.names)


def replace_parts(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    depth: int,
    write: Callable[[str], None],
    stale: Callable[[str], bool] = lambda part: False,
) -> None:
    """Have ``write`` store new parts, partitioned by ``depth`` columns, in place of
    the earlier ones of the same name.  Earlier parts for which ``stale`` holds leave the
    table even if nothing was written in their place."""
    run = f"run=r{uuid.uuid4().hex}"
    write(f"{folder}/data/{run}")
    written = dict.fromkeys(_part_names(spark, f"{folder}/data/{run}", depth), run)
    known = listed_parts(spark, folder)[1] if store.versions(spark, f"{folder}/lists") else {}
    parts = {part: at for part, at in known.items() if not stale(part)} | written
    rows = [(None, None, schema.json()), *((part, at, None) for part, at in sorted(parts.items()))]
    table = spark.createDataFrame(rows, "part string, run string, schema string").coalesce(1)
    store.publish(spark, f"{folder}/lists", table.write.parquet)
    _delete_unlisted(spark, folder, parts, written)


def _part_names(spark: SparkSession, path: str, depth: int) -> list[str]:
    """Names such as ``report=diagnosed/year=2022`` of the folders ``depth`` levels down."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([path, *["*=*"] * depth]))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return ["/".join(s.getPath().toString().split("/")[-depth:]) for s in found or []]


def _delete_unlisted(spark: SparkSession, folder: str, parts: dict[str, str], written: dict[str, str]) -> None:
    """Delete parts that this process wrote and that none of its newest lists names."""
    lists = _lists.setdefault(folder, [])
    lists.append(parts)
    del lists[: -store.KEPT_VERSIONS]
    made = _made.setdefault(folder, set())
    made.update(f"{run}/{part}" for part, run in written.items())
    unlisted = made - {f"{run}/{part}" for known in lists for part, run in known.items()}
    for path in unlisted:
        delete_folder(spark, f"{folder}/data/{path}")
    made -= unlisted
