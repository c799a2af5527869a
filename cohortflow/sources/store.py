"""Tables and reports that a later run replaces.

A dataset has a folder for each input it is made from, with one numbered version
per run.  A version counts once its ``_SUCCESS`` mark is there, so a stopped run
leaves the earlier version in force, and the next run writes a version of its own.
Results already handed out keep reading the version they were given:
of the versions made in this session, all but the newest two are deleted; those of
earlier sessions are left to the retention rules of the work folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import SparkSession

from cohortflow.session import work_dir
from cohortflow.sources.staging import delete_folder

KEPT_VERSIONS = 2
_made: dict[str, list[str]] = {}  # versions written by this process, by dataset


def dataset_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder of a dataset made from the tables under ``source``."""
    source = source.rstrip("/")
    return work_dir(spark, name, f"{source.rsplit('/', 1)[-1]}-{hashlib.sha256(source.encode()).hexdigest()[:12]}")


def versions(spark: SparkSession, folder: str, complete: bool = True) -> list[int]:
    """The versions in a dataset's folder, oldest first."""
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    path = Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n[2:]) for n in names if n.startswith("v=") and (not complete or fs.exists(Path(f"{folder}/{n}/_SUCCESS"))))


def version_path(folder: str, version: int) -> str:
    return f"{folder}/v={version:06d}"


def current(spark: SparkSession, folder: str) -> str:
    """The newest complete version."""
    found = versions(spark, folder)
    if not found:
        raise FileNotFoundError(f"no stored version under {folder}")
    return version_path(folder, found[-1])


def publish(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Have ``write`` store the next version and return its path."""
    path = version_path(folder, max(versions(spark, folder, complete=False), default=0) + 1)
    write(path)
    made = _made.setdefault(folder, [])
    made.append(path)
    while len(made) > KEPT_VERSIONS:
        delete_folder(spark, made.pop(0))
    return path
