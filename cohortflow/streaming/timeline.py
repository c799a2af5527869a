"""Structured Streaming versions of the timeline jobs.

The three visit tables arrive as streams of raw text rows.  Each job writes
through a checkpointed sink, so a stopped query restarts from its saved
progress without losing or repeating output:

* the visit timeline is a streaming de-duplication of (pid, date) pairs into
  an append-only Parquet table (the file sink is exactly-once);
* first visits are a streaming ``min`` per patient; after every micro-batch the
  dates that changed are added to a log keyed by batch id (a replayed batch
  overwrites its own partition), and the current table is the latest change per
  patient;
* scored assessments are recomputed after every micro-batch for the patients
  in the batch, from their whole history in a landing table of every arrived
  visit, cleaned and partitioned by (bucket, batch).  The buckets holding those patients are
  written anew under the batch id and count once the batch is marked as done,
  so a stop at any point loses nothing.  The whole-table King's terms are kept as one
  summary row per patient and resolved when the table is read, because any
  arriving row can change them for every patient.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortflow.functions import scores as S
from cohortflow.functions.cleaning import clean_missing
from cohortflow.plans import registry as R
from cohortflow.sources.staging import delete_folder

VISIT_TABLES = ("esc_val_ela", "fun_res", "datos_antro")
LANDED_COLUMNS = ["id", "updated_datetime", "pid", "fecha_visita", *R.ITEMS, "kings_r", "indicacion_peg", "portador_peg"]
# A stream's driver rarely collects its garbage, and so would keep the shuffle files of all batches.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cleaned_visits(
    functional: DataFrame, respiratory: DataFrame, nutrition: DataFrame, patches: DataFrame | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw visit streams (or tables) cleaned as in batch."""
    return (
        R.clean_functional(functional),
        R.clean_respiratory(respiratory, patches),
        R.clean_nutrition(nutrition, patches),
    )


def timeline_pairs(functional: DataFrame, respiratory: DataFrame, nutrition: DataFrame, patches: DataFrame | None) -> DataFrame:
    """(pid, fecha_visita) of every cleaned visit row, repeats included."""
    f, r, n = cleaned_visits(functional, respiratory, nutrition, patches)
    keys = [t.select("pid", "fecha_visita") for t in (f, r, n)]
    return keys[0].unionByName(keys[1]).unionByName(keys[2])


def start_timeline(pairs: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Emit each new (pid, date) pair once to an append-only Parquet table."""
    writer = (
        pairs.dropDuplicates(["pid", "fecha_visita"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table)


def start_changes(table: DataFrame, changes: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a streaming aggregate with one row per ``pid`` current: after every
    micro-batch the patients whose row changed are written to ``changes`` under the
    batch id (a replayed batch overwrites its own partition)."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if batch_id and _exists(batch.sparkSession, changes):
            values = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in batch.schema if f.name != "pid")
            known = read_changes(batch.sparkSession, changes, values, before=batch_id)
            same = reduce(and_, [batch[c].eqNullSafe(known[c]) for c in batch.columns])
            batch = batch.join(known, same, "left_anti")
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(changes)
        )

    writer = table.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_changes(spark: SparkSession, changes: str, values: str, before: int | None = None) -> DataFrame:
    """The table kept by :func:`start_changes`, now or before a batch: each patient's
    latest change.  ``values`` names the columns beside ``pid`` with their types."""
    log = spark.read.schema(f"pid string, {values}, batch_id long").parquet(changes)
    names = [c for c in log.columns if c not in ("pid", "batch_id")]
    log = log if before is None else log.where(F.col("batch_id") < before)
    latest = log.groupBy("pid").agg(F.max_by(F.struct(*names), "batch_id").alias("_row"))
    return latest.select("pid", *[F.col(f"_row.{c}").alias(c) for c in names])


def start_first_visits(pairs: DataFrame, changes: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each patient's first visit date current."""
    first = pairs.groupBy("pid").agg(F.min("fecha_visita").alias("fecha_visita"))
    return start_changes(first, changes, checkpoint, available_now)


def read_first_visits(spark: SparkSession, changes: str) -> DataFrame:
    """The first-visit table."""
    return read_changes(spark, changes, "fecha_visita date")


# -- scored assessments ------------------------------------------------------------------


def envelope(raw: DataFrame, source: str, buckets: int) -> DataFrame:
    """A raw visit row as ``(source, pid, bucket, payload)``: one stream can
    then carry all three tables.  ``pid`` is the cleaned key, as in the scored
    table, and rows of one patient share a bucket."""
    pid = clean_missing("pid")
    return raw.select(
        F.lit(source).alias("source"),
        pid.alias("pid"),
        F.pmod(F.xxhash64(pid), F.lit(buckets)).cast("int").alias("bucket"),
        F.to_json(F.struct(*[F.col(c) for c in raw.columns]), {"ignoreNullFields": "false"}).alias("payload"),
    )


def unwrap(arrived: DataFrame, source: str, columns: list[str]) -> DataFrame:
    """Raw text rows of one source back from their envelopes."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = arrived.where(F.col("source") == source).select(F.from_json("payload", schema).alias("r"))
    return rows.select(*[F.col(f"r.`{c}`").alias(c) for c in columns])


def _landed(arrived: DataFrame, columns: dict[str, list[str]], patches: DataFrame | None) -> DataFrame:
    """What scoring needs of the arrived rows: cleaned visits of all three sources."""
    rows = {s: unwrap(arrived, s, columns[s]) for s in VISIT_TABLES}
    cleaned = {
        "esc_val_ela": R.clean_functional(rows["esc_val_ela"], keep_ids=True),
        "fun_res": R.clean_respiratory(rows["fun_res"], patches).select("pid", "fecha_visita"),
        "datos_antro": R.clean_nutrition(rows["datos_antro"], patches, keep_ids=True),
    }
    parts = [t.select(F.lit(s).alias("source"), *[c for c in LANDED_COLUMNS if c in t.columns]) for s, t in cleaned.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _same_pid(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    keys = right.select(F.col("pid").alias("_pid")).distinct()
    return left.join(keys, left["pid"].eqNullSafe(keys["_pid"]), how).drop("_pid")


def _current_buckets(spark: SparkSession, path: str, done: int) -> DataFrame | None:
    """The rows of every bucket as of batch ``done``: its newest version up to it."""
    if not _exists(spark, path):
        return None
    stored = spark.read.parquet(path).where(F.col("batch_id") <= done)
    newest = stored.groupBy("bucket").agg(F.max("batch_id").alias("batch_id"))  # one row per bucket
    return stored.join(F.broadcast(newest), ["bucket", "batch_id"], "left_semi").drop("batch_id")


def _last_done(spark: SparkSession, root: str) -> int:
    return max((int(r.id) for r in spark.read.schema("id long").parquet(f"{root}/done").collect()), default=-1) if _exists(spark, f"{root}/done") else -1


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def start_scores(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    columns: dict[str, list[str]],
    patches: DataFrame | None,
    buckets: int,
    available_now: bool = True,
) -> StreamingQuery:
    """After every micro-batch, land the arrived rows, recompute the scored
    rows and King's summaries of the patients in the batch from their whole
    landed history, and write the buckets holding them anew; other patients'
    rows are taken over as they are.  A replayed batch starts from the buckets before
    it and writes the same again, so the newest two versions of a bucket are kept; older
    ones that this query wrote since its start are deleted."""
    landing_path, scored_path, summary_path = f"{root}/landing", f"{root}/scored", f"{root}/kings_terms"
    written: dict[int, list[int]] = {}  # by bucket, the batches that wrote it since the start

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession  # the query's own
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        staged = f"{root}/staging/batch={batch_id}"

        def stage(table: DataFrame, name: str) -> DataFrame:
            table.write.mode("overwrite").parquet(f"{staged}/{name}")
            return spark.read.schema(table.schema).parquet(f"{staged}/{name}")

        bucket = F.pmod(F.xxhash64("pid"), F.lit(buckets)).cast("int").alias("bucket")
        landed = _landed(stage(batch, "arrived"), columns, patches).select("*", bucket, F.lit(batch_id).cast("long").alias("batch_id"))
        landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch_id").parquet(landing_path)
        delete_folder(spark, f"{staged}/arrived")
        landing = spark.read.schema(landed.schema).parquet(landing_path)
        arrived = landing.where(F.col("batch_id") == batch_id)
        touched = [r.bucket for r in arrived.select("bucket").distinct().collect()]
        if not touched:
            return
        history = stage(_same_pid(landing.where(F.col("bucket").isin(*touched)), arrived, "left_semi").drop("bucket", "batch_id"), "history")
        functional, nutrition = (history.where(F.col("source") == s) for s in ("esc_val_ela", "datos_antro"))
        aligned = R.align_timeline(R.followups(history), functional, nutrition).select("*", bucket)
        aligned = aligned.withColumns(S.alsfrs_subscores("portador_peg")).withColumn("mitos", S.mitos_stage())
        aligned = stage(aligned, "aligned")
        b, u = S.bulbar_deficit(), S.upper_deficit()
        summary = aligned.groupBy("bucket", "pid").agg(
            F.coalesce(F.bool_or(b), F.lit(False)).alias("b_true"),
            F.count_if(b.isNull()).alias("b_null"),
            F.coalesce(F.bool_or(u), F.lit(False)).alias("u_true"),
            F.count_if(u.isNull()).alias("u_null"),
        )
        scored = R.drop_empty_rows(aligned, R.ITEMS).select(*[c for c in R.SCORED_COLUMNS if c != "kings_c"], "bucket")
        for fresh, path in ((scored, scored_path), (summary, summary_path)):
            old = _current_buckets(spark, path, batch_id - 1)
            if old is not None:
                fresh = fresh.unionByName(_same_pid(old.where(F.col("bucket").isin(*touched)), arrived, "left_anti").select(*fresh.columns))
            versioned = fresh.withColumn("batch_id", F.lit(batch_id).cast("long"))
            versioned.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch_id").parquet(path)
        delete_folder(spark, staged)
        spark.range(batch_id, batch_id + 1).coalesce(1).write.mode("append").parquet(f"{root}/done")
        for bucket in touched:
            batches = written.setdefault(bucket, [])
            batches.append(batch_id)
            for old in batches[:-2]:
                for path in (scored_path, summary_path):
                    delete_folder(spark, f"{path}/bucket={bucket}/batch_id={old}")
            del batches[:-2]

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_scores(spark: SparkSession, root: str) -> DataFrame:
    """The scored assessments table with the King's stage resolved from the
    per-patient summaries (one small aggregate, used as a scalar)."""
    done = _last_done(spark, root)
    scored, terms = (_current_buckets(spark, f"{root}/{table}", done) for table in ("scored", "kings_terms"))

    def resolve(true_col: str, null_col: str):
        return (
            F.when(F.bool_or(true_col), F.lit(True))
            .when(F.sum(null_col) > 0, F.lit(None).cast("boolean"))
            .otherwise(F.lit(False))
        )

    both = terms.agg(F.struct(resolve("b_true", "b_null").alias("b"), resolve("u_true", "u_null").alias("u"))).scalar()
    out = scored.withColumn("kings_c", S.kings_stage(both.getField("b"), both.getField("u")))
    return out.select(*R.SCORED_COLUMNS)


def run_to_end(start: Callable[[], StreamingQuery]) -> None:
    """Start a query and wait until it has processed all available input."""
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
