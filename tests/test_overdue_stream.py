"""Alerts for missing nutrition visits, over visits that arrive late and repeatedly."""

from __future__ import annotations

import datetime as dt
import tempfile

from cohortflow.streaming import nutrition as N
from cohortflow.streaming.timeline import run_to_end

VISIT = "pid string, fecha_visita date"


def day(n: int) -> dt.date:
    return dt.date(2022, 1, 1) + dt.timedelta(n)


def test_alerts_are_raised_corrected_and_withdrawn_across_restarts(spark):
    # Made-up visits: what arrives in each run, and the alerts expected after it.
    runs = [
        ([("a", 10), ("a", 10), ("a", 5), ("b", 0), ("c", 3), ("d", 1), (None, 1), ("e", None), ("g", 7)], [("b", 0), ("g", 2)], {"a": 5, "c": 3, "g": 7}),
        ([("a", 2), ("b", 4)], [("c", 9), ("e", 1)], {"a": 2, "b": 4, "g": 7}),  # earlier, new and settled
        ([("c", 9), ("c", 8)], [("a", 5), ("g", None)], {"a": 10, "b": 4, "g": 7}),  # a same-day nutrition visit settles
    ]
    patients = spark.createDataFrame(
        [("a", None, None), ("b", False, None), ("d", None, None), ("d", True, None), ("g", None, None)],
        "pid string, exitus boolean, fecha_exitus date",
    )
    work = tempfile.mkdtemp(prefix="overdue-")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        for n, (assessed, fed, expected) in enumerate(runs):
            for name, rows in (("assessed", assessed), ("fed", fed)):
                table = spark.createDataFrame([(p, None if d is None else day(d)) for p, d in rows], VISIT)
                table.coalesce(1).write.parquet(f"{work}/{name}/run={n}")
            streams = [spark.readStream.schema(VISIT).option("recursiveFileLookup", "true").parquet(f"{work}/{s}") for s in ("assessed", "fed")]
            run_to_end(lambda: N.start_waiting(*streams, f"{work}/changes", f"{work}/progress"))
            found = N.overdue(N.read_waiting(spark, f"{work}/changes"), patients, today=day(1000)).collect()
            assert sorted(map(tuple, found)) == [(p, day(d), day(d + 90)) for p, d in sorted(expected.items())]
    finally:
        spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
    kept = N.read_waiting(spark, f"{work}/changes")
    assert {r.pid for r in N.overdue(kept, patients, today=day(95)).collect()} == {"b"}  # due on day 94; g on day 97
