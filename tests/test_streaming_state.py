"""Streaming checks and kept state must end equal to one batch run over all rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablepulse.operators import health, profile
from tablepulse.plans.history import HealthHistory
from tablepulse.streaming import StreamingColumnProfile, StreamingMissingByDay, StreamingTableHealth
from tests.conftest import close, rows_by


def _arrivals(spark, sf0001, tmp_out, parts=6):
    """Trade prints written as ``parts`` files in receive-time order."""
    tp = spark.read.parquet(f"{sf0001}/trade_prints.parquet")
    folder = os.path.join(tmp_out, "arrivals")
    # A test table of a few thousand rows: one ordered window is fine here.
    bucket = F.ntile(parts).over(Window.orderBy("recv_ts"))
    tagged = tp.withColumn("_part", bucket).cache()
    for i in range(1, parts + 1):
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    return tp, spark.readStream.schema(tp.schema).option("maxFilesPerTrigger", 2).parquet(folder)


def test_streaming_health_equals_batch_and_resumes(spark, sf0001, tmp_out):
    tp, stream = _arrivals(spark, sf0001, tmp_out)
    ck, out = os.path.join(tmp_out, "ck"), os.path.join(tmp_out, "out")
    first = StreamingTableHealth(stream, "print_id", ck, out)
    queries = first.start(trigger={"processingTime": "0 seconds"})
    for q in queries:
        while q.lastProgress is None or q.lastProgress["batchId"] < 1:
            q.awaitTermination(0.2)
    first.stop()
    second = StreamingTableHealth(stream, "print_id", ck, out)
    second.start()
    second.await_all()
    got = second.result().first().asDict()
    want = health.table_health(tp, "print_id").first().asDict()
    for k, v in want.items():
        assert close(got[k], v), (k, got[k], v)


def test_streaming_profile_and_days_equal_batch(spark, sf0001, tmp_out):
    tp, stream = _arrivals(spark, sf0001, tmp_out)
    check = StreamingColumnProfile(stream, os.path.join(tmp_out, "ck1"), os.path.join(tmp_out, "o1"))
    check.start()
    check.await_all()
    before = rows_by(check.result(), "column_name")
    check.compact()
    got = rows_by(check.result(), "column_name")
    assert got == before
    want = rows_by(profile.column_profile(tp), "column_name")
    for col, w in want.items():
        for metric in ("present_count", "missing_count", "distinct_count", "duplicate_count", "mean", "variance"):
            assert close(got[col][metric], w[metric], rel=1e-9), (col, metric)
    days = StreamingMissingByDay(stream, "exec_ts", os.path.join(tmp_out, "ck2"), os.path.join(tmp_out, "o2"))
    days.start()
    days.await_all()
    rows = days.result()
    totals = rows.groupBy("column_name").agg(F.sum("rows").alias("rows"), F.sum("missing_count").alias("m"))
    missing = {r["column_name"]: r["missing_count"] for r in health.missing_counts(tp).collect()}
    n = tp.count()
    for r in totals.collect():
        assert r["rows"] == n and r["m"] == missing[r["column_name"]]
    assert "exec_ts" not in missing or rows.where(F.col("column_name") == "exec_ts").count() == 0


def test_streams_hold_no_records_or_values_in_the_state_store(spark, sf0001, tmp_out):
    _, stream = _arrivals(spark, sf0001, tmp_out, parts=2)
    checks = [StreamingTableHealth(stream, "print_id", f"{tmp_out}/ck1", f"{tmp_out}/o1"),
              StreamingColumnProfile(stream, f"{tmp_out}/ck2", f"{tmp_out}/o2")]
    for check in checks:
        check.start()
        check.await_all()
        for q in check.queries:
            assert sum(op["numRowsTotal"] for p in q.recentProgress[-1:] for op in p["stateOperators"]) <= 1


def test_health_history_replaces_dates(spark, sf0001, tmp_out):
    bars = spark.read.parquet(f"{sf0001}/daily_bars.parquet")
    history = HealthHistory(spark, os.path.join(tmp_out, "hist"))
    dates = [dt.date(2024, 3, 31), dt.date(2024, 6, 30), dt.date(2024, 12, 31), dt.date(2024, 6, 30)]
    for d in dates:
        history.record(bars, d, F.col("loaded_at"), "trade_date,open_price")
    rows = history.rows().orderBy("as_of").collect()
    assert [r["as_of"] for r in rows] == sorted(set(dates))
    june = bars.where(F.col("loaded_at") < F.lit("2024-07-01").cast("timestamp_ntz"))
    want = health.table_health(june, "trade_date,open_price").first()
    assert rows[1]["row_count"] == want["row_count"] and close(rows[1]["health_score"], want["health_score"])
