"""Table health: hand-checked cases and brute force on the test tables."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tablepulse.operators import health
from tablepulse.operators.columns import SPREAD_SETTING, positional
from tests import brute
from tests.conftest import close

NAN = float("nan")
EDGE = [
    (1, 10, 1.5, "a", None),
    (2, 10, 1.5, "a", None),
    (3, 20, NAN, "NaN", None),
    (4, None, 2.5, "", None),
    (5, 40, None, None, None),
    (6, 100, 10.25, None, None),
]
EDGE_SCHEMA = "id int, qty int, price double, tag string, blank string"


def _row(df):
    return df.first().asDict()


def test_edge_health(spark):
    df = spark.createDataFrame(EDGE, EDGE_SCHEMA)
    h = _row(health.table_health(df, "id"))
    assert (h["column_count"], h["row_count"], h["empty_column_count"]) == (5, 6, 1)
    assert close(h["completeness_pct"], 60.0) and close(h["completeness_excl_empty_pct"], 75.0)
    assert close(h["uniqueness_pct"], 500 / 6) and close(h["health_score"], (60 + 500 / 6) / 2)
    no_key = _row(health.table_health(df, " "))
    assert close(no_key["uniqueness_pct"], 100.0) and close(no_key["health_score"], 80.0)
    all_key = _row(health.table_health(df, ",".join(df.columns)))
    assert close(all_key["uniqueness_pct"], 100 / 6)


def test_unknown_key_is_rejected(spark):
    df = spark.createDataFrame(EDGE, EDGE_SCHEMA)
    with pytest.raises(ValueError):
        health.table_health(df, "nope")
    assert _row(health.table_health(df, [" id"]))["row_count"] == 6


def test_no_rows_and_all_missing(spark):
    empty = _row(health.table_health(spark.createDataFrame([], EDGE_SCHEMA), "id"))
    assert empty["row_count"] == 0 and empty["empty_column_count"] == 5
    assert empty["completeness_pct"] is None and empty["uniqueness_pct"] is None and empty["health_score"] is None
    nulls = spark.createDataFrame([(None, None), (None, None)], "a int, b string")
    h = _row(health.table_health(nulls))
    assert h["completeness_pct"] == 0.0 and h["completeness_excl_empty_pct"] is None
    assert h["uniqueness_pct"] == 50.0


def test_identical_rows(spark):
    df = spark.createDataFrame([(1, "x")] * 32, "a int, b string")
    assert _row(health.table_health(df))["uniqueness_pct"] == 3.125


def test_nan_and_negative_zero_rows_are_equal(spark):
    df = spark.createDataFrame([(NAN, 0.0, [1.0]), (NAN, -0.0, [-0.0 + 1.0]), (1.0, 0.0, None)], "x double, y double, a array<double>")
    assert _row(health.row_uniqueness(df))["distinct_rows"] == 2


def test_shape_and_parts(spark):
    df = spark.createDataFrame(EDGE, EDGE_SCHEMA)
    assert _row(health.table_shape(df)) == {"row_count": 6, "column_count": 5, "cell_count": 30}
    missing = {r["column_name"]: r["missing_count"] for r in health.missing_counts(df).collect()}
    assert missing == {"id": 0, "qty": 1, "price": 2, "tag": 3, "blank": 6}
    assert _row(health.empty_columns(df))["empty_column_count"] == 1
    assert close(_row(health.completeness(df))["completeness_pct"], 60.0)
    assert close(_row(health.completeness_excl_empty(df))["completeness_excl_empty_pct"], 75.0)
    s = _row(health.health_score(df, "id"))
    assert set(s) == {"completeness_pct", "uniqueness_pct", "health_score"}


KEYS = {
    "trade_prints": ["print_id"],
    "daily_bars": ["trade_date", "open_price"],
    "securities": ["security_id"],
    "countries": ["code"],
    "feed_lines": ["file_name", "line_no"],
    "embeddings": ["vec_id"],
    "documents": ["doc_id"],
}


@pytest.mark.parametrize("table", sorted(KEYS))
def test_health_matches_brute_force(spark, sf001, table):
    path = f"{sf001}/{table}.parquet"
    got = _row(health.table_health(spark.read.parquet(path), KEYS[table]))
    prof = brute.profile(path)
    n = pq.read_metadata(path).num_rows
    c = len(prof)
    present = sum(r["present_count"] for r in prof.values())
    empty = sum(1 for r in prof.values() if r["present_count"] == 0)
    d = brute.distinct_rows(path, KEYS[table])
    assert (got["column_count"], got["row_count"], got["empty_column_count"]) == (c, n, empty)
    assert close(got["completeness_pct"], 100 * present / (n * c))
    assert close(got["completeness_excl_empty_pct"], 100 * present / (n * (c - empty)))
    assert close(got["uniqueness_pct"], 100 * d / n)


@pytest.mark.parametrize("table", ["trade_prints", "daily_bars", "securities", "countries", "feed_lines"])
def test_health_matches_brute_force_on_odd_rows(spark, data_dir, table):
    path = f"{data_dir}/odd/{table}.parquet"
    got = _row(health.table_health(spark.read.parquet(path), KEYS[table]))
    prof = brute.profile(path)
    n = pq.read_metadata(path).num_rows
    present = sum(r["present_count"] for r in prof.values())
    assert got["row_count"] == n
    assert close(got["completeness_pct"], 100 * present / (n * len(prof)))
    assert close(got["uniqueness_pct"], 100 * brute.distinct_rows(path, KEYS[table]) / n)


def test_health_by_day_matches_brute_force(spark, sf001):
    path = f"{sf001}/trade_prints.parquet"
    got = {r["trade_day"]: r for r in health.table_health_by(spark.read.parquet(path), ["trade_day"], "print_id").collect()}
    table = pq.read_table(path)
    days = table.column("trade_day").to_pylist()
    cols = [(table.column(i).to_pylist(), f.type, f.name) for i, f in enumerate(table.schema)]
    rows_by_day = defaultdict(list)
    for r, d in enumerate(days):
        rows_by_day[d].append(r)
    for day in rows_by_day:
        rows = rows_by_day[day]
        present = sum(1 for vals, t, _ in cols for r in rows if not brute.missing(vals[r], t))
        distinct = len({tuple(brute._norm(vals[r], t) for vals, t, name in cols if name != "print_id") for r in rows})
        g = got[day]
        assert g["row_count"] == len(rows)
        assert close(g["completeness_pct"], 100 * present / (len(rows) * len(cols)))
        assert close(g["uniqueness_pct"], 100 * distinct / len(rows))
    assert isinstance(next(iter(got)), dt.date)


def test_long_values_are_told_apart_by_digest(spark):
    long, digest = "x" * 5_000, "#" + hashlib.sha256(b"x" * 5_000).hexdigest()
    texts = [long, long, long + "y", digest, digest[:64], "x" * 64, "x" * 65, None, ""]
    frame = spark.createDataFrame([(i, text, None if text is None else text.encode()) for i, text in enumerate(texts)], "id int, text string, raw binary")
    assert health.row_uniqueness(frame, "id").first()["distinct_rows"] == len(set(texts))


def test_inputs_are_dealt_out_when_the_session_asks(spark):
    frame = spark.range(100).coalesce(1)
    spark.conf.set(SPREAD_SETTING, "true")
    try:
        assert positional(frame)[0].rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    finally:
        spark.conf.unset(SPREAD_SETTING)
    assert positional(frame)[0].rdd.getNumPartitions() == 1
