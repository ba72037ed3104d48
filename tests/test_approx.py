"""Estimates stay inside their stated error bounds."""

from __future__ import annotations

import bisect
import math

import pyarrow.parquet as pq

from tablepulse.operators import approx
from tests import brute


def _rank_ok(sorted_xs, value, q, slack=0.01):
    n = len(sorted_xs)
    below = bisect.bisect_left(sorted_xs, value)
    at_or_below = bisect.bisect_right(sorted_xs, value)
    return below <= q * n + slack * n and at_or_below >= q * n - slack * n and value in sorted_xs


def test_distinct_and_median_estimates(spark, sf001):
    path = f"{sf001}/trade_prints.parquet"
    df = spark.read.parquet(path)
    exact = brute.profile(path)
    est = {r["column_name"]: r for r in approx.approx_column_profile(df).collect()}
    table = pq.read_table(path)
    for name, want in exact.items():
        got = est[name]
        assert got["present_count"] == want["present_count"] and got["missing_count"] == want["missing_count"]
        d = want["distinct_count"]
        assert (got["approx_distinct_count"] == 0) if d == 0 else abs(got["approx_distinct_count"] - d) <= 0.05 * d
        if want["mean"] is not None:
            assert math.isclose(got["mean"], want["mean"], rel_tol=1e-9)
            field = table.schema.field(name)
            xs = sorted(float(v) for v in table.column(name).to_pylist() if not brute.missing(v, field.type))
            assert _rank_ok(xs, got["approx_median"], 0.5)
    meds = {r["column_name"]: r["median"] for r in approx.approx_median(df).collect()}
    assert set(meds) == {"print_id", "security_id", "price", "size", "notional"}


def test_quantile_estimates(spark, sf001):
    path = f"{sf001}/daily_bars.parquet"
    rows = approx.approx_quantiles(spark.read.parquet(path), [0.01, 0.25, 0.5, 0.75, 0.99]).collect()
    table = pq.read_table(path)
    by_col = {}
    for r in rows:
        by_col.setdefault(r["column_name"], []).append((r["q"], r["value"]))
    for name, pairs in by_col.items():
        field = table.schema.field(name)
        xs = sorted(float(v) for v in table.column(name).to_pylist() if not brute.missing(v, field.type))
        values = [v for _, v in sorted(pairs)]
        assert values == sorted(values)
        for q, v in pairs:
            assert _rank_ok(xs, v, q)


def test_row_uniqueness_estimate(spark, sf001):
    path = f"{sf001}/trade_prints.parquet"
    got = approx.approx_row_uniqueness(spark.read.parquet(path), "print_id").first()
    exact = 100 * brute.distinct_rows(path, ["print_id"]) / got["row_count"]
    assert abs(got["uniqueness_pct"] - exact) <= 0.02 * exact and got["uniqueness_pct"] <= 100
