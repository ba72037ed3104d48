"""Column profile: hand-checked cases, brute force on the test tables, properties."""

from __future__ import annotations

import math
import statistics

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablepulse.operators import profile
from tests import brute
from tests.conftest import close, rows_by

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

# Expected profile of EDGE: column -> metric -> (default, compat).
EDGE_EXPECTED = {
    "id": {"fill_pct": 100.0, "present_count": 6, "missing_count": 0, "duplicate_count": 0,
           "distinct_count": 6, "min_value": "1", "max_value": "6", "min_length": 1, "max_length": 1,
           "stddev": 1.870829, "mean": 3.5, "median": 3.5, "variance": 3.5},
    "qty": {"fill_pct": 83.333333, "present_count": 5, "missing_count": 1, "duplicate_count": 2,
            "distinct_count": 4, "min_value": "10", "max_value": "100", "min_length": 2, "max_length": 3,
            "stddev": 37.815341, "mean": 36.0, "median": (20.0, 15.0), "variance": 1430.0},
    "price": {"fill_pct": 66.666667, "present_count": 4, "missing_count": 2, "duplicate_count": 2,
              "distinct_count": 4, "min_value": "1.5", "max_value": ("10.25", "NaN"), "min_length": 3,
              "max_length": 5, "stddev": (4.234654, NAN), "mean": (3.9375, NAN), "median": 2.0,
              "variance": (17.932292, NAN)},
    "tag": {"fill_pct": 50.0, "present_count": 3, "missing_count": 3, "duplicate_count": 4,
            "distinct_count": 3, "min_value": "", "max_value": "a", "min_length": 0, "max_length": (1, 3),
            "stddev": (None, 0.0), "mean": (None, 0.0), "median": (None, 0.0), "variance": (None, 0.0)},
    "blank": {"fill_pct": 0.0, "present_count": 0, "missing_count": 6, "duplicate_count": 6,
              "distinct_count": 0, "min_value": (None, "0"), "max_value": (None, "0"),
              "min_length": (None, 0), "max_length": (None, 0), "stddev": (None, 0.0),
              "mean": (None, 0.0), "median": (None, 0.0), "variance": (None, 0.0)},
}


@pytest.mark.parametrize("compat", [False, True])
def test_edge_profile(spark, compat):
    got = rows_by(profile.column_profile(spark.createDataFrame(EDGE, EDGE_SCHEMA), compat=compat), "column_name")
    for col, metrics in EDGE_EXPECTED.items():
        for metric, want in metrics.items():
            if isinstance(want, tuple):
                want = want[1] if compat else want[0]
            assert close(got[col][metric], want, rel=1e-6), (compat, col, metric, got[col][metric], want)
    assert [got[c]["ordinal"] for c in EDGE_EXPECTED] == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    "values, default, compat",
    [
        ([1, 2, 3, 4], 2.5, 2.5),
        ([1, 2, 3, 4, 5], 3.0, 4.0),
        ([1, 2, 3, 4, None, None], 2.5, 1.5),
        ([7], 7.0, None),
        ([7, None], 7.0, None),
    ],
)
def test_median_rules(spark, values, default, compat):
    df = spark.createDataFrame([(v,) for v in values], "x int")
    assert profile.column_profile(df, metrics=["median"]).first()["median"] == default
    assert profile.column_profile(df, metrics=["median"], compat=True).first()["median"] == compat


def test_no_rows_and_all_null(spark):
    empty = profile.column_profile(spark.createDataFrame([], EDGE_SCHEMA)).collect()
    assert len(empty) == 5
    assert all(r["present_count"] == 0 and r["fill_pct"] is None and r["median"] is None for r in empty)
    assert all(r["duplicate_count"] == 0 and r["distinct_count"] == 0 for r in empty)


def test_odd_types_and_names(spark):
    df = spark.sql(
        "select cast(id as tinyint) `a.b`, cast(id as smallint) `unit price`, cast(id / 4 as decimal(10,2)) `count`,"
        " id `row`, cast(id as double) `value`, cast(id % 2 as boolean) flag, date_add(date'2024-01-01', cast(id as int)) d,"
        " cast(id as string) s, array(id) a, named_struct('k', id) st, map('k', id) m, cast(cast(id as string) as binary) b"
        " from range(1, 7)"
    )
    got = rows_by(profile.column_profile(df), "column_name")
    assert list(got) == df.columns
    assert got["a.b"]["median"] == 3.5 and got["count"]["mean"] == pytest.approx(0.875)
    assert got["row"]["variance"] == 3.5 and got["m"]["min_value"] is None and got["st"]["min_value"] == '{"k":1}'
    assert got["s"]["min_value"] == "1" and got["flag"]["min_value"] == "false"
    compat = rows_by(profile.column_profile(df, compat=True), "column_name")
    assert compat["a.b"]["mean"] == 0.0 and compat["row"]["mean"] == 3.5


def test_strings_order_as_text(spark):
    df = spark.createDataFrame([("9", 9), ("10", 10)], "s string, i int")
    got = rows_by(profile.column_profile(df), "column_name")
    assert got["s"]["min_value"] == "10" and got["i"]["min_value"] == "9"


def test_zero_and_negative_zero_are_one_value(spark):
    df = spark.createDataFrame([(0.0, ["a, b"]), (-0.0, ["a", "b"])], "x double, a array<string>")
    got = rows_by(profile.column_profile(df), "column_name")
    assert got["x"]["distinct_count"] == 1 and got["x"]["duplicate_count"] == 2
    assert got["a"]["distinct_count"] == 2 and got["a"]["duplicate_count"] == 0


def _check_against_brute(spark, path, bucket_rows):
    df = spark.read.parquet(path)
    got = rows_by(profile.column_profile(df, bucket_rows=bucket_rows), "column_name")
    want = brute.profile(path)
    assert list(got) == list(want)
    for col, metrics in want.items():
        for metric, value in metrics.items():
            assert close(got[col][metric], value, rel=1e-9, abs_=1e-6), (path, col, metric, got[col][metric], value)


@pytest.mark.parametrize("table", ["trade_prints", "daily_bars", "securities", "countries", "feed_lines"])
def test_profile_matches_brute_force(spark, sf001, table):
    _check_against_brute(spark, f"{sf001}/{table}.parquet", bucket_rows=500)


@pytest.mark.parametrize("table", ["trade_prints", "daily_bars", "securities"])
def test_profile_matches_brute_force_on_odd_rows(spark, data_dir, table):
    _check_against_brute(spark, f"{data_dir}/odd/{table}.parquet", bucket_rows=1_000_000)


def test_shared_tables_profile(spark, sf001):
    for table in ("lineitem", "embeddings", "nation"):
        _check_against_brute(spark, f"{sf001}/{table}.parquet", bucket_rows=2_000)


cells_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(-5, 5)),
        st.one_of(st.none(), st.just(NAN), st.just(-0.0), st.floats(-3, 3, allow_nan=False).map(lambda x: round(x, 1))),
        st.one_of(st.none(), st.sampled_from(["a", "b", "NaN", "", " nan"])),
    ),
    max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=cells_strategy)
def test_profile_properties(spark, rows):
    df = spark.createDataFrame(rows, "i int, x double, s string").repartition(3)
    got = rows_by(profile.column_profile(df, bucket_rows=2), "column_name")
    for name, r in got.items():
        assert r["present_count"] + r["missing_count"] == len(rows)
        assert r["duplicate_count"] != 1
        if r["median"] is not None:
            idx = ["i", "x", "s"].index(name)
            present = [float(t[idx]) for t in rows if t[idx] is not None and not math.isnan(t[idx])]
            assert r["median"] == statistics.median(present)
            assert float(r["min_value"]) <= r["median"] <= float(r["max_value"])
