"""Key candidates, daily drift and the removal of repeats against values worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from tablepulse.operators.drift import profile_drift
from tablepulse.operators.health import table_health
from tablepulse.operators.keys import key_candidates
from tablepulse.plans.cleaning import remove_repeats

DAY = [dt.date(2024, 1, d) for d in (1, 2, 3)]


def test_key_candidates_count_copies_once(spark):
    rows = [(1, "x", 1.0), (1, "x", 1.0), (1, "y", float("nan")), (2, "x", None), (2, " NaN ", 0.0)]
    found = {r.primary_key: tuple(r)[1:] for r in key_candidates(spark.createDataFrame(rows, "a int, b string, c double")).collect()}
    assert found == {
        "a": (2, 50.0, 0),
        "b": (3, 75.0, 1),
        "c": (4, 100.0, 2),
        "a,b": (4, 100.0, 1),
        "a,c": (4, 100.0, 2),
        "b,c": (4, 100.0, 3),
    }


def test_drift_compares_with_the_previous_day_present(spark):
    rows = [(DAY[0], 1, "p"), (DAY[0], 2, "q"), (DAY[2], None, "p"), (DAY[2], 3, "p")]
    found = {r.column_name: tuple(r)[2:] for r in profile_drift(spark.createDataFrame(rows, "day date, v int, w string"), "day").collect()}
    assert found == {
        "day": (100.0, 0.0, 1, 0.0, 2, 3),
        "v": (50.0, -50.0, 1, -50.0, 1, 1),
        "w": (100.0, 0.0, 1, -50.0, 2, 1),
    }


def test_the_earliest_of_repeated_rows_stays(spark, tmp_path):
    rows = [("k2", 5, 1.0, "a"), ("k1", 5, 1.0, "a"), ("k0", 9, 1.0, "a"), ("k3", 1, None, "a"), ("k3", 1, None, "a"), ("k4", 1, 1.0, "A")]
    df = spark.createDataFrame(rows, "id string, at int, x double, y string")
    clean = remove_repeats(df, "id", "at", f"{tmp_path}/run")
    removed = spark.read.parquet(f"{tmp_path}/run/removed")
    assert sorted(map(tuple, clean.collect())) == [("k1", 5, 1.0, "a"), ("k3", 1, None, "a"), ("k4", 1, 1.0, "A")]
    assert sorted(map(tuple, clean.union(removed).collect()), key=str) == sorted(rows, key=str)
    health = {r.state: r.row_count for r in spark.read.parquet(f"{tmp_path}/run/health").collect()}
    assert health == {"before": 6, "after": 3}


def test_no_row_is_removed_where_none_repeats(spark, tmp_path):
    df = spark.createDataFrame([("k1", 1, "ab", None), ("k2", 1, "a", "b"), ("k3", 1, None, "ab"), ("k4", 1, "", "ab")], "id string, at int, kept string, y string")
    clean = remove_repeats(df, "id", "at", f"{tmp_path}/run")
    removed = spark.read.parquet(f"{tmp_path}/run/removed")
    assert sorted(map(tuple, clean.collect())) == sorted(map(tuple, df.collect()))
    assert (removed.columns, removed.count()) == (df.columns, 0)


def test_wide_records_travel_as_digests(spark):
    """Records of many columns are counted by digests of 32 bytes."""
    nan = float("nan")
    rows = [(1, 0.0, "a", None), (2, -0.0, "a", None), (3, nan, None, "a"), (4, nan, None, "a"), (5, nan, "a", None)]
    df = spark.createDataFrame(rows, "id int, x double, y string, z string")
    wide = df.select("*", *[F.lit(i).alias(f"n{i}") for i in range(8)])
    found = table_health(wide, "id")
    assert found.first().uniqueness_pct == 60.0
    assert "sha2" in found._jdf.queryExecution().optimizedPlan().toString()
