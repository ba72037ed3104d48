"""Plan shape: passes do not multiply with columns, everything stays in the JVM."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from tablepulse.operators import health, profile


def _wide_table(spark, folder, n_cols):
    cols = [(F.col("id") * (i + 1) % 97).alias(f"n{i}") if i % 3 else F.concat(F.lit("v"), (F.col("id") % 13).cast("string")).alias(f"s{i}")
            for i in range(n_cols)]
    path = os.path.join(folder, f"wide{n_cols}")
    spark.range(500).select(*cols).write.parquet(path)
    return spark.read.parquet(path)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_grow_only_by_pass_a_chunks(spark, tmp_out):
    narrow = _plan(profile.column_profile(_wide_table(spark, tmp_out, 6)))
    same = _plan(profile.column_profile(_wide_table(spark, tmp_out, profile.PASS_A_COLUMNS)))
    wide = _plan(profile.column_profile(_wide_table(spark, tmp_out, 120)))
    assert narrow.count("FileScan") == same.count("FileScan")
    assert narrow.count("Exchange") == same.count("Exchange")
    chunks = -(-120 // profile.PASS_A_COLUMNS)
    assert wide.count("FileScan") == narrow.count("FileScan") + chunks - 1
    h_narrow = _plan(health.table_health(_wide_table(spark, tmp_out, 7)))
    h_wide = _plan(health.table_health(_wide_table(spark, tmp_out, 121)))
    assert h_narrow.count("FileScan") == h_wide.count("FileScan") <= 2


def test_no_python_and_no_global_window(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/trade_prints.parquet")
    plan = _plan(profile.column_profile(df))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)
    assert not re.search(r"Window \[[^\]]*\], \[\]", plan)


def test_wide_table_profile_matches_brute_force(spark, tmp_out):
    from tests import brute
    from tests.conftest import close, rows_by

    df = _wide_table(spark, tmp_out, 60)
    got = rows_by(profile.column_profile(df), "column_name")
    want = brute.profile(os.path.join(tmp_out, "wide60"))
    assert list(got) == list(want)
    for col, metrics in want.items():
        for metric, value in metrics.items():
            assert close(got[col][metric], value, rel=1e-9, abs_=1e-6), (col, metric)
