"""Type dispatch of the per-cell expressions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tablepulse.functions import cells
from tablepulse.operators.columns import parse_key, positional
from tablepulse.operators.profile import column_profile


def _eval(spark, rows, schema, fn):
    df = spark.createDataFrame(rows, schema)
    f = df.schema.fields[0]
    return [r[0] for r in df.select(fn(F.col(f.name), f.dataType)).collect()]


def test_missing_strings_read_as_nan(spark):
    rows = [("NaN",), (" nan ",), ("NAN",), ("",), ("  ",), (None,), ("inf",), ("banana",), ("-NaN",),
            ("\tnan\n",), ("+nAn",), ("nan1",), ("n an",)]
    got = _eval(spark, rows, "s string", cells.missing)
    assert got == [True, True, True, False, False, True, False, False, True, True, True, False, False]


def test_long_text_around_nan_is_missing_too(spark):
    rows = [(" " * 70 + "NaN",), ("nan" + "\n" * 5000,), ("x" * 70 + "NaN",)]
    assert _eval(spark, rows, "s string", cells.missing) == [True, True, False]


def test_missing_floats_and_other_types(spark):
    got = _eval(spark, [(float("nan"),), (-0.0,), (float("inf"),), (None,)], "x double", cells.missing)
    assert got == [True, False, False, True]
    got = _eval(spark, [([],), (None,), ([None],)], "a array<string>", cells.missing)
    assert got == [False, True, False]
    got = _eval(spark, [((None, None),), (None,)], "s struct<a:int,b:string>", cells.missing)
    assert got == [False, True]


def test_value_key_folds_negative_zero_and_nan(spark):
    got = _eval(spark, [(0.0,), (-0.0,), (float("nan"),), (1.5,)], "x double", cells.value_key)
    assert got == ["0.0", "0.0", "NaN", "1.5"]


def test_value_key_keeps_nested_values_apart(spark):
    got = _eval(spark, [(["a, b"],), (["a", "b"],), ([],), (None,)], "a array<string>", cells.value_key)
    assert got[0] != got[1] and got[2] == "[]" and got[3] is None


def test_value_key_maps_by_content(spark):
    df = spark.sql("select map('a','1','b',null) m union all select map('b',null,'a','1')")
    keys = [r[0] for r in df.select(cells.value_key(F.col("m"), df.schema[0].dataType)).collect()]
    assert keys[0] == keys[1]


def test_text_form_timestamps_are_utc_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp'2024-11-03 06:30:00.120Z' t union all select timestamp'2024-11-03 05:30:00Z'")
        got = [r[0] for r in df.select(cells.text_form(F.col("t"), df.schema[0].dataType)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2024-11-03 06:30:00.12", "2024-11-03 05:30:00"]


def test_text_form_of_other_types(spark):
    df = spark.sql(
        "select cast(12.5 as decimal(9,4)) d, x'0aff' b, date'2024-01-02' dt, cast(1.1 as float) f,"
        " named_struct('mic', cast(null as string), 'tz', 0) s, map('a','b','c',null) m"
    )
    got = df.select(
        *[cells.text_form(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields]
    ).first()
    assert got["d"] == "12.5000" and got["b"] == "0AFF" and got["dt"] == "2024-01-02"
    assert got["f"] == "1.1" and got["s"] == '{"tz":0}' and got["m"] == '{"a":"b","c":null}'
    lengths = df.select(cells.text_length(F.col("b"), df.schema["b"].dataType)).first()[0]
    assert lengths == 2


def test_grouping_form_makes_equal_rows_equal(spark):
    rows = [(-0.0, [0.0], {"k": 1.0}), (0.0, [-0.0], {"k": 1.0}), (float("nan"), [float("nan")], None)]
    df = spark.createDataFrame(rows, "x double, a array<double>, m map<string,double>")
    pdf, fields = positional(df)
    forms = [cells.grouping_form(f.col, f.dtype).alias(f.col_name) for f in fields]
    assert pdf.select(*forms).distinct().count() == 2


def test_numeric_families():
    from pyspark.sql import types as T

    assert cells.is_numeric(T.DecimalType(10, 2)) and cells.is_numeric(T.ByteType())
    assert not cells.is_numeric(T.BooleanType()) and not cells.is_numeric(T.StringType())
    assert cells.is_compat_numeric(T.LongType()) and not cells.is_compat_numeric(T.ShortType())
    assert not cells.is_orderable(T.MapType(T.StringType(), T.StringType()))


def test_parse_key():
    cols = ["id", "a b", "Date"]
    assert parse_key(" id , a b", cols) == ["id", "a b"]
    assert parse_key("", cols) == [] and parse_key(None, cols) == []
    for bad in ("nope", "date"):
        try:
            parse_key(bad, cols)
        except ValueError:
            continue
        raise AssertionError(f"{bad!r} accepted")


def test_nan_is_float(spark):
    value = _eval(spark, [(float("nan"),)], "x float", cells.text_form)[0]
    assert value == "NaN" and math.isnan(float(value))


def test_text_form_sql_agrees_with_text_form(spark):
    df = spark.sql(
        "select cast(12.5 as decimal(9,4)) d, x'0aff' b, date'2024-01-02' dt, cast(1.1 as float) f, 2.5 x,"
        " named_struct('mic', cast(null as string), 'tz', 0) s, map('a','b','c',null) m, array(1, null) a,"
        " timestamp'2024-11-03 06:30:00.120Z' t, timestamp_ntz'2024-01-01 10:00:00' n, 'it''s' str,"
        " true bo, cast(null as string) nul, 7L l"
    )
    for f in df.schema.fields:
        via_column = cells.text_form(F.col(f.name), f.dataType).alias("a")
        via_sql = F.expr(cells.text_form_sql(f"`{f.name}`", f.dataType)).alias("b")
        row = df.select(via_column, via_sql).first()
        assert row["a"] == row["b"], f.name


def test_sql_string_literals(spark):
    for text in ["plain", "it's", "back\\slash", "Ünïcode ✓", 'quote "double"']:
        assert spark.sql(f"select {cells.sql_string(text)} v").first()["v"] == text


def test_nested_timestamps_keep_their_microseconds(spark):
    rows = spark.sql("select explode(array(array(timestamp'2024-01-02 03:04:05.000001'), array(timestamp'2024-01-02 03:04:05.000002'))) as t")
    found = column_profile(rows).first()
    assert found["distinct_count"] == 2
    assert "05.000001" in found["min_value"] and "05.000002" in found["max_value"]
