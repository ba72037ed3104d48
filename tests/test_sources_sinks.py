"""Readers, report files and run folders: round trips through fresh folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablepulse.operators import health
from tablepulse.sources import read_csv, read_jdbc, read_json, read_source


def _write_lines(folder: str, name: str, lines: list[str], newline: str = "\n") -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(newline.join(lines) + newline)
    return path


def test_format_names(spark, sf0001):
    path = f"{sf0001}/nation.parquet"
    for name in ("parquet", " Parquet ", "PARQUET"):
        assert read_source(spark, name, path).count() == 25
    for bad in ("xlsx", "", "parquet2"):
        with pytest.raises(ValueError):
            read_source(spark, bad, path)


def test_csv_typing(spark, tmp_out):
    folder = os.path.join(tmp_out, "csv")
    # Made-up vendor files for the test: a byte order mark, CR line ends, blank
    # lines, short and long rows, NaN and 'null' texts.
    _write_lines(folder, "a.csv", ["\ufeffDate,Open,Volume,Adj Close", "01-02-2010,90.0,100,", "",
                                   "02-02-2010,NaN,200,", "03-02-2010,91.5", '04-02-2010,92,300,,"note, quoted"'], "\r\n")
    _write_lines(folder, "b.csv", ["Date,Open,Volume,Adj Close", "05-02-2010,93.25,4000000000,"])
    df = read_csv(spark, folder)
    assert df.columns == ["Date", "Open", "Volume", "Adj Close"]
    types = dict(df.dtypes)
    assert types == {"Date": "string", "Open": "double", "Volume": "bigint", "Adj Close": "string"}
    rows = {r["Date"]: r for r in df.collect()}
    assert len(rows) == 5 and rows["03-02-2010"]["Volume"] is None
    assert rows["02-02-2010"]["Open"] != rows["02-02-2010"]["Open"]
    assert all(r["Adj Close"] is None for r in rows.values())


def test_json_lines_that_are_not_one_object(spark, tmp_out):
    folder = os.path.join(tmp_out, "json-lines")
    # Made-up damaged lines: text after the object, two objects, lists, a bare value, a cut-off line.
    bad = ['{"a": 1.5} trailing', '{"a": 5}{"a": 6}', '{"a": 5},{"a": 6}', '{"a": 5}]', '[{"a": 7}, {"a": 8}]', "12", '{"a": 9']
    _write_lines(folder, "a.jsonl", ['{"a": 1, "b": {"c": [1, 2]}}', "", '  {"a": null, "b": null} ', *bad])
    df = read_json(spark, folder)
    assert dict(df.dtypes) == {"_corrupt_record": "string", "a": "bigint", "b": "struct<c:array<bigint>>"}
    rows = df.collect()
    assert sorted(row["_corrupt_record"] for row in rows if row["_corrupt_record"] is not None) == sorted(bad)
    assert all(row["a"] is None and row["b"] is None for row in rows if row["_corrupt_record"] is not None)
    assert sorted((row["a"] for row in rows if row["_corrupt_record"] is None), key=str) == [1, None]


def test_json_keeps_malformed_lines(spark, tmp_out):
    folder = os.path.join(tmp_out, "json")
    # Made-up delivery: one line cut off, NaN as a number, a field on some lines only.
    _write_lines(folder, "a.jsonl", ['{"Date": "01-02-2010", "Open": 90, "Volume": 1}',
                                     '{"Date": "02-02-2010", "Open": NaN, "Adj Close": null}',
                                     '{"Date": "03-02-2010", "Op', ""])
    df = read_json(spark, folder).cache()
    assert df.columns == ["Adj Close", "Date", "Open", "Volume", "_corrupt_record"]
    assert dict(df.dtypes)["Open"] == "double" and dict(df.dtypes)["Volume"] == "bigint"
    assert df.where(F.col("_corrupt_record").isNotNull()).count() == 1
    assert health.table_health(df).first()["row_count"] == 3


def test_orc_round_trip_keeps_maps(spark, sf001, tmp_out):
    src = spark.read.parquet(f"{sf001}/securities.parquet")
    path = os.path.join(tmp_out, "orc")
    src.write.orc(path)
    back = read_source(spark, "Orc", path)
    assert back.schema == src.schema
    # Map entries compare by content: ORC may return them in another order.
    key = F.to_json(F.struct(*[F.col(c) for c in src.columns if c != "attrs"],
                             F.array_sort(F.map_entries("attrs")).alias("attrs")))
    assert back.select(key).exceptAll(src.select(key)).count() == 0 and back.count() == src.count()


def test_jdbc_round_trip(spark, sf001, tmp_out):
    url = f"jdbc:derby:{tmp_out}/db;create=true"
    # Made-up credentials of an embedded test database.
    props = {"user": "tester", "password": "made-up", "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    src = spark.read.parquet(f"{sf001}/countries.parquet")
    src.write.jdbc(url, "COUNTRIES", properties=props)
    one = read_jdbc(spark, url, "COUNTRIES", **props, schema=src.schema)
    split = read_jdbc(spark, url, "COUNTRIES", **props, schema=src.schema, partition_column="capital",
                      lower_bound=0, upper_bound=4000, num_partitions=4)
    assert one.count() == split.count() == src.count()
    assert one.schema.simpleString() == src.schema.simpleString()
    assert split.exceptAll(one).count() == 0


def stopped(*_) -> None:
    raise InterruptedError
