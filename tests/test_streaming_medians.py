"""Streamed medians must equal a batch run, however the stream is cut."""

from __future__ import annotations

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tablepulse.operators.profile import column_profile
from tablepulse.streaming import StreamingColumnMedians, medians
from tests.conftest import close, rows_by

SCHEMA = "id bigint, price double, share float, size int, cost decimal(12,3), note string, nothing double"


def made_up_rows(n: int) -> list[tuple]:
    rng = random.Random(n)
    odd = [None, math.nan, 0.0, -0.0, math.inf, -math.inf, 5e-324, -1.7e308]
    prices = [rng.choice(odd) if rng.random() < 0.2 else rng.choice((-1, 1)) * 10 ** rng.uniform(-9, 9) for _ in range(n)]
    return [(2**60 + i, prices[i], rng.choice((None, 0.1, 0.2)), rng.choice((7, 7, 8, None)), None, rng.choice("ab"), None) for i in range(n)]


def written(spark, folder: str, rows: list[tuple], parts: int):
    for i in range(parts):
        spark.createDataFrame(rows[i::parts], SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("rows", [1, 2, 501])
def test_medians_equal_a_batch_run_after_a_restart(spark, tmp_out, monkeypatch, rows):
    monkeypatch.setattr(medians, "FOLDED_AFTER", 2)
    data = made_up_rows(rows)
    folder, checkpoint = f"{tmp_out}/in", f"{tmp_out}/checkpoint"
    for part, files in ((data[: rows // 2], 3), (data[rows // 2 :] + data[:1], 2)):
        written(spark, folder, part, files)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
        # A new object knows nothing but the checkpoint.
        check = StreamingColumnMedians(stream, checkpoint)
        check.start().awaitTermination()
    found = rows_by(check.result(), "column_name")
    wanted = rows_by(column_profile(spark.read.parquet(folder), metrics=["median"]), "column_name")
    assert list(found) and found.keys() == wanted.keys()
    for name, row in wanted.items():
        assert close(found[name]["median"], row["median"]), name
    prices = [row[1] for row in [*data, data[0]] if row[1] is not None and not math.isnan(row[1])]
    assert close(found["price"]["median"], statistics.median(prices) if prices else None)


def test_ranges_follow_the_order_of_values(spark):
    values = sorted(row[1] for row in made_up_rows(900) if row[1] is not None and not math.isnan(row[1]))
    bands = [row[0] for row in spark.createDataFrame([(x,) for x in values], "x double").coalesce(1).select(medians.band(F.col("x"))).collect()]
    assert bands == sorted(bands) and len(set(bands)) > 300


def test_a_result_before_any_rows(spark, tmp_out):
    written(spark, f"{tmp_out}/in", [], 1)
    check = StreamingColumnMedians(spark.readStream.schema(SCHEMA).parquet(f"{tmp_out}/in"), f"{tmp_out}/checkpoint")
    assert [row["median"] for row in check.result().collect()] == [None] * 7
