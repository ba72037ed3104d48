"""Comparison of two deliveries over small made-up rows."""

from pyspark.sql import functions as F

from tablepulse.plans.corrections import compare_deliveries

SCHEMA = "id int, at int, x double, y string, m map<string,int>"


def test_corrected_withdrawn_and_added_keys(spark, tmp_path):
    nan = float("nan")
    first = [
        (1, 1, 0.0, "a", {"p": 1, "q": 2}),  # received again, otherwise equal
        (2, 1, 1.0, "a", None),
        (3, 1, nan, None, None),
        (3, 2, nan, None, None),
        (4, 1, 1.0, "a", None),
        (4, 1, 2.0, "b", None),  # the same values in other records
        (5, 1, 5.0, "e", None),
        (None, 1, 5.0, "e", None),
    ]
    second = [
        (1, 7, -0.0, "a", {"q": 2, "p": 1}),
        (1, 8, 0.0, "a", {"p": 1, "q": 2}),
        (2, 1, 1.5, None, None),
        (3, 3, nan, None, None),
        (4, 1, 1.0, "b", None),
        (4, 1, 2.0, "a", None),
        (6, 1, 5.0, "e", None),
    ]
    one, two = (spark.createDataFrame(rows, SCHEMA) for rows in (first, second))
    found = compare_deliveries(one, two, "id", "at", f"{tmp_path}/there")
    assert sorted(map(tuple, found.collect())) == [(2, "corrected", ["x", "y"]), (4, "corrected", []), (5, "withdrawn", None), (6, "added", None)]
    replaced = spark.read.parquet(f"{tmp_path}/there/replaced").collect()
    assert sorted(tuple(r) for r in replaced) == sorted(r for r in first if r[0] in (2, 4, 5))
    back = compare_deliveries(two, one, "id", "at", f"{tmp_path}/back").collect()
    assert {r.id: r.status for r in back} == {2: "corrected", 4: "corrected", 5: "added", 6: "withdrawn"}


def test_deliveries_are_read_once_for_each_step(spark, tmp_path):
    passes = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            passes.add(batch.num_rows)
            yield batch

    first = spark.createDataFrame([(i, 1, float(i), "a", None) for i in range(10)], SCHEMA).drop("m")
    second = first.where("id < 8").withColumn("y", F.when(F.col("id") == 3, "b").otherwise(F.col("y")))
    found = compare_deliveries(first.mapInArrow(counted, first.schema), second, "id", "at", f"{tmp_path}/run")
    assert sorted(map(tuple, found.collect())) == [(3, "corrected", ["y"]), (8, "withdrawn", None), (9, "withdrawn", None)]
    # Once to find the keys, once for their columns and once for the replaced rows.
    assert passes.value == 30
