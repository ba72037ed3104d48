"""Readers for the five source kinds: CSV, JSON Lines, ORC, Parquet, JDBC.

All return a plain batch DataFrame; schema is discovered at read time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("csv", "json", "orc", "parquet", "database")

# Column types tried, in order, when typing delivered CSV text.
_CSV_TYPES = ("int", "bigint", "double")
_BOM = "\ufeff"
CORRUPT = "_corrupt_record"


def normalize_format(fmt: str) -> str:
    """Format name matched ignoring case and surrounding spaces; others raise ValueError."""
    name = (fmt or "").strip().lower()
    if name not in FORMATS:
        raise ValueError(f"unsupported source format {fmt!r}; expected one of {FORMATS}")
    return name


def read_csv(spark: SparkSession, path: str | list[str], infer: str = "numeric", **options) -> DataFrame:
    """Delimited text with a header line per file.

    ``infer='numeric'`` types each column as the first of int, bigint, double
    that all its non-empty values fit (``NaN`` fits double), else string; a
    column with no non-empty value stays string.  It
    reads text once, decides the types with one aggregate over all columns
    and casts.  ``infer='spark'`` uses Spark's own schema inference instead;
    ``infer='none'`` keeps every column as text.  A byte order mark before the
    header is dropped from the first column name.
    """
    opts = {"header": "true", "mode": "PERMISSIVE"}
    opts.update({k: str(v) for k, v in options.items()})
    if infer == "spark":
        opts["inferSchema"] = "true"
    raw = spark.read.options(**opts).csv(path)
    clean = [c[1:] if c.startswith(_BOM) else c for c in raw.columns]
    if clean != raw.columns:
        raw = raw.toDF(*clean)
    if infer != "numeric" or not raw.columns:
        return raw
    cols = [F.col(f"`{c}`") for c in raw.columns]
    checks = []
    for i, c in enumerate(cols):
        filled = c.isNotNull() & (F.trim(c) != "")
        checks.append(F.count_if(filled).alias(f"filled_{i}"))
        for t in _CSV_TYPES:
            checks.append(F.bool_and(~filled | c.try_cast(t).isNotNull()).alias(f"{t}_{i}"))
    # One row of C * 4 flags: the schema decision, not data.
    verdict = raw.agg(*checks).collect()[0]
    typed = []
    for i, (name, c) in enumerate(zip(raw.columns, cols)):
        fitting = [t for t in _CSV_TYPES if verdict[f"{t}_{i}"] is not False]
        chosen = fitting[0] if fitting and verdict[f"filled_{i}"] else "string"
        typed.append((c if chosen == "string" else c.try_cast(chosen)).alias(name))
    return raw.select(*typed)


def is_one_object(line: Column) -> Column:
    """True for text that is one complete JSON object and nothing else.

    A parser stops at the end of the first value.  Read as the first of two
    entries of a list, with a mark that depends on the line as the second, only a
    single whole value leaves the mark where it belongs.
    """
    mark = F.xxhash64(line).cast("string")
    entries = F.from_json(F.concat(F.lit("["), line, F.lit(',"'), mark, F.lit('"]')), "array<string>", {"allowNonNumericNumbers": "true"})
    whole = (F.size(entries) == 2) & (F.get(entries, F.lit(1)) == mark) & line.rlike(r"^\s*\{")
    return F.coalesce(whole, F.lit(False))


def read_json(spark: SparkSession, path: str | list[str], **options) -> DataFrame:
    """JSON Lines with an inferred schema; malformed lines kept in ``_corrupt_record``.

    Fields are the union of all names, sorted by name; numbers that are all
    integral are bigint, any fraction, NaN or Infinity makes them double.  A line
    that is not one complete object (cut off, followed by more text, a list) has
    every field NULL; the column ``_corrupt_record`` exists only if there is one.
    Blank lines are skipped.
    """
    opts = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"}
    opts.update({k: str(v) for k, v in options.items()})
    lines = spark.read.options(**opts).text(path)
    folders = lines.columns[1:]  # columns named by the folders of the files
    lines = lines.where(F.col("value").rlike(r"\S")).withColumn("whole", is_one_object(F.col("value")))
    # What is not an object is shown to the schema inference as an unfinished one.
    texts = lines.select(F.when(F.col("whole"), F.col("value")).otherwise("{"))
    as_text = getattr(texts._jdf, "as")(spark.sparkContext._jvm.org.apache.spark.sql.Encoders.STRING())
    found = T.StructType.fromJson(json.loads(spark.read.options(**opts)._jreader.json(as_text).schema().json()))
    fields = T.StructType([field for field in found if field.name != CORRUPT])
    record = F.from_json(F.when(F.col("whole"), F.col("value")), fields, opts)
    read = lines.select(record.alias("record"), F.when(~F.col("whole"), F.col("value")).alias("corrupt"), *folders)
    columns = [(F.col("corrupt") if name == CORRUPT else F.col("record").getField(name)).alias(name) for name in found.names]
    return read.select(*columns, *folders)


def read_orc(spark: SparkSession, path: str | list[str], **options) -> DataFrame:
    return spark.read.options(**{k: str(v) for k, v in options.items()}).orc(path)


def read_parquet(spark: SparkSession, path: str | list[str], **options) -> DataFrame:
    return spark.read.options(**{k: str(v) for k, v in options.items()}).parquet(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """One database table.  Credentials go to the connection only, never to logs.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries; the bounds only steer the split,
    every row is read whatever they are.  ``schema`` gives the Spark types to
    read the columns as (databases without a 2-byte integer, for example,
    report ``smallint`` columns as ``int``).
    """
    props = dict(properties or {})
    if schema is not None:
        props["customSchema"] = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    reader = spark.read
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        return reader.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return reader.jdbc(url, table, properties=props)


def read_source(spark: SparkSession, fmt: str, path: str | list[str] | None = None, **options) -> DataFrame:
    """Load a source by format name: csv, json, orc, parquet or database.

    For ``database`` the path is ignored; pass ``url``, ``table`` and the
    connection settings of :func:`read_jdbc` as keyword options.
    """
    name = normalize_format(fmt)
    if name == "database":
        return read_jdbc(spark, **options)
    if path is None:
        raise ValueError(f"a {name} source needs a path")
    if name == "csv":
        return read_csv(spark, path, **options)
    if name == "json":
        return read_json(spark, path, **options)
    if name == "orc":
        return read_orc(spark, path, **options)
    return read_parquet(spark, path, **options)
