"""Column bookkeeping: positional addressing, keys, projections and flags.

Columns are addressed by position, never by name, so names holding dots or
spaces, or names such as ``value`` and ``count``, need no quoting anywhere in
the library.  :func:`positional` renames a DataFrame's columns to ``c0, c1, ...``
(a free projection) and returns the original names and types alongside.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablepulse.functions import cells


#: Session setting by which a caller asks for inputs that Spark reads in one piece to be dealt out.
SPREAD_SETTING = "tablepulse.spreadInputs"


@dataclass(frozen=True)
class Field:
    """One top-level column: 1-based ``ordinal``, stored ``name``, type, internal name."""

    ordinal: int
    name: str
    dtype: T.DataType
    col_name: str

    @property
    def col(self) -> Column:
        return F.col(self.col_name)

    @property
    def type_name(self) -> str:
        return self.dtype.simpleString()


def spread(df: DataFrame) -> DataFrame:
    """Deal an input out to all cores, for sources that Spark can only read in one piece.

    A gzip file, a single Parquet row group or a JDBC table without ranges is
    scanned by one task, and every pass would then run on one core.  This
    shuffles all rows once, so it is the caller's choice.
    """
    return df if df.isStreaming else df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def materialize(df: DataFrame, work: str | None = None) -> DataFrame:
    """Compute ``df`` once and cut its lineage, in the folder ``work`` or else where the cluster keeps checkpoints.

    Several consumers of one large intermediate (the value counts feed
    distinct and duplicate counts, bucket totals and rank selection) would
    each recompute it from the input; a reliable checkpoint in the shared
    folder set by ``spark.checkpoint.dir`` computes it once, and a lost
    executor then re-reads it instead of rescanning the input.  A job names a
    shared ``work`` folder of its own instead, which it removes when it is done
    with the result.  Without either, the frame is returned as it is (still correct, only
    recomputed per consumer).
    """
    if work is not None:
        path = f"{work.rstrip('/')}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)
    if df.isStreaming or not df.sparkSession.sparkContext.getCheckpointDir():
        return df
    return df.checkpoint(eager=True)


def positional(df: DataFrame) -> tuple[DataFrame, list[Field]]:
    """Rename every column to a positional name; return the frame and its fields.

    A session that sets ``SPREAD_SETTING`` to true has every batch input dealt
    out to all cores first (see :func:`spread`), whatever its size.
    """
    schema = df.schema
    internal = [f"c{i}" for i in range(len(schema.fields))]
    fields = [
        Field(i + 1, f.name, f.dataType, internal[i]) for i, f in enumerate(schema.fields)
    ]
    source = spread(df) if df.sparkSession.conf.get(SPREAD_SETTING, "false") == "true" else df
    return source.toDF(*internal), fields


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Join on equally named columns where NULL matches NULL (NULL is a group of its own)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in on]
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in on])


def parse_key(key: str | Sequence[str] | None, columns: Sequence[str]) -> list[str]:
    """Key column names from a comma-separated text or a sequence.

    Names are trimmed and matched exactly (case matters).  Blank text or an
    empty sequence means no key.  An unknown name raises ``ValueError`` rather
    than being ignored, since ignoring it would inflate row uniqueness.
    """
    if key is None:
        return []
    names = key.split(",") if isinstance(key, str) else list(key)
    parsed = [n.strip() for n in names if n is not None and n.strip()]
    unknown = [n for n in parsed if n not in columns]
    if unknown:
        raise ValueError(f"unknown key column(s) {unknown}; columns are {list(columns)}")
    seen: list[str] = []
    for n in parsed:
        if n not in seen:
            seen.append(n)
    return seen


def missing_flags(df: DataFrame) -> DataFrame:
    """Every input row with one boolean ``<name>_missing`` per column, never NULL."""
    flags = [
        cells.missing(F.col(f"`{f.name}`"), f.dataType).alias(f"{f.name}_missing")
        for f in df.schema.fields
    ]
    return df.select(*[F.col(f"`{f.name}`") for f in df.schema.fields], *flags)


def non_key_projection(df: DataFrame, key: str | Sequence[str] | None) -> DataFrame:
    """The rows without the key columns, other columns in schema order."""
    keys = parse_key(key, df.columns)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in keys])


def column_types(df: DataFrame) -> DataFrame:
    """``(ordinal, column_name, data_type)`` for every top-level column, from the schema."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "ordinal int, column_name string, data_type string"
    )


def numeric_projection(df: DataFrame) -> DataFrame:
    """The integer, floating and decimal columns, every row kept."""
    return df.select(
        *[F.col(f"`{f.name}`") for f in df.schema.fields if cells.is_numeric(f.dataType)]
    )
