"""A history of table health, one row per as-of date, where re-running a date replaces it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepulse.operators.health import table_health
from tablepulse.plans.state import DeltaLog

HISTORY_SCHEMA = (
    "as_of date, row_count bigint, completeness_pct double, uniqueness_pct double, health_score double"
)


class HealthHistory:
    """Health snapshots keyed by ``as_of``; every upsert writes a new full version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.log = DeltaLog(spark, folder)

    def rows(self) -> DataFrame:
        return self.log.read(HISTORY_SCHEMA)

    def upsert(self, as_of: dt.date, health: DataFrame) -> None:
        """Merge one health row for ``as_of``: a new date adds a row, a known date replaces it."""
        new = health.select(
            F.lit(as_of).cast("date").alias("as_of"),
            "row_count",
            "completeness_pct",
            "uniqueness_pct",
            "health_score",
        )
        kept = self.rows().where(F.col("as_of") != F.lit(as_of).cast("date"))
        self.log.compact(kept.unionByName(new).coalesce(1))

    def record(
        self,
        df: DataFrame,
        as_of: dt.date,
        loaded_at: Column,
        key: str | Sequence[str] | None = None,
    ) -> None:
        """Profile the rows loaded before the day after ``as_of`` and upsert the result."""
        upto = F.lit(as_of + dt.timedelta(days=1)).cast("date")
        snapshot = df.where(loaded_at < upto.cast(df.select(loaded_at).schema[0].dataType))
        self.upsert(as_of, table_health(snapshot, key))
