"""Exact medians kept current while rows stream in.

Every micro-batch adds one folder below the query's checkpoint: how often each
value occurred in it, and how many values each value range holds.  A range is
a narrow band of magnitudes, the same for every batch and every column.  A result adds up
the few range totals, finds the range that the middle falls into, and reads
the values of that range alone.

Counts are added up, never overwritten, so late and repeated rows count and the
cut into batches does not matter.  A batch is written once per batch id, under
the same checkpoint as the source's progress; a restarted query goes on from
there.  Every ``FOLDED_AFTER`` batches their counts are folded into one
snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablepulse.functions import cells
from tablepulse.operators.columns import positional
from tablepulse.operators.ranks import band
from tablepulse.streaming.epochs import current_folders, epoch_writer, last_epoch

#: Batches whose counts are read one by one before they are folded together.
FOLDED_AFTER = 50
_SCHEMA = "ordinal int, band int, value double, n bigint, level string"


def _levels(counts: DataFrame) -> DataFrame:
    """Counts per value and, as rows of another ``level``, per range; neighbours in value stand together."""
    values = counts.groupBy("ordinal", "band", "value").agg(F.sum("n").alias("n"))
    ranges = counts.groupBy("ordinal", "band").agg(F.sum("n").alias("n")).select("ordinal", "band", F.lit(None).cast("double").alias("value"), "n")
    both = values.withColumn("level", F.lit("values")).union(ranges.withColumn("level", F.lit("ranges")))
    return both.sortWithinPartitions("level", "ordinal", "band", "value")


class StreamingColumnMedians:
    """Median of every numeric column over all rows seen so far."""

    def __init__(self, stream: DataFrame, checkpoint: str):
        if not stream.isStreaming:
            raise ValueError("expected a streaming DataFrame (spark.readStream...)")
        self.spark = stream.sparkSession
        self.pdf, self.fields = positional(stream)
        self.checkpoint = checkpoint.rstrip("/")
        self.counts = f"{self.checkpoint}/value-counts"

    def start(self, trigger: dict | None = None) -> StreamingQuery:
        """Start or go on counting; by default until all rows that are there have been read."""
        numeric = [f for f in self.fields if cells.is_numeric(f.dtype)]
        present = [F.struct(F.lit(f.ordinal).alias("ordinal"), F.when(~cells.missing(f.col, f.dtype), cells.as_double(f.col, f.dtype)).alias("value")) for f in numeric]
        values = self.pdf.select(F.inline(F.array(*present))) if present else self.pdf.select(F.lit(0).alias("ordinal"), F.lit(None).cast("double").alias("value"))
        values = values.where("value is not null").select("ordinal", band(F.col("value")).alias("band"), "value", F.lit(1).cast("long").alias("n"))
        write = epoch_writer(self.counts, _levels, ["level"])

        def add(batch: DataFrame, batch_id: int) -> None:
            write(batch, batch_id)
            if len(current_folders(self.spark, self.counts)) > FOLDED_AFTER:
                self.fold()

        writer = values.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(add)
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def _read(self, level: str) -> DataFrame:
        # Each folder holds its own levels as partitions; a batch without values holds none.
        parts = [self.spark.read.schema(_SCHEMA).parquet(path).where(F.col("level") == level) for path in current_folders(self.spark, self.counts)]
        rows = self.spark.createDataFrame([], _SCHEMA)
        for part in parts:
            rows = rows.union(part)
        return rows

    def fold(self) -> None:
        """Write the counts of all complete batches as one snapshot, which later results start from."""
        last = last_epoch(self.spark, self.counts)
        if last is not None:
            _levels(self._read("values")).write.partitionBy("level").parquet(f"{self.counts}/snapshot={last}-{uuid.uuid4().hex[:8]}")

    def result(self) -> DataFrame:
        """``(ordinal, column_name, median)``, one row per column; NULL for columns without numbers."""
        ranges = self._read("ranges").groupBy("ordinal", "band").agg(F.sum("n").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("ordinal").orderBy("band"))
        total = F.sum("n").over(Window.partitionBy("ordinal"))
        placed = ranges.select("ordinal", "band", (upto - F.col("n")).alias("before"), upto.alias("upto"), F.floor((total + 1) / 2).alias("low"), F.floor((total + 2) / 2).alias("high"))
        # One or two ranges a column hold its middle, so this list does not grow with the data.
        middle = placed.where("(before < low and low <= upto) or (before < high and high <= upto)").collect()
        columns = self.spark.createDataFrame([(f.ordinal, f.name) for f in self.fields], "ordinal int, column_name string")
        if not middle:
            return columns.withColumn("median", F.lit(None).cast("double"))
        wanted = F.lit(False)
        for row in middle:
            wanted = wanted | ((F.col("ordinal") == row["ordinal"]) & (F.col("band") == row["band"]))
        values = self._read("values").where(wanted).groupBy("ordinal", "band", "value").agg(F.sum("n").alias("n"))
        places = self.spark.createDataFrame(middle, placed.schema).drop("upto")
        values = values.join(F.broadcast(places), ["ordinal", "band"])
        upto = F.col("before") + F.sum("n").over(Window.partitionBy("ordinal", "band").orderBy("value"))
        values = values.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("n"))
        at = {rank: F.max(F.when(F.col(rank).between(F.col("before") + 1, F.col("upto")), F.col("value"))) for rank in ("low", "high")}
        medians = values.groupBy("ordinal").agg(F.when(at["low"] == at["high"], at["low"]).otherwise((at["low"] + at["high"]) / 2).alias("median"))
        return columns.join(medians, "ordinal", "left")
