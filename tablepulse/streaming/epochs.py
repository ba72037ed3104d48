"""Exactly-once epoch outputs for ``foreachBatch`` sinks.

Each micro-batch writes its output to ``<folder>/epoch=<batchId>-<nonce>``.
Spark's ``_SUCCESS`` marker makes a folder complete; incomplete folders (a
crash mid-write) are ignored by readers.  When a batch is replayed after a
restart (same batch id, same input), a complete folder for that id is kept and
the replay writes nothing, so no batch is counted twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepulse.sinks import files


def _complete_epochs(spark: SparkSession, folder: str) -> dict[int, str]:
    """Batch id -> one complete epoch folder."""
    done: dict[int, str] = {}
    for name in files.list_names(spark, folder):
        if not name.startswith("epoch="):
            continue
        batch = int(name[len("epoch="):].split("-", 1)[0])
        path = f"{folder}/{name}"
        if batch not in done and files.exists(spark, f"{path}/_SUCCESS"):
            done[batch] = path
    return done


def _is_complete(spark: SparkSession, folder: str, batch_id: int) -> bool:
    """Whether the batch has been written; looks into that batch's own folders only."""
    own = [name for name in files.list_names(spark, folder) if name.startswith(f"epoch={batch_id}-")]
    return any(files.exists(spark, f"{folder}/{name}/_SUCCESS") for name in own)


def epoch_writer(folder: str, transform: Callable[[DataFrame], DataFrame] | None = None, partition_by: Sequence[str] = ()):
    """A ``foreachBatch`` function writing each batch's rows once per batch id, in one folder per value of ``partition_by``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _is_complete(spark, folder, batch_id):
            return
        out = transform(batch) if transform is not None else batch
        writer = out.withColumn("_epoch", F.lit(batch_id).cast("bigint")).write.mode("errorifexists").partitionBy(*partition_by)
        writer.parquet(f"{folder}/epoch={batch_id}-{uuid.uuid4().hex[:8]}")

    return write


def read_epochs(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All complete epochs' rows with their batch id in ``_epoch``."""
    paths = list(_complete_epochs(spark, folder).values())
    if not paths:
        return spark.createDataFrame([], f"{schema}, _epoch bigint")
    return spark.read.parquet(*paths)


def latest_snapshot(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Rows of the newest complete epoch (complete-mode outputs)."""
    epochs = _complete_epochs(spark, folder)
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(epochs[max(epochs)]).drop("_epoch")


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Newest row per key from update-mode outputs (each row a running total)."""
    values = [c for c in changes.columns if c not in keys and c != "_epoch"]
    return changes.groupBy(*keys).agg(
        *[F.max_by(F.col(v), F.col("_epoch")).alias(v) for v in values]
    )


def sum_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Total per key from outputs that each hold their own batch's counts only."""
    values = [c for c in changes.columns if c not in keys and c != "_epoch"]
    return changes.groupBy(*keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])


def _snapshots(spark: SparkSession, folder: str) -> dict[int, str]:
    """Batch id -> complete snapshot folder (newest totals up to that batch)."""
    out: dict[int, str] = {}
    for name in files.list_names(spark, folder):
        if name.startswith("snapshot=") and files.exists(spark, f"{folder}/{name}/_SUCCESS"):
            out.setdefault(int(name[len("snapshot="):].split("-", 1)[0]), f"{folder}/{name}")
    return out


def current_folders(spark: SparkSession, folder: str) -> list[str]:
    """The newest snapshot and the complete epochs after it, so reading does not grow with the whole history."""
    snaps = _snapshots(spark, folder)
    start = max(snaps) if snaps else -1
    later = [path for batch, path in sorted(_complete_epochs(spark, folder).items()) if batch > start]
    return ([snaps[start]] if snaps else []) + later


def last_epoch(spark: SparkSession, folder: str) -> int | None:
    """The newest complete batch id."""
    return max(_complete_epochs(spark, folder), default=None)


def read_totals(spark: SparkSession, folder: str, keys: list[str], schema: str,
                fold: Callable[[DataFrame, list[str]], DataFrame] = latest_per_key) -> DataFrame:
    """Total per key: the newest one of update-mode outputs, or the sum of batch counts with :func:`sum_per_key`."""
    paths = current_folders(spark, folder)
    if not paths:
        return fold(spark.createDataFrame([], f"{schema}, _epoch bigint"), keys)
    return fold(spark.read.parquet(*paths), keys)


def compact(spark: SparkSession, folder: str, keys: list[str], schema: str,
            fold: Callable[[DataFrame, list[str]], DataFrame] = latest_per_key) -> None:
    """Write the totals up to the last complete epoch as one snapshot.

    Readers then start from the snapshot; the epochs it covers stay where
    they are (they are the query's output history) but are no longer read.
    """
    epochs = _complete_epochs(spark, folder)
    if not epochs:
        return
    last = max(epochs)
    snaps = _snapshots(spark, folder)
    if snaps and max(snaps) >= last:
        return
    totals = read_totals(spark, folder, keys, schema, fold).withColumn("_epoch", F.lit(last).cast("bigint"))
    totals.write.mode("errorifexists").parquet(f"{folder}/snapshot={last}-{uuid.uuid4().hex[:8]}")
