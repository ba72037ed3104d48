"""Approximate nearest neighbours by windows along shifted Hilbert curves.

Every distinct vector is projected to eight dimensions many times over, each
time turned and shifted differently, and gets its position along a Hilbert
curve through each of those spaces.  Spark range-partitions and sorts the
positions; a query meets the vectors just before and after it on every curve.
Those windows are compared on short copies of the vectors.  The best of all
curves are merged and ranked by the cosine of the original vectors in double
precision.

Vectors often crowd together: all point nearly the same way, or a few tight
groups hold most of them.  So positions on the curves are fine enough to tell
apart the members of a group, and a copy holds a vector's difference from the
nearest of some sampled vectors, which keeps small distances.

The half width of a window is a fixed share of all vectors, so a query meets
the same part of a table of any size and finds as many of its true neighbours;
comparisons per query grow with the table.  Small tables get wider windows.
A query close to the edge of a task's stretch sees that side of the window cut
short on that curve.  The number of stretches is fixed, so this stays rare
however large the table or the cluster is; the other curves make up for it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablepulse.llm.hilbert import hilbert_index_parts

CURVES = 48
DIMENSIONS, AXIS_BITS = 8, 14
#: Half width of a window: a share of all vectors, and at least this many times their number's square root.
WINDOW_SHARE, WINDOW_FACTOR = 0.01, 2
#: Stretches that each curve is cut into, and queries that are compared with the vectors around them at once.
STRETCHES, TOGETHER = 4, 64
#: Vectors from which the centre and spread of the projections are taken.
SAMPLE_ROWS = 4096
#: About as many of them are the vectors from which the copies hold the difference.
LANDMARKS = 1024
#: Candidates that a query keeps of each curve, and of all curves for the exact ranking, per wanted neighbour.
KEPT_PER_CURVE, KEPT_IN_ALL = 3, 12


def _projections(size: int, sample: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Directions (curve by curve), scale and shift that map vectors to the unit cube of each curve."""
    random = np.random.default_rng(5)
    dims = min(DIMENSIONS, size)
    turns = np.concatenate([np.linalg.qr(random.normal(size=(size, size)))[0][:, :dims] for _ in range(CURVES)], axis=1)
    spread = sample @ turns
    scale = 1 / np.maximum(4 * spread.std(axis=0), 1e-9)
    return turns, scale, 0.5 - spread.mean(axis=0) * scale + random.uniform(-0.12, 0.12, CURVES * dims)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _copy_type(size: int) -> np.dtype:
    """A vector as its landmark and the difference from it, in steps of its own length."""
    return np.dtype([("landmark", np.int32), ("step", np.float32), ("steps", np.int16, (size,))])


def _copies(unit: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    copies = np.zeros(len(unit), _copy_type(unit.shape[1]))
    copies["landmark"] = np.argmax(unit @ landmarks.T, axis=1)
    off = unit - landmarks[copies["landmark"]]
    copies["step"] = np.maximum(np.abs(off).max(axis=1) / 32_000, 1e-30)
    copies["steps"] = np.round(off / copies["step"][:, None])
    return copies


def _restored(copies: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    return landmarks[copies["landmark"]] + copies["steps"] * copies["step"].astype(np.float64)[:, None]


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def half_width(count: int) -> int:
    """Rows that a query meets on either side of it on every curve through ``count`` vectors."""
    return math.ceil(max(WINDOW_SHARE * count, WINDOW_FACTOR * math.sqrt(count)))


def _window_search(half: int, kept: int, landmarks: np.ndarray):
    """Best ``kept`` candidates of each query among the ``half`` rows or more before and after it, streaming over sorted rows."""

    def best(rows: list[np.ndarray], start: int, stop: int) -> pa.RecordBatch:
        curve, ids, asks, copies = rows
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.float32)]]
        asking = start + np.flatnonzero(asks[start:stop])
        while len(asking):
            # Queries within half a window of each other share most of their windows.
            at = asking[:TOGETHER]
            at = at[at <= at[0] + half // 2]
            asking = asking[len(at) :]
            a, b = max(0, at[0] - half), at[-1] + half + 1
            around = _restored(copies[a:b], landmarks)
            lengths = (around**2).sum(axis=1) / 2
            # Minus half the squared distance orders unit vectors as their cosine does, and stays exact for close ones.
            likeness = (around[at - a] @ around.T - lengths - lengths[at - a][:, None]).astype(np.float32)
            likeness[curve[at][:, None] != curve[a:b]] = -np.inf
            top = np.argpartition(likeness, max(0, likeness.shape[1] - kept - 1), axis=1)[:, -kept - 1 :]
            nearest = np.take_along_axis(likeness, top, axis=1)
            row, place = np.nonzero(np.isfinite(nearest))
            for out, values in zip(found, (ids[at][row], ids[a:b][top[row, place]], nearest[row, place]), strict=True):
                out.append(values)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in found], ["query", "node", "likeness"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, done = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            new.append(np.frombuffer(b"".join(batch.column(3).to_pylist()), _copy_type(landmarks.shape[1])))
            rows = new if rows is None else [np.concatenate(x) for x in zip(rows, new, strict=True)]
            ready = max(done, len(rows[0]) - half)
            yield best(rows, done, ready)
            drop = max(0, ready - half)
            rows, done = [x[drop:] for x in rows], ready - drop
        if rows is not None:
            yield best(rows, done, len(rows[0]))

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, <id_col>, score)``: the ``k`` nearest rows found for every row where ``is_query`` holds.

    ``score`` is the cosine; ties go to the smaller id.  A row is never its own
    neighbour.  Rows without an id, and vectors that are NULL, zero, or hold a
    NULL or non-finite number take no part, nor do vectors of another length
    than the most common one.  Rows that repeat both id and vector count once.
    Fewer than ``k`` candidates give fewer ranks; no vectors give no rows.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), is_query.alias("asks"), vector.alias("v")).where(sound & F.col("id").isNotNull())
    common = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    size, half = common["size"], half_width(common["count"]) + k
    rows = rows.where(F.size("v") == size).distinct()
    # Equal vectors share one node, their smallest id; k + 1 of them are all that any query can need.
    # The rank limit is applied within each task before the shuffle, so copies do not pile up.
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    copies = rows.select("id", "v").withColumn("n", first).where(F.col("n") <= k + 1)
    nodes = copies.where("n = 1").select(F.col("id").alias("node"), "v")
    asking = rows.where("asks").select(F.col("id").alias("query_id"), "v")
    asked = asking.select("v").distinct().withColumn("asks", F.lit(True))
    nodes = nodes.join(asked, "v", "left").select("node", F.coalesce("asks", F.lit(False)).alias("asks"), "v")

    every = max(1, common["count"] // SAMPLE_ROWS)
    sample = _matrix(rows.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("v").union(rows.select("v").limit(1)).toArrow()["v"].combine_chunks(), size)
    sample = sample / np.abs(sample).max(axis=1, keepdims=True)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    landmarks = sample[:: max(1, len(sample) // LANDMARKS)]
    turns, scale, shift = _projections(size, sample)
    dims = turns.shape[1] // CURVES

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                unit = _matrix(part.column(2), size)
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                cells = (np.clip(unit @ turns * scale + shift, 0, 1 - 1e-9) * (1 << AXIS_BITS)).astype(np.uint64)
                packed = pa.array([x.tobytes() for x in _copies(unit, landmarks)], pa.binary())
                for c in range(CURVES):
                    coarse, fine = hilbert_index_parts(cells[:, c * dims : (c + 1) * dims], AXIS_BITS)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(coarse), c, np.int32)), pa.array(coarse.view(np.int64)), pa.array(fine.view(np.int64)), part.column(0), part.column(1), packed],
                        ["curve", "key", "fine", "node", "asks", "small"],
                    )

    placed = nodes.mapInArrow(place, "curve int, key long, fine long, node long, asks boolean, small binary")
    along = placed.repartitionByRange(CURVES * STRETCHES, "curve", "key", "fine", "node").sortWithinPartitions("curve", "key", "fine", "node")
    near = along.select("curve", "node", "asks", "small").mapInArrow(_window_search(half, KEPT_PER_CURVE * k, landmarks), "query long, node long, likeness float")
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("likeness"), "node"))
    near = near.groupBy("query", "node").agg(F.max("likeness").alias("likeness")).withColumn("n", best).where(F.col("n") <= KEPT_IN_ALL * k)

    originals = nodes.select("node", "v")
    pairs = near.select("query", "node").join(originals, "node").withColumnRenamed("v", "w")
    pairs = pairs.join(originals.withColumnRenamed("node", "query"), "query")
    pairs = pairs.select("v", "w", (_dot("v", "w") / F.sqrt(_dot("v", "v")) / F.sqrt(_dot("w", "w"))).alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = pairs.join(copies.select("id", F.col("v").alias("w")), "w").join(asking, "v").where("id <> query_id")
    return found.select("query_id", "id", "score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )
