"""Similarity join of texts on their word shingles by parity sketches.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles reaches a threshold (0.8 unless told otherwise).  The join is exact:

1. Every shingle hash flips one place of its text's parity sketch, so places
   shared by two texts cancel out and the sketches differ in at most as many
   places as the sets differ in shingles.
2. Texts fall into overlapping size bands; two linked texts always share one.
   A band splits its sketches into blocks.  Linked texts of ``a`` and ``b``
   shingles differ in at most ``(a + b) / 9`` of them (at 0.8), hence in at
   most that many blocks, and by the pigeonhole principle some block of the
   first ``(a + b) / 9 + 1`` non-empty ones, in an order common to all texts,
   is equal.  Only those blocks are joined.
3. In each set of texts with an equal block, every text is paired with the
   smallest one.  Pairs are verified on the whole shingle sets.  Jaccard
   distance obeys the triangle inequality, so the verified distances tell
   which of the remaining pairs could still be linked; those are verified too.
   In a crowd, only texts that share a rare difference from the smallest one are
   paired, which all linked pairs do unless both are linked to it.

Blocks that many texts would be joined on come last in the common order, which
keeps passages shared by many texts from filling the join.  They are counted over
all texts; as a text then turns to blocks further down, the count is repeated.
The order has no effect on the result.

Texts with the same shingle set are joined once, through their smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablepulse.llm.components import connected_components, ensure_checkpoint_dir
from tablepulse.llm.words import mix, shingle_sets

SIMILARITY_PERCENT = 80
#: Ratio between the largest and smallest size of a band, before the overlap.
BAND_RATIO = 4
LEAST_BLOCKS = 1024
#: A block is crowded when so many texts would be joined on it; how often crowded blocks are looked for.
CROWDED_FROM = 8
CROWD_ROUNDS = 2
#: From so many pairs on, the members of a centre are paired by their differences from it.
CROWD_PAIRS = 10_000
BITMAP_BITS = 26
_TOP = np.uint64(1 << 63)
_SECOND = np.uint64(1 << 62)
#: Low bits of a joined block: the share of the text's shingles known to be missing from its partners, and whether it is too large for two such texts.
SHARE_BITS = 8
_SHARES = (1 << SHARE_BITS) - 1


def _bitmap(values: DataFrame) -> np.ndarray:
    """Bitmap of fixed size over the hashes of the one long column of ``values``; see ``_listed``."""
    place = F.col(values.columns[0]).bitwiseAND(F.lit((1 << BITMAP_BITS) - 1)) + 1
    parts = values.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for row in parts.toLocalIterator():  # at most 2**BITMAP_BITS bits
        at = (row["part"] - 1) * len(row["bits"])
        bitmap[at : at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def _listed(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for every hash that is in the bitmap, and for few others."""
    at = (hashes & np.uint64((1 << BITMAP_BITS) - 1)).astype(np.int64)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def block_keys(shingles: np.ndarray, crowded: np.ndarray, percent: int = SIMILARITY_PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the sketch blocks by which a text of these sorted shingles is joined, band by band, and the share ahead of each.

    Uncrowded blocks of one shingle come first.  Two texts that first meet in some
    block share none of those ahead of it, so each of these stands for a shingle that
    only one of the two has.  The share counts them against the text's shingles.
    """
    n, out, shares, band = len(shingles), [], [], 0
    low = 1
    while low <= n:
        high = low * BAND_RATIO * 100 // percent  # texts of low .. high shingles share this band
        if n <= high:
            blocks = np.uint64(max(LEAST_BLOCKS, 4 * high))
            index = ((shingles >> np.uint64(32)) * blocks) >> np.uint64(32)
            firsts = np.flatnonzero(np.concatenate(([True], index[1:] != index[:-1])))
            parity = np.bitwise_xor.reduceat(shingles, firsts)
            keys = mix(parity ^ mix(index[firsts] + np.uint64(band << 40))) >> np.uint64(2)
            keys |= np.where(_listed(crowded, keys), _TOP, np.uint64(0))
            keys |= np.where(np.diff(firsts, append=n) > 1, _SECOND, np.uint64(0))
            partner = min(high, n * 100 // percent)
            differ = (n + partner) * (100 - percent) // (100 + percent)
            keys = np.sort(np.partition(keys, differ)[: differ + 1] if len(keys) > differ + 1 else keys)
            single = keys & _SECOND == 0
            out.append(keys)
            shares.append((np.cumsum(single) - single) * _SHARES // n)
        low, band = low * BAND_RATIO, band + 1
    return np.concatenate([*out, np.zeros(0, np.uint64)]), np.concatenate([*shares, np.zeros(0, np.int64)])


def joined_blocks(shingles: np.ndarray, crowded: np.ndarray, percent: int = SIMILARITY_PERCENT) -> np.ndarray:
    """The block keys with the share ahead of each in their low bits."""
    keys, shares = block_keys(shingles, crowded, percent)
    far = shares * (100 + percent) > _SHARES * (100 - percent)
    low = np.uint64(SHARE_BITS + 1)
    return ((keys >> low << low) | (far.astype(np.uint64) << np.uint64(SHARE_BITS)) | shares.astype(np.uint64)).view(np.int64)


def _crowded_blocks(texts: DataFrame, percent: int) -> np.ndarray:
    """Bitmap of the blocks on which at least ``CROWDED_FROM`` texts would be joined."""
    crowded = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for _ in range(CROWD_ROUNDS):
        known = texts.sparkSession.sparkContext.broadcast(crowded)

        def explode(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for found in shingle_sets(batch.column(0)):
                    keys, _ = block_keys(found, known.value, percent)
                    yield pa.RecordBatch.from_arrays([pa.array(keys[keys < _TOP].view(np.int64))], ["block"])

        counts = texts.select("text").mapInArrow(explode, "block long").groupBy("block").count()
        crowded = crowded | _bitmap(counts.where(F.col("count") >= CROWDED_FROM).select("block"))
    return crowded


def _sets(texts: DataFrame) -> DataFrame:
    """``(id, n_shingles, set_high, set_low, sketch)`` of every row of ``(id, text)``; equal sets have equal numbers."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sketches = [], []
            for found in shingle_sets(batch.column(1)):
                rows.append((len(found), *_set_hash(found)))
                sketches.append(np.packbits(parity_sketch(found).astype(np.uint8)).tobytes())
            columns = [batch.column(0), *map(pa.array, np.array(rows, np.int64).reshape(-1, 3).T), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_high", "set_low", "sketch"])

    return texts.mapInArrow(describe, "id long, n_shingles long, set_high long, set_low long, sketch binary")


def _set_hash(shingles: np.ndarray) -> np.ndarray:
    return np.array([mix(shingles + np.uint64(1)).sum(dtype=np.uint64), np.bitwise_xor.reduce(shingles)], np.uint64).view(np.int64)


def _blocks(texts: DataFrame, percent: int) -> DataFrame:
    """``(id, set_high, set_low, blocks)`` of every text that has shingles."""
    crowded = texts.sparkSession.sparkContext.broadcast(_crowded_blocks(texts, percent))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, keys = [], []
            for found in shingle_sets(batch.column(1)):
                hashes.append(_set_hash(found))
                keys.append(joined_blocks(found, crowded.value, percent))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            blocks = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*keys, np.zeros(0, np.int64)])))
            high, low = np.array(hashes, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(high), pa.array(low), blocks], ["id", "set_high", "set_low", "blocks"])

    return texts.mapInArrow(sketch, "id long, set_high long, set_low long, blocks array<long>").where(F.size("blocks") > 0)


def _star_pairs(blocks: DataFrame) -> DataFrame:
    """Distinct ``(a, b, share)``: each id with the smallest near id that has an equal block, and the least share of ``b``.

    An id is near in a block if the share ahead of it is small enough for two such
    texts to be linked.  Of two linked texts one is near where they first meet, so
    blocks without a near id are left out.  Streams over sorted rows and keeps one
    row in memory, however many ids share a block.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, centre, near = None, 0, False
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            keys, close = rows >> (SHARE_BITS + 1), (rows >> SHARE_BITS) & 1 == 0
            firsts = np.concatenate(([True], keys[1:] != keys[:-1]))
            heads = np.maximum.accumulate(np.where(firsts, np.arange(len(ids)), 0))
            centres, nears = ids[heads], close[heads]
            if keys[0] == block:
                same = keys == block
                centres[same], nears[same] = centre, near
            block, centre, near = keys[-1], centres[-1], nears[-1]
            kept = nears & (centres != ids)
            a, b, shares = centres[kept], ids[kept], rows[kept] & _SHARES
            order = np.lexsort((shares, b, a))
            a, b, shares = a[order], b[order], shares[order]
            first = np.ones(len(a), bool)
            first[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(x[first]) for x in (a, b, shares)], ["a", "b", "share"])

    rows = blocks.repartition(F.shiftright("block", SHARE_BITS + 1)).sortWithinPartitions(F.shiftright("block", SHARE_BITS), "id")
    return rows.mapInArrow(pair, "a long, b long, share long").groupBy("a", "b").agg(F.min("share").alias("share"))


def _unpacked(column: pa.Array) -> pa.Array:
    open_ = zstandard.ZstdDecompressor().decompress
    return pa.array([open_(x) for x in column.to_pylist()], pa.binary()).cast(pa.string())


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit per place, flipped by every shingle that falls on it; at least twice as many places as shingles."""
    bits = max(6, (2 * len(shingles)).bit_length())
    return np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits) & 1


def least_distance(x: np.ndarray, n: int, y: np.ndarray, m: int) -> float:
    """Smallest Jaccard distance that the sketches of sets of ``n`` and ``m`` shingles allow."""
    small, large = (x, y) if len(x) <= len(y) else (y, x)
    folded = large.reshape(len(small), -1).sum(axis=1) & 1
    differ = int(np.count_nonzero(folded != small))
    return 2 * differ / (n + m + differ)


def _bounded(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``(a, b, share, least, size)``: the smallest distance that each pair's sketches allow, and the number of shingles of ``b`` (NULL if several texts have its id)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m, x, y = (column.to_pylist() for column in batch.columns[3:])
            x, y = ([np.unpackbits(np.frombuffer(v, np.uint8)) for v in side] for side in (x, y))
            least = [least_distance(a, i, b, j) for a, i, b, j in zip(x, n, y, m, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(least, pa.float64()), pa.array(m, pa.int64())], ["a", "b", "share", "least", "size"])

    left = sets.select(F.col("id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("sketch").alias("sketch_a"))
    right = sets.select(F.col("id").alias("b"), F.col("n_shingles").alias("n_b"), F.col("sketch").alias("sketch_b"))
    rows = pairs.join(right, "b").join(left, "a").select("a", "b", "share", "n_a", "n_b", "sketch_a", "sketch_b")
    found = rows.mapInArrow(compare, "a long, b long, share long, least double, size long")
    return found.groupBy("a", "b").agg(F.min("share").alias("share"), F.min("least").alias("least"), F.when(F.min("size") == F.max("size"), F.max("size")).alias("size"))


def _packed(texts: DataFrame) -> DataFrame:
    """``(id, text)`` with the texts compressed, as they travel once per pair."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        close = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            packed = [close((text or "").encode("utf-8")) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["id", "text"])

    return texts.mapInArrow(pack, "id long, text binary")


def _with_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose id is in ``ids``, past a bitmap of fixed size that keeps most others out of the shuffle."""
    hashed = F.xxhash64("id")
    shared = texts.sparkSession.sparkContext.broadcast(_bitmap(ids.select(hashed.alias("hash"))))

    @F.arrow_udf("boolean")
    def listed(hashes: pa.Array) -> pa.Array:
        return pa.array(_listed(shared.value, hashes.to_numpy(zero_copy_only=False).view(np.uint64)))

    return texts.where("id is not null").where(listed(hashed)).join(ids, "id", "left_semi")


def _text_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``pairs`` with the packed texts of both ends."""
    texts = _packed(_with_ids(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())).checkpoint()
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(right, "b").join(left, "a").select(*pairs.columns, "text_a", "text_b")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``(a, b, shared, total)``: sizes of the intersection and union of the two shingle sets, from the whole texts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, total = [], []
            for x, y in zip(*(shingle_sets(_unpacked(batch.column(i))) for i in (2, 3)), strict=True):
                both = np.concatenate([x, y])
                both.sort()
                shared.append(int(np.count_nonzero(both[1:] == both[:-1])))
                total.append(len(both) - shared[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(shared, pa.int64()), pa.array(total, pa.int64())], ["a", "b", "shared", "total"])

    return _text_pairs(pairs.select("a", "b"), texts).mapInArrow(compare, "a long, b long, shared long, total long")


def prefix_lengths(differ: int, size: int, centre: int, percent: int = SIMILARITY_PERCENT) -> tuple[int, int]:
    """How many of a text's ``differ`` differences from a centre to look up, and under how many to be found.

    Say x and y are linked and y is not linked to the centre.  Then the
    differences of x and y from the centre have so much in common that, with all
    differences in one order, the first number for x and the second for y always
    cover a common one.  ``size`` and ``centre`` are the numbers of shingles.
    """
    # Two linked texts differ in at most this many shingles, whatever the other's size.
    far = differ - size * (100 - percent) // percent
    missed = (differ * (100 + percent) + (centre - size) * (100 - percent)) // (2 * (100 + percent)) + 1
    return differ - max(missed, far) + 1, differ - max(1, far) + 1


def _differences(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Every shingle that only one of centre ``a`` and member ``b`` has, a row each, with the numbers of :func:`prefix_lengths`.

    ``origin`` and ``version`` tell the texts apart where several have one id.
    """
    names = ["a", "b", "origin", "version", "size", "linked", "seek", "show", "shingle"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True)
            sets = (shingle_sets(_unpacked(batch.column(i))) for i in (2, 3))
            for (a, b), x, y in zip(ids, *sets, strict=True):
                both = np.concatenate([x, y])
                both.sort()
                edge = np.concatenate(([True], both[1:] != both[:-1], [True]))
                only = both[edge[1:] & edge[:-1]].view(np.int64)
                linked = len(only) * (100 + percent) <= (len(x) + len(y)) * (100 - percent)
                row = (a, b, _set_hash(x)[0], _set_hash(y)[0], len(y), linked, *prefix_lengths(len(only), len(y), len(x), percent))
                yield pa.RecordBatch.from_arrays([*(pa.array(np.full(len(only), value, np.int64)) for value in row), pa.array(only)], names)

    return _text_pairs(members.select("a", "b"), texts).mapInArrow(compare, ", ".join(f"{name} long" for name in names))


def _alike(n: Column, m: Column, percent: int) -> Column:
    """Whether sets of these sizes can be linked."""
    return (n * 100 >= m * percent) & (m * 100 >= n * percent)


def _pairs_by_centre(stars: DataFrame, percent: int) -> DataFrame:
    """Pairs under one centre that the distances ``least`` to ``most`` of both ends to it leave open.

    With both linked to the centre they are in its component already; with
    distances further apart than the threshold they cannot be linked, nor with
    more shingles known to be in one text only than the threshold allows.
    """
    limit = 1 - percent / 100 + 1e-9
    x = stars.select("a", F.col("b").alias("x"), F.col("least").alias("x0"), F.col("most").alias("x1"), F.col("linked").alias("lx"), F.col("size").alias("nx"), F.col("share").alias("sx"), F.col("home").alias("hx"))
    y = stars.where("not linked").select("a", F.col("b").alias("y"), F.col("least").alias("y0"), F.col("most").alias("y1"), F.col("size").alias("ny"), F.col("share").alias("sy"), F.col("home").alias("hy"))
    near = F.greatest(F.col("x0") - F.col("y1"), F.col("y0") - F.col("x1")) <= limit
    total = F.col("nx") + F.col("ny")
    alike = _alike(F.col("nx"), F.col("ny"), percent)
    alike &= (F.col("sx") * F.col("nx") + F.col("sy") * F.col("ny")) * (100 + percent) <= total * (_SHARES * (100 - percent))
    near &= F.coalesce(alike, F.lit(True)) & F.coalesce(F.col("hx") != F.col("hy"), F.lit(True))
    found = x.join(y, "a").where(near & (F.col("x") != F.col("y")) & (F.col("lx") | (F.col("x") < F.col("y"))))
    return found.select("x", "y")


def _pairs_by_difference(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs under one centre that share one of the rarest shingles in which they differ from it.

    Where many copies of a text carry changes of their own, few pairs share a
    change, and all that could be linked do, unless both are linked to the centre.
    """
    rows = _differences(members, texts, percent).checkpoint()
    place = ["a", "origin", "shingle"]
    counts = rows.groupBy(*place).agg(F.count("*").alias("n"))
    order = Window.partitionBy("a", "origin", "b", "version").orderBy("n", "shingle")
    # A shingle that one member alone has leads to no pair, but takes its place in the order.
    ranked = rows.join(counts, place).withColumn("rank", F.dense_rank().over(order)).where((F.col("n") > 1) & (F.col("rank") <= F.greatest("seek", "show")))
    ranked = ranked.join(members.select("b", "home").distinct(), "b").checkpoint()
    x = ranked.where("rank <= seek").select(*place, F.col("b").alias("x"), F.col("size").alias("nx"), F.col("linked").alias("lx"), F.col("home").alias("hx"))
    y = ranked.where("rank <= show and linked = 0").select(*place, F.col("b").alias("y"), F.col("size").alias("ny"), F.col("home").alias("hy"))
    here = (F.col("hx") != F.col("hy")) | (F.col("hx") == F.col("a"))
    found = x.join(y, place).where(here & _alike(F.col("nx"), F.col("ny"), percent) & (F.col("x") != F.col("y")) & ((F.col("lx") == 1) | (F.col("x") < F.col("y"))))
    return found.select("x", "y")


def _open_pairs(stars: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of one centre that may be linked and are not known to be in one component.

    Members of small groups are paired directly, those of crowds by their
    differences from the centre.  A crowd whose centre belongs to one with more
    links joins that one, so that a family of copies is compared with one text.
    """
    groups = stars.groupBy("a").agg(F.count("*").alias("members"), F.count_if("linked").alias("links"))
    crowds = groups.where(F.col("members") * (F.col("members") - F.col("links")) >= CROWD_PAIRS).select("a", "links").checkpoint()
    best = stars.join(crowds, "a").groupBy("b").agg(F.max(F.struct("links", "a")).alias("best")).checkpoint()
    root = F.when(F.col("best.links") > F.col("links"), F.col("best.a")).otherwise(F.col("a"))
    roots = crowds.join(best.withColumnRenamed("b", "a"), "a", "left").select("a", root.alias("home"))
    homes = best.select("b", F.col("best.a").alias("a")).join(roots, "a").select("b", "home")
    small = _pairs_by_centre(stars.join(crowds, "a", "left_anti").join(homes, "b", "left"), percent)
    members = stars.select("a", "b").join(roots, "a").select(F.col("home").alias("a"), "b").where("a <> b").distinct().join(homes, "b").checkpoint()
    moved = members.join(stars, ["a", "b"], "left_anti").select(F.col("a").alias("x"), F.col("b").alias("y"))
    found = small.union(moved).union(_pairs_by_difference(members, texts, percent))
    return found.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), F.lit(0).cast("long").alias("share")).distinct()


def similarity_components(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``(<id_col>, n_shingles, component_id)`` for every row of ``documents``.

    ``component_id`` is the smallest id that can be reached over links,
    the row's own included.  NULL, empty and white texts have no shingles and
    stand alone.  Rows that repeat an id are linked as texts of one document;
    a row with a NULL id has no component of its own but is linked by its text.
    Other columns are ignored, whatever their names.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = _sets(texts).checkpoint()
    same = ["set_high", "set_low"]
    classes = _blocks(texts.where("id is not null"), percent).groupBy(*same).agg(F.min(F.struct("id", "blocks")).alias("least"))
    blocks = classes.select(F.explode("least.blocks").alias("block"), F.col("least.id").alias("id"))
    shared = F.col("shared") * 100 >= F.col("total") * percent
    possible = F.col("least") <= 1 - percent / 100 + 1e-9
    pairs = _bounded(_star_pairs(blocks), sets).checkpoint()
    links = _verified(pairs.where(possible), texts).checkpoint()
    exact = links.groupBy("a", "b").agg(F.min(1 - F.col("shared") / F.col("total")).alias("exact"), F.max(shared).alias("linked"))
    stars = pairs.join(exact, ["a", "b"], "left").select(
        "a", "b", F.coalesce("exact", "least").alias("least"), F.coalesce("exact", F.lit(1.0)).alias("most"), F.coalesce("linked", F.lit(False)).alias("linked"), "size", "share"
    )
    rest = _bounded(_open_pairs(stars, texts, percent), sets).where(possible).checkpoint()
    components = connected_components(links.union(_verified(rest, texts)).where(shared).select("a", "b"))
    joined = (
        sets.where("n_shingles > 0 and id is not null")
        .groupBy(*same)
        .agg(F.min("id").alias("node"))
        .join(components, "node", "left")
        .select(*same, F.coalesce("component", "node").alias("component"))
    )
    return sets.drop("sketch").join(joined, same, "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
