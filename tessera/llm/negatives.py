"""Hard negatives: for an anchor and one of its positives, near vectors of another label.

Vectors are laid out along a Hilbert curve, which keeps neighbours together, and written in
blocks: one Parquet row holds a block's vectors and, as its zone map, the least and the
greatest value of each dimension. From those alone interval arithmetic bounds what an anchor
can score in a block, so that only blocks that reach into its windows are read."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import numbered
from tessera.tables import stored

#: Vectors per block, blocks that a task compares at once, and blocks whose anchors it takes.
BLOCK, PART, PACK = 1024, 16, 256
#: Bits per dimension of a place on the Hilbert curve.
BITS = 4
#: Scores worked out at once.
CELLS = 4_000_000

FOUND = "anchor_id long, slot int, best array<struct<score:long,vec_id:long>>"


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Places along the Hilbert curve, as byte strings that sort alike, for rows of cell
    numbers below ``2 ** bits``. Skilling's method: undo the turns of each level from the
    top, then Gray-encode, then deal the bits out level by level."""
    x = cells.T.astype(np.uint32).copy()
    for level in reversed(range(1, bits)):
        low = np.uint32((1 << level) - 1)
        for axis in x:
            flip = (axis >> level) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[-1])
    for level in range(1, bits):
        turn ^= np.where((x[-1] >> level) & 1 == 1, np.uint32((1 << level) - 1), 0)
    x ^= turn
    planes = [(x >> level) & 1 for level in reversed(range(bits))]
    return [key.tobytes() for key in np.packbits(np.concatenate(planes).astype(np.uint8).T, axis=1)]


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    """A column of equally long lists as one row each; of lists of several rows, all of them."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _with_keys(low: int, high: int) -> Callable:
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                cells = (_matrix(batch["vector"], batch.num_rows).astype(np.int64) - low) * (1 << BITS) // (high - low + 1)
                yield batch.append_column("place", pa.array(hilbert_keys(cells, BITS), pa.binary()))

    return run


def _as_block(key: tuple, rows: pa.Table) -> pa.Table:
    """A block and its zone map as one row."""
    rows = rows.sort_by("vec_id")
    vectors, labels = _matrix(rows["vector"], len(rows)), rows["label"].to_numpy()
    return pa.table({
        "block": [key[0].as_py()], "low_label": [labels.min()], "high_label": [labels.max()],
        "lows": [vectors.min(axis=0)], "highs": [vectors.max(axis=0)],
        "vec_ids": [rows["vec_id"].to_numpy()], "labels": [labels], "vectors": [vectors.ravel()],
    })


def score_bounds(anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest inner product of each anchor with any vector between
    ``lows`` and ``highs``, for each row of those."""
    up, down = np.maximum(anchors, 0).astype(float), np.minimum(anchors, 0).astype(float)
    return up @ lows.T + down @ highs.T, up @ highs.T + down @ lows.T


def _reaches(anchors: pa.Table, zones: pa.Table) -> np.ndarray:
    """For each zone whether any anchor may find there what it looks for."""
    labels = anchors["label"].to_numpy()[:, None]
    first, last = zones["low_label"].to_numpy(), zones["high_label"].to_numpy()
    if "highest" not in anchors.column_names:  # positives: the anchor's own label
        return ((first <= labels) & (labels <= last)).any(axis=0)
    least, most = score_bounds(*(_matrix(table[name], len(table)) for table, name in (
        (anchors, "vector"), (zones, "lows"), (zones, "highs"))))
    others = (first != labels) | (last != labels)
    slots = zip(_matrix(anchors["lowest"], len(anchors)).T, _matrix(anchors["highest"], len(anchors)).T)
    inside = [(most >= low[:, None]) & (least <= high[:, None]) for low, high in slots]
    return (np.any(inside, axis=0) & others).any(axis=0)


def _rows(found: list[tuple]) -> pa.Table:
    best = pa.list_(pa.struct([("score", pa.int64()), ("vec_id", pa.int64())]))
    columns = list(zip(*found)) or [[], [], []]
    arrays = [pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int32(), best), strict=True)]
    return pa.table(arrays, ["anchor_id", "slot", "best"])


def _best(anchors: pa.Table, blocks: pa.Table, keep: int) -> list[tuple]:
    """Each anchor's ``keep`` best vectors of these blocks: of its own label, or for each of
    its windows those of other labels with a score inside."""
    ids = blocks["vec_ids"].combine_chunks().flatten().to_numpy()
    order = np.argsort(-ids)
    ids, labels = ids[order], blocks["labels"].combine_chunks().flatten().to_numpy()[order]
    vectors, own = _matrix(blocks["vectors"], len(ids))[order], _matrix(anchors["vector"], len(anchors))
    limit = float(np.abs(vectors).max()) * float(np.abs(own).max()) * own.shape[1]
    kind = np.float32 if limit < 2**24 else np.float64 if limit < 2**53 else np.int64  # exact in each case
    turned, nothing = vectors.astype(kind).T, np.iinfo(np.int64).min
    windows = "highest" in anchors.column_names
    if windows:
        lowest, highest = (_matrix(anchors[name], len(anchors)) for name in ("lowest", "highest"))
    found = []
    step = max(1, CELLS // len(ids))
    for start in range(0, len(anchors), step):
        part = anchors.slice(start, step)
        # one number per pair: by score, then by the smaller id
        ranks = (own[start : start + step].astype(kind) @ turned).astype(np.int64) * len(ids) + np.arange(len(ids))
        anchor_ids, same = part["vec_id"].to_numpy(), part["label"].to_numpy()[:, None] == labels
        wanted = ~same if windows else same & (anchor_ids[:, None] != ids)
        ranks = np.sort(np.where(wanted, ranks, nothing), axis=1)
        for row, (anchor_id, ranked) in enumerate(zip(anchor_ids.tolist(), ranks), start):
            if windows:
                ends = np.searchsorted(ranked, (highest[row] + 1) * len(ids))
                cuts = [(slot, ranked[max(end - keep, 0) : end], low) for slot, (end, low) in enumerate(zip(ends, lowest[row]))]
            else:
                cuts = [(0, ranked[-keep:], None)]
            for slot, cut, low in cuts:
                cut = cut[cut >= (nothing + 1 if low is None else low * len(ids))]
                if len(cut):
                    pairs = zip((cut // len(ids)).tolist(), ids[cut % len(ids)].tolist())
                    found.append((anchor_id, slot, [{"score": score, "vec_id": vec_id} for score, vec_id in pairs]))
    return found


def _search(anchors: DataFrame, blocks: DataFrame, count: int, keep: int) -> DataFrame:
    """``anchor_id, slot, best``: what the anchors look for, from the blocks that may hold it."""

    def choose(key: tuple, some: pa.Table, zones: pa.Table) -> pa.Table:
        hit = _reaches(some, zones) if len(some) and len(zones) else np.zeros(len(zones), bool)
        picked = zones["block"].filter(pa.array(hit))
        return pa.table({"pack": pa.array([key[0].as_py()] * len(picked), pa.int64()), "block": picked})

    def compare(some: pa.Table, others: pa.Table) -> pa.Table:
        return _rows(_best(some, others, keep) if len(some) and len(others) else [])

    packs, shelves = math.ceil(count / PACK), math.ceil(count / (PART * PACK))
    zones = blocks.select("block", "low_label", "high_label", "lows", "highs")

    def each(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))

    zones = zones.withColumn("shelf", F.floor(F.col("block") / (PART * PACK))).withColumn("pack", each(packs))
    askers = anchors.withColumn("shelf", each(shelves))
    needed = askers.groupBy("pack", "shelf").cogroup(zones.groupBy("pack", "shelf")).applyInArrow(choose, "pack long, block long")
    needed = stored(needed.withColumn("part", F.floor(F.col("block") / PART)), "negatives-needed")

    read = blocks.join(needed, "block").select("pack", "part", "vec_ids", "labels", "vectors")
    askers = anchors.join(needed.select("pack", F.col("part").alias("part")).distinct(), "pack")
    best = askers.groupBy("pack", "part").cogroup(read.groupBy("pack", "part")).applyInArrow(compare, FOUND)
    pairs = F.transform(F.flatten(F.collect_list("best")), lambda pair: F.struct((-pair["score"]).alias("score"), pair["vec_id"].alias("vec_id")))
    best = best.groupBy("anchor_id", "slot").agg(F.slice(F.sort_array(pairs), 1, keep).alias("best"))
    return best.withColumn("best", F.transform("best", lambda pair: F.struct((-pair["score"]).alias("score"), pair["vec_id"].alias("vec_id"))))


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id, label, vector``: rows with an id, a label and only finite components, in 256ths.

    Of rows with equal ids the least stays. Shorter vectors count as ending in zeros. Components
    are cut off where scores would no longer be exact: beyond 4,000 for 64 dimensions."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole)
    size = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    reach = math.isqrt(2**46 // size)

    def scaled(x):
        return F.least(F.greatest(F.floor(x.cast("double") * 256), F.lit(-reach)), F.lit(reach)).cast("int")

    padded = F.concat(F.transform("embedding", scaled), F.array_repeat(F.lit(0), F.lit(size) - F.size("embedding")))
    rows = rows.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long"), padded.alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def mine(embeddings: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows whose ``vec_id`` divides by ``every``; a score is the inner product
    with the anchor. An anchor's ``positives`` are its best others of the same label. For
    each of them the best ``negatives`` of other labels follow whose score lies between
    ``low`` and ``high`` percent of the positive's, both included. Ties go to the smaller id.
    See ``usable`` for the rows that take part; other columns are ignored."""
    rows = stored(usable(embeddings.select("vec_id", "label", "embedding")), "negatives-vectors")
    least, most, count = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.count("*")).first()
    blocks_in_all = max(math.ceil(count / BLOCK), 1)
    small = max(abs(least or 0), abs(most or 0)) < 2**15
    kind = "smallint" if small else "int"
    rows = rows.withColumn("vector", F.col("vector").cast(f"array<{kind}>"))
    placed = rows.mapInArrow(_with_keys(least or 0, most or 0), f"vec_id long, label long, vector array<{kind}>, place binary")
    placed = numbered(placed, [], ["label", "place", "vec_id"]).withColumn("block", F.floor(F.col("number") / BLOCK))
    schema = (
        f"block long, low_label long, high_label long, lows array<{kind}>, highs array<{kind}>, "
        f"vec_ids array<long>, labels array<long>, vectors array<{kind}>"
    )
    blocks = stored(placed.select("block", "vec_id", "label", "vector").groupBy("block").applyInArrow(_as_block, schema), "negatives-blocks")

    anchors = placed.where(F.col("vec_id") % every == 0)
    anchors = anchors.select("vec_id", "label", "vector", F.floor(F.col("block") / PACK).alias("pack"))
    found = stored(_search(anchors, blocks, blocks_in_all, positives).select("anchor_id", "best"), "negatives-positives")

    # whole numbers: low * positive <= 100 * negative <= high * positive
    def window(edge):
        filled = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.get("best", i)["score"])
        return F.transform(filled, edge)

    lowest = window(lambda score: F.coalesce(F.ceil(score * low / F.lit(100)), F.lit(1)).cast("long"))
    highest = window(lambda score: F.coalesce(F.floor(score * high / F.lit(100)), F.lit(0)).cast("long"))
    asking = anchors.join(found, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "vector", "pack", lowest.alias("lowest"), highest.alias("highest")
    )
    hard = _search(asking, blocks, blocks_in_all, negatives).withColumnRenamed("best", "hard")
    pairs = found.select("anchor_id", F.posexplode("best").alias("slot", "positive")).join(hard, ["anchor_id", "slot"])
    pairs = pairs.select("anchor_id", "positive", F.posexplode("hard").alias("rank", "negative"))
    return pairs.select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), (F.col("rank") + 1).alias("rank"),
        F.col("negative.vec_id").alias("negative_id"), F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"),
    )
