"""Passages that occur more than once, found with longest-previous-factor arrays.

In suffix order equal passages are neighbours. The nearest neighbours on either side that
start earlier in the collection give each suffix its longest earlier match; where that is long
enough, the suffix starts a later copy.

One suffix array over a large collection fits no machine, so suffixes are compared where they
can match. Every start of a passage has an anchor, the place with the least hash among the
next few hundred bytes, and copies of a passage have theirs at the same distance. Starts with
the same anchor form a run. Runs whose surroundings are alike throughout match whole; only
distinct runs that share what follows the anchor are sorted, start by start, in small arrays."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.tables import read_table, stored

#: Bytes that are hashed to choose an anchor, and starts that are looked at together.
GRAM, PIECE = 8, 1 << 23
#: About how many runs are sorted in one suffix array.
TOGETHER = 400

RUN = "core long, whole long, doc_id long, key long, start long, starts int"


def _window(length: int) -> int:
    """Starts of grams among which an anchor is chosen: a power of two that fits the passage."""
    return 1 << ((length - GRAM).bit_length() - 1)


def runs_of_starts(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first start, the number of starts and the anchor of each run of passage starts."""
    window, found = _window(length), [np.zeros((3, 0), np.int64)]
    mask = np.uint64(2 * PIECE - 1)
    for begin in range(0, len(text) - length + 1, PIECE):
        part = text[begin : begin + PIECE + length - 1]
        count = len(part) - length + 1
        grams = np.empty(len(part) - GRAM + 1, np.uint64)
        for shift in range(min(GRAM, len(grams))):
            grams[shift::GRAM] = np.frombuffer(part, "<u8", (len(grams) - shift + GRAM - 1) // GRAM, shift)
        grams *= np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        # among equal hashes the rightmost wins, so the place is counted down in the low bits
        least = (grams & ~mask) | (mask - np.arange(len(grams), dtype=np.uint64))
        reach = 1
        while reach < window:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        anchors = (mask - (least[:count] & mask)).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1])
        found.append(np.stack([first + begin, np.diff(first, append=count), anchors[first] + begin]))
    return tuple(np.concatenate(found, axis=1))


def _signed(digests: list[int]) -> pa.Array:
    return pa.array(np.array(digests, np.uint64).view(np.int64))


def _find_runs(length: int) -> Callable:
    """For ``mapInArrow``: the runs of each text, with hashes of what all their starts share
    and of everything that they cover."""
    shared, digest = length - _window(length) + 1, xxhash.xxh3_64_intdigest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, key, text in zip(batch["doc_id"].to_pylist(), batch["key"].to_pylist(), batch["text"].to_pylist()):
                if len(text) < length:
                    continue
                first, starts, anchors = runs_of_starts(text, length)
                ends = first + starts + (length - 1)
                cores = [digest(text[at : at + shared]) for at in anchors.tolist()]
                wholes = [digest(text[at:end]) for at, end in zip(first.tolist(), ends.tolist())]
                same = [pa.array(np.full(len(first), value, np.int64)) for value in (doc_id, key)]
                yield pa.RecordBatch.from_arrays(
                    [_signed(cores), _signed(wholes), *same, pa.array(first), pa.array(starts.astype(np.int32))],
                    names=["core", "whole", "doc_id", "key", "start", "starts"],
                )

    return run


def _surroundings(length: int) -> Callable:
    """For ``mapInArrow``: the text that each wanted run covers, with its starts. Runs of a
    crowded core go to several bins, each with the starts whose passages belong there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = []
                for wanted in row["wanted"]:
                    first, starts, parts, core = (wanted[name] for name in ("start", "starts", "parts", "core"))
                    covered = row["text"][first : first + starts + length - 1]
                    if parts == 1:
                        found.append((core, 0, first, covered, list(range(starts))))
                        continue
                    places = [xxhash.xxh3_64_intdigest(covered[at : at + length], 1) % parts for at in range(starts)]
                    for part in set(places):
                        own = [at for at, place in enumerate(places) if place == part]
                        found.append((core, part, first + own[0], covered[own[0] : own[-1] + length], [at - own[0] for at in own]))
                if found:
                    core, part, first, covered, own = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(core, pa.int64()), pa.array(part, pa.int32()),
                            pa.array([row["doc_id"]] * len(core), pa.int64()), pa.array([row["key"]] * len(core), pa.int64()),
                            pa.array(first, pa.int64()), pa.array(covered, pa.binary()), pa.array(own, pa.list_(pa.int32())),
                        ],
                        names=["core", "part", "doc_id", "key", "start", "covered", "own"],
                    )

    return run


def longest_previous(places: list[int], common: list[int]) -> tuple[list[int], list[int]]:
    """For suffixes in suffix order: the length of each one's longest match with a suffix at a
    smaller place, and which one that is (-1: none).

    ``common[i]`` is the length of the prefix that suffixes ``i - 1`` and ``i`` share. Of all
    smaller places, the nearest before and the nearest after in suffix order match longest."""
    longest, source = [0] * len(places), [-1] * len(places)
    forward = range(len(places))
    for order, shared in ((forward, common), (reversed(forward), [*common[1:], 0])):
        smaller: list[tuple[int, int]] = []
        for suffix in order:
            match = shared[suffix]
            while smaller and places[smaller[-1][0]] > places[suffix]:
                match = min(match, smaller.pop()[1])
            if smaller and match > longest[suffix]:
                longest[suffix], source[suffix] = match, smaller[-1][0]
            smaller.append((suffix, match))
    return longest, source


def _sort_suffixes(length: int, keep_first: bool) -> Callable:
    """For ``applyInArrow``: the starts of repeated passages among some runs."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("key", "ascending"), ("start", "ascending")])
        passages, starts, keys = [], [], []
        for key, first, covered, own in zip(*(rows[name].to_pylist() for name in ("key", "start", "covered", "own"))):
            own = np.array(own)
            passages.append(np.lib.stride_tricks.sliding_window_view(np.frombuffer(covered, np.uint8), length)[own])
            starts.append(own + first)
            keys.append(np.full(len(own), key))
        starts, keys = np.concatenate(starts), np.concatenate(keys)
        text = np.concatenate(passages).view(f"S{length}").ravel()
        order = np.argsort(text, kind="stable")
        equal = text[order[1:]] == text[order[:-1]]
        # shorter matches don't count, so only suffixes with an equal neighbour matter
        kept = np.append(equal, False) | np.insert(equal, 0, False)
        common = np.where(np.insert(equal, 0, False), length, 0)[kept]
        order = order[kept]
        longest, source = longest_previous(order.tolist(), common.tolist())
        later = np.array(longest, np.int64) >= length
        found = later.copy()
        if not keep_first:
            found[np.array(source, np.int64)[later]] = True
        picked = np.sort(order[found])
        return pa.table({"key": keys[picked].astype(np.int64), "start": starts[picked], "starts": np.ones(len(picked), np.int32)})

    return run


def repeated_starts(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``key, start, starts``: runs of places in ``texts`` (``doc_id, key, text``) where a
    passage of ``length`` bytes starts that also starts elsewhere, or earlier."""
    runs = texts.mapInArrow(_find_runs(length), RUN)
    cores = runs.groupBy("core").agg(F.count("*").alias("runs"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    # written first, so that the join below can split a core that very many documents share
    cores = stored(cores.where("runs > 1").select("core", (F.col("low") != F.col("high")).alias("mixed")), "repeats-cores")
    runs = stored(runs.join(cores, "core"), "repeats-runs")

    first = F.min(F.struct("doc_id", "key", "start", "starts")).alias("first")
    wholes = stored(runs.groupBy("core", "whole", "mixed").agg(F.count("*").alias("copies"), first), "repeats-distinct-runs")
    copied = wholes.where("copies > 1").select("core", "whole", "first")
    copies = runs.drop("mixed").join(copied, ["core", "whole"])
    if keep_first:
        copies = copies.where(F.struct("doc_id", "key", "start") != F.struct("first.doc_id", "first.key", "first.start"))

    # distinct runs around the same core: their starts may match one by one
    mixed = wholes.where("mixed").select("core", "first.*")
    crowds = mixed.groupBy("core").agg(F.ceil(F.count("*") / TOGETHER).cast("int").alias("parts"))
    wanted = mixed.join(crowds, "core").groupBy("key").agg(F.collect_list(F.struct("core", "start", "starts", "parts")).alias("wanted"))
    around = texts.join(wanted, "key").select("doc_id", "key", "text", "wanted").mapInArrow(
        _surroundings(length), "core long, part int, doc_id long, key long, start long, covered binary, own array<int>"
    )
    bins = math.ceil(mixed.count() / TOGETHER) or 1
    grouped = around.groupBy(F.pmod(F.xxhash64("core", "part"), F.lit(bins)).alias("bin"))
    matched = grouped.applyInArrow(_sort_suffixes(length, keep_first), "key long, start long, starts int")
    return copies.select("key", "start", "starts").unionByName(matched)


def _cut(length: int) -> Callable:
    """For ``mapInArrow``: what is left of each text, and the stretches that go."""

    def cut(text: bytes, runs: list[dict] | None) -> tuple[bytes, list[dict]]:
        kept, spans, end = [], [], 0
        for start, stop in sorted((run["start"], run["start"] + run["starts"] + length - 1) for run in runs or []):
            if spans and start <= end:
                end = spans[-1]["stop"] = max(end, stop)
                continue
            kept.append(text[end:start])
            spans.append({"start": start, "stop": stop})
            end = stop
        return b"".join([*kept, text[end:]]), spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        for batch in batches:
            found = [cut(*row) for row in zip(batch["text"].to_pylist(), batch["runs"].to_pylist())]
            kept, spans = zip(*found) if found else ([], [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(kept, pa.binary()), pa.array(spans, span)],
                names=["doc_id", "n_bytes", "kept", "spans"],
            )

    return run


def without_repeats(documents: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """``doc_id, n_bytes, kept, spans``: each text without its repeated passages.

    Every byte goes that lies in a passage of ``length`` bytes of which an earlier copy exists
    in the same or another document; with ``keep_first=False`` the earliest copy goes too.
    Documents are in order of ``doc_id``, null first. Texts are UTF-8 bytes, so a cut may fall
    inside a character; ``kept`` is binary and ``spans`` lists the removed stretches. A null
    text is empty. Repeated rows are copies of each other; with equal ids both lose what
    either loses. Other columns are ignored. Runs of starts are compared by 128 bits of
    hashes, and texts are found again by 64 bits."""
    if length < 2 * GRAM:
        raise ValueError(f"passages need at least {2 * GRAM} bytes")
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("doc_id", text).alias("key"), text.cast("binary").alias("text")
    )
    order: Column = F.coalesce("doc_id", F.lit(-(2**63)))
    runs = repeated_starts(texts.withColumn("doc_id", order), length, keep_first)
    runs = runs.groupBy("key").agg(F.collect_set(F.struct("start", "starts")).alias("runs"))
    joined = texts.join(runs, "key", "left").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text", "runs")
    return joined.mapInArrow(_cut(length), "doc_id long, n_bytes long, kept binary, spans array<struct<start:long,stop:long>>")


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is found elsewhere too, and a digest of the rest."""
    left = without_repeats(read_table(spark, root, "documents"), keep_first=False)
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
