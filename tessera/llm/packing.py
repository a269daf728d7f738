"""Packing tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import byte_letters
from tessera.tables import stored

#: How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, ids binary, open boolean, part long"
)
_NAMES = [field.split()[0] for field in PIECES.split(", ")]
_TYPES = [{"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}[f.split()[1]] for f in PIECES.split(", ")]
_ROWS_A_BATCH = 5_000


class Windows:
    """A fixed number of open windows that items are placed in as they come.

    An item goes to the fullest window that still has room for all of it. When none has
    and no further window may be opened, the fullest window is filled with the item's
    head and emitted, and the tail goes on. So only windows still open at the end need
    padding."""

    def __init__(self, part: int, length: int, count: int, keep_ids: bool):
        self.part, self.length, self.count, self.keep_ids = part, length, count, keep_ids
        self.open: list[list] = []
        self.emitted = 0

    def place(self, doc_id: int | None, start: int, doc_tokens: int, ids: memoryview) -> Iterator[tuple]:
        """Rows of the windows that this item fills. ``ids``: 4 bytes a token."""
        while size := len(ids) // 4:
            fitting = [window for window in self.open if size <= window[0]]
            if fitting:
                window = min(fitting, key=lambda window: window[0])
            elif size >= self.length or len(self.open) < self.count:
                window = [self.length]
                self.open.append(window)
            else:
                window = min(self.open, key=lambda window: window[0])
            taken = min(size, window[0])
            window.append((doc_id, start, doc_tokens, ids[: 4 * taken]))
            window[0] -= taken
            if not window[0]:
                self.open = [other for other in self.open if other is not window]
                yield from self._emit(window, False)
            start, ids = start + taken, ids[4 * taken :]

    def rest(self) -> Iterator[tuple]:
        for window in self.open:
            yield from self._emit(window, True)

    def _emit(self, window: list, is_open: bool) -> Iterator[tuple]:
        sequence, offset = (self.part << 32) + self.emitted, 0
        self.emitted += 1
        for doc_id, start, doc_tokens, ids in window[1:]:
            kept = bytes(ids) if is_open or self.keep_ids else None
            size = len(ids) // 4
            yield doc_id, start, size, zlib.crc32(ids), doc_tokens, sequence, offset, kept, is_open, self.part
            offset += size


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS_A_BATCH:
            yield _batch(held)
            held = []
    yield _batch(held)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(_TYPES)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], names=_NAMES)


def byte_bpe(definition: str) -> tiktoken.Encoding:
    """The tokenizer of a byte-level BPE file whose ids follow the order of its merges."""
    parsed = json.loads(definition)
    special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    vocabulary = parsed["model"]["vocab"].items()
    ranks = {bytes(map(byte_of.__getitem__, token)): number for token, number in vocabulary if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def pack(
    documents: DataFrame,
    tokenizer: str,
    end_id: int = 0,
    length: int = 1024,
    windows: int = 16,
    fan_in: int = 256,
    keep_ids: bool = True,
) -> DataFrame:
    """Cuts ``documents`` (``doc_id, text``) into pieces of sequences of ``length`` tokens.

    ``tokenizer`` is the path of a byte-level tokenizer file; ``end_id`` follows each
    document. One row per piece: ``doc_id``, its ``start`` in the document's tokens, its
    ``length``, ``ids_crc32``, the document's ``doc_tokens``, the ``sequence_id`` and its
    ``offset`` there, and with ``keep_ids`` the ``ids`` (little-endian, 4 bytes each).

    Every partition packs its documents into a bounded number of open windows. Windows
    still open at the end are merged, those of up to ``fan_in`` partitions at a time,
    until one group is left, so at most one sequence stays short.

    A null text counts as empty: such a document is its end token alone. Repeated rows
    are packed one by one. An empty table gives no pieces. Other columns are ignored."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def first(batches):
        bpe = byte_bpe(definition.value)
        packer = Windows(TaskContext.get().partitionId(), length, windows, keep_ids)

        def rows():
            for batch in batches:
                for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    ids = bpe.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes() + end
                    yield from packer.place(doc_id, 0, len(ids) // 4, memoryview(ids))
            yield from packer.rest()

        yield from _batches(rows())

    def merge(key, table):
        packer = Windows(key[0].as_py(), length, 1, keep_ids)

        def rows():
            for item in table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
                yield from packer.place(item["doc_id"], item["start"], item["doc_tokens"], memoryview(item["ids"]))
            yield from packer.rest()

        return pa.Table.from_batches(list(_batches(rows())))

    pieces = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(first, PIECES), "packing")
    done = pieces.where(~F.col("open"))
    base, last = 0, pieces.agg(F.max("part")).first()[0] or 0
    while True:
        base, low, groups = last + 1, base, (last - base) // fan_in + 1
        group = F.floor((F.col("part") - low) / fan_in) + base
        pieces = stored(pieces.where("open").groupBy(group.alias("group")).applyInArrow(merge, PIECES), "packing")
        last = base + groups - 1
        if groups == 1:
            break
        done = done.unionByName(pieces.where(~F.col("open")))
    columns = _NAMES[:7] + ["ids"] * keep_ids
    return done.unionByName(pieces).select(columns)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 1,024 tokens, described piece by piece."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return pack(documents, os.path.join(folder, "byte_bpe_50k.json"), keep_ids=False)
