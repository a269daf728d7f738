import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from tessera.llm import bpe, packing, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")

#: Made up for the tests: cased, accented and decomposed letters, marks, odd white space.
ODD_TEXTS = [
    "The cat's 12 hats weren't THERE!!  \n\tFin.",
    "Ünïcödé é İstanbul ΣΑΣ 你好世界 😀😀 \x1c\x85 a　b",
    "<|endoftext|> between<|startoftext|>words x<|endoftext|>",
    "",
    None,
    "   ",
    "ab" * 700,
    "a  b   c  d   e\r\n\r\nf",
]


@pytest.fixture
def texts(spark):
    rows = [(i, text, "ignored") for i, text in enumerate(ODD_TEXTS)] + [(0, ODD_TEXTS[0], "ignored"), (None, "x", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_encoding_and_decoding_agree_with_the_library(texts):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = bpe.encode(texts, path).collect()
    assert len(found) == len(ODD_TEXTS) + 2
    own = bpe.WordBpe(open(path, encoding="utf-8").read())
    for row in found:
        text = "x" if row.doc_id is None else ODD_TEXTS[row.doc_id] or ""
        expected = library.encode(text, add_special_tokens=False).ids
        assert row.ids == expected, text
        assert own.decode(row.ids) == library.decode(expected, skip_special_tokens=False)
    assert bpe.digests(texts.limit(0), path).count() == 0


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "ab", "a"])
@pytest.mark.parametrize("length", [bpe.SHORT, bpe.SHORT + 1, 50_000])
def test_very_long_words_agree_with_the_library(letters, length):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    word = "".join(random.Random(length).choices(letters, k=length))
    own = bpe.WordBpe(open(path, encoding="utf-8").read())
    assert own.encode(word) == Tokenizer.from_file(path).encode(word, add_special_tokens=False).ids


def test_token_counts_agree_with_a_unigram_model(texts):
    pieces = token_counts.unigram_pieces(os.path.join(FOLDER, "piece_bpe_32k.model"))
    spare = [(f"<0x{byte:02X}>", -1000.0) for byte in range(256)]
    library = models.Unigram([("<unk>", -1.0), *pieces, *spare], 0, True)
    counter = token_counts.UnigramCounter(pieces)
    least = pieces[-1][1]
    for text in ODD_TEXTS:
        if text and all(c in counter.single or c == " " for c in text):
            assert counter(text) == len(library.tokenize((" " + text).replace(" ", "▁"))), text
    assert least < 0
    counts = {row.doc_id: row.n_tokens for row in token_counts.count_tokens(texts, pieces).collect()}
    assert counts[3] == counts[4] == 0 and counts[0] > 5


def test_equal_scores_take_the_longest_last_piece():
    counter = token_counts.UnigramCounter([("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -2.0)])
    assert counter.viterbi(" ab") == 2
    assert counter.viterbi(" é") == 3


@pytest.mark.parametrize("keep_ids", [True, False])
def test_packing_covers_every_token_once(spark, texts, keep_ids):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack(texts.repartition(5), path, length=64, windows=3, fan_in=2, keep_ids=keep_ids).toPandas()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    sizes = pieces.groupby("sequence_id")["length"]
    assert (sizes.cumsum() - pieces["length"] == pieces["offset"]).all()
    assert (sizes.sum() < 64).sum() <= 1 and sizes.sum().max() == 64
    texts_of = defaultdict(list)
    for row in texts.collect():
        texts_of[-1 if row.doc_id is None else row.doc_id].append(row.text or "")
    for number, own in pieces.fillna({"doc_id": -1}).groupby("doc_id"):
        ids = np.array([*library.encode(texts_of[number][0], add_special_tokens=False).ids, 0], "<u4")
        assert own["length"].sum() == len(ids) * len(texts_of[number])
        for piece in own.itertuples():
            expected = ids[piece.start : piece.start + piece.length].tobytes()
            assert zlib.crc32(expected) == piece.ids_crc32 and piece.doc_tokens == len(ids)
            assert not keep_ids or piece.ids == expected
    assert packing.pack(texts.limit(0), path).count() == 0
