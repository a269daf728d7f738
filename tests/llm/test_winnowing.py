import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import winnowing


def test_winnowing_by_hand(spark):
    """Positions are the rightmost least hashes of each window of three grams."""
    words = [random.Random(5).choice("abc") for _ in range(40)]
    row = spark.createDataFrame([(" ".join(words),)], "text string")
    hashes = F.transform(
        F.sequence(F.lit(0), F.lit(38)), lambda i: F.xxhash64(*(F.xxhash64(F.get(F.split("text", " "), i + n)) for n in (0, 1)))
    )
    found, grams = row.select(winnowing.fingerprint(F.col("text"), 2, 3), hashes).first()
    expected = []
    for start in range(len(grams) - 2):
        at = min(range(start, start + 3), key=lambda i: (grams[i], -i))
        if at not in expected:
            expected.append(at)
    assert [(entry.hash, entry.position) for entry in found] == [(grams[i], i) for i in expected]


@pytest.mark.parametrize("count", [1, 2, 700])
def test_edited_copies(spark, monkeypatch, count):
    monkeypatch.setattr(winnowing, "GROUP_ROWS", 50)
    chance = random.Random(count)
    texts = {n * n: " ".join(chance.choices(["ä", "bb", "ccc", "\n"], k=chance.randrange(60))) for n in range(count)}
    rows = [(doc_id, text or None, "x") for doc_id, text in texts.items()]
    found = winnowing.edited_likeness(spark.createDataFrame(rows, "doc_id int, text string, next string")).collect()
    assert len(found) == count
    ids = sorted(texts)
    for row in found:
        text, after = texts[row.doc_id], texts[ids[(ids.index(row.doc_id) + 1) % count]]
        half = len(text) // 2
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    prints = {row.doc_id: row.fingerprint for row in found}
    assert all(prints[a] == prints[b] for a in ids[:40] for b in ids[:40] if texts[a] == texts[b])


def test_odd_rows(spark):
    rows = [(None, "a b"), (1, None), (1, None), (2, ""), (2, "a b")]
    found = winnowing.edited_likeness(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 5 and len({row.fingerprint for row in found}) == 2
    assert winnowing.edited_likeness(spark.createDataFrame([], "doc_id long, text string")).count() == 0
