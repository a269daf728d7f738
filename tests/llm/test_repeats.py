"""Repeated passages against a loop over all substrings. All texts are made up."""

import random

import pytest

from tessera.llm import repeats


def by_loops(rows, length, keep_first):
    """Rows must be in order of doc_id."""
    seen = {}
    for number, (_, text) in enumerate(rows):
        for start in range(len(text) - length + 1):
            seen.setdefault(text[start : start + length], []).append((number, start))
    gone = [bytearray(len(text)) for _, text in rows]
    for places in seen.values():
        for number, start in places[keep_first:] if len(places) > 1 else []:
            gone[number][start : start + length] = b"\1" * length
    return {doc_id: bytes(b for b, g in zip(text, marks) if not g) for (doc_id, text), marks in zip(rows, gone)}


def made_up(seed):
    chance = random.Random(seed)
    letters = "abcdefgh \né世"
    passages = ["".join(chance.choices(letters, k=chance.randrange(30, 120))) for _ in range(6)]
    passages += ["a" * 70, "ab" * 50, "line one\n" * 12]
    rows = [(0, ""), (1, None), (2, "short")]
    for doc_id in range(3, 70):
        parts = []
        for _ in range(chance.randrange(5)):
            passage = chance.choice(passages)
            if chance.random() < 0.5:  # an edited copy
                at = chance.randrange(len(passage))
                passage = passage[:at] + chance.choice(letters) + passage[at + chance.randrange(2) :]
            parts += [passage, "".join(chance.choices(letters, k=chance.randrange(60)))]
        rows.append((doc_id, "".join(parts)))
    return rows + [(70, rows[40][1]), (71, rows[40][1])]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("length, together", [(40, 400), (33, 5)])
def test_equals_all_substrings(spark, monkeypatch, length, together, keep_first):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    rows = made_up(length)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = repeats.without_repeats(df, length, keep_first).collect()
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = by_loops(texts, length, keep_first)
    assert {row.doc_id: bytes(row.kept) for row in found} == expected
    for row in found:
        assert row.n_bytes == len(dict(texts)[row.doc_id])
        assert row.n_bytes - len(row.kept) == sum(span.stop - span.start for span in row.spans)


def test_longest_previous_matches_a_loop():
    text = "abracadabra abracadabra cad"
    order = sorted(range(len(text)), key=lambda at: text[at:])

    def shared(a, b):
        return next((n for n, (x, y) in enumerate(zip(text[a:], text[b:])) if x != y), len(text) - max(a, b))

    common = [0] + [shared(a, b) for a, b in zip(order, order[1:])]
    longest, source = repeats.longest_previous(order, common)
    for at, length, other in zip(order, longest, source):
        assert length == max((shared(at, earlier) for earlier in range(at)), default=0)
        assert length == 0 or order[other] < at and shared(at, order[other]) == length


def test_odd_rows(spark):
    same = "the same text in every row, long enough to count"
    rows = [(None, same, 1), (5, same, 1), (5, same, 1), (5, None, 1)]
    schema = "doc_id long, text string, key int"
    found = repeats.without_repeats(spark.createDataFrame(rows, schema), 30).collect()
    assert sorted((row.doc_id or 0, bytes(row.kept).decode()) for row in found)[:1] == [(0, same)] and len(found) == 4
    assert repeats.without_repeats(spark.createDataFrame([], schema), 30).count() == 0


def test_long_texts_are_looked_at_in_pieces(monkeypatch):
    text = bytes(random.Random(1).choices(b"abc", k=5000))
    whole = repeats.runs_of_starts(text, 40)
    monkeypatch.setattr(repeats, "PIECE", 1024)
    first, starts, anchors = repeats.runs_of_starts(text, 40)
    assert starts.sum() == 5000 - 39 and set(whole[2]) == set(anchors) and (first[1:] == (first + starts)[:-1]).all()
