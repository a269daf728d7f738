import random

import pytest

from tessera.llm import jaccard
from tessera.llm.components import connected_components


def brute_force(rows, percent, words):
    """Per doc_id: set size, smallest reachable doc_id and number of direct links."""
    sets = {}
    for doc_id, text in rows:
        found = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        size = min(words, len(found))
        sets[doc_id] = {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set()
    group = {doc_id: doc_id for doc_id in sets}
    links = dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((group[a], group[b]))
                group = {key: low if value == high else value for key, value in group.items()}
    return {doc_id: (len(sets[doc_id]), group[doc_id], links[doc_id]) for doc_id in sets}


@pytest.mark.parametrize(("percent", "words"), [(90, 3), (80, 5), (90, 1)])
def test_agrees_with_brute_force(spark, percent, words):
    chance = random.Random(percent + words)
    vocabulary = [f"w{n}" for n in range(300)]
    rows = [(0, None), (1, ""), (2, "One"), (3, "one"), (4, "one two"), (5, "one two")]
    for size in (*range(3, 45), 60, 90, 200):
        base = chance.sample(vocabulary, min(size, 300))
        for edits in (0, 0, 1, 1, 2, 3, size // 12):
            words_now = list(base)
            for _ in range(edits):
                at = chance.randrange(len(words_now))
                words_now[at : at + 1] = chance.choice([[], ["new"], [words_now[at], f"x{chance.random()}"]])
            rows.append((len(rows), " ".join(words_now)))
    documents = spark.createDataFrame([(*row, 7) for row in rows], "doc_id int, text string, keys int")
    expected = brute_force(rows, percent, words)
    found = {row[0]: tuple(row[1:]) for row in jaccard.similar_documents(documents, percent, words, count_links=True).collect()}
    assert found == expected
    found = {row[0]: tuple(row[1:]) for row in jaccard.similar_documents(documents, percent, words).collect()}
    assert found == {doc_id: row[:2] for doc_id, row in expected.items()}


def test_blocks_of_a_large_cluster(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 4)
    base = [f"w{n}" for n in range(60)]
    rows = [(n, " ".join([*base[: n % 30], f"new{n}", *base[n % 30 :]])) for n in range(30)]
    rows += [(n, " ".join(base)) for n in range(30, 35)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row[0]: tuple(row[1:]) for row in jaccard.similar_documents(documents, 90, 3, count_links=True).collect()}
    assert found == brute_force(rows, 90, 3)


def test_groups_of_a_large_cluster_that_one_block_leaves_apart(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 3)
    # each text is the last one with two words replaced, so only neighbours in the chain are linked
    words = [f"w{n}" for n in range(100)]
    rows = []
    for n in range(40):
        words[2 * n : 2 * n + 2] = [f"new{n}", f"other{n}"]
        rows.append((n, " ".join(words)))
    # another chain that shares most words with the first, but is linked with none of it
    rows += [(n + 40, text.replace("w9", "v9").replace("w8", "v8")) for n, text in rows[:20]]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    expected = {doc_id: row[:2] for doc_id, row in brute_force(rows, 90, 3).items()}
    assert len({group for _, group in expected.values()}) == 2
    found = {row[0]: tuple(row[1:]) for row in jaccard.similar_documents(documents, 90, 3).collect()}
    assert found == expected


@pytest.mark.parametrize(("percent", "words"), [(80, 5), (90, 3)])
def test_unrelated_short_texts_never_share_a_key(percent, words):
    chance = random.Random(words)
    shingles, lookups = jaccard.Shingles(words), jaccard.Lookups(percent)
    seen, shared = set(), 0
    for _ in range(3000):
        found = shingles(" ".join(f"w{chance.randrange(10**9)}" for _ in range(chance.randrange(8, 45))))
        keys = [lookups(found)]
        for number in range(lookups.contested):
            keys.append(lookups.by_parts(found, number))
        keys = {int(key) for some in keys for key in some}
        shared += len(keys & seen)
        seen |= keys
    assert shared == 0


def test_texts_that_share_a_common_notice_are_not_compared(spark, monkeypatch):
    """The made-up notice is a fifth of each text; the texts have nothing else in common."""
    chance = random.Random(3)
    notice = " ".join(f"notice{n}" for n in range(16))
    rows = [(n, notice + "".join(f" w{chance.randrange(10**9)}" for _ in range(64 + n % 9))) for n in range(600)]
    rows += [(600, rows[0][1] + " end"), (601, rows[1][1])]
    compared, links = [], jaccard._links

    def counted(cells, *rest):
        compared.append(cells.count())
        return links(cells, *rest)

    monkeypatch.setattr(jaccard, "_links", counted)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard.similar_documents(documents, 80, 5).where("component_id <> doc_id")
    assert sorted((row.doc_id, row.component_id) for row in found.collect()) == [(600, 0), (601, 1)]
    assert sum(compared) < 10


def test_boundary_follows_the_lists(spark):
    """Sets that share parts by chance are looked up by subsets; others by their fewer parts."""
    chance = random.Random(5)

    def sets(shingles):
        rows = [(n, sorted(chance.sample(range(shingles), 12))) for n in range(3000)]
        return spark.createDataFrame(rows, "node long, few array<long>")

    assert jaccard.cheapest_boundary(sets(20), 80) > jaccard.cheapest_boundary(sets(2**40), 80)


def test_empty_table(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain(spark):
    edges = [(n, n + 1) for n in range(10, 60)] + [(3, 1), (2, 3), (5, 5)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {n: 10 for n in range(10, 61)} | {1: 1, 2: 1, 3: 1}
