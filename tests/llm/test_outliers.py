import random
import re
from collections import Counter

import pytest

from tessera.llm import outliers


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + n for i, window in enumerate(windows) if seen[window] > 1 for n in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_statistics(spark):
    chance = random.Random(3)
    texts = ["", " \t\n", "a", "a b", "a a a", "a a a a", "x\n\n x\nx\n", "ä#ö 😀 <b>|$\x1c", "\x0b lead ing "]
    texts += ["".join(chance.choices(["a", "b", "c", " ", " ", "\n", "&"], k=chance.randrange(200))) for _ in range(60)]
    rows = [(n, text, None, "s", 1) for n, text in enumerate(texts)] + [(len(texts), None, "en", None, 1)]
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, n_words int")
    for row in outliers.text_statistics(table).collect():
        expected = plain_statistics((texts + [""])[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected


@pytest.fixture
def documents(spark):
    """Regular texts of two languages in sources of their own; every tenth is full of symbols."""
    chance = random.Random(8)

    def text(n):
        words = ["".join(chance.choices("abcdefgh", k=chance.randrange(2, 9 + 4 * (n % 2)))) for _ in range(80 + n % 50)]
        return " ".join(f"{word}%%%" if n % 10 == 0 else word for word in words)

    rows = [(n, text(n), ("en", "de")[n % 2], None if n % 3 else f"s{n % 2}") for n in range(700)]
    rows += [(1000, None, None, None), (1001, "too short", "en", "s0"), (1002, "same three words " * 40, "en", "s0")]
    rows += [rows[1]] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_only_irregular_documents_are_rejected(documents):
    found = outliers.reject_outliers(documents).collect()
    assert len(found) == 705
    for row in found:
        assert row.base_failed == (row.doc_id >= 1000)
        assert row.kept == (row.doc_id < 1000 and row.doc_id % 10 != 0), row


def test_tiny_and_empty_tables(documents):
    assert outliers.reject_outliers(documents.limit(0)).count() == 0
    assert outliers.reject_outliers(documents.limit(1)).first().kept


def test_a_third_of_repeated_lines_is_irregular(spark):
    chance = random.Random(5)

    def lines(count):
        return [" ".join("".join(chance.choices("abcdefgh", k=chance.randrange(4, 9))) for _ in range(2)) for _ in range(count)]

    repeating = lines(28)
    texts = ["\n".join(lines(40)) for _ in range(300)] + ["\n".join(repeating + repeating[:24:2])]
    rows = [(n, text, "en", "s") for n, text in enumerate(texts)]
    found = outliers.reject_outliers(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    by_id = {row.doc_id: row for row in found.collect()}
    assert not by_id[300].base_failed and not by_id[300].kept
    assert sum(row.kept for row in by_id.values()) > 290
