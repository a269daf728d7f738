import random

import pytest

from tessera.llm import licenses

FILLER = "plain words that say nothing about terms of use at all and go on for a while "


@pytest.mark.parametrize("before", range(0, 40, 3))
def test_every_notice_is_found_wherever_it_stands(spark, before):
    rows = [
        (n, f"{' '.join(['word'] * before)} {text.upper()}\n{FILLER * 3}", "x")
        for n, text in enumerate(licenses.TEMPLATES.values())
    ]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id int, text string, license string")).collect()
    assert {(n, name) for n, name in enumerate(licenses.TEMPLATES)} <= {(row.doc_id, row.license) for row in found}


def test_altered_notices(spark):
    permission = licenses.TEMPLATES["mit-permission"].split()
    changed = " ".join("other" if n in (20, 60) else word for n, word in enumerate(permission))
    half = " ".join(permission[: len(permission) // 2])
    rows = [(1, FILLER + changed + FILLER), (2, half), (3, None), (4, ""), (5, FILLER), (6, "mit license"), (None, "x")]
    found = licenses.find_licenses(spark.createDataFrame(rows + rows, "doc_id long, text string")).collect()
    assert [(row.doc_id, row.license) for row in found] == [(1, "mit-permission")]
    assert 0.8 <= found[0].containment < 1


def test_empty_table(spark):
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_common_licenses_and_short_notices(spark):
    # The texts are made up for the test.
    expected = {
        "Copyright 2020 Some Body. All rights reserved.": {"all-rights-reserved-notice"},
        "All rights reserved": {"all-rights-reserved-notice"},
        "Use it under the BSD license or not": {"bsd-notice"},
        "This page is shared under CC BY-SA 3.0 by us": {"cc-by-sa-3.0-notice"},
        "This work is licensed under the GNU General Public License, version 2.": {"gpl-2.0-notice"},
        "All rights are reserved": set(),
        licenses.TEMPLATES["bsd-3-clause-text"]: {"bsd-3-clause-text"},
        licenses.TEMPLATES["bsd-2-clause-text"]: {"bsd-2-clause-text"},
    }
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(expected)), "doc_id int, text string")).collect()
    by_text = [{row.license for row in found if row.doc_id == n} for n in range(len(expected))]
    assert by_text == list(expected.values())


def test_any_part_of_a_long_license_is_found(spark):
    text = licenses.TEMPLATES["gpl-3.0-text"].split()
    rows = [(1, " ".join(text[-1500:])), (2, " ".join(text[2000:2600])), (3, " ".join(text[3000:3060]))]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {row.doc_id for row in found if row.license == "gpl-3.0-text"} == {1, 2}


def test_retrieval_and_containment_against_all_shingles(spark):
    """Altered copies of made-up notices: those that hold 80% of the shingles are retrieved."""
    chance = random.Random(7)
    vocabulary = [f"w{n}" for n in range(400)]
    templates = {f"t{n}": " ".join(chance.choices(vocabulary, k=chance.choice([3, 6, 9, 20, 60]))) for n in range(40)}
    texts = {}
    for doc_id in range(400):
        words = templates[f"t{doc_id % 40}"].split()
        for _ in range(chance.randrange(1 + len(words) // 12)):
            words[chance.randrange(len(words))] = "other"
        texts[doc_id] = " ".join(chance.choices(vocabulary, k=5) + words + chance.choices(vocabulary, k=5))

    def shingles(text, length):
        words = text.split()
        return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}

    expected = {}
    for doc_id, text in texts.items():
        for name, template in templates.items():
            length = min(5, len(template.split()))
            own = shingles(template, length)
            share = len(own & shingles(text, length)) / len(own)
            if share >= 0.8:
                expected[doc_id, name] = share
    found = licenses.find_licenses(spark.createDataFrame(list(texts.items()), "doc_id int, text string"), templates).collect()
    found = {(row.doc_id, row.license): row.containment for row in found}
    assert found.keys() <= expected.keys() and all(found[key] == pytest.approx(expected[key]) for key in found)
    assert len(found) >= 0.99 * len(expected) > 250
