"""The manifest against a plain loop over lists. All documents are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def roots(hashes):
    """The root, and the hashes beside each leaf's path, bottom up."""
    beside, at = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        runs = [hashes[i : i + 3] for i in range(0, len(hashes), 3)]
        for leaf, place in enumerate(at):
            run = runs[place // 3]
            beside[leaf].append(("".join(run[: place % 3]), "".join(run[place % 3 + 1 :])))
            at[leaf] = place // 3
        hashes = [sha("".join(run)) for run in runs]
    return hashes[0], beside


@pytest.mark.parametrize("levels", [2, 6])
def test_matches_a_loop(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**levels)
    sizes = {None: 1, "a": 3, "b": 10, "ä": 2, "c": 100, "d": 28, "e": 1, "f": 9, "g": 27, "h": 4, "i": 81, "j": 5}
    rows = [(source, n * 7 - 20, f"t\n{n}" if n % 5 else None) for source, size in sizes.items() for n in range(size)]
    df = spark.createDataFrame(rows, "source string, doc_id long, text string")
    leaves = df.select("source", "doc_id", manifest.leaf(F.col("doc_id"), F.col("text")).alias("leaf"), F.lit(1).alias("path"))
    leaves = leaves.withColumnRenamed("path", "extra")
    found = {(row.source, row.doc_id): row for row in manifest.prove(leaves).select(
        "*", manifest.folded(F.col("leaf"), F.col("path")).alias("folded"), manifest.proof_digest(F.col("path")).alias("digest")).collect()}

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    trees = {}
    for source in sorted(sizes, key=lambda name: (name is not None, (name or "").encode())):
        own = sorted(row[1:] for row in rows if row[0] == source)
        trees[source] = own, *roots([sha(field(doc_id) + field(text)) for doc_id, text in own])
    root, above = roots([tree[1] for tree in trees.values()])
    assert len(found) == len(rows)
    for (source, (own, subroot, beside)), top in zip(trees.items(), above, strict=True):
        for (doc_id, _), path in zip(own, beside, strict=True):
            row = found[source, doc_id]
            assert (row.subroot, row.root, row.folded) == (subroot, root, root)
            assert [tuple(pair) for pair in row.path] == path + top
            assert row.digest == sha("".join(left + right for left, right in path + top))


def test_odd_rows(spark):
    """Repeated rows and missing ids are leaves like others; a lone leaf is the root itself."""
    rows = [(None, None, "x"), (None, None, "x"), (None, 1, "y")]
    found = manifest.prove(spark.createDataFrame(rows, "source string, doc_id long, leaf string")).collect()
    assert {(row.doc_id, row.root) for row in found} == {(None, sha("xxy")), (1, sha("xxy"))} and len(found) == 3
    one = manifest.prove(spark.createDataFrame([("s", 1, "y")], "source string, doc_id long, leaf string")).first()
    assert (one.subroot, one.root, one.path) == ("y", "y", [])
    assert manifest.prove(spark.createDataFrame([], "source string, doc_id long, leaf string")).count() == 0
