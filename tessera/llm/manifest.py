"""A Merkle manifest: one hash that vouches for every document, and a proof per document.

Documents are leaves, in order within their source. Three neighbours at a time are hashed
into one node until one is left, the source's root; the sources' roots, in order, are hashed
the same way into the root of the dataset. Whoever knows that root can check any single
document with the hashes beside its way up.

The digits of a leaf's number to base three say where it sits at each level. Grouping them
away one by one nests each node's children inside it, so after a few levels one row holds a
whole block of the tree, and unfolding it gives all of its proofs without a join. The blocks'
roots are the leaves of the next, far smaller tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import numbered
from tessera.tables import stored

#: Nodes that are hashed together, and the levels that one block spans.
ARITY, LEVELS = 3, 6
BLOCK = ARITY**LEVELS


def leaf(*fields: Column) -> Column:
    """The hash of a row: of each field its length in bytes and its text, or ``-`` for null."""

    def written(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def _joined(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda node: node["hash"]), "")


def _blocks(nodes: DataFrame, scope: list[str]) -> DataFrame:
    """One row per block of ``nodes`` (``scope, number, size, hash, item``): its root ``hash``
    and ``inside``, the nodes nested level by level.

    A node that is alone in its scope is a root already and passes through unchanged."""
    digits = [f"digit{level}" for level in range(LEVELS)]
    split = [(F.floor(F.col("number") / ARITY**level) % ARITY).alias(digit) for level, digit in enumerate(digits)]
    block = F.floor(F.col("number") / BLOCK).alias("block")
    rows = nodes.select(*scope, "size", block, *split, "hash", F.col("item").alias("inside"))
    keys = [*scope, "size", "block"]
    rows = rows.repartition(*keys)
    for level, digit in enumerate(digits):
        child = F.struct(digit, "hash", "inside")
        rows = rows.groupBy(*keys, *digits[level + 1 :]).agg(F.sort_array(F.collect_list(child)).alias("inside"))
        several = F.col("size") > ARITY**level
        rows = rows.withColumn("hash", F.when(several, F.sha2(_joined(F.col("inside")), 256)).otherwise(F.col("inside")[0]["hash"]))
    return rows


def _proofs(inside: Column, size: Column, above: Column, level: int) -> Column:
    """Every item nested in a block, each with the hashes beside its path from leaf to root."""

    def beside(at: Column) -> Column:
        left, right = F.slice(inside, 1, at), F.slice(inside, at + 2, ARITY)
        pair = F.struct(_joined(left).alias("left"), _joined(right).alias("right"))
        return F.when(size > ARITY ** (level - 1), F.array(pair)).otherwise(F.array().cast("array<struct<left:string,right:string>>"))

    def below(child: Column, at: Column) -> Column:
        path = F.concat(beside(at), above)
        if level == 1:
            return F.array(F.struct(child["inside"].alias("item"), path.alias("path")))
        return _proofs(child["inside"], size, path, level - 1)

    return F.flatten(F.transform(inside, below))


def _same(one: DataFrame, other: DataFrame, names: list[str]) -> Column:
    condition = F.lit(True)
    for name in names:
        condition &= one[name].eqNullSafe(other[name])
    return condition


def _climb(nodes: DataFrame, scope: list[str]) -> DataFrame:
    """``scope, root, size, inside, path``: the blocks of ``nodes``, each with the root of its
    scope's tree and the path from the block up to it."""
    blocks = stored(_blocks(nodes, scope), "manifest-blocks")
    largest = blocks.agg(F.max("size")).first()[0] or 0
    if largest <= BLOCK:
        none = F.array().cast("array<struct<left:string,right:string>>")
        return blocks.select(*scope, F.col("hash").alias("root"), "size", "inside", none.alias("path"))
    upper = blocks.select(
        *scope, F.col("block").alias("number"), F.ceil(F.col("size") / BLOCK).alias("size"), "hash", F.col("block").alias("item")
    )
    upper = _unfold(_climb(upper, scope), [*scope, "root"]).withColumnRenamed("item", "block")
    joined = blocks.join(upper, _same(blocks, upper, [*scope, "block"]))
    return joined.select(*(blocks[name] for name in scope), "root", "size", "inside", "path")


def _unfold(blocks: DataFrame, keep: list[str]) -> DataFrame:
    return blocks.select(*keep, F.inline(_proofs(F.col("inside"), F.col("size"), F.col("path"), LEVELS)))


def prove(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``source, doc_id, leaf`` and any others) with ``subroot``, ``root`` and ``path``.

    ``path`` lists, from the leaf upwards, the joined hashes on the ``left`` and on the
    ``right`` of the way to the root. Leaves ascend by ``doc_id``, null first, then by hash;
    a null source is a source like any other and comes first. A source with one document
    has that leaf as its subroot. No leaves give no rows."""
    carried = F.struct(*(name for name in leaves.columns if name != "source"))
    # written first, because putting rows in order reads them twice
    leaves = stored(leaves.select("source", "doc_id", "leaf", carried.alias("item")), "manifest-leaves")
    nodes = numbered(leaves, ["source"], ["doc_id", "leaf"])
    blocks = _climb(nodes.select("source", "number", "size", F.col("leaf").alias("hash"), "item"), ["source"])
    blocks = blocks.withColumnRenamed("root", "subroot").withColumnRenamed("path", "to_subroot")

    sources = numbered(blocks.select("source", "subroot").distinct(), [], ["source"])
    sources = _climb(sources.select("number", "size", F.col("subroot").alias("hash"), F.struct("source").alias("item")), [])
    sources = _unfold(sources, ["root"]).select(F.col("item.source").alias("source"), "root", F.col("path").alias("to_root"))
    joined = blocks.join(sources, _same(blocks, sources, ["source"]))
    whole = joined.select(blocks["source"], "subroot", "root", "size", "inside", F.concat("to_subroot", "to_root").alias("path"))
    return _unfold(whole, ["source", "subroot", "root"]).select("source", "item.*", "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the hashes beside its path lead to."""
    return F.aggregate(path, leaf, lambda node, pair: F.sha2(F.concat(pair["left"], node, pair["right"]), 256))


def proof_digest(path: Column) -> Column:
    """One hash of all hashes beside a path, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda pair: F.concat(pair["left"], pair["right"])), ""), 256)
