"""Exact Jaccard similarity join of documents on their word n-grams.

Sets are told apart by size, as different ways of finding partners are cheap for them:

* *Small sets.* Partners share a number of shingles that follows from their sizes, so all
  subsets of that size are looked up as a whole. They never match by chance.
* *Large sets.* The shingles are dealt into more parts than a partner can differ in, so at
  least one part is the same in both. Each set is entered in an inverted list per part.

The boundary is chosen by cost: the lists that small sets would share are measured, and the
subsets are counted. Documents that meet in a list form clusters, which are compared exactly,
block by block. Shingles that many documents hold, such as those of a common notice, say little,
so the parts that hold the most of the others are looked up first. Where only the groups are asked for, a cluster is first compared with one
block of its own, and then only what that leaves apart; so a large group of near copies
costs in proportion to its size."""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.rows import per_text
from tessera.llm.words import ASCII_LOWER, Memo, find_words
from tessera.tables import stored

#: Most subsets that a set may be looked up by, whatever its lists would cost.
MOST_SUBSETS = 1000
#: Shingles from which on a set always counts as large.
LARGE = 64
#: Keys that a task holds at a time while it lists those of small sets.
KEYS_AT_ONCE = 200_000
#: Ratio of the sizes that share one way of dealing shingles into parts.
CLASS_WIDTH = 1.25
#: Share of parts beyond the necessary ones, so that each set can skip its least telling parts.
SPARE_PARTS = 0.3
#: Ways to deal shingles anew when too many parts stay empty.
DEALS = 8
#: Documents of a cluster that are compared in one task with as many others.
BLOCK = 256
#: About how many documents are searched for common shingles, how many of them must hold one,
#: and the most that are kept. They only decide which parts are preferred, never what is found.
SEARCHED, COMMON, MOST_COMMON = 5000, 3, 50_000

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD[0]
    return x ^ (x >> np.uint64(29))


class Shingles:
    """The distinct hashed word n-grams of a text; of a shorter text, all its words as one."""

    def __init__(self, words: int):
        self.words = words
        self.codes = Memo(lambda word: xxhash.xxh3_64_intdigest(word.translate(ASCII_LOWER)))

    def __call__(self, text: str) -> np.ndarray:
        found = find_words(text)
        codes = np.fromiter(map(self.codes.__getitem__, found), np.uint64, len(found))
        if not len(codes):
            return codes
        size = min(self.words, len(codes))
        mixed = np.full(len(codes) - size + 1, size, np.uint64)
        for start in range(size):
            mixed = _mix(mixed) + codes[start : start + len(mixed)]
        return np.unique(_mix(mixed))


@lru_cache(maxsize=2)
def _shingles(words: int) -> Shingles:
    """One :class:`Shingles` for all groups that a worker compares, as it remembers words."""
    return Shingles(words)


def common_shingles(documents: DataFrame, words: int) -> np.ndarray:
    """Shingles that several of a few thousand different texts hold, in order."""

    def make():
        shingles = Shingles(words)
        return lambda text: (shingles(text).view(np.int64),)

    every = documents.count() // SEARCHED + 1
    texts = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("text").distinct()
    held = per_text(texts, "shingles array<long>", make).select(F.explode("shingles").alias("shingle"))
    often = held.groupBy("shingle").count().where(F.col("count") >= COMMON).orderBy(F.desc("count"), "shingle")
    found = [row.shingle for row in often.limit(MOST_COMMON).collect()]
    return np.sort(np.array(found, np.int64).view(np.uint64))


@lru_cache(maxsize=256)
def _choices(size: int, left_out: int) -> np.ndarray:
    """Every choice of ``left_out`` places among ``size``, one per row."""
    return np.array(list(combinations(range(size), left_out)), np.int64)


class Lookups:
    """The keys under which a set of shingles meets every set at least ``percent`` alike.

    Sizes fall into classes. Two partners meet under the class of the smaller one, either by
    a subset or by a part that they share; only the first ``contested`` classes have so few
    subsets that these can be worth listing. ``common`` lists shingles, in order, that say
    little about a set; all sets must be looked up with the same ones."""

    def __init__(self, percent: int, common: np.ndarray | None = None):
        self.percent = percent
        self.common = np.zeros(0, np.uint64) if common is None else common
        self.classes, self.contested = [(1, 1)], 0
        while self.classes[-1][1] < LARGE and self._most_subsets(*self.classes[-1]) <= MOST_SUBSETS:
            self.contested += 1
            self.classes.append(self._after(self.classes[-1]))
        #: Largest set that can have a partner in a contested class.
        self.small = self._largest(self.classes[self.contested - 1][1]) if self.contested else 0

    def _after(self, sizes: tuple[int, int]) -> tuple[int, int]:
        low = sizes[1] + 1
        return low, math.floor(low * CLASS_WIDTH)

    def _largest(self, size: int) -> int:
        """The most shingles that a partner of a set of ``size`` can have."""
        return size * 100 // self.percent

    def _differ(self, a: int, b: int) -> int:
        """The most shingles in only one of two partners of these sizes."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)

    def _shared(self, size: int, low: int, high: int) -> list[int]:
        """How many shingles a set of ``size`` shares at least with its partners, where the
        smaller of the two has between ``low`` and ``high``."""
        pairs = [(size, b) for b in range(size, self._largest(size) + 1)] if low <= size <= high else []
        pairs += [(a, size) for a in range(low, min(high, size - 1) + 1) if self._largest(a) >= size]
        return sorted({-(-self.percent * (a + b) // (100 + self.percent)) for a, b in pairs})

    def subset_count(self, size: int, number: int) -> int:
        """The subsets by which a set of ``size`` is looked up under a class."""
        return sum(math.comb(size, shared) for shared in self._shared(size, *self.classes[number]))

    def _most_subsets(self, low: int, high: int) -> int:
        sizes = range(low, self._largest(high) + 1)
        return max(sum(math.comb(size, shared) for shared in self._shared(size, low, high)) for size in sizes)

    def by_subsets(self, shingles: np.ndarray, number: int) -> np.ndarray:
        """Keys of the set's subsets under a contested class."""
        size, found = len(shingles), [shingles[:0]]
        for shared in self._shared(size, *self.classes[number]):
            left_out = shingles[_choices(size, size - shared)].sum(axis=1, dtype=np.uint64)
            found.append(_mix(shingles.sum(dtype=np.uint64) - left_out))
        return np.concatenate(found)

    def by_parts(self, shingles: np.ndarray, number: int) -> np.ndarray:
        """Keys of the set's parts under a contested class."""
        low, high = self.classes[number]
        if not low <= len(shingles) <= self._largest(high):
            return shingles[:0]
        return self._parts(shingles, self._differ(high, self._largest(high)) + 1, number)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        """Keys of the set's parts under all classes beyond the contested ones."""
        size, found = len(shingles), [shingles[:0]]
        number, sizes = self.contested, self.classes[self.contested]
        while sizes[0] <= size:
            if size <= (largest := self._largest(sizes[1])):
                found.append(self._parts(shingles, self._differ(sizes[1], largest) + 1, number))
            number, sizes = number + 1, self._after(sizes)
        return np.concatenate(found)

    def _parts(self, shingles: np.ndarray, needed: int, scheme: int) -> np.ndarray:
        """Keys of the ``needed`` parts with the most shingles that aren't common. Partners share
        more parts than are skipped, and rank those they share alike, so the best of them is
        kept by both.

        An empty part is alike in unrelated sets. Where one would be kept, the shingles are
        dealt anew instead; partners that share nothing but empty parts both do so."""
        count, found = needed + math.ceil(SPARE_PARTS * needed), []
        telling = self.common[np.searchsorted(self.common[:-1], shingles)] != shingles if len(self.common) else slice(None)
        for deal in range(DEALS):
            part = (_mix(shingles + np.uint64(deal)) * _ODD[1] >> np.uint64(33)) % np.uint64(count)
            part = part.astype(np.int64)
            sums = np.zeros(count, np.uint64)
            np.add.at(sums, part, shingles)
            salt = np.uint64(scheme * DEALS + deal)
            keys = _mix(_mix(sums + np.arange(count, dtype=np.uint64) * _ODD[2]) + salt)
            sizes = np.bincount(part, minlength=count)
            kept = np.lexsort((keys, -sizes, -np.bincount(part[telling], minlength=count)))[:needed]
            full = kept[sizes[kept] > 0]
            found.append(keys[full])
            if len(full) == needed:
                return np.concatenate(found)
        return np.concatenate([*found, keys[kept]])


def _batch(nodes: list, classes: list, keys: list) -> pa.RecordBatch:
    columns = [pa.array(np.concatenate(values)) for values in (nodes, classes, keys)]
    return pa.RecordBatch.from_arrays(columns, names=["node", "class", "key"])


def _small_keys(small: DataFrame, percent: int, ways: list[str], common: np.ndarray | None = None) -> DataFrame:
    """``node, class, key`` for small sets (``node, few``): per contested class the keys that
    the method of :class:`Lookups` named in ``ways`` gives."""

    def run(batches):
        lookups = Lookups(percent, common)
        for batch in batches:
            nodes, classes, found, held = [], [], [], 0
            for node, few in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                shingles = np.array(few, np.int64).view(np.uint64)
                for number, way in enumerate(ways):
                    keys = getattr(lookups, way)(shingles, number)
                    if len(keys):
                        nodes.append(np.full(len(keys), node, np.int64))
                        classes.append(np.full(len(keys), number, np.int32))
                        found.append(keys.view(np.int64))
                        held += len(keys)
                if held >= KEYS_AT_ONCE:
                    yield _batch(nodes, classes, found)
                    nodes, classes, found, held = [], [], [], 0
            if held:
                yield _batch(nodes, classes, found)

    return small.select("node", "few").mapInArrow(run, "node long, class int, key long")


def cheapest_boundary(small: DataFrame, percent: int, common: np.ndarray | None = None) -> int:
    """Number of size classes, from the smallest on, whose sets are better looked up by subsets.

    An entry costs as much as comparing two sets. Subsets cost their entries; parts cost
    theirs and a comparison for every two sets in a list."""
    lookups = Lookups(percent)
    lists = _small_keys(small, percent, ["by_parts"] * lookups.contested, common).groupBy("class", "key").count()
    by_class = lists.groupBy("class").agg(F.sum(F.col("count") + F.col("count") * (F.col("count") - 1.0) / 2))
    parts = dict(by_class.collect())  # one row per class
    sizes = small.groupBy(F.size("few")).count().collect()  # one row per small size
    boundary, saved, best = 0, 0.0, 0.0
    for number in range(lookups.contested):
        saved += parts.get(number, 0.0) - sum(n * lookups.subset_count(size, number) for size, n in sizes)
        if saved >= best:
            boundary, best = number + 1, saved
    return boundary


#: What a document brings to a comparison, besides the number of its copies.
SIDE = ["node", "block", "own_key", "text"]


def _compare(percent: int, words: int):
    """Compares the documents of one block, or those of two blocks with each other, and
    gives those that are linked."""

    def run(key, table):
        first, second = key[1].as_py(), key[2].as_py()
        shingles, sets = _shingles(words), {}
        for at, (node, block, own_key, text) in enumerate(zip(*(table[name].to_pylist() for name in SIDE), strict=True)):
            # an id may repeat, with the same text or with others
            if (node, block, own_key) not in sets and xxhash.xxh3_128_digest((found := shingles(text)).tobytes()) == own_key:
                sets[node, block, own_key] = at, found
        table, sets = table.take([at for at, _ in sets.values()]), [found for _, found in sets.values()]
        nodes, copies, block = (table[name].to_numpy() for name in ("node", "copies", "block"))
        sizes = np.array([len(found) for found in sets])
        owner = np.repeat(np.arange(len(nodes)), sizes)
        column = np.unique(np.concatenate(sets), return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        shared = np.zeros((len(nodes), len(nodes)), np.float32)
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
            start, end = np.searchsorted(column, (low, low + 8192))
            held = np.zeros((len(nodes), 8192), np.float32)
            held[owner[start:end], column[start:end] - low] = 1
            shared += held @ held.T
        union = sizes[:, None] + sizes[None, :] - shared
        linked = (100 * shared >= percent * union) & (nodes[:, None] != nodes[None, :])
        if first != second:
            linked &= block[:, None] != block[None, :]
        label = nodes.copy()
        while True:
            least = np.minimum(label, np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (least == label).all():
                break
            label = least
        links = linked @ copies
        return pa.table({"a": nodes, "b": label, "links": links}).filter(pa.array(links > 0))

    return run


def _blocks(rows: DataFrame, count: str) -> DataFrame:
    """``rows`` with a ``block`` out of as many as ``count`` says."""
    return rows.withColumn("block", F.pmod(F.xxhash64("node"), F.col(count)))


def _links(cells: DataFrame, percent: int, words: int) -> DataFrame:
    """``a, b, links`` from texts dealt to cells: the blocks ``low`` and ``high`` of a cluster."""
    grouped = cells.select("component", "low", "high", "copies", *SIDE).groupBy("component", "low", "high")
    return stored(grouped.applyInArrow(_compare(percent, words), "a long, b long, links long"), "jaccard")


def _all_links(texts: DataFrame, members: DataFrame, percent: int, words: int) -> DataFrame:
    """Compares every block of a cluster with every other, which counts each set's links."""
    cells = _blocks(texts.join(members, "node"), "blocks").withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    return _links(cells.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}), percent, words)


def _joining_links(texts: DataFrame, members: DataFrame, lists: DataFrame, percent: int, words: int) -> DataFrame:
    """Enough links to connect all that are connected.

    Every set is compared with the first block of its cluster. What this connects needs no
    more comparisons inside; so of the sets that still share a list (``key, node``) with
    another group, all but those of the cluster's largest group are compared with all."""
    others = F.when(F.col("block") == 0, F.expr("sequence(0L, blocks - 1)")).otherwise(F.array("block"))
    cells = _blocks(texts.join(members, "node"), "blocks").withColumn("high", F.explode(others))
    links = _links(cells.withColumn("low", F.lit(0)), percent, words)
    large = members.where("blocks > 1").select("node", "component").distinct()
    groups = connected_components(links.select("a", "b")).withColumnRenamed("component", "group")
    group = F.coalesce("group", "node").alias("group")
    grouped = stored(lists.join(large, "node").join(groups, "node", "left").select("key", "component", "node", group), "jaccard")
    apart = grouped.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    open_sets = stored(grouped.join(apart, "key", "left_semi").drop("key").distinct(), "jaccard")
    if open_sets.isEmpty():
        return links
    sizes = open_sets.groupBy("component", "group").count()
    sizes = sizes.groupBy("component").agg(
        F.max_by("group", F.struct("count", "group")).alias("largest"),
        F.ceil(F.sum("count") / BLOCK).alias("all_blocks"),
        F.ceil((F.sum("count") - F.max("count")) / BLOCK).alias("late_blocks"),
    )
    rows = texts.join(members.join(open_sets.select("node", "group"), "node").join(sizes, "component"), "node")
    late = _blocks(rows.where("group <> largest"), "late_blocks").withColumnRenamed("block", "low")
    late = late.withColumns({"high": F.explode(F.expr("sequence(1L, all_blocks)")), "block": F.lit(0)})
    every = _blocks(rows, "all_blocks").withColumn("high", F.col("block") + 1)
    every = every.withColumns({"low": F.explode(F.expr("sequence(0L, late_blocks - 1)")), "block": F.lit(1)})
    # the sides of a cell are told apart by ``block``; -1 keeps its two numbers different
    both = late.unionByName(every).withColumn("high", -F.col("high"))
    return links.unionByName(_links(both, percent, words))


def similar_documents(documents: DataFrame, percent: int = 80, words: int = 5, count_links: bool = False) -> DataFrame:
    """Groups ``documents`` (``doc_id, text``) whose shingle sets are at least ``percent`` alike.

    Per row: ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ``doc_id`` that
    links lead to). With ``count_links`` also ``n_links`` (documents directly linked), for
    which all near copies in a group must be compared with each other. Words are split at
    ASCII white space and A-Z lower-cased; sizes and overlaps are exact.

    A null text or one without words has no shingles and no links. Rows that repeat a
    ``doc_id`` stay, and count as one document where links are followed. An empty table
    gives an empty table; other columns are ignored."""
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    common = common_shingles(documents, words)

    def sign():
        shingles, lookups = Shingles(words), Lookups(percent, common)

        def one(text: str) -> tuple:
            found = shingles(text)
            few = found.view(np.int64) if len(found) <= lookups.small else None
            return len(found), xxhash.xxh3_128_digest(found.tobytes()), lookups(found).view(np.int64), few

        return one

    columns = "n_shingles long, set_key binary, keys array<long>, few array<long>"
    signed = stored(per_text(documents, columns, sign), "jaccard")
    classes = (
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first(F.struct("keys", "few")).alias("found"))
    )
    small = stored(classes.select("node", "found.few").where("few is not null"), "jaccard")
    boundary = cheapest_boundary(small, percent, common)
    ways = ["by_subsets" if number < boundary else "by_parts" for number in range(Lookups(percent).contested)]
    entries = classes.select("node", F.explode("found.keys").alias("key"))
    # dealt by key once: both the summary of the lists and the look-up in them use that
    entries = entries.unionByName(_small_keys(small, percent, ways, common).select("node", "key")).repartition("key")
    lists = entries.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    shared = stored(entries.join(lists.select("key", "first"), "key"), "jaccard")
    clusters = connected_components(shared.select(F.col("node").alias("a"), F.col("first").alias("b")))

    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = clusters.join(sizes, "component")
    members = stored(members.join(classes.select("node", "copies", F.col("set_key").alias("own_key")), "node"), "jaccard")

    texts = documents.withColumnRenamed("doc_id", "node")
    if count_links:
        links = _all_links(texts, members, percent, words)
    else:
        links = _joining_links(texts, members, shared.select("key", "node"), percent, words)

    groups = connected_components(links.select("a", "b"))
    grouped = classes.select("set_key", "node", "copies").join(groups, "node", "left")
    found = {"component": F.coalesce("component", "node")}
    if count_links:
        degrees = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
        grouped = grouped.join(degrees, "node", "left")
        found["links"] = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    grouped = grouped.select("set_key", *(column.alias(name) for name, column in found.items()))
    joined = signed.drop("keys", "few").join(grouped, "set_key", "left")
    n_links = [F.coalesce("links", F.lit(0)).alias("n_links")] if count_links else []
    return joined.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), *n_links)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, and how many
    documents each is linked with."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"), percent=90, words=3, count_links=True)
