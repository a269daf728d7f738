"""Document fingerprints by winnowing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.expressions import gram_hashes, let, once, positions, words_of

#: Rows of neighbouring ids that are put in order together, and the most such groups.
GROUP_ROWS, MOST_GROUPS = 256, 1 << 20


def fingerprint(text: Column, gram: int = 3, window: int = 4) -> Column:
    """``array<struct<hash, position>>``: the least hash of every window of word grams.

    Of equal hashes in a window the rightmost counts. Any ``gram + window - 1`` words in a
    row that two texts share give both the same entry, whatever surrounds them. Positions
    count words from 0. A null, empty or blank text has one entry, like any short text."""

    def choose(hashes: Column) -> Column:
        starts = positions(F.size(hashes) - (window - 1))
        least = F.transform(starts, lambda i: F.least(*(F.get(hashes, i + n) for n in range(window)), F.get(hashes, i)))

        def rightmost(low: Column, i: Column) -> Column:
            return F.coalesce(*(F.when(F.get(hashes, i + n) == low, i + n) for n in reversed(range(window))))

        chosen = F.array_distinct(F.transform(least, rightmost))
        return F.transform(chosen, lambda i: F.struct(F.get(hashes, i).alias("hash"), i.alias("position")))

    return let(gram_hashes(words_of(text), gram), choose)


def likeness(one: Column, other: Column) -> Column:
    """Share of the distinct hashes in either fingerprint that are in both, from 0 to 1."""
    a, b = one["hash"], other["hash"]
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def digest(fingerprint: Column) -> Column:
    """A fingerprint as short text: equal fingerprints have equal digests."""
    return F.lower(F.concat(*(F.lpad(F.hex(F.xxhash64(F.lit(n), fingerprint)), 16, "0") for n in range(2))))


def in_order(documents: DataFrame) -> DataFrame:
    """``documents`` (``doc_id, text``) dealt out so that each group holds neighbouring ids.

    Every group ends with a copy of the next group's first document, marked ``next_group``
    (the last group's with the very first document), so that each document finds its
    successor in its own group. Ids within a group are distinct numbers of a fixed range,
    which bounds its size. Rows without an id come first."""
    low, high, rows = documents.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    groups = min(max(rows // GROUP_ROWS, 1), MOST_GROUPS)
    width = ((high or 0) - (low or 0)) // groups + 1
    group = F.coalesce(F.floor((F.col("doc_id") - (low or 0)) / width), F.lit(0))
    firsts = documents.where("doc_id is not null").groupBy(group.alias("group")).agg(F.min("doc_id").alias("first"))
    order = Window.orderBy("group")
    before = F.coalesce(F.lag("group").over(order), F.max("group").over(Window.orderBy(F.lit(0))))
    firsts = firsts.select("first", before.alias("before"))  # at most MOST_GROUPS rows of two numbers
    placed = documents.join(F.broadcast(firsts), documents["doc_id"] == firsts["first"], "left")
    own = F.struct(group.alias("group"), F.lit(False).alias("next_group"))
    copy = F.struct(F.col("before").alias("group"), F.lit(True).alias("next_group"))
    places = F.when(F.col("first").isNull(), F.array(own)).otherwise(F.array(own, copy))
    return placed.select("doc_id", "text", F.inline(places)).repartition("group")


def edited_likeness(documents: DataFrame) -> DataFrame:
    """How alike each document's fingerprint is to that of an edited copy and of its successor.

    In the copy the second half of the characters is replaced by as many from the start of
    the next document in order of ``doc_id``; the first document follows the last. Null
    texts count as empty. Of repeated ids each row is followed by the next one. An empty
    table gives an empty table; other columns are ignored."""
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = in_order(texts).withColumn("own", fingerprint(F.col("text")))
    order = Window.partitionBy("group").orderBy("next_group", "doc_id", F.xxhash64("text"))
    rows = rows.select(
        "*", F.lead("text").over(order).alias("next_text"), F.lead("own").over(order).alias("next")
    ).where("not next_group")
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    kept = F.substring("text", F.lit(1), (length - half).cast("int"))
    edited = F.concat(kept, F.substring(F.coalesce("next_text", "text"), F.lit(1), half))
    rows = rows.select("doc_id", length.cast("long").alias("n_chars"), "own", F.coalesce("next", "own").alias("next"), once(edited).alias("edited"))
    rows = rows.select("*", once(fingerprint(F.col("edited"))).alias("changed"))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        digest(F.col("own")).alias("fingerprint"),
        digest(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, and how they hold up under editing."""
    return edited_likeness(spark.read.parquet(f"{root}/documents.parquet"))
