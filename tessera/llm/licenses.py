"""Finding license notices and texts in documents.

MinHash retrieves what a document may contain, and exact shingles decide. A window is eight
words, so four shingles of five words, and windows overlap: one begins at every fourth word of
a document, and templates have four windows in a row so that one of them lines up. Its signature has four bands of one row, each the least of the window's shingles in
another order. Two windows that share the fraction J of their shingles agree in some band with
probability ``1 - (1 - J) ** 4``. Where a template's words stand unchanged J is 1, so they
always meet; with 80% of the shingles on both sides J is at least 2/3, so they meet in 98.7 of
100 cases, and a text of more than a few lines offers many windows."""

from __future__ import annotations

import json
import re
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.expressions import grams_of, let, once
from tessera.tables import read_table, stored

#: Notices and whole license texts to look for, as their licenses word them.
TEMPLATES = json.loads(resources.files(__package__).joinpath("licenses.json").read_text("utf-8"))

#: Words per shingle and shingles per window.
WORDS, WINDOW = 5, 4
#: Words between the windows of a document, and between groups of so many windows of a template.
STEP, APART = 4, 32
#: What shingles are combined with to put them in another order, one number per band.
BANDS = (0x1B873593CC9E2D51, 0x27D4EB2F165667C5, 0x5851F42D4C957F2D, 0x2545F4914F6CDD1D)
#: Long texts are looked for section by section, so that a part of one is found too.
SECTION = 200


def words_in(text: Column) -> Column:
    """The lower-case words of ``text``, without punctuation."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _shingles(words: list[str]) -> set[tuple]:
    return {tuple(words[i : i + WORDS]) for i in range(max(len(words) - WORDS, 0) + 1)}


def sections(templates: dict[str, str], least_share: float) -> list[dict]:
    """``section, license, size, words, grams, telling`` of each notice and each section.

    Some templates hold most of another one, such as the same notice with another version
    number. ``telling`` are the shingles that tell a section from those. Sections that another
    license has word for word tell nothing and are left out, unless there are no others."""
    words = {name: re.findall(r"[^\W_]+", text.lower()) for name, text in templates.items()}
    whole = {name: _shingles(found) for name, found in words.items()}
    rows = []
    for name, found in words.items():
        count = max(len(found) // SECTION, 1)
        cuts = [len(found) * n // count for n in range(count + 1)]
        parts = []
        for start, stop in zip(cuts, cuts[1:]):
            own = _shingles(found[start:stop])
            others = [own - shingles for other, shingles in whole.items() if other != name]
            telling = set().union(*(apart for apart in others if len(apart) <= (1 - least_share) * len(own)))
            parts.append((all(others), {"license": name, "size": len(own), "words": found[start:stop], "grams": own, "telling": telling}))
        rows += [part for apart, part in parts if apart or count == 1 or not any(apart for apart, _ in parts)]
    return [{"section": n, **row} for n, row in enumerate(rows)]


def band_keys(shingles: Column) -> Column:
    """The keys of the windows that begin at every ``STEP``-th shingle, for all bands."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(shingles) - WINDOW, F.lit(0)), F.lit(STEP))

    def band(windows: Column, mask: int) -> Column:
        return F.transform(windows, lambda window: F.array_min(F.transform(window, lambda shingle: shingle.bitwiseXOR(F.lit(mask)))))

    return let(F.transform(starts, lambda i: F.slice(shingles, i + 1, WINDOW)), lambda windows: F.concat(*(band(windows, mask) for mask in BANDS)))


def _codes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def window_index(spark: SparkSession, known: list[dict]) -> DataFrame:
    """``key, section``: the band keys of windows of every section. A notice that is too short
    for ``STEP`` windows is found by any of its shingles instead."""
    length = WORDS + WINDOW - 1
    windows = []
    for row in known:
        last = len(row["words"]) - length - STEP + 1
        if last < 0:
            windows.append({"section": row["section"], "words": row["words"], "short": True})
            continue
        starts = {first + n for first in (*range(0, last, APART), last) for n in range(STEP)}
        cut = (row["words"][start : start + length] for start in sorted(starts))
        windows += [{"section": row["section"], "words": words, "short": False} for words in cut]
    table = spark.createDataFrame(pa.Table.from_pylist(windows)).select("section", "short", once(_codes(F.col("words"))).alias("codes"))
    shingles = F.when(F.size("codes") < WORDS, grams_of(F.col("codes"), 1)).otherwise(grams_of(F.col("codes"), WORDS))
    for short in range(2, WORDS):
        shingles = F.when(F.size("codes") == short, grams_of(F.col("codes"), short)).otherwise(shingles)
    table = table.select("section", "short", once(shingles).alias("shingles"))
    keys = F.when(F.col("short"), F.col("shingles")).otherwise(band_keys(F.col("shingles")))
    return table.select("section", F.explode(keys).alias("key")).distinct()


def find_licenses(documents: DataFrame, templates: dict[str, str] = TEMPLATES, least_share: float = 0.8) -> DataFrame:
    """``doc_id, license, containment, position`` of each notice or text found in ``documents``.

    A template is found where ``least_share`` of its five-word shingles occur close together,
    and at least half of those that tell it from similar templates; of a text of several
    hundred words one section is enough. A template of fewer words is one shingle of its own
    length. ``containment`` is the best share, and ``position`` the word at which the first
    such place begins.

    A null or empty text has no notices. Repeated rows give one result; an empty table gives
    none; other columns are ignored. ``templates`` are few enough to be sent to every task."""
    spark = documents.sparkSession
    known = sections(templates, least_share)
    index = window_index(spark, known).collect()  # a few keys for each line of a template
    lengths = sorted({min(WORDS, len(row["words"])) for row in known} - {0})

    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("copy"), once(words_in(F.col("text"))).alias("words"))
    texts = texts.select("doc_id", "copy", once(_codes(F.col("words"))).alias("codes"))
    texts = texts.select("doc_id", "copy", once(F.array(*(grams_of(F.col("codes"), length) for length in lengths))).alias("grams"))
    longest = let(F.element_at("grams", -1), band_keys)
    keys = F.concat(F.flatten("grams"), longest)
    wanted = ", ".join(f"{key}L" for key in sorted({row.key for row in index}))
    texts = texts.withColumn("keys", keys).select("doc_id", "copy", "grams", F.expr(f"filter(keys, key -> key IN ({wanted}))").alias("met"))
    texts = stored(texts.where(F.size("met") > 0).withColumn("met", F.array_distinct("met")), "license-candidates")

    index = F.broadcast(spark.createDataFrame(index, "section long, key long"))
    retrieved = texts.select("copy", F.explode("met").alias("key")).join(index, "key").select("copy", "section").distinct()

    rows = [
        {"section": row["section"], "license": row["license"], "size": row["size"], "gram": list(gram), "telling": gram in row["telling"], "n_telling": len(row["telling"])}
        for row in known
        for gram in sorted(row["grams"])
    ]
    exact = spark.createDataFrame(pa.Table.from_pylist(rows))
    exact = exact.withColumn("shingle", F.xxhash64(*(F.xxhash64(F.get("gram", F.lit(n))) for n in range(WORDS))))
    for short in range(1, WORDS):
        own = F.xxhash64(*(F.xxhash64(F.get("gram", F.lit(n))) for n in range(short)))
        exact = exact.withColumn("shingle", F.when(F.size("gram") == short, own).otherwise(F.col("shingle")))

    placed = F.flatten(F.transform("grams", lambda some: F.transform(some, lambda shingle, i: F.struct(i.alias("at"), shingle.alias("shingle")))))
    hits = texts.select("doc_id", "copy", F.inline(placed)).join(F.broadcast(exact.drop("gram")), "shingle").join(retrieved, ["copy", "section"])
    # overlapping stretches twice as long as the template, so that one holds it with words put in
    step = F.ceil(F.col("size") / 4)
    first = F.greatest(F.floor((F.col("at") - 2 * F.col("size")) / step) + 1, F.lit(0))
    stretches = hits.select("*", F.explode(F.sequence(first, F.floor(F.col("at") / step))).alias("stretch"))
    found = stretches.groupBy("doc_id", "copy", "section", "license", "size", "n_telling", "stretch").agg(
        (F.size(F.collect_set("shingle")) / F.col("size")).alias("containment"),
        F.size(F.collect_set(F.when(F.col("telling"), F.col("shingle")))).alias("told"),
        F.min("at").alias("position"),
    )
    found = found.where((F.col("containment") >= least_share) & (2 * F.col("told") >= F.col("n_telling")))
    return found.groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"), F.min("position").cast("long").alias("position")
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices and texts in all documents."""
    return find_licenses(read_table(spark, root, "documents"))
