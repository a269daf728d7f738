"""URL filter: domain rules first, then a classifier that reads words inside host names."""

from __future__ import annotations

import math
import string
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import Memo
from tessera.tables import stored

ALLOW, BLOCK = "allow", "block"

#: Domain and path prefixes with their verdicts.
RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}

#: Most characters of a word in a host name: a label between two dots has no more.
LONGEST = 63

#: Between the names in a host, and the words and numbers in a path.
BETWEEN_NAMES = r"[.\-_:@]+"
PATH_TOKENS = r"[\p{L}\p{Nl}\p{No}]+|\p{Nd}+"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits the host or a domain above it and begins the path."""

    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)

    longest_first = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*(F.when(fits(rule), rule) for rule in longest_first), F.lit(None).cast("string"))


def word_counts(texts: Column, rows: DataFrame) -> DataFrame:
    """``word, n`` for all lower-case words of the texts that fit into a host name."""
    words = rows.select(F.explode(F.split(F.lower(texts), r"[^\p{L}]+")).alias("word"))
    words = words.where(F.length("word").between(1, LONGEST))
    return stored(words.groupBy("word").agg(F.count("*").alias("n")), "page-words")


class Segmenter:
    """Splits a name written without spaces into its likeliest words (unigram Viterbi).

    An unknown stretch is the less likely the longer it is. Of equally likely splits the
    one with the longest last word is taken. ``counts`` need only hold the words that the
    names contain, if ``total`` gives the count of all words."""

    def __init__(self, counts: dict[str, int], total: int | None = None):
        total = total or sum(counts.values()) or 1
        self.scores = {word: math.log(n / total) for word, n in counts.items()}
        self.unknown = -math.log(total)
        self.split = Memo(self._split)

    def _split(self, name: str) -> tuple[str, ...]:
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            options = []
            for start in range(max(0, end - LONGEST), end):
                length = end - start
                score = self.scores.get(name[start:end], self.unknown - 2.3 * length)
                options.append((best[start][0] + score, start))
            top = max(score for score, _ in options)
            best.append(next(option for option in options if option[0] == top))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return tuple(reversed(words))


def split_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """``name, parts`` for distinct ``names``, split into the likeliest of ``words`` (``word, n``).

    Each name only meets the words that it contains, so the vocabulary may be of any size."""
    total = words.agg(F.sum("n")).first()[0]
    starts = names.select("name", F.explode(F.expr("sequence(1, length(name))")).alias("start"))
    lengths = F.expr(f"sequence(1, least({LONGEST}, length(name) - start + 1))")
    within = starts.select("name", "start", F.explode(lengths).alias("length"))
    within = within.select("name", F.expr("substring(name, start, length)").alias("word")).distinct()
    known = within.join(words, "word").groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("known"))

    def run(batches):
        for batch in batches:
            found = [
                Segmenter({entry["word"]: entry["n"] for entry in known or ()}, total).split[name]
                for name, known in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            ]
            parts = pa.array(map(list, found), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), parts], names=["name", "parts"])

    return names.join(known, "name", "left").select("name", "known").mapInArrow(run, "name string, parts array<string>")


def address_tokens(addresses: DataFrame, words: DataFrame) -> DataFrame:
    """``addresses`` once per ``token``: the words in ``host`` and, after a slash, those in
    ``path``, where all numbers count as the same token."""
    named = addresses.withColumn("name", F.explode(F.split("host", BETWEEN_NAMES))).where("name <> ''")
    parts = stored(split_names(named.select("name").distinct(), words), "url-names")
    in_host = named.join(parts, "name").withColumn("token", F.explode("parts")).drop("name", "parts")
    found = F.explode(F.regexp_extract_all(F.lower("path"), F.lit(PATH_TOKENS), F.lit(0)))
    token = F.concat(F.lit("/"), F.regexp_replace("token", r"^\p{Nd}+$", "0"))
    return in_host.unionByName(addresses.withColumn("token", found).withColumn("token", token))


def judge(pages: DataFrame, words: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages`` (``page_id, url``).

    URLs that fit a rule get its verdict. They also teach a multinomial naive Bayes model
    over host words and path tokens, which judges the others. ``words`` (``word, n``)
    counts the words that host names may be made of.

    A null URL, or one without ``://``, has an empty host and path and fits no rule; it gets
    the likelier verdict. So does everything when the table has no URL that fits a rule, and
    then the verdict is to allow. Repeated rows stay; other columns are ignored."""
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = reduce(lambda found, rule: found.when(F.col("rule") == rule, rules[rule]), rules, F.when(F.lit(False), ""))
    ruled = ruled.withColumn("known", verdict)
    addresses = stored(ruled.groupBy("host", "path", "known").agg(F.count("*").alias("urls")), "url-addresses")
    tokens = stored(address_tokens(addresses, words), "url-tokens")

    def taught(verdict: str) -> Column:
        return F.sum(F.when(F.col("known") == verdict, F.col("urls")).otherwise(0)).alias(verdict)

    counts = tokens.where("known is not null").groupBy("token").agg(taught(ALLOW), taught(BLOCK))
    counts = stored(counts, "url-token-counts")
    allowed, blocked, distinct = (n or 0 for n in counts.agg(F.sum(ALLOW), F.sum(BLOCK), F.count("*")).first())
    allowed_urls, blocked_urls = (n or 0 for n in addresses.agg(taught(ALLOW), taught(BLOCK)).first())
    prior = math.log((blocked_urls + 0.5) / (allowed_urls + 1))
    weight = F.log((F.col(BLOCK) + 1) / (blocked + distinct)) - F.log((F.col(ALLOW) + 1) / (allowed + distinct))
    weighed = tokens.join(counts.select("token", weight.alias("weight")), "token")
    weighed = weighed.groupBy("host", "path").agg(F.sum("weight").alias("weight"))
    scored = ruled.join(weighed, ["host", "path"], "left")
    scored = scored.withColumn("block_score", prior + F.coalesce("weight", F.lit(0.0)))
    learnt = F.when(F.col("block_score") > 0, BLOCK).otherwise(ALLOW)
    return scored.select("page_id", "host", "path", "rule", F.coalesce("known", learnt).alias("verdict"), "block_score")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to crawl or keep each page, by its URL; host words come from the pages' own text."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return judge(pages, word_counts(F.regexp_replace("html", "<[^>]*>", " "), pages))
