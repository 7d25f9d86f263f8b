"""Judge urls by rules and, where none fits, by the words in host and path.

Host names run words together. A unigram model, counted from the pages' own
text, splits them at the most probable places. A multinomial naive Bayes model
over the resulting host and path words then tells unwanted sites from others.
It learns from pages with a plainly unwanted word in their url or many in their
text, and gives weight to whatever words their hosts and paths share. So it also
blocks sites that avoid those words in their names, and new ones named like them.

Only the pieces of host names that occur in the text are looked up, by a join, so
no task needs the whole vocabulary; each distinct host name is split once, and
each distinct list of words is scored once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.plans.workspace import run_dir

#: Words of gambling, adult, drug, spam and advertising sites: the classifier's starting point.
UNWANTED = ("casino", "poker", "bet", "bets", "betting", "slots", "jackpot", "porn", "xxx", "adult", "escort", "pills", "viagra", "cialis", "spam", "ads", "adserver", "popup", "warez", "malware")
#: Letters of the longest name between two dots of a host, so no word in one is longer.
LONGEST_WORD = 63
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to the path, query, fragment or end, A to Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: str) -> Column:
    """What follows the host up to the query, fragment or end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def first_rule(rules: Iterable[Rule]) -> Column:
    """The longest rule that fits the ``host`` and ``path`` columns, as (verdict, rule); null when none does."""
    fitting = F.lit(None).cast("struct<verdict: string, rule: string>")
    for rule in sorted(rules, key=lambda x: len(str(x))):
        fits = (F.concat(F.lit("."), F.col("host")).endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        fitting = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(str(rule)).alias("rule"))).otherwise(fitting)
    return fitting


def letters(text: Column) -> Column:
    """The text's runs of the letters a to z."""
    return F.filter(F.split(F.translate(text, UPPER, LOWER), "[^a-z]+"), lambda x: x != "")


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable words that make up ``name``; unknown ones get rarer by ten with every letter. Ties go to the longer last word."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            piece = name[start:end]
            found = counts.get(piece)
            cost = math.log10(total / found) if found else math.log10(total) + len(piece)
            options.append((best[start][0] + cost, start))
        best.append(min(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def split_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Split the distinct letter runs ``name`` into ``words``, by the frequencies (word, n)."""
    total = word_counts.agg(F.sum("n")).first()[0] or 1
    starts = F.explode(F.sequence(F.lit(1), F.length("name")))
    pieces = names.select("name", starts.alias("start")).select("name", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1))).alias("size"))
    pieces = pieces.select("name", F.substring(F.col("name"), F.col("start"), F.col("size")).alias("word")).distinct()
    known = pieces.join(word_counts, "word").groupBy("name").agg(F.collect_list("word").alias("found"), F.collect_list("n").alias("counts"))

    @F.pandas_udf("array<string>")
    def split(names_: pd.Series, found: pd.Series, counts: pd.Series) -> pd.Series:
        empty = lambda x: [] if x is None else x
        return pd.Series([split_name(name, dict(zip(empty(f), map(int, empty(c)))), total) for name, f, c in zip(names_, found, counts)], dtype=object)

    return names.join(known, "name", "left").select("name", split("name", "found", "counts").alias("words"))


def word_weights(examples: DataFrame) -> tuple[DataFrame, float]:
    """Naive Bayes from rows (words, n, n_unwanted): log odds of each word, and of the classes. Counts are smoothed by one."""
    bad = F.col("n_unwanted")
    good = F.col("n") - F.col("n_unwanted")
    counts = examples.select(F.explode("words").alias("word"), bad.alias("bad"), good.alias("good")).groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    size, all_bad, all_good = counts.agg(F.count("*"), F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    rows_bad, rows_good = examples.agg(F.coalesce(F.sum(bad), F.lit(0)), F.coalesce(F.sum(good), F.lit(0))).first()
    base = math.log((all_good + size + 1) / (all_bad + size + 1))
    weight = F.log((F.col("bad") + 1) / (F.col("good") + 1)) + base
    return counts.select("word", weight.alias("weight")), math.log((rows_bad + 1) / (rows_good + 1))


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = (), id_col: str = "page_id", url_col: str = "url", html_col: str = "html", unwanted: Iterable[str] = UNWANTED, text_share: float = 0.02) -> DataFrame:
    """Allow or block every page by its url.

    Returns one row per input row: the id, ``host``, ``path``, ``rule`` (the longest
    rule that fits, else null), ``verdict`` (the rule's, else the classifier's),
    ``score`` (log odds of being unwanted, null without words) and ``words``.

    The classifier takes pages for unwanted whose url has one of the ``unwanted`` words
    or whose text has at least three, and one in every ``1 / text_share`` words.

    A null url or one without ``://`` has an empty host and path, fits no rule and
    is allowed. Repeated rows are judged alike, and count as often in training.
    A null id stays null. Pages without html still count by their urls; other
    columns are ignored.
    """
    spark, at, unwanted = pages.sparkSession, run_dir(pages.sparkSession, "url-words"), tuple(unwanted)

    def keep(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{at}/{name}")
        return spark.read.parquet(f"{at}/{name}")

    visible = F.regexp_replace(F.col(html_col).cast("string"), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    listed = F.regexp_count(visible, F.lit(rf"(?i)\b(?:{'|'.join(unwanted)})\b"))
    # A word and the space after it take some six characters.
    telling = F.coalesce((listed >= 3) & (listed * 6 >= F.length(visible) * text_share), F.lit(False))
    urls = pages.select(F.col(id_col), host_of(url_col).alias("host"), path_of(url_col).alias("path"))
    urls = urls.withColumn("path_words", F.array_join(letters(F.col("path")), " "))
    texts = pages.select(host_of(url_col).alias("host"), F.array_join(letters(path_of(url_col)), " ").alias("path_words"), telling.cast("long").alias("telling"))
    sites = keep(texts.groupBy("host", "path_words").agg(F.count("*").alias("n"), F.sum("telling").alias("n_telling")), "sites")

    names = sites.select(F.explode(letters(F.col("host"))).alias("name")).distinct()
    word_counts = pages.select(F.explode(letters(visible)).alias("word")).where(F.length("word") <= LONGEST_WORD).groupBy("word").agg(F.count("*").alias("n"))
    # Unwanted words are seldom written out in texts; without a count they would fall apart.
    seeds = spark.createDataFrame([(word, 10) for word in unwanted], "word string, n long")
    word_counts = keep(word_counts.unionByName(seeds).groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    split = keep(split_names(names, word_counts), "names")

    hosts = sites.select("host").distinct().select("host", F.posexplode(letters(F.col("host"))).alias("at", "name")).join(split, "name")
    hosts = hosts.groupBy("host").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("at", "words"))), lambda x: x["words"])).alias("host_words"))
    path_words = F.filter(F.split("path_words", " "), lambda x: x != "")
    examples = sites.join(hosts, "host", "left").withColumn("words", F.concat(F.coalesce("host_words", F.array().cast("array<string>")), path_words))
    named = F.arrays_overlap("words", F.array(*map(F.lit, unwanted)))
    examples = keep(examples.withColumn("n_unwanted", F.when(named, F.col("n")).otherwise(F.col("n_telling"))).drop("host_words"), "examples")

    weights, prior = word_weights(examples)
    scores = examples.select("host", "path_words", F.explode("words").alias("word")).join(weights, "word").groupBy("host", "path_words").agg((F.sum(F.col("weight").cast("decimal(20,9)")).cast("double") + prior).alias("score"))
    scored = keep(examples.select("host", "path_words", "words").join(scores, ["host", "path_words"], "left"), "scored")
    judged = urls.join(scored, ["host", "path_words"], "left").withColumn("fitting", first_rule(rules))
    learned = F.when(F.col("score") > 0, "block").otherwise("allow")
    return judged.select(id_col, "host", "path", "fitting.rule", F.coalesce("fitting.verdict", learned).alias("verdict"), "score", "words")
