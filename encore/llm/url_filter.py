"""Judging URLs by rules and, beyond them, by the words in host and path.

Host names run words together. A unigram model of the words on the pages
splits them (the most probable split, by Viterbi's method). The pages that the
rules judge then train a multinomial naive Bayes model of host and path words,
which judges all others. A few words of unwanted sites start with examples in
that model; what the pages show adds to them and can outweigh them.
"""

from __future__ import annotations

import math
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import stored
from encore.sources.tables import read_table

#: Verdicts by host and the beginning of the path; a rule holds for subdomains, and the longest that fits wins.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Words of unwanted sites, and the blocked pages that the model takes each to have had in its host.
UNWANTED = ("casino", "pills", "porn", "spam", "viagra", "xxx", "poker", "betting")
UNWANTED_EXAMPLES = 10
#: How often they count as seen when host names are split, though pages may lack them.
UNWANTED_SEEN = 1000
#: The longest label a host name may have; longer ones are kept whole.
LONGEST_LABEL = 63
LONGEST_WORD = 20
#: Natural logarithm by which each character outside known words makes a split less probable.
UNKNOWN = 4.0


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, ``A-Z`` in lower case; empty without ``://``."""
    host = F.regexp_extract(F.substring(url, F.instr(url, "://") + 3, F.length(url)), r"^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.instr(url, "://") > 0, lower).otherwise("")


def path_of(url: Column) -> Column:
    """From the end of the host to the first ``?`` or ``#``; empty without ``://``."""
    rest = F.regexp_replace(F.substring(url, F.instr(url, "://") + 3, F.length(url)), r"^[^/?#]*", "")
    return F.when(F.instr(url, "://") > 0, F.regexp_extract(rest, r"^[^?#]*", 0)).otherwise("")


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)

    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in sorted(rules, key=len, reverse=True)), F.lit(None).cast("string"))


def split_label(label: str, known: dict[tuple[int, int], float], total: float) -> list[str]:
    """The most probable words of a label; ``known`` has the counts of its parts that are words, by start and end.

    Neighbouring characters outside known words form one word.
    """
    best: list[tuple[float, int, bool]] = [(0.0, 0, True)]
    for end in range(1, len(label) + 1):
        options = [(best[end - 1][0] - UNKNOWN - math.log(total), end - 1, False)]
        if not best[end - 1][2]:  # an unknown word goes on
            options = [(best[end - 1][0] - UNKNOWN, end - 1, False)]
        options += [(best[a][0] + math.log(known[a, end] / total), a, True)
                    for a in range(max(0, end - LONGEST_WORD), end) if (a, end) in known]
        best.append(max(options))
    words, end = [], len(label)
    while end:
        _, start, is_word = best[end]
        while not is_word and start and not best[start][2]:
            start = best[start][1]
        words.append(label[start:end])
        end = start
    return words[::-1]


def segmented(labels: DataFrame, texts: DataFrame) -> DataFrame:
    """``(label, words)`` for the distinct ``labels(label)``, by the words of ``texts(text)``."""
    words = (texts.select(F.explode(F.regexp_extract_all(F.lower(F.regexp_replace("text", "<[^<>]*+>", " ")),
                                                         F.lit(r"(?<![a-z])[a-z]{2,20}(?![a-z])"), F.lit(0))).alias("word"))
             .groupBy("word").agg(F.count("*").alias("n")))
    words = words.unionByName(labels.sparkSession.createDataFrame([(w, UNWANTED_SEEN) for w in UNWANTED], "word string, n long"))
    words = stored(words.groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = float(words.agg(F.sum("n")).first()[0])
    short = labels.where(F.length("label") <= LONGEST_LABEL)
    starts = F.sequence(F.lit(0), F.length("label") - 1)
    ends = F.sequence(F.lit(2), F.least(F.lit(LONGEST_WORD), F.length("label") - F.col("start")))
    parts = (short.where(F.length("label") > 1).select("label", F.explode(starts).alias("start"))
             .where(F.length("label") - F.col("start") >= 2).select("label", "start", F.explode(ends).alias("size"))
             .withColumn("word", F.substring(F.col("label"), F.col("start") + 1, F.col("size"))))
    # a label has few parts, so its group is small
    known = parts.join(words, "word").groupBy("label").agg(
        F.collect_list(F.struct("start", (F.col("start") + F.col("size")).alias("end"), "n")).alias("known"))

    @F.pandas_udf("array<string>")
    def split(label: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([split_label(x, {(p["start"], p["end"]): p["n"] for p in parts}, total)
                          for x, parts in zip(label, known)])

    return labels.join(known, "label", "left").select(
        "label", F.when(F.col("known").isNull(), F.array("label")).otherwise(
            split("label", F.coalesce("known", F.array().cast(known.schema["known"].dataType)))).alias("words"))


def judged(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Judge every row of ``pages(page_id, url, html)``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null where none fits),
    ``verdict`` (allow or block) and ``score`` (the model's logarithmic odds
    for blocking). A null URL or one without ``://`` has an empty host and
    path, no rule, and the verdict that is more common. Without any rule that
    fits, the model knows only the examples of unwanted sites.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "rule", rule_of(F.col("host"), F.col("path"), rules))
    verdict = reduce(lambda c, r: c.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), ""))
    # numbers in paths are one word, so few different sites and shapes stand for all pages
    rows = stored(rows.withColumn("ruled", verdict).withColumn("shape", F.regexp_replace("path", r"\d+", "0")), "urls")
    sites = rows.groupBy("host", "shape").agg(F.count_if(F.col("ruled") == "block").alias("bad"),
                                              F.count_if(F.col("ruled") == "allow").alias("good"))
    sites = stored(sites, "sites")
    labels = (sites.select("host").distinct()
              .select("host", F.posexplode(F.split("host", "[^a-z0-9\\x{80}-\\x{10ffff}]+")).alias("at", "label")).where("label <> ''"))
    split = segmented(labels.select("label").distinct(), pages.select(F.col("html").alias("text")))
    of_host = labels.join(split, "label").select("host", F.explode("words").alias("word")).distinct()
    in_path = sites.select("host", "shape", "bad", "good", F.explode(F.split("shape", r"[^\p{L}\p{N}]+")).alias("word")).where("word <> ''")
    tokens = stored(sites.join(of_host, "host").select("host", "shape", "bad", "good", F.concat(F.lit("host "), "word").alias("token"))
                    .unionByName(in_path.select("host", "shape", "bad", "good", F.concat(F.lit("path "), "word").alias("token"))), "url-words")
    examples = pages.sparkSession.createDataFrame([(f"host {w}", UNWANTED_EXAMPLES, 0) for w in UNWANTED], "token string, bad long, good long")
    counts = stored(tokens.select("token", "bad", "good").unionByName(examples)
                    .groupBy("token").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")), "url-word-counts")
    bad, good, kinds = counts.agg(F.sum("bad"), F.sum("good"), F.count("*")).first()
    bad -= UNWANTED_EXAMPLES * len(UNWANTED)  # examples speak for their own words and leave the weights of others alone
    learned = (F.log((F.col("bad") + 1) / (bad + kinds + 1.0)) - F.log((F.col("good") + 1) / (good + kinds + 1.0)))
    weights = counts.select("token", learned.alias("weight"))
    ruled_bad, ruled_good = sites.agg(F.sum("bad"), F.sum("good")).first()
    prior = math.log(((ruled_bad or 0) + 1) / ((ruled_good or 0) + 2))
    scores = tokens.join(weights, "token").groupBy("host", "shape").agg(F.sum("weight").alias("weight"))
    out = rows.join(scores, ["host", "shape"], "left").withColumn("score", F.coalesce("weight", F.lit(0.0)) + prior)
    return out.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.when(F.col("score") > 0, "block").otherwise("allow"))
                      .alias("verdict"), "score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every URL of ``pages``."""
    return judged(read_table(spark, folder, "pages"))
