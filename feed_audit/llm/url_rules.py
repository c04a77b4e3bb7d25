"""URL filtering with rules found by their rarest word.

Rules are regular expressions over ``host/path``, each filed under one literal word that any
match must contain: the one that the fewest rules have. A URL is cut into words, these fetch
candidate rules by an equality join, and only the candidates run their expression. The
longest matching rule decides.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words that name, as a whole part of a host name, sites kept out of training text: adult sites,
# gambling, medicine and money spam, advertising and tracking, pirated copies, and link shorteners.
UNWANTED_SITES = (
    "adult", "cams", "erotic", "escort", "escorts", "hentai", "milf", "nude", "nudes", "porn", "porno", "sex", "xxx",
    "baccarat", "bet", "bets", "betting", "bingo", "casino", "casinos", "gambling", "jackpot", "lotto", "poker", "roulette", "slots",
    "cialis", "kamagra", "levitra", "pharmacy", "pills", "viagra", "forex", "loans", "payday", "replica", "spam",
    "ad", "ads", "adserver", "banner", "banners", "clicks", "doubleclick", "popunder", "tracker", "tracking",
    "crack", "cracks", "keygen", "torrent", "torrents", "warez",
    "adf", "bit", "ow", "tinyurl",
)
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def host_of(url: Column) -> Column:
    """Lower-case (A-Z) host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rule(verdict: str, host: str, path: str) -> tuple[str, str, str, int, str]:
    """A rule for a host with all its subdomains and every path that starts with ``path``, itself from ``/`` on."""
    if not path.startswith("/"):
        raise ValueError(f"the path of a site rule starts with /, not {path!r}")
    # A path may end within a word of the URL, so its last word is no literal unless something follows it.
    return f"{host}{path}", verdict, rf"(?s)^([^/]*\.)?{re.escape(host)}{re.escape(path)}", 1, host + re.sub(f"{_WORD}$", "", path)


def word_rule(word: str) -> tuple[str, str, str, int, str]:
    """A weaker rule that blocks hosts with ``word`` as a whole part of a name."""
    return word, "block", rf"(?s)^([^/]*[.-])?{re.escape(word)}([.-][^/]*)?(/|$)", 0, word


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str, int, str]]) -> DataFrame:
    """Rules (name, verdict, pattern, rank) with ``word``, the rarest whole word that every match must have."""
    fields = ("name", "verdict", "pattern", "rank")
    rows = F.array(*[F.struct(*[F.lit(v).alias(f) for f, v in zip((*fields, "literals"), r)]) for r in rules])
    table = spark.range(1).select(F.inline(rows))
    words = table.select(*fields, F.explode(words_of(F.col("literals"))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarest = words.join(counts, "word").groupBy(*fields).agg(F.min(F.struct("n", "word")).alias("least"))
    return rarest.select(*fields, "least.word")


def words_of(text: Column) -> Column:
    """Distinct letter and digit words of a URL or a rule's literals."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"({_WORD})")))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` as a struct column ``page`` with host, path, and the name, verdict and rank of its rule.

    The best rule has the highest rank, then the longest name, then comes first by name.
    Without a match the three are null. ``pages`` may hold repeated rows and any other
    columns; each row gives one row. A null URL, or one without ``://``, matches no rule.

    Distinct host and path pairs are judged once each, so a host with a third of all pages
    costs no more than its distinct paths.
    """
    parts = F.struct("*").alias("page"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")
    pages = pages.select(*parts)
    sites = pages.select("host", "path").where("host <> ''").distinct()
    asked = sites.select("host", "path", F.concat("host", "path").alias("target"), F.explode(words_of(F.concat("host", "path"))).alias("word"))
    met = asked.join(rules, "word").where("target rlike pattern")
    best = F.min(F.struct((-F.col("rank")).alias("rank"), (-F.length("name")).alias("length"), "name", "verdict"))
    decided = met.groupBy("host", "path").agg(best.alias("best"))
    return pages.join(decided, ["host", "path"], "left").select(
        "page", "host", "path", F.col("best.name").alias("rule"), F.col("best.verdict").alias("verdict"), (-F.col("best.rank")).alias("rank"))
