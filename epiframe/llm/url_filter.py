"""Which web addresses to crawl or keep: host rules first, a learned verdict else.

Everything runs as DataFrame expressions. A rule is a host and the start of a
path, like `example.com/en/`, and covers the host's subdomains. Addresses without
a rule are judged by a logistic regression on hashed character n-grams of host
and path, learned from a small table of labelled addresses.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.tables import read_table

RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
# Addresses labelled by hand: betting, adult, spam and piracy hosts to block, and
# ordinary ones to allow. Callers with their own labels pass those instead.
BLOCKED_URLS = """
casino-royal.example.org/en/1 online-casino.example.net/de/20.html www.casino-bonus.example.com/fr/7/
poker-room.example.org/en/88 m.poker-online.example.net/es/3 www.sports-bets.example.net/de/5/
bets-today.example.org/es/9.html lottery-winner.example.net/en/41 blog.slots-jackpot.example.org/en/2
adult-dating.example.org/en/15 m.adult-video.example.com/de/11/
xxx-videos.example.net/en/6.html hot-porn.example.org/de/230 live-sex-cams.example.com/en/19 blog.xxx-cams.example.org/fr/8
link-farm.example.com/en/33/ m.click-farm.example.org/es/140
viagra-shop.example.org/fr/29.html payday-loans.example.com/en/52 blog.cheap-viagra.example.net/de/1
warez-download.example.org/en/17 free-keygen.example.net/es/36/ crack-serials.example.com/en/90
""".split()
ALLOWED_URLS = """
www.library.example.org/en/1 news.example.net/de/20.html www.museum.example.com/fr/7/ blog.garden.example.org/en/88
m.weather.example.net/es/3 www.university.example.org/en/310 city-council.example.net/de/5/ m.recipes.example.com/fr/64
science.example.org/es/9.html blog.history.example.net/en/41 www.music.example.org/en/2 travel.example.org/en/15
www.health.example.net/fr/610 m.school.example.com/de/11/ theatre.example.org/es/77 nature.example.net/en/6.html
www.thethings.example.org/de/230 economy.example.com/en/19 blog.books.example.org/fr/8 m.station.example.org/en/501
www.nation.example.net/de/12 the-hand.example.com/en/33/ m.mathematics.example.org/es/140 forum.example.net/en/4
www.software.example.org/fr/29.html film.example.com/en/52 blog.thought.example.net/de/1 maps.example.org/en/17
m.other.example.net/es/36/ www.farming.example.com/en/90
""".split()
GRAM = 4
BUCKETS = 1 << 14


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty without a `://`."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct (verdict, rule) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _grams(text: Column, side: str) -> Column:
    """Character n-grams of one side of an address, marked with that side."""
    chars = F.filter(F.split(F.concat(F.lit("^"), text, F.lit("$")), ""), lambda c: c != "")
    starts = F.sequence(F.lit(1), F.greatest(F.size(chars) - GRAM + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(side), F.array_join(F.slice(chars, i, GRAM), "")))


def with_features(urls: DataFrame) -> DataFrame:
    """Add `features`, the hashed n-grams of `host` and `path`."""
    grams = F.concat(_grams(F.col("host"), "h"), _grams(F.col("path"), "p"))
    hashing = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features")
    return hashing.transform(urls.withColumn("grams", grams)).drop("grams")


def judge_urls(urls: DataFrame, labelled: DataFrame, rules=RULES) -> DataFrame:
    """Add rule, verdict and block_probability to rows with host and path.

    `labelled` (host, path, blocked 0.0 or 1.0) is a small table. If it lacks one
    of the labels there is nothing to tell apart, and addresses without a rule
    get its only label, or are allowed if it is empty.
    """
    kinds = sorted(row.blocked for row in labelled.select("blocked").distinct().collect())
    if len(kinds) < 2:
        judged = urls.withColumn("block_probability", F.lit(kinds[0] if kinds else 0.0))
    else:
        regression = LogisticRegression(labelCol="blocked", regParam=1e-3, maxIter=50)
        model = regression.fit(with_features(labelled))
        judged = model.transform(with_features(urls)).withColumn(
            "block_probability", vector_to_array("probability")[1]
        )
    found = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("block_probability") >= 0.5, "block").otherwise("allow")
    return judged.withColumns({"rule": found["rule"], "verdict": F.coalesce(found["verdict"], learned)})


def labelled_urls(spark: SparkSession, blocked=BLOCKED_URLS, allowed=ALLOWED_URLS) -> DataFrame:
    """The labelled addresses as a table (host, path, blocked)."""
    rows = [F.struct(F.lit(f"://{url}").alias("url"), F.lit(label).alias("blocked")) for label, urls in ((1.0, blocked), (0.0, allowed)) for url in urls]
    host, path = host_and_path(F.col("url"))
    return spark.range(1).select(F.inline(F.array(*rows))).select(host.alias("host"), path.alias("path"), "blocked")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict for the address of every page.

    Null addresses have an empty host and path and are judged like any other;
    repeated rows are judged each for itself.
    """
    host, path = host_and_path(F.col("url"))
    urls = read_table(spark, folder, "pages").select("page_id", host.alias("host"), path.alias("path"))
    judged = judge_urls(urls, labelled_urls(spark))
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_probability")
