"""URL filters: host and path rules, and rules mined from labelled pages.

Frequent-pattern growth finds combinations of URL tokens that occur mostly on
pages labelled bad.  A combination becomes a rule when enough labelled pages
hold it, enough of those are bad, chance alone would hardly make any combination
that bad, and no part of it is a rule already.  Tokens that occur on the same
pages only, such as the words of one title, count as one.
Rules are found by their rarest token, so a URL only meets rules it may fit.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

LEAST_PAGES = 8
LEAST_CONFIDENCE = 0.6
LEAST_SUPPORT = 0.0005
CHANCE = 0.01
BAD = "label:bad"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class SiteRule(NamedTuple):
    """Fits ``host`` and its subdomains where the path begins with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


SITE_RULES = (
    SiteRule("net", "/", "block"),
    SiteRule("example.net", "/en/", "allow"),
    SiteRule("example.com", "/de/", "block"),
    SiteRule("org", "/fr/", "allow"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct words of the host and path; numbers do not count."""
    words = F.split(F.lower(F.concat_ws("/", url_host(url), url_path(url))), r"[^\p{L}]+")
    return F.array_distinct(F.filter(words, lambda w: F.length(w) > 1))


def site_rule(host: Column, path: Column, rules: tuple[SiteRule, ...]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``; null if none fits."""
    found = None
    for rule in sorted(rules, key=lambda r: (-len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return F.lit(None).cast("struct<rule:string,verdict:string>") if found is None else found


def _merged_tokens(rows: DataFrame, least_pages: float) -> DataFrame:
    """``item`` and its ``members``: the tokens that at least ``least_pages`` rows hold, grouped by equal rows."""
    held = rows.select(F.xxhash64("row").alias("row"), F.explode("tokens").alias("token"))
    where = held.groupBy("token").agg(F.count("*").alias("pages"), F.bit_xor("row").alias("rows"))
    return (
        where.where(F.col("pages") >= least_pages)
        .groupBy("pages", "rows")
        .agg(F.min("token").alias("item"), F.collect_list("token").alias("members"))
        .select("item", "members")
    )


def _evidence(share: Column, base: float) -> Column:
    """How far a share lies above the base rate, in nats a page: n pages reach it by chance with at most exp(-n x)."""
    rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    return F.when(share > base, share * F.log(share / base) + rest).otherwise(0.0)


def mine_token_rules(
    labelled: DataFrame,
    url_column: str = "url",
    bad_column: str = "bad",
    least_pages: int = LEAST_PAGES,
    least_confidence: float = LEAST_CONFIDENCE,
) -> DataFrame:
    """``tokens``, ``confidence`` and ``pages`` of each mined rule.

    If the labels have nothing to do with the URLs, there is no rule at all with
    a probability of 1 - ``CHANCE``.  Rows without URL or label do not count;
    without enough bad pages, or if all are bad, the result is empty.
    """
    rows = labelled.select(url_tokens(F.col(url_column)).alias("tokens"), F.col(bad_column).alias("bad")).dropna()
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    total, bad = rows.agg(F.count("*"), F.count_if("bad")).first()
    support = min(1.0, max(LEAST_SUPPORT, least_pages * least_confidence / max(total, 1)))
    merged = stored(_merged_tokens(rows, support * total))
    spread = rows.select("row", F.explode("tokens").alias("item")).join(merged.select("item"), "item")
    marked = rows.where("bad").select("row", F.lit(BAD).alias("item"))
    baskets = spread.select("row", "item").union(marked).groupBy("row").agg(F.collect_list("item").alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=least_confidence).fit(baskets)
    tried = max(1, model.freqItemsets.count())
    found = model.associationRules.where(F.array_contains("consequent", BAD)).select(
        F.array_sort("antecedent").alias("rule"),
        "confidence",
        F.round(F.col("support") / F.col("confidence") * total).cast("long").alias("pages"),
    )
    sure = F.col("pages") * _evidence(F.col("confidence"), bad / max(total, 1)) >= math.log(tried / CHANCE)
    rules = (
        found.where((F.col("pages") >= least_pages) & sure)
        .withColumn("item", F.explode("rule"))
        .join(merged, "item")
        .groupBy("rule", "confidence", "pages")
        .agg(F.array_sort(F.flatten(F.collect_list("members"))).alias("tokens"))
        .select("tokens", "confidence", "pages")
    )
    rules = stored(rules)
    parts = rules.select(F.col("tokens").alias("part"), F.element_at("tokens", 1).alias("token"))
    spread = rules.withColumn("token", F.explode("tokens"))
    shorter = F.size(F.array_intersect("part", "tokens")) == F.size("part")
    implied = spread.join(parts, "token").where(shorter & (F.size("part") < F.size("tokens"))).select("tokens")
    return rules.join(implied.distinct(), "tokens", "left_anti")


def matching_pages(pages: DataFrame, rules: DataFrame, id_column: str, url_column: str = "url") -> DataFrame:
    """``id`` of the pages whose URL holds all tokens of some rule."""
    tokens = pages.select(F.col(id_column).alias("id"), url_tokens(F.col(url_column)).alias("held"))
    spread = rules.select("tokens", F.explode("tokens").alias("token"))
    common = spread.groupBy("token").agg(F.count("*").alias("rules"))
    index = (
        spread.join(common, "token").groupBy("tokens").agg(F.min_by("token", F.struct("rules", "token")).alias("token"))
    )
    met = tokens.withColumn("token", F.explode("held")).join(index, "token")
    return met.where(F.size(F.array_except("tokens", "held")) == 0).select("id").distinct()


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    site_rules: tuple[SiteRule, ...] = (),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """``id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    A fitting site rule decides; otherwise a page that fits a mined rule is
    blocked and any other allowed.  Null URLs have an empty host and path.
    """
    found = matching_pages(pages, rules, id_column, url_column).select("id", F.lit(True).alias("mined"))
    url = F.col(url_column)
    parts = pages.select(F.col(id_column).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    site = site_rule(F.col("host"), F.col("path"), site_rules)
    return (
        parts.join(found, "id", "left")
        .withColumn("site", site)
        .select(
            "id",
            "host",
            "path",
            F.col("site.rule").alias("rule"),
            F.coalesce("site.verdict", F.when(F.col("mined"), "block").otherwise("allow")).alias("verdict"),
        )
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page URL judged by the site rules and by rules mined from the labels.

    A label belongs to the page with its number.
    """
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labelled = pages.join(labels, F.col("page_id") == F.col("doc_id")).select("url", bad.alias("bad"))
    return judge_urls(pages, mine_token_rules(labelled), SITE_RULES).withColumnRenamed("id", "page_id")
