"""URL filtering by stated rules and by mined token combinations.

A stated rule names a host with its subdomains and a path prefix; the longest
fitting one decides.  For all other URLs, FP-growth looks through the tokens
of labelled URLs for combinations that go with a blocked label.  Combinations
that are frequent and reliable enough, and not longer than they need to be,
become rules.  An inverted index from one token of each rule to the rule finds
those that a URL may satisfy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = r"^[\s\S]*?://([^/?#]*)([^?#]*)"
BLOCKED = "=blocked"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host(url: str = "url") -> Column:
    """What follows the first ``://``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path(url: str = "url") -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def stated(rules: list[Rule], value: str) -> Column:
    """``name`` or ``verdict`` of the longest rule that fits; null if none.

    Looks at the columns host and path.  Meant for a list that people keep by
    hand."""
    fits = [
        F.when(
            ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path),
            getattr(r, value),
        )
        for r in sorted(rules, key=lambda r: (-len(r.name), r.name))
    ]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def tokens() -> Column:
    """Distinct tokens of host and path: letters and digits, at least two
    characters, not only digits."""
    words = F.split(F.concat("host", F.lit("/"), F.translate("path", UPPER, LOWER)), "[^a-z0-9]+")
    return F.array_distinct(F.filter(words, lambda w: (F.length(w) > 1) & ~w.rlike("^[0-9]+$")))


def mined_rules(labelled: DataFrame, min_confidence: float = 0.8, min_urls: int = 30) -> DataFrame:
    """(tokens, confidence) of the combinations that mean "blocked".

    ``labelled`` has host, path and blocked.  At least ``min_urls`` blocked URLs
    must hold the combination, however large the table is.  Single tokens are
    counted first.  FP-growth then combines only those that are frequent enough
    and not reliable alone: no combination with another token could block a
    further URL.  A rule is pruned if a part of its tokens makes an as reliable
    rule.
    """
    known = labelled.filter("blocked is not null").select(F.monotonically_increasing_id().alias("id"), "blocked", tokens().alias("own"))
    held = known.select("id", "blocked", F.explode("own").alias("token"))
    frequent = (
        held.groupBy("token").agg(F.count_if("blocked").alias("n"), F.avg(F.col("blocked").cast("int")).alias("confidence"))
        .filter(F.col("n") >= min_urls)
    )
    found = frequent.filter(F.col("confidence") >= min_confidence).select(F.array("token").alias("tokens"), "confidence")
    baskets = (
        held.join(frequent.filter(F.col("confidence") < min_confidence).select("token"), "token")
        .groupBy("id", "blocked").agg(F.collect_list("token").alias("items"))
        .select(F.when(F.col("blocked"), F.array_append("items", F.lit(BLOCKED))).otherwise(F.col("items")).alias("items"))
    )
    count = baskets.count()
    if count >= min_urls:
        # Half a URL less, so that rounding can't ask for one more.
        model = FPGrowth(itemsCol="items", minSupport=(min_urls - 0.5) / count, minConfidence=min_confidence).fit(baskets)
        found = found.union(
            model.associationRules.filter(F.col("consequent") == F.array(F.lit(BLOCKED)))
            .select(F.array_sort("antecedent"), "confidence")
        )
    # A shorter rule shares its first token with every rule that contains it.
    shorter = found.select(F.col("tokens")[0].alias("token"), F.col("tokens").alias("part"), F.col("confidence").alias("c"))
    needless = (
        found.select("tokens", "confidence", F.explode("tokens").alias("token")).join(shorter, "token")
        .filter((F.size("part") < F.size("tokens")) & (F.col("c") >= F.col("confidence")))
        .filter(F.size(F.array_except("part", "tokens")) == 0)
    )
    return found.join(needless, "tokens", "left_anti")


def matched(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct (host, path) that satisfy some mined rule."""
    index = rules.select(F.col("tokens")[0].alias("token"), F.col("tokens").alias("needed"))
    return (
        urls.select("host", "path").distinct().withColumn("own", tokens())
        .select("host", "path", "own", F.explode("own").alias("token"))
        .join(index, "token")
        .filter(F.size(F.array_except("needed", "own")) == 0)
        .select("host", "path").distinct()
    )


def filtered(pages: DataFrame, rules: list[Rule], labels: DataFrame) -> DataFrame:
    """``pages`` with host, path, rule (null if none fits) and verdict.

    ``labels`` has url and blocked (null: unknown).  A URL that is null or has
    no ``://`` has an empty host and path and is allowed, like every URL that
    neither kind of rule blocks.  Each repeated row gets its verdict.
    """
    parts = pages.withColumn("host", host()).withColumn("path", path())
    parts = parts.withColumn("rule", stated(rules, "name")).withColumn("_stated", stated(rules, "verdict"))
    learnt = mined_rules(labels.select(host().alias("host"), path().alias("path"), "blocked"))
    blocked = matched(parts.filter("rule is null"), learnt).withColumn("_mined", F.lit("block"))
    return (
        parts.join(blocked, ["host", "path"], "left")
        .withColumn("verdict", F.coalesce("_stated", "_mined", F.lit("allow")))
        .drop("_stated", "_mined")
    )
