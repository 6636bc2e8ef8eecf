"""Distribution drift of silver against baseline histograms.

Current histograms are computed in one pass: each silver row is expanded to
its six (histogram, key) pairs and counted by one partial-then-final
aggregate.  Keys are text, so all histograms share one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The histograms tracked for drift, each a silver column rendered as text.
HISTOGRAM_COLUMNS = [
    "rating",
    "category",
    "helpful_vote_bucket",
    "verified_purchase",
    "sentiment_label",
    "review_year",
]


def current_histograms(silver: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(histogram, key, count) of silver; NULL is a key of its own."""
    columns = list(HISTOGRAM_COLUMNS if columns is None else columns)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("histogram"), F.col(c).cast("string").alias("key")) for c in columns]
    )
    return (
        silver.select(F.inline(pairs))
        .groupBy("histogram", "key")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def distribution_drift(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per (histogram, key) on either side: current and baseline counts (0
    when absent) and their difference, for the histograms the baseline names."""
    named = baseline.select("histogram").distinct()
    cur = current.join(named, "histogram", "left_semi").alias("c")
    base = baseline.select("histogram", "key", "count").alias("b")
    joined = cur.join(
        base,
        (F.col("c.histogram") == F.col("b.histogram")) & F.col("c.key").eqNullSafe(F.col("b.key")),
        "full_outer",
    )
    current_count = F.coalesce(F.col("c.count"), F.lit(0)).cast("bigint")
    baseline_count = F.coalesce(F.col("b.count"), F.lit(0)).cast("bigint")
    return joined.select(
        F.coalesce(F.col("c.histogram"), F.col("b.histogram")).alias("histogram"),
        F.when(F.col("c.histogram").isNotNull(), F.col("c.key")).otherwise(F.col("b.key")).alias("key"),
        current_count.alias("current_count"),
        baseline_count.alias("baseline_count"),
        (current_count - baseline_count).alias("delta"),
    )


def max_drift(drift: DataFrame, baseline: DataFrame) -> DataFrame:
    """Largest absolute delta per baseline histogram; 0 when it has none."""
    worst = drift.groupBy("histogram").agg(F.max(F.abs("delta")).alias("max_abs_delta"))
    return (
        baseline.select("histogram")
        .distinct()
        .join(worst, "histogram", "left")
        .select("histogram", F.coalesce("max_abs_delta", F.lit(0)).cast("bigint").alias("max_abs_delta"))
    )


# Lengths and votes over time -----------------------------------------------------------

SKETCHED = ["word_count", "helpful_vote"]
SKETCH_SIZE = 4096  # rank error well below 0.5 percent; smaller months are exact
BASE_MONTHS = 12


def month_sketches(silver: DataFrame) -> DataFrame:
    """Per month: its reviews and a quantile sketch of each measure.  Sketches of
    further reviews of the same month may be kept beside these; readers merge them."""
    return silver.groupBy("review_year", "review_month").agg(
        F.count("*").alias("review_count"),
        *[F.kll_sketch_agg_bigint(F.col(m).cast("bigint"), F.lit(SKETCH_SIZE)).alias(m) for m in SKETCHED],
    )


def length_vote_drift(sketches: DataFrame) -> DataFrame:
    """Each month's median and 95th percentile of review length and helpful votes,
    beside those of the twelve months before it, from stored ``month_sketches``."""
    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("month").agg(
            F.sum("review_count").alias("review_count"), *[F.kll_merge_agg_bigint(m).alias(m) for m in SKETCHED]
        )

    def quantile(side: str, measure: str, share: float, name: str) -> Column:
        return F.kll_sketch_get_quantile_bigint(F.col(f"{side}.{measure}"), F.lit(share)).alias(name)

    month = F.col("review_year") * 12 + F.col("review_month") - 1
    months = merged(sketches.withColumn("month", month))
    later = F.explode(F.sequence(F.col("month") + 1, F.col("month") + BASE_MONTHS))
    base = merged(months.select(later.alias("month"), "review_count", *SKETCHED))
    both = months.alias("m").join(base.alias("b"), "month", "left")
    rows = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.floor(F.col("month") / 12).cast("int").alias("review_year"),
            (F.pmod(F.col("month"), F.lit(12)) + 1).cast("int").alias("review_month"),
            F.col("m.review_count").alias("review_count"),
            quantile("m", measure, 0.5, "p50"),
            quantile("m", measure, 0.95, "p95"),
            F.coalesce("b.review_count", F.lit(0)).alias("base_count"),
            quantile("b", measure, 0.5, "base_p50"),
            quantile("b", measure, 0.95, "base_p95"),
        )
        for measure in SKETCHED
    ]
    return both.select(F.inline(F.array(*rows)))
