"""Aggregate marts and reports over silver reviews.

All are exact partial-then-final aggregates: Spark combines map-side, so a
product or reviewer holding a large share of the rows is reduced before the
shuffle.  Where a report needs a grand total (a share, a threshold) it is a
scalar subquery, computed once and inlined, rather than a join or a
single-partition window.  Top-k reports sort on the group key last so ties
resolve the same way on every run.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.features import half_up
from reviewlake.operators.sentiment import tokenizer
from reviewlake.sources.landing import FIRST_DATED


def _avg2(col: str = "rating") -> Column:
    return half_up(F.avg(col), 2)


def order_small(df: DataFrame, *order) -> DataFrame:
    """Order an aggregate whose row count is bounded by a small number of
    groups (ratings, labels, flags, months).  The aggregation stays
    parallel; its few rows are then gathered into one partition and sorted
    there, which skips the sampling job a range-partitioned global sort
    needs."""
    return df.repartition(1).sortWithinPartitions(*order)


def scalar_row(df: DataFrame, **columns: Column) -> DataFrame:
    """A one-row DataFrame of named scalar expressions (typically
    ``other.select(agg).scalar()`` subqueries)."""
    spark = df.sparkSession
    return spark.range(1).select(*[c.alias(n) for n, c in columns.items()])


def product_summary(silver: DataFrame) -> DataFrame:
    """Per (asin, category): unrounded mean rating, reviews, helpful votes."""
    return silver.groupBy("asin", "category").agg(
        F.avg("rating").alias("average_rating"),
        F.count(F.lit(1)).alias("review_count"),
        F.sum("helpful_vote").alias("helpful_votes"),
    )


def rating_distribution(silver: DataFrame) -> DataFrame:
    """Reviews per rating value, ascending by rating."""
    return order_small(silver.groupBy("rating").agg(F.count(F.lit(1)).alias("count")), "rating")


def sentiment_distribution(silver: DataFrame) -> DataFrame:
    """Reviews per (sentiment_label, rating_class), ordered by label."""
    return order_small(
        silver.groupBy("sentiment_label", "rating_class").agg(F.count(F.lit(1)).alias("count")),
        "sentiment_label",
        "rating_class",
    )


def monthly_trends(silver: DataFrame) -> DataFrame:
    """Reviews and mean rating (half-up, 2 places) per month, in date order.
    Months without reviews are absent."""
    return order_small(
        silver.groupBy("review_year", "review_month").agg(
            F.count(F.lit(1)).alias("review_count"), _avg2().alias("average_rating")
        ),
        "review_year",
        "review_month",
    )


def monthly_review_counts(silver: DataFrame) -> DataFrame:
    """Gold form of the monthly trend: the count only."""
    return silver.groupBy("review_year", "review_month").agg(
        F.count(F.lit(1)).alias("review_count")
    )


def monthly_verified_trends(silver: DataFrame) -> DataFrame:
    """Monthly reviews, mean rating and verified purchases, in date order."""
    return order_small(
        silver.groupBy("review_year", "review_month").agg(
            F.count(F.lit(1)).alias("monthly_reviews"),
            _avg2().alias("avg_rating"),
            F.count_if(F.col("verified_purchase")).alias("verified_count"),
        ),
        "review_year",
        "review_month",
    )


def verified_summary(silver: DataFrame) -> DataFrame:
    """Reviews, mean rating and helpful votes per verified flag, most
    reviews first."""
    return order_small(
        silver.groupBy("verified_purchase").agg(
            F.count(F.lit(1)).alias("review_count"),
            _avg2().alias("average_rating"),
            F.sum("helpful_vote").alias("helpful_votes"),
        ),
        F.desc("review_count"),
        F.asc_nulls_first("verified_purchase"),
    )


def verified_purchase_gold(silver: DataFrame) -> DataFrame:
    """Gold form: reviews and unrounded mean rating per flag."""
    return silver.groupBy("verified_purchase").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("rating").alias("average_rating"),
    )


def category_summary(silver: DataFrame) -> DataFrame:
    """Per category (NULL is a group, text compared exactly): reviews, mean
    rating and helpful votes."""
    return silver.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        _avg2().alias("average_rating"),
        F.sum("helpful_vote").alias("helpful_votes"),
    )


def top_categories(category_rows: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the most reviews."""
    return (
        category_rows.orderBy(F.desc("total_reviews"), F.asc_nulls_first("category"))
        .limit(k)
        .select("category", "average_rating", "total_reviews", "helpful_votes")
    )


def summary_stats(silver: DataFrame) -> DataFrame:
    """Total reviews, unrounded mean rating and reviews per sentiment label."""
    label = F.col("sentiment_label")
    return silver.agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg("rating").alias("average_rating"),
        F.count_if(label == 0).alias("negative_reviews"),
        F.count_if(label == 1).alias("positive_reviews"),
        F.count_if(label == 2).alias("neutral_reviews"),
    )


def rated_summary(reviews: DataFrame) -> DataFrame:
    """All rows, rated rows and the mean rating (half-up, 2 places; 0.0 when
    nothing is rated) of any review table."""
    return reviews.agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count("rating").alias("rated_review_count"),
        F.coalesce(_avg2(), F.lit(0.0)).alias("average_rating"),
    )


def sentiment_profile(silver: DataFrame) -> DataFrame:
    """Per sentiment label: its class name, reviews, mean rating and mean
    words (rounded to a whole number)."""
    return order_small(
        silver.groupBy("sentiment_label").agg(
            F.max("rating_class").alias("sentiment"),
            F.count(F.lit(1)).alias("review_count"),
            _avg2().alias("avg_rating"),
            half_up(F.avg("word_count"), 0).cast("double").alias("avg_words"),
        ),
        "sentiment_label",
    )


def rating_share(silver: DataFrame) -> DataFrame:
    """Each rating's percentage of all reviews, highest rating first."""
    # One row per rating meets here.
    total = F.sum("review_count").over(Window.partitionBy())
    shares = silver.groupBy("rating").agg(F.count(F.lit(1)).alias("review_count")).select(
        "rating",
        "review_count",
        half_up(F.lit(100.0) * F.col("review_count") / total, 2).alias("percentage"),
    )
    return order_small(shares, F.desc("rating"))


def product_stats(silver: DataFrame) -> DataFrame:
    """Per asin: mean rating (2 places), reviews, helpful votes, latest date."""
    return silver.groupBy("asin").agg(
        _avg2().alias("average_rating"),
        F.count(F.lit(1)).alias("review_count"),
        F.sum("helpful_vote").alias("helpful_votes"),
        F.max("review_date").alias("latest_review"),
    )


def top_products(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k most reviewed products, then most helpful votes, then asin."""
    return (
        product_stats(silver)
        .orderBy(F.desc("review_count"), F.desc("helpful_votes"), F.asc("asin"))
        .limit(k)
        .select("asin", "average_rating", "review_count", "helpful_votes")
    )


def top_rated_products(silver: DataFrame, min_reviews: int = 10, k: int = 100) -> DataFrame:
    """The k best-rated products among those with at least ``min_reviews``."""
    return (
        product_stats(silver)
        .where(F.col("review_count") >= min_reviews)
        .orderBy(F.desc("average_rating"), F.desc("review_count"), F.asc("asin"))
        .limit(k)
        .select(
            "asin",
            "review_count",
            F.col("average_rating").alias("avg_rating"),
            F.col("helpful_votes").alias("total_helpful_votes"),
            "latest_review",
        )
    )


def most_reviewed_products(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k products with most rows in any review table, skipping NULL and
    '' product ids."""
    return (
        reviews.where(F.col("asin").isNotNull() & (F.col("asin") != ""))
        .groupBy("asin")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("asin"))
        .limit(k)
    )


def layer_counts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows in bronze and in silver, as one row."""
    return scalar_row(
        bronze,
        raw_review_count=bronze.select(F.count(F.lit(1))).scalar(),
        cleaned_review_count=silver.select(F.count(F.lit(1))).scalar(),
    )


# Reviewer engagement tiers by number of reviews written: (name, minimum).
ENGAGEMENT_TIERS = [("one-time", 1), ("occasional", 2), ("regular", 5), ("power", 20)]


def user_engagement(silver: DataFrame) -> DataFrame:
    """How engaged reviewers are: reviewers grouped into tiers by how many
    reviews they wrote, with each tier's reviewers, reviews, mean reviews per
    reviewer, mean rating, helpful votes per review, verified share and the
    share of all reviews the tier writes.

    Two aggregations: per reviewer (partial aggregation absorbs prolific
    reviewers), then per tier over the small per-reviewer rows."""
    per_user = silver.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("rating_sum"),
        F.sum("helpful_vote").alias("votes"),
        F.count_if(F.col("verified_purchase")).alias("verified"),
    )
    tier = None
    rank = None
    for i, (name, minimum) in enumerate(reversed(ENGAGEMENT_TIERS)):
        cond = F.col("n") >= minimum
        tier = F.when(cond, F.lit(name)) if tier is None else tier.when(cond, F.lit(name))
        pos = len(ENGAGEMENT_TIERS) - i
        rank = F.when(cond, F.lit(pos)) if rank is None else rank.when(cond, F.lit(pos))
    # One row per tier meets here.
    total = F.sum("reviews").over(Window.partitionBy())
    tiers = (
        per_user.groupBy(tier.alias("engagement_tier"), rank.alias("tier_rank"))
        .agg(
            F.count(F.lit(1)).alias("reviewers"),
            F.sum("n").alias("reviews"),
            F.sum("rating_sum").alias("rating_sum"),
            F.sum("votes").alias("helpful_votes"),
            F.sum("verified").alias("verified_reviews"),
        )
        .select(
            "engagement_tier",
            "reviewers",
            "reviews",
            half_up(F.col("reviews") / F.col("reviewers"), 2).alias("reviews_per_reviewer"),
            half_up(F.col("rating_sum") / F.col("reviews"), 2).alias("average_rating"),
            half_up(F.col("helpful_votes") / F.col("reviews"), 2).alias("helpful_votes_per_review"),
            half_up(F.lit(100.0) * F.col("verified_reviews") / F.col("reviews"), 2).alias("verified_pct"),
            half_up(F.lit(100.0) * F.col("reviews") / total, 2).alias("review_share_pct"),
            "tier_rank",
        )
    )
    return order_small(tiers, "tier_rank").drop("tier_rank")


def approx_distinct_reviewers(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact reviews and estimated distinct reviewers per (category, year).

    HyperLogLog++ with relative standard deviation ``rsd``: the default
    keeps a 5% error bound beyond five standard deviations.  The sketch is
    fixed-size per group, so memory does not grow with the data."""
    return silver.groupBy("category", "review_year").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.approx_count_distinct("user_id", rsd).alias("distinct_reviewers"),
    )


def word_count_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact reviews and approximate quartiles and 95th percentile of word
    count per rating class (rank error at most 1/accuracy of the group)."""
    q = F.percentile_approx("word_count", [0.25, 0.5, 0.75, 0.95], accuracy)
    return (
        silver.groupBy("rating_class")
        .agg(F.count(F.lit(1)).alias("review_count"), q.alias("_q"))
        .select(
            "rating_class",
            "review_count",
            *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])],
        )
    )


def rating_text_length(silver: DataFrame) -> DataFrame:
    """Mean and exact quartiles of review length in words per star rating.

    Reviews are first counted per rating and length, so a rating that most
    reviews share costs one row for each length that occurs."""
    lengths = silver.groupBy("rating", "word_count").agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("rating").orderBy("word_count")
    placed = lengths.select(
        "*", F.sum("n").over(in_order).alias("upto"), F.sum("n").over(Window.partitionBy("rating")).alias("total")
    )
    quartiles = [
        F.min(F.when(4 * F.col("upto") >= k * F.col("total"), F.col("word_count"))).cast("int").alias(f"p{25 * k}")
        for k in (1, 2, 3)
    ]
    mean = F.sum(F.col("n") * F.col("word_count")) / F.sum("n")
    stats = placed.groupBy("rating").agg(F.sum("n").alias("review_count"), mean.alias("mean_words"), *quartiles)
    return order_small(stats, "rating")


def approx_top_products(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Products drawing at least ``share`` of all silver reviews ('' asin
    skipped).

    Counts are exact: one partial-then-final count per product is as cheap
    as a sketch here, and the threshold is a scalar subquery over the same
    counts, whose shuffle it shares."""
    counts = silver.groupBy("asin").agg(F.count(F.lit(1)).alias("approx_reviews"))
    total = counts.agg(F.sum("approx_reviews")).scalar()
    return counts.where((F.col("asin") != "") & (F.col("approx_reviews") >= F.lit(share) * total))


def reviewer_helpfulness(silver: DataFrame, k: int = 20) -> DataFrame:
    """The k reviewers whose reviews drew the most helpful votes, with their
    reviews and mean rating; ties by more reviews, then user id."""
    return (
        silver.groupBy("user_id")
        .agg(
            F.sum("helpful_vote").alias("helpful_votes"),
            F.count(F.lit(1)).alias("review_count"),
            _avg2().alias("average_rating"),
        )
        .orderBy(F.desc("helpful_votes"), F.desc("review_count"), F.asc("user_id"))
        .limit(k)
    )


def category_monthly_trends(silver: DataFrame) -> DataFrame:
    """Reviews and mean rating per category and month, in date order within
    each category (NULL category first)."""
    return (
        silver.groupBy("category", "review_year", "review_month")
        .agg(F.count(F.lit(1)).alias("review_count"), _avg2().alias("average_rating"))
        .orderBy(F.asc_nulls_first("category"), "review_year", "review_month")
    )


def verified_by_category(silver: DataFrame) -> DataFrame:
    """Share of verified purchases and mean rating per category and year."""
    reviews = F.count(F.lit(1))
    return silver.groupBy("category", "review_year").agg(
        reviews.alias("review_count"),
        (F.count_if("verified_purchase") / reviews).alias("verified_share"),
        F.avg("rating").alias("average_rating"),
    )


def complaint_terms(silver: DataFrame, k: int = 20) -> DataFrame:
    """Per category, the k terms whose share among negative reviews exceeds
    their share among positive ones the most; ties go by term.

    Each review also counts once without a term, which gives the category's
    totals in the same aggregation.  Gaps are ranked as whole numbers: within a
    category all shares have the same two denominators."""
    judged = silver.where(F.col("sentiment_label").isin(0, 1))
    tokens = tokenizer().transform(judged.select("category", "sentiment_label", F.col("text").alias("text_in")))
    terms = F.array_append(F.array_distinct("tokens"), F.lit(None).cast("string"))
    counts = (
        tokens.select("category", "sentiment_label", F.explode(terms).alias("term"))
        .groupBy("category", "term")
        .agg(
            F.count_if(F.col("sentiment_label") == 0).alias("negative_reviews"),
            F.count_if(F.col("sentiment_label") == 1).alias("positive_reviews"),
            F.bool_or(F.col("term").isNull()).alias("is_total"),
        )
    )
    totals = counts.where("is_total").select(
        F.col("category").alias("of"), F.col("negative_reviews").alias("n"), F.col("positive_reviews").alias("p")
    )
    whole = {c: F.col(c).cast("decimal(18,0)") for c in ("negative_reviews", "positive_reviews", "n", "p")}
    gap = whole["negative_reviews"] * whole["p"] - whole["positive_reviews"] * whole["n"]
    best_first = Window.partitionBy("category").orderBy(F.desc("gap"), "term")
    return (
        counts.where("not is_total")
        .join(totals.where("n > 0 and p > 0"), F.col("category").eqNullSafe(F.col("of")))
        .withColumn("gap", gap)
        .where("gap > 0")
        .withColumn("term_rank", F.row_number().over(best_first))
        .where(F.col("term_rank") <= k)
        .select(
            "category",
            "term_rank",
            "term",
            "negative_reviews",
            "positive_reviews",
            (F.col("negative_reviews") / F.col("n") - F.col("positive_reviews") / F.col("p")).alias("share_gap"),
        )
    )


# Subtotals and cohorts --------------------------------------------------------------

CUBE_DIMENSIONS = ["category", "review_year", "verified_purchase", "rating_class"]


def review_cube(silver: DataFrame) -> DataFrame:
    """Reviews, ratings, votes and reviewers for every combination of the dimensions,
    with all subtotals; ``grouped_by`` names the dimensions of a row.

    Silver is read and totalled per reviewer once.  These totals are dealt by reviewer,
    and each reviewer's subtotals are made where their totals lie: a reviewer has no
    more totals than the dimensions have combinations.  Only finished counts travel
    on, so what is shuffled grows with the reviews and not with the subtotals."""
    dims = CUBE_DIMENSIONS
    per_reviewer = silver.groupBy(*dims, "user_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("rating"), F.sum("helpful_vote").alias("votes")
    )
    chosen = [s for n in range(len(dims) + 1) for s in combinations(dims, n)]
    grouped = F.array(*[
        F.struct(F.lit(",".join(s)).alias("grouped_by"), *[F.when(F.lit(d in s), F.col(d)).alias(d) for d in dims]) for s in chosen
    ])
    return (
        per_reviewer.repartition("user_id")
        .select("user_id", "n", "rating", "votes", F.explode(grouped).alias("g"))
        .select("user_id", "n", "rating", "votes", "g.*")
        .groupBy("user_id", "grouped_by", *dims)
        .agg(F.sum("n").alias("n"), F.sum("rating").alias("rating"), F.sum("votes").alias("votes"))
        .groupBy("grouped_by", *dims)
        .agg(
            F.sum("n").alias("review_count"),
            (F.sum("rating") / F.sum("n")).alias("average_rating"),
            F.sum("votes").alias("helpful_votes"),
            F.count("*").alias("reviewers"),
        )
    )


def reviewer_retention(silver: DataFrame) -> DataFrame:
    """Per year of first review and year since: the reviewers who wrote again.
    Reviews without a reviewer, or dated before 1995 by a defect, are left out."""
    active = silver.where((F.col("user_id") != "") & (F.col("review_ts") >= FIRST_DATED)).select("user_id", "review_year").distinct()
    first = active.groupBy("user_id").agg(F.min("review_year").alias("cohort_year"))
    years = (
        active.join(first, "user_id")
        .groupBy("cohort_year", (F.col("review_year") - F.col("cohort_year")).alias("years_since"))
        .agg(F.count("*").alias("active_reviewers"))
    )
    cohorts = years.where("years_since = 0").select("cohort_year", F.col("active_reviewers").alias("cohort_reviewers"))
    return years.join(cohorts, "cohort_year").select(
        "cohort_year", "years_since", "cohort_reviewers", "active_reviewers",
        (F.col("active_reviewers") / F.col("cohort_reviewers")).alias("retention"),
    )
