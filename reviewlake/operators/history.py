"""What was known before each review, and bursts of reviews per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.running import running
from reviewlake.sources.landing import FIRST_DATED

GAP = 86_400_000  # milliseconds without a review that end a burst
MIN_BURST = 3


def _known(reviews: DataFrame, key: str, name: str) -> DataFrame:
    """Number and mean rating of the reviews of each ``key`` before each moment."""
    before = running(reviews, [key], "review_ts", {"n": F.lit(1), "total": F.col("rating")})
    return before.select(
        key,
        "review_ts",
        F.col("n_before").cast("bigint").alias(f"{name}_reviews"),
        F.when(F.col("n_before") > 0, F.col("total_before") / F.col("n_before")).alias(f"{name}_rating"),
    )


def review_history(silver: DataFrame) -> DataFrame:
    """Each review with the number and mean rating of earlier reviews of its product
    and by its reviewer.

    Reviews of the same moment don't count for each other, so no feature knows more
    than was known when the review was written."""
    reviews = silver.select("user_id", "asin", "review_ts", "rating")
    return (
        reviews.join(_known(reviews, "asin", "product"), ["asin", "review_ts"])
        .join(_known(reviews, "user_id", "reviewer"), ["user_id", "review_ts"])
        .select(
            "user_id", "asin", "review_ts", "rating", "product_reviews", "product_rating", "reviewer_reviews", "reviewer_rating"
        )
    )


def review_bursts(silver: DataFrame, gap: int = GAP, min_reviews: int = MIN_BURST) -> DataFrame:
    """Runs of at least ``min_reviews`` reviews of a product, each less than ``gap``
    milliseconds after the one before.

    Reviews without a product or with a time before 1995, which is a defect, are
    left out.  A product's moments are compared in ranges, so a popular product is
    spread over several tasks."""
    reviews = silver.where((F.col("asin") != "") & (F.col("review_ts") >= FIRST_DATED)).select(
        "asin", "review_ts", "user_id", "rating"
    )
    moment = F.col("review_ts")
    moments = running(reviews, ["asin"], "review_ts", {"last": moment}, fold="max")
    opens = F.col("last_before").isNull() | (moment - F.col("last_before") >= gap)
    starts = running(moments, ["asin"], "review_ts", {"start": F.when(opens, moment)}, fold="max")
    burst = starts.select("asin", "review_ts", F.coalesce("start", "start_before").alias("first_ts"))
    return (
        reviews.join(burst, ["asin", "review_ts"])
        .groupBy("asin", "first_ts")
        .agg(
            F.max("review_ts").alias("last_ts"),
            F.count("*").alias("review_count"),
            F.count_distinct("user_id").alias("reviewers"),
            F.avg("rating").alias("average_rating"),
        )
        .where(F.col("review_count") >= min_reviews)
    )
