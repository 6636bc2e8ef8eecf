"""Bronze to silver: validate, quarantine, deduplicate, clean and enrich.

Deduplication is an aggregation, not a window: rows are grouped by the
review identity key and the survivor is the minimum of an ordering struct.
Spark runs it as a partial (map-side) aggregate followed by a final one, so a
key repeated millions of times collapses before the shuffle instead of
landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.features import (
    rating_class,
    review_date,
    sentiment_label,
    verified_flag,
    vote_bucket,
)
from reviewlake.functions.text import clean_text, review_length, text_digest, word_count
from reviewlake.operators.rules import invalid_reason
from reviewlake.schemas import BRONZE_COLUMNS, REVIEW_KEY, SILVER_COLUMNS

REASON = "invalid_reason"


def tag_reviews(bronze: DataFrame) -> DataFrame:
    """Bronze columns plus ``invalid_reason`` (NULL for valid rows)."""
    return bronze.select(*BRONZE_COLUMNS, invalid_reason().alias(REASON))


def tag_reviews_keyed(reviews: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` columns, bronze columns and ``invalid_reason``."""
    return reviews.select(*keys, *BRONZE_COLUMNS, invalid_reason().alias(REASON))


def valid_reviews(bronze: DataFrame) -> DataFrame:
    """Rows breaking no validation rule, repeats kept, bronze columns."""
    return tag_reviews(bronze).where(F.col(REASON).isNull()).select(*BRONZE_COLUMNS)


def quarantine_reviews(bronze: DataFrame) -> DataFrame:
    """Rejected rows, repeats kept, tagged with the first broken rule."""
    return tag_reviews(bronze).where(F.col(REASON).isNotNull())


def survivor_order():
    """Ordering struct whose minimum is the surviving duplicate: most helpful
    votes, then highest rating, then smallest title, category and parent_asin
    (NULL first, code-point order), then unverified before verified.  The
    trailing fields make the struct carry the whole row."""
    c = F.col
    return F.struct(
        (-c("helpful_vote")).alias("neg_votes"),
        (-c("rating")).alias("neg_rating"),
        c("title").alias("title"),
        c("category").alias("category"),
        c("parent_asin").alias("parent_asin"),
        c("verified_purchase").alias("verified_purchase"),
        c("rating").alias("rating"),
        c("helpful_vote").alias("helpful_vote"),
    )


def dedup_reviews(valid: DataFrame, within: list[str] | None = None) -> DataFrame:
    """One row per (user_id, asin, timestamp, raw text) with a stable
    survivor.  Expects validated rows (votes and rating present).

    Texts are compared by digest.  The text itself is an aggregate
    of its own, which Spark drops from the shuffle where nobody reads it.

    ``within`` names columns, kept in the result, that are equal for equal keys.  Rows
    that are partitioned by these already are not shuffled again."""
    within = within or []
    keys = [c for c in REVIEW_KEY if c != "text"]
    best = valid.groupBy(
        *within, *keys, text_digest("text").alias("_digest")
    ).agg(F.min("text").alias("text"), F.min(survivor_order()).alias("_best"))
    return best.select(
        *[F.col(c) if c in REVIEW_KEY else F.col(f"_best.{c}").alias(c) for c in BRONZE_COLUMNS], *within
    )


def enrich(reviews: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Clean deduplicated reviews and derive the nine silver columns, in
    silver column order, followed by the columns to ``keep``."""
    c = F.col
    cleaned = clean_text(c("text"))
    day = review_date(c("timestamp"))
    return reviews.select(
        c("rating"),
        F.trim(c("title")).alias("title"),
        cleaned.alias("text"),
        c("asin"),
        c("parent_asin"),
        c("user_id"),
        c("timestamp").alias("review_ts"),
        c("helpful_vote"),
        c("verified_purchase"),
        c("category"),
        sentiment_label(c("rating")).alias("sentiment_label"),
        rating_class(c("rating")).alias("rating_class"),
        review_length(cleaned).alias("review_length"),
        word_count(cleaned).alias("word_count"),
        vote_bucket(c("helpful_vote")).alias("helpful_vote_bucket"),
        verified_flag(c("verified_purchase")).alias("verified_purchase_int"),
        day.cast("string").alias("review_date"),
        F.year(day).alias("review_year"),
        F.month(day).alias("review_month"),
        *(keep or []),
    )


def silver_reviews(bronze: DataFrame) -> DataFrame:
    """Valid, deduplicated, cleaned and enriched reviews (19 columns)."""
    return enrich(dedup_reviews(valid_reviews(bronze))).select(*SILVER_COLUMNS)


def review_features(reviews: DataFrame) -> DataFrame:
    """Append the nine derived columns to raw reviews without validating or
    cleaning; ``review_date`` stays a DATE."""
    c = F.col
    day = review_date(c("timestamp"))
    return reviews.select(
        *BRONZE_COLUMNS,
        sentiment_label(c("rating")).alias("sentiment_label"),
        rating_class(c("rating")).alias("rating_class"),
        review_length(c("text")).alias("review_length"),
        word_count(c("text")).alias("word_count"),
        vote_bucket(c("helpful_vote")).alias("helpful_vote_bucket"),
        verified_flag(c("verified_purchase")).alias("verified_purchase_int"),
        day.alias("review_date"),
        F.year(day).alias("review_year"),
        F.month(day).alias("review_month"),
    )
