"""Derived review attributes as column expressions.

Thresholds are parameters; the defaults give the standard review semantics.
Spark orders NaN above every number, so rating comparisons guard NaN
explicitly: a NaN rating is neither positive nor negative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Sentiment thresholds on the star rating.
POSITIVE_MIN_RATING = 4.0
NEGATIVE_MAX_RATING = 2.0

# Helpful-vote buckets: 0 none, 1-4 low, 5-24 medium, 25 and up high.
VOTE_BUCKET_LOW_MIN = 1
VOTE_BUCKET_MEDIUM_MIN = 5
VOTE_BUCKET_HIGH_MIN = 25


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentiment_label(rating: Column | str) -> Column:
    """1 positive (>= 4), 0 negative (<= 2), 2 neutral; NULL for NULL."""
    r = _col(rating)
    return (
        F.when(r.isNull(), F.lit(None))
        .when(F.isnan(r), F.lit(2))
        .when(r >= POSITIVE_MIN_RATING, F.lit(1))
        .when(r <= NEGATIVE_MAX_RATING, F.lit(0))
        .otherwise(F.lit(2))
        .cast("int")
    )


def rating_class(rating: Column | str) -> Column:
    """Name of the sentiment label: positive, negative or neutral."""
    r = _col(rating)
    return (
        F.when(r.isNull(), F.lit(None))
        .when(F.isnan(r), F.lit("neutral"))
        .when(r >= POSITIVE_MIN_RATING, F.lit("positive"))
        .when(r <= NEGATIVE_MAX_RATING, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


def vote_bucket(helpful_vote: Column | str) -> Column:
    """none, low, medium or high; negative and NULL votes count as 0."""
    v = F.greatest(F.coalesce(_col(helpful_vote), F.lit(0)), F.lit(0))
    return (
        F.when(v >= VOTE_BUCKET_HIGH_MIN, F.lit("high"))
        .when(v >= VOTE_BUCKET_MEDIUM_MIN, F.lit("medium"))
        .when(v >= VOTE_BUCKET_LOW_MIN, F.lit("low"))
        .otherwise(F.lit("none"))
    )


def verified_flag(verified_purchase: Column | str) -> Column:
    """1 for true; 0 for false or NULL."""
    return F.coalesce(_col(verified_purchase).cast("int"), F.lit(0))


def review_date(timestamp_ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond time, by day arithmetic
    (independent of the session time zone).  NULL for NULL and for times whose
    day is beyond the range of an INT."""
    ts, day = _col(timestamp_ms), F.lit(MS_PER_DAY)
    # Whole division rounds towards zero, so a time before 1970 may need a day less.
    days = F.call_function("div", ts, day) - F.when(ts % day < 0, 1).otherwise(0)
    return F.date_from_unix_date(days.try_cast("int"))


def half_up(value: Column, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` decimals (Spark's ``round``)."""
    return F.round(value, scale)
