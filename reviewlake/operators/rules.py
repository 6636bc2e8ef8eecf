"""Validation rules for raw reviews, in the order they are checked.

A row is rejected with the name of the first rule it breaks.  Rules are
``(reason, predicate)`` pairs over bronze columns; the predicates are plain
column expressions, so the whole check is one CASE expression inside
whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlake.functions.text import cleans_to_empty, is_blank_spaces

RATING_MIN = 1.0
RATING_MAX = 5.0


def rating_out_of_range(rating: Column) -> Column:
    """NaN, below 1 or above 5; NULL is not out of range."""
    return F.isnan(rating) | (rating < RATING_MIN) | (rating > RATING_MAX)


def _rules(empty_after_cleaning: Column) -> list[tuple[str, Column]]:
    c = F.col
    predicates = [
        c("rating").isNull(),
        rating_out_of_range(c("rating")),
        is_blank_spaces(c("text")),
        c("asin").isNull(),
        c("user_id").isNull(),
        c("timestamp").isNull(),
        c("helpful_vote") < 0,
        c("verified_purchase").isNull(),
        c("helpful_vote").isNull(),
        empty_after_cleaning,
    ]
    return list(zip(REJECTION_REASONS, predicates))


# Rejection reasons in the order the rules are checked.
REJECTION_REASONS = [
    "missing_rating",
    "invalid_rating",
    "missing_review_text",
    "missing_product_id",
    "missing_user_id",
    "invalid_timestamp",
    "negative_helpful_vote",
    "invalid_verified_purchase",
    "missing_helpful_vote",
    "empty_after_cleaning",
]


def invalid_reason() -> Column:
    """Name of the first broken rule, NULL for a valid row."""
    (first_name, first_rule), *rest = _rules(cleans_to_empty(F.col("text")))
    expr = F.when(F.coalesce(first_rule, F.lit(False)), F.lit(first_name))
    for name, predicate in rest:
        expr = expr.when(F.coalesce(predicate, F.lit(False)), F.lit(name))
    return expr
