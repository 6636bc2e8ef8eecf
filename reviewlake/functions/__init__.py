"""Column expressions for review text and derived review attributes."""

from reviewlake.functions.features import (
    half_up,
    rating_class,
    review_date,
    sentiment_label,
    verified_flag,
    vote_bucket,
)
from reviewlake.functions.text import (
    clean_text,
    clean_text_entities,
    is_blank_spaces,
    review_length,
    usable_text,
    word_count,
)

__all__ = [
    "clean_text",
    "clean_text_entities",
    "half_up",
    "is_blank_spaces",
    "rating_class",
    "review_date",
    "review_length",
    "sentiment_label",
    "usable_text",
    "verified_flag",
    "vote_bucket",
    "word_count",
]
