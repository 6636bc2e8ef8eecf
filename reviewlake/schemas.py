"""Declared schemas of the review layers and the column contract checks.

Each schema is declared once; DDL text, column lists and contract checks are
derived from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("rating", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("parent_asin", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("helpful_vote", T.LongType()),
        T.StructField("verified_purchase", T.BooleanType()),
        T.StructField("category", T.StringType()),
    ]
)

BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

QUARANTINE_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields + [T.StructField("invalid_reason", T.StringType())]
)

DERIVED_FIELDS = [
    T.StructField("sentiment_label", T.IntegerType()),
    T.StructField("rating_class", T.StringType()),
    T.StructField("review_length", T.IntegerType()),
    T.StructField("word_count", T.IntegerType()),
    T.StructField("helpful_vote_bucket", T.StringType()),
    T.StructField("verified_purchase_int", T.IntegerType()),
    T.StructField("review_date", T.StringType()),
    T.StructField("review_year", T.IntegerType()),
    T.StructField("review_month", T.IntegerType()),
]

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("review_ts", T.LongType()) if f.name == "timestamp" else f
        for f in BRONZE_SCHEMA.fields
    ]
    + DERIVED_FIELDS
)

SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# Silver is stored partitioned by calendar year and month of the review.
SILVER_PARTITION_COLUMNS = ["review_year", "review_month"]

# Identity of a review: there is no review id.
REVIEW_KEY = ["user_id", "asin", "timestamp", "text"]

# Raw fields a usable review must carry.
REQUIRED_RAW_FIELDS = ["rating", "text", "asin", "user_id", "timestamp"]

LAYER_SCHEMAS = {
    "bronze": BRONZE_SCHEMA,
    "silver": SILVER_SCHEMA,
    "quarantine": QUARANTINE_SCHEMA,
}


def ddl(schema: T.StructType) -> str:
    """Column list in SQL DDL form, e.g. ``rating DOUBLE, title STRING``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order, declared types.

    Columns absent from ``df`` become typed NULLs; extra columns are dropped.
    """
    from pyspark.sql import functions as F

    present = set(df.columns)
    return df.select(
        [
            (F.col(f"`{f.name}`") if f.name in present else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema.fields
        ]
    )


def missing_columns(df: DataFrame, expected: list[str] | T.StructType) -> list[str]:
    """Expected column names absent from ``df``, in expected order."""
    names = [f.name for f in expected.fields] if isinstance(expected, T.StructType) else list(expected)
    present = set(df.columns)
    return [c for c in names if c not in present]


def require_columns(df: DataFrame, expected: list[str] | T.StructType, layer: str = "table") -> None:
    """Raise ``ValueError`` naming the absent columns, in expected order."""
    missing = missing_columns(df, expected)
    if missing:
        raise ValueError(f"{layer} is missing required columns: {', '.join(missing)}")
