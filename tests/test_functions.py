"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reviewlake.functions import (
    clean_text,
    clean_text_entities,
    rating_class,
    review_date,
    sentiment_label,
    usable_text,
    verified_flag,
    vote_bucket,
    word_count,
)


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"x {ddl}")


def apply(spark, expr, values, ddl):
    return [r[0] for r in one_col(spark, values, ddl).select(expr(F.col("x"))).collect()]


def test_clean_text_strips_tags_collapses_space_and_lowercases(spark):
    got = apply(
        spark,
        clean_text,
        ["  Great   PRODUCT  ", "<b>Bold</b> plain", "A &amp; B", "x < 3 and y > 2", "tab\there\nline", None, "<br />"],
        "string",
    )
    assert got == ["great product", "bold plain", "a &amp; b", "x 2", "tab here line", None, ""]


def test_clean_text_entities_decodes_first(spark):
    got = apply(
        spark,
        clean_text_entities,
        ["A &amp; B", "<b>Big</b>&nbsp;deal", "&lt;i&gt;x", "&#39;quoted&#x27;", None, "\t", "  Mixed   Case "],
        "string",
    )
    assert got == ["a & b", "big deal", "x", "'quoted'", "", "", "mixed case"]
    controls = ["a&#11;b", "a&#x1;b", "a&#0;b", "a&#128;b", "a&#xFFFF;b", f"a&#{'9' * 5000};b", "a&#0065;b", "&amp;#11;"]
    assert apply(spark, clean_text_entities, controls, "string") == [
        "a b", "a\x01b", "a\ufffdb", "a€b", "a\uffffb", "a\ufffdb", "aab", "&#11;"
    ]


def test_usable_text(spark):
    got = apply(spark, usable_text, ["   ", None, "", "\t", "<br />", "ok"], "string")
    assert got == [False, False, False, False, False, True]


def test_sentiment_and_class_thresholds(spark):
    ratings = [5.0, 1.0, 3.0, 2.0, 2.5, 3.99, 4.0, None, float("nan")]
    assert apply(spark, sentiment_label, ratings, "double") == [1, 0, 2, 0, 2, 2, 1, None, 2]
    assert apply(spark, rating_class, ratings, "double") == [
        "positive", "negative", "neutral", "negative", "neutral", "neutral", "positive", None, "neutral",
    ]


def test_word_count(spark):
    assert apply(spark, word_count, ["three little words", "", None, " a\tb\nc "], "string") == [3, 0, 0, 3]


def test_vote_buckets(spark):
    votes = [0, 3, 10, 30, None, -1, 1, 4, 5, 24, 25]
    assert apply(spark, vote_bucket, votes, "bigint") == [
        "none", "low", "medium", "high", "none", "none", "low", "low", "medium", "medium", "high",
    ]


def test_verified_flag(spark):
    assert apply(spark, verified_flag, [True, False, None], "boolean") == [1, 0, 0]


def test_review_date_is_utc_day_arithmetic(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = apply(spark, review_date, [1693526400000, 1693526399999, -1, 0, None, -(2**63), 2**63 - 1], "bigint")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2023, 9, 1), dt.date(2023, 8, 31), dt.date(1969, 12, 31), dt.date(1970, 1, 1), None, None, None]


def test_empty_after_cleaning_shortcut_agrees_with_cleaning(spark):
    import random

    from reviewlake.functions.text import cleans_to_empty

    rng = random.Random(7)
    alphabet = ["<", ">", "a", "B", " ", "\t", "\n", "\x0b", "\x0c", "\r", "/", " ", "<br />", "<p>", "</p>"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    rows = df.select(cleans_to_empty(F.col("x")).alias("short"), (clean_text(F.col("x")) == "").alias("full")).collect()
    assert all(r.short == r.full for r in rows)
