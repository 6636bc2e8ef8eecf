"""Validation, quarantine, deduplication and silver on rows built here."""

from __future__ import annotations

from tests.helpers import bag

from reviewlake.operators import refine
from reviewlake.operators.rules import REJECTION_REASONS
from reviewlake.schemas import BRONZE_SCHEMA, SILVER_COLUMNS

# A valid review made up for the test; each case overrides a few fields.
GOOD = dict(
    rating=5.0, title=" Fine ", text="Works well", asin="B01", parent_asin="B01", user_id="U1",
    timestamp=1693526400000, helpful_vote=0, verified_purchase=True, category="Office",
)


def bronze(spark, rows):
    return spark.createDataFrame([tuple({**GOOD, **r}.get(f.name) for f in BRONZE_SCHEMA.fields) for r in rows], BRONZE_SCHEMA)


def reasons(spark, rows):
    return [r.invalid_reason for r in refine.tag_reviews(bronze(spark, rows)).collect()]


def test_rules_in_order(spark):
    rows = [
        dict(rating=None, text=None),
        dict(rating=0.99),
        dict(rating=5.01),
        dict(rating=float("nan")),
        dict(text="   "),
        dict(asin=None),
        dict(user_id=None),
        dict(timestamp=None),
        dict(helpful_vote=-1),
        dict(verified_purchase=None),
        dict(helpful_vote=None),
        dict(text="<br />"),
        dict(text="\t"),
        dict(rating=1.0),
        dict(rating=4.5, asin="", user_id="", timestamp=0),
    ]
    assert reasons(spark, rows) == [
        "missing_rating", "invalid_rating", "invalid_rating", "invalid_rating", "missing_review_text",
        "missing_product_id", "missing_user_id", "invalid_timestamp", "negative_helpful_vote",
        "invalid_verified_purchase", "missing_helpful_vote", "empty_after_cleaning", "empty_after_cleaning",
        None, None,
    ]
    assert set(REJECTION_REASONS) >= {r for r in reasons(spark, rows) if r}


def test_every_row_is_valid_or_quarantined(spark):
    df = bronze(spark, [dict(rating=None), dict(), dict(), dict(text="<p></p>")])
    assert refine.valid_reviews(df).count() + refine.quarantine_reviews(df).count() == df.count()


def test_dedup_survivor_rule(spark):
    rows = [
        dict(helpful_vote=0, title="b"),
        dict(helpful_vote=0, title="a"),
        dict(helpful_vote=1, title="z"),
        dict(text="WORKS WELL", helpful_vote=0),
        dict(helpful_vote=0, rating=4.0, user_id="U2"),
        dict(helpful_vote=0, rating=5.0, user_id="U2", title=None),
        dict(helpful_vote=0, rating=5.0, user_id="U2", title=None, verified_purchase=False),
    ]
    out = refine.dedup_reviews(refine.valid_reviews(bronze(spark, rows))).collect()
    by_key = {(r.user_id, r.text): r for r in out}
    assert len(out) == 3
    assert by_key[("U1", "Works well")].helpful_vote == 1
    assert by_key[("U1", "WORKS WELL")].title == " Fine "
    survivor = by_key[("U2", "Works well")]
    assert (survivor.rating, survivor.title, survivor.verified_purchase) == (5.0, None, False)


def test_dedup_is_idempotent_and_partition_independent(spark):
    rows = [dict(helpful_vote=i % 3, title=str(i % 5), user_id=f"U{i % 7}") for i in range(60)]
    df = bronze(spark, rows)
    once = refine.dedup_reviews(refine.valid_reviews(df))
    twice = refine.dedup_reviews(once)
    spread = refine.dedup_reviews(refine.valid_reviews(df.repartition(7)))
    assert bag(once) == bag(twice) == bag(spread)


def test_silver_columns_and_values(spark):
    df = bronze(spark, [dict(text="<i>Sturdy</i> &amp;   HANDY", helpful_vote=30, verified_purchase=False)])
    row = refine.silver_reviews(df).first()
    assert refine.silver_reviews(df).columns == SILVER_COLUMNS
    assert row.title == "Fine"
    assert row.text == "sturdy &amp; handy"
    assert (row.review_length, row.word_count) == (len("sturdy &amp; handy"), 3)
    assert (row.helpful_vote_bucket, row.verified_purchase_int) == ("high", 0)
    assert (row.review_date, row.review_year, row.review_month) == ("2023-09-01", 2023, 9)
    assert (row.sentiment_label, row.rating_class) == (1, "positive")


def test_review_features_keeps_raw_rows(spark):
    df = bronze(spark, [dict(rating=None, text=None, helpful_vote=None, timestamp=None), dict(text="")])
    rows = refine.review_features(df).collect()
    assert len(rows) == 2
    first = rows[0]
    assert (first.sentiment_label, first.rating_class, first.review_length, first.word_count) == (None, None, None, 0)
    assert (first.helpful_vote_bucket, first.review_date, first.review_year) == ("none", None, None)
    assert rows[1].word_count == 0
