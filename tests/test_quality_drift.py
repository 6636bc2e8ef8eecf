"""Quality counts, the gate, declared rules, contracts and drift."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlake.operators import drift, quality, refine
from reviewlake.schemas import BRONZE_SCHEMA
from tests.test_refine import bronze


def test_missing_value_counts_counts_empty_text_and_absent_fields(spark):
    df = spark.createDataFrame([(None, "x"), (4.0, ""), (5.0, "  ")], "rating double, text string")
    got = quality.missing_value_counts(df, ["rating", "text", "asin"]).collect()
    assert [(r.field, r.missing_count) for r in got] == [("rating", 1), ("text", 1), ("asin", 3)]


def test_duplicate_keys_null_equals_null(spark):
    rows = [("u", "a", 1, "t"), ("u", "a", 1, "t"), ("u", "a", 1, "T"), (None, "a", 1, "t"), (None, "a", 1, "t")]
    df = spark.createDataFrame(rows, "user_id string, asin string, timestamp bigint, text string")
    keys = quality.duplicate_keys(df).collect()
    assert sorted((k.user_id or "", k.occurrences) for k in keys) == [("", 2), ("u", 2)]
    assert quality.duplicate_key_count(df).first()[0] == 1


def test_one_key_three_times_counts_once(spark):
    df = bronze(spark, [dict(helpful_vote=0), dict(helpful_vote=0), dict(helpful_vote=1)])
    assert quality.duplicate_key_count(df).first()[0] == 1
    assert refine.silver_reviews(df).first().helpful_vote == 1


def test_quality_report_passes_on_clean_silver_and_fails_on_empty(spark):
    df = bronze(spark, [dict(), dict(rating=None), dict(helpful_vote=-1, timestamp=0)])
    row = quality.quality_report(df, refine.silver_reviews(df)).first()
    assert (row.total_records, row.valid_records, row.invalid_records) == (3, 1, 2)
    assert (row.invalid_timestamp, row.negative_helpful_vote, row.status) == (1, 1, "passed")
    empty = spark.createDataFrame([], BRONZE_SCHEMA)
    row = quality.quality_report(empty, refine.silver_reviews(empty)).first()
    assert row.status == "failed" and row.total_records == 0 and row.duplicate_records == 0


def test_quality_report_fails_on_silver_defect(spark):
    df = bronze(spark, [dict()])
    damaged = refine.silver_reviews(df).withColumn("rating", F.lit(9.0))
    assert quality.quality_report(df, damaged).first().status == "failed"


def test_rule_violations(spark):
    rules = spark.createDataFrame(
        [
            ("req_text", "text", "required", None, None, True),
            ("rating_range", "rating", "range", 1.0, 5.0, True),
            ("vote_min", "helpful_vote", "range", 0.0, None, True),
            ("long_text", "text", "min_length", 10.0, None, False),
            ("two_words", "text", "min_words", 2.0, None, False),
        ],
        "rule_name string, column_name string, check_kind string, min_value double, max_value double, enabled boolean",
    )
    df = bronze(spark, [dict(text=None), dict(rating=float("nan")), dict(rating=6.0, helpful_vote=-2), dict(text="short")])
    got = {r.rule_name: r.violations for r in quality.rule_violations(df, rules).collect()}
    assert got == {"req_text": 1, "rating_range": 2, "vote_min": 1}
    got_all = {r.rule_name: r.violations for r in quality.rule_violations(df, rules, include_disabled=True).collect()}
    assert got_all["long_text"] == 1 and got_all["two_words"] == 1


def test_completeness_on_empty_input_is_zero(spark):
    empty = spark.createDataFrame([], BRONZE_SCHEMA)
    got = quality.completeness(empty, refine.silver_reviews(empty)).collect()
    assert len(got) == 11 and all(r.percent == 0.0 for r in got)


def test_schema_contract_names_absent_columns_in_order(spark):
    expected = spark.createDataFrame(
        [("silver", 1, "rating", "double"), ("silver", 2, "asin", "string"), ("silver", 3, "text", "string")],
        "layer string, position int, column_name string, data_type string",
    )
    actual = quality.schema_columns(spark, "silver", spark.createDataFrame([], "rating string").schema)
    contract = quality.schema_contract(expected, actual).collect()
    assert [(r.present, r.type_matches) for r in contract] == [(True, False), (False, False), (False, False)]
    with pytest.raises(ValueError, match="asin, text"):
        quality.require_contract(quality.schema_contract(expected, actual))


def test_distribution_drift_and_max(spark):
    current = spark.createDataFrame([("h", "a", 5), ("h", "b", 1)], "histogram string, key string, count bigint")
    baseline = spark.createDataFrame([("h", "b", 4), ("h", "c", 2), ("h", None, 1)], "histogram string, key string, count bigint")
    deltas = {(r.key, r.delta) for r in drift.distribution_drift(current, baseline).collect()}
    assert deltas == {("a", 5), ("b", -3), ("c", -2), (None, -1)}
    assert drift.max_drift(drift.distribution_drift(current, baseline), baseline).first().max_abs_delta == 5


def test_histograms_render_keys_as_text(spark):
    df = bronze(spark, [dict(rating=4.5, category=None), dict(user_id="U2")])
    hist = {(r.histogram, r.key): r["count"] for r in drift.current_histograms(refine.silver_reviews(df)).collect()}
    assert hist[("rating", "4.5")] == 1 and hist[("rating", "5.0")] == 1
    assert hist[("category", None)] == 1 and hist[("verified_purchase", "true")] == 2
