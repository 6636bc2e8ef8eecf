"""Physical plans: what reaches the scan, and where aggregation happens."""

from __future__ import annotations

import contextlib
import io
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from reviewlake.operators import marts, quality, refine, sampling
from reviewlake.plans import jobs, runs
from reviewlake.sources import jsonl, sinks
from reviewlake.sources.tables import read_bronze, read_table
from tests.helpers import bag


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def stored_silver(spark, small):
    base = tempfile.mkdtemp(prefix="reviewlake-plans-")
    jobs.bronze_to_silver(spark, read_bronze(spark, small), f"{base}/silver", f"{base}/quarantine")
    return jobs.read_silver(spark, f"{base}/silver")


def test_marts_over_stored_silver_read_only_their_columns(stored_silver):
    text = plan(marts.rating_distribution(stored_silver))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas == ["struct<rating:double>"]
    text = plan(marts.monthly_trends(stored_silver))
    assert "text:string" not in text


def test_year_filter_prunes_partitions(stored_silver):
    text = plan(sampling.recent_reviews(stored_silver, 2023))
    assert re.search(r"PartitionFilters: \[.*review_year.*>= 2023", text)


def test_dedup_combines_before_the_shuffle(spark, small):
    lines = plan(refine.silver_reviews(read_bronze(spark, small)), "simple").splitlines()
    shuffle = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(user_id" in line)
    assert any("partial_min" in line for line in lines[shuffle + 1:])


def test_duplicate_key_count_shuffles_digests_not_text(spark, small):
    text = plan(quality.duplicate_key_count(read_bronze(spark, small)), "simple")
    exchange = re.search(r"Exchange hashpartitioning\(([^)]*)\)", text)
    assert exchange and "text_digest" in exchange.group(1) and "text#" not in exchange.group(1)


def test_filters_reach_the_bronze_scan(spark, small):
    text = plan(marts.most_reviewed_products(read_bronze(spark, small)))
    assert re.search(r"PushedFilters: \[IsNotNull\(asin\), Not\(EqualTo\(asin,\)\)\]", text)


def test_refresh_reads_only_touched_months(spark, small):
    base = tempfile.mkdtemp(prefix="reviewlake-plans-")
    jobs.bronze_to_silver(spark, read_bronze(spark, small), f"{base}/s", f"{base}/q", state_path=f"{base}/state")
    state = jobs.read_dedup_state(spark, f"{base}/state")
    text = plan(state.where(jobs.month_filter([(2020, 5), (2021, 1)])))
    assert re.search(r"PartitionFilters: \[.*review_year.*review_month.* IN ", text)


def test_identity_keys_are_shuffled_as_short_digests(spark, small):
    bronze = read_bronze(spark, small)
    text = plan(refine.dedup_reviews(refine.valid_reviews(bronze)), "formatted")
    assert "unhex(sha2(" in text  # 16 bytes, where the hexadecimal digest took 64
    counted = plan(quality.duplicate_key_count(bronze), "simple")
    assert "Exchange hashpartitioning(key_and_text_digest" in counted


def test_silver_is_dealt_to_months_before_it_is_enriched(spark, small, tmp_path):
    dealt = []
    write, sinks.write_parquet = sinks.write_parquet, lambda df, *args, **kwargs: dealt.append((df, kwargs))
    try:
        jobs.write_silver_months(refine.dedup_reviews(refine.valid_reviews(read_bronze(spark, small))), str(tmp_path))
    finally:
        sinks.write_parquet = write
    (df, kwargs), = dealt
    lines = plan(df, "simple").splitlines()
    shuffle = next(i for i, line in enumerate(lines) if "REBALANCE_PARTITIONS_BY_COL" in line)
    assert not kwargs["rebalance"] and not any("rating_class" in line for line in lines[shuffle:])


def test_subtotals_travel_only_as_finished_counts(spark, small):
    text = plan(marts.review_cube(refine.silver_reviews(read_bronze(spark, small))), "simple")
    assert "Expand" not in text
    # Reviews by key, totals by group, totals by reviewer, counts by group.
    assert text.count("Exchange ") == 4


def test_months_are_merged_in_one_shuffle(spark, small, monkeypatch):
    valid = refine.valid_reviews(read_bronze(spark, small))
    rows = jobs.with_month(valid.union(valid.limit(100)))
    whole = bag(refine.dedup_reviews(rows))
    assert bag(jobs.merge_months(rows).drop("review_year", "review_month")) == whole
    monkeypatch.setattr(jobs, "MONTH_ROWS", 5)  # months in several parts
    assert bag(jobs.merge_months(rows).drop("review_year", "review_month")) == whole
    text = plan(jobs.merge_months(jobs.with_month(valid)), "simple")
    assert text.count("Exchange ") == 1


def test_lines_are_parsed_once_to_infer_their_schema(spark, small):
    text = plan(jsonl.schema_profile(read_table(spark, small, "landing_lines")), "simple")
    filters = [line for line in text.splitlines() if "Filter " in line]
    assert "parseJson" in text and filters and not any("parseJson" in line for line in filters)
    # The contract reads the fields that its check has inferred already.
    assert "parseJson" not in plan(runs.schema_contract(spark, small), "simple")


def test_versions_are_written_in_the_order_of_their_merge(spark, small, monkeypatch):
    written = []
    monkeypatch.setattr(sinks, "write_parquet", lambda df, path, **kwargs: written.append((df, kwargs["partition_by"])))
    reviews = read_bronze(spark, small).withColumn("versions", F.array(F.lit("old"), F.lit("new")))
    jobs.write_silver_versions(reviews, "unused", {"helpful_vote": F.col("helpful_vote")})
    (silver, folders), = written
    # The writer needs its rows by folder; sorting for the merge gives that already.
    assert plan(silver.sortWithinPartitions(*folders), "simple").count("Sort [") == 1
