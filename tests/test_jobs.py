"""Jobs over the small tables: counts obey their law, refreshes are
idempotent, the gate raises after writing its report."""

from __future__ import annotations

from tests.helpers import bag

import tempfile

import pytest
from pyspark.sql import functions as F

from reviewlake.operators import refine
from reviewlake.plans import jobs, reports
from reviewlake.sources.tables import read_bronze
from tests.test_refine import bronze


def test_transform_counts_obey_the_law(spark, small):
    base = tempfile.mkdtemp(prefix="reviewlake-job-")
    b = read_bronze(spark, small)
    counts = jobs.bronze_to_silver(spark, b, f"{base}/silver", f"{base}/quarantine", f"{base}/history").first()
    assert counts.input_rows == counts.output_rows + counts.rejected_rows + counts.duplicates_removed
    silver = jobs.read_silver(spark, f"{base}/silver")
    assert bag(silver) == bag(refine.silver_reviews(b))
    quarantine = jobs.read_quarantine(spark, f"{base}/quarantine")
    assert bag(quarantine) == bag(refine.quarantine_reviews(b))
    history = spark.read.json(f"{base}/history").collect()
    assert history[0].status == "succeeded" and history[0].output_rows == counts.output_rows


def test_state_path_gives_the_same_silver(spark, small):
    base = tempfile.mkdtemp(prefix="reviewlake-job-")
    b = read_bronze(spark, small)
    jobs.bronze_to_silver(spark, b, f"{base}/silver", f"{base}/q", state_path=f"{base}/state")
    assert bag(jobs.read_silver(spark, f"{base}/silver")) == bag(refine.silver_reviews(b))


def test_refresh_matches_full_rebuild_and_is_idempotent(spark):
    base = tempfile.mkdtemp(prefix="reviewlake-job-")
    old = bronze(spark, [dict(user_id=f"U{i}", timestamp=1600000000000 + i * 10**9) for i in range(30)])
    new = bronze(
        spark,
        [
            dict(user_id="U1", timestamp=1600000000000 + 10**9, helpful_vote=9),
            dict(user_id="N1", timestamp=1500000000000),
            dict(user_id="N2", rating=None),
        ],
    )
    jobs.bronze_to_silver(spark, old, f"{base}/silver", f"{base}/q", state_path=f"{base}/state")
    before = {(r.review_year, r.review_month): r for r in reports.marts.monthly_review_counts(jobs.read_silver(spark, f"{base}/silver")).collect()}
    for _ in range(2):
        touched = jobs.refresh_silver(spark, new, f"{base}/silver", f"{base}/state", f"{base}/q_new", batch="b1")
    got = bag(jobs.read_silver(spark, f"{base}/silver"))
    assert got == bag(refine.silver_reviews(old.unionByName(new)))
    assert len(touched.collect()) == 2
    assert spark.read.parquet(f"{base}/q_new").count() == 1
    after = {(r.review_year, r.review_month): r for r in reports.marts.monthly_review_counts(jobs.read_silver(spark, f"{base}/silver")).collect()}
    assert set(after) - set(before) == {(2017, 7)}


def test_quality_gate_writes_then_raises(spark):
    base = tempfile.mkdtemp(prefix="reviewlake-job-")
    df = bronze(spark, [dict()])
    damaged = refine.silver_reviews(df).withColumn("review_ts", F.lit(None).cast("bigint"))
    with pytest.raises(jobs.QualityGateError):
        jobs.quality_gate(spark, df, damaged, f"{base}/report")
    assert spark.read.json(f"{base}/report").first().status == "failed"


def test_summary_report_exports_sorted_single_csv(spark, small):
    base = tempfile.mkdtemp(prefix="reviewlake-job-")
    stats = jobs.summary_stats_report(spark, refine.silver_reviews(read_bronze(spark, small)), base)
    assert stats.count() == 1
    import glob

    files = glob.glob(f"{base}/rating_distribution/*.csv")
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0] == "rating,count"
    ratings = [float(line.split(",")[0]) for line in lines[1:]]
    assert ratings == sorted(ratings)


def test_category_table_is_kept_unless_refreshed(spark, small):
    base = tempfile.mkdtemp(prefix="reviewlake-job-")
    silver = refine.silver_reviews(read_bronze(spark, small))
    spark.sql("DROP TABLE IF EXISTS category_summary_test")
    jobs.category_summary_table(spark, silver, "category_summary_test", f"{base}/t")
    n = spark.table("category_summary_test").count()
    jobs.category_summary_table(spark, silver.limit(0), "category_summary_test", f"{base}/t")
    assert spark.table("category_summary_test").count() == n
    jobs.category_summary_table(spark, silver.limit(0), "category_summary_test", f"{base}/t", refresh=True)
    assert spark.table("category_summary_test").count() == 0
