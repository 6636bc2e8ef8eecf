"""Streaming jobs on files written by the test, with a restart between
arrivals: each line is counted and scored once, and silver matches batch."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from reviewlake.operators import refine, sentiment
from reviewlake.schemas import BRONZE_COLUMNS
from reviewlake.sources import jsonl
from reviewlake.streaming import jobs as streams
from tests.helpers import bag

# Delivered lines made up for the test, a valid review, a mistyped one,
# a broken line and a repeat of the first across two deliveries.
GOOD = '{"rating": 5, "text": "Great stapler", "asin": "B1", "user_id": "U1", "timestamp": 1690000000000, "helpful_vote": 1, "verified_purchase": true}'
MISTYPED = '{"rating": "5", "text": "ok", "asin": "B2", "user_id": "U2", "timestamp": 1690000000000, "helpful_vote": 0, "verified_purchase": true}'
DELIVERIES = [
    ("a.jsonl", dt.datetime(2023, 7, 1), [GOOD, MISTYPED, "{broken"]),
    ("b.jsonl", dt.datetime(2023, 7, 2), [GOOD, GOOD.replace('"U1"', '"U3"')]),
]


def write_delivery(spark, source, seq, name, landed, lines):
    rows = [(name, landed, i + 1, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, streams.LINE_SCHEMA).coalesce(1).write.parquet(f"{source}/d{seq}")


def all_lines(spark):
    rows = [(n, t, i + 1, line) for n, t, lines in DELIVERIES for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, streams.LINE_SCHEMA)


def replay(spark, run):
    source = tempfile.mkdtemp(prefix="reviewlake-arrivals-")
    for seq, (name, landed, lines) in enumerate(DELIVERIES):
        write_delivery(spark, source, seq, name, landed, lines)
        run(streams.line_stream(spark, f"{source}/*"))


def test_rejection_counts_survive_a_restart(spark):
    base = tempfile.mkdtemp(prefix="reviewlake-stream-")
    replay(spark, lambda s: streams.stream_rejection_counts(s, f"{base}/out", f"{base}/cp"))
    got = {(r.file_name, r.invalid_reason): r.rejected_rows for r in streams.read_rejection_counts(spark, f"{base}/out").collect()}
    assert got == {("a.jsonl", "missing_rating"): 2}


def test_silver_ingest_equals_batch_silver(spark):
    base = tempfile.mkdtemp(prefix="reviewlake-stream-")
    replay(
        spark,
        lambda s: streams.stream_silver_ingest(s, f"{base}/silver", f"{base}/state", f"{base}/q", f"{base}/cp", f"{base}/trends"),
    )
    expected = refine.silver_reviews(jsonl.jsonl_scan(all_lines(spark)).select(*BRONZE_COLUMNS))
    got = spark.read.parquet(f"{base}/silver").select(*expected.columns)
    assert bag(got) == bag(expected) and got.count() == 2
    assert streams.read_trends(spark, f"{base}/trends").first().review_count == 2


def test_predictions_are_written_once_per_line(spark):
    base = tempfile.mkdtemp(prefix="reviewlake-stream-")
    train = spark.createDataFrame([("great stapler", 1), ("broken junk", 0)] * 10, "text string, sentiment_label int")
    sentiment.save_model(sentiment.fit_classifier(train), f"{base}/model")
    replay(spark, lambda s: streams.stream_predict(s, f"{base}/model", f"{base}/scored", f"{base}/cp"))
    scored = spark.read.parquet(f"{base}/scored")
    assert scored.count() == 5
    assert scored.groupBy("file_name", "landed_at", "line_no").count().where(F.col("count") > 1).count() == 0
