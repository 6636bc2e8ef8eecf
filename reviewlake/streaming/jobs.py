"""Streaming jobs over delivered review lines.

The input is a stream of landed lines (file_name, landed_at, line_no, line),
for instance Parquet files dropped into a folder as deliveries arrive.  Each
job keeps its progress in a checkpoint folder, so a restart neither skips
nor repeats input; runs use ``availableNow`` triggers: process what has
arrived, then stop.

* ``stream_predict`` is stateless: parse, score, append.
* ``stream_silver_ingest`` applies each micro-batch to silver with the same
  month-scoped refresh as the batch job (``foreachBatch``): deduplication
  state is kept per month next to silver, touched months are rewritten
  with dynamic partition overwrite, and a replayed batch rewrites the same
  partitions with the same content.  With a trends folder it also keeps the
  monthly trends of the touched months current.
* ``stream_rejection_counts`` writes each micro-batch's counts under its
  batch id; readers sum them, so no aggregation state grows in the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlake.operators import history, marts, refine, sentiment
from reviewlake.plans import jobs
from reviewlake.schemas import BRONZE_COLUMNS, SILVER_PARTITION_COLUMNS
from reviewlake.sources import jsonl, sinks
from reviewlake.sources.tables import parquet_exists

LINE_SCHEMA = "file_name STRING, landed_at TIMESTAMP, line_no BIGINT, line STRING"


def line_stream(spark: SparkSession, source: str, files_per_batch: int = 1000) -> DataFrame:
    """A stream of landed lines from Parquet files arriving under
    ``source`` (a folder or glob), oldest files first.  Each batch rewrites the
    months it touches, so many files make one."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_predict(lines: DataFrame, model_path: str, output: str, checkpoint: str) -> StreamingQuery:
    """Score each arriving line once and append (file_name, landed_at,
    line_no, text, prediction, probability) to ``output``."""
    model = sentiment.load_model(model_path)
    scanned = jsonl.jsonl_scan(lines).select(*jsonl.LINE_COLUMNS, "text")
    scored = sentiment.score(model, scanned)
    return _run(
        scored.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def refresh_trends(spark: SparkSession, silver_path: str, trends_path: str, months: DataFrame) -> None:
    """Recompute the monthly trends of ``months`` from stored silver and
    replace those months in ``trends_path``."""
    wanted = [(r[0], r[1]) for r in months.collect()]
    if not wanted:
        return
    silver = jobs.read_silver(spark, silver_path).where(jobs.month_filter(wanted))
    trends = marts.monthly_trends(silver).select(
        "review_count", "average_rating", *SILVER_PARTITION_COLUMNS
    )
    sinks.write_parquet(trends, trends_path, partition_by=SILVER_PARTITION_COLUMNS, dynamic=True)


PRODUCT_GROUPS = 64


def refresh_bursts(spark: SparkSession, silver_path: str, bursts_path: str, reviews: DataFrame) -> None:
    """Find the bursts anew in the product groups that ``reviews`` touch.

    A late review may lengthen a burst or join two, so a product's bursts are taken
    from all its stored reviews; no watermark decides what is too late."""
    group = F.pmod(F.xxhash64("asin"), F.lit(PRODUCT_GROUPS)).cast("int")
    touched = [r.product_group for r in reviews.select(group.alias("product_group")).distinct().collect()]
    if not touched or not parquet_exists(spark, silver_path):
        return
    bursts = history.review_bursts(jobs.read_silver(spark, silver_path).where(group.isin(touched)))
    sinks.write_parquet(bursts.withColumn("product_group", group), bursts_path, partition_by=["product_group"], dynamic=True)


def read_bursts(spark: SparkSession, bursts_path: str) -> DataFrame:
    return spark.read.parquet(bursts_path).drop("product_group")


def stream_silver_ingest(
    lines: DataFrame,
    silver_path: str,
    state_path: str,
    quarantine_path: str,
    checkpoint: str,
    trends_path: str | None = None,
    bursts_path: str | None = None,
) -> StreamingQuery:
    """Keep silver (and optionally monthly trends and bursts of reviews) current as
    lines arrive."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reviews = jsonl.jsonl_scan(batch).select("file_name", *BRONZE_COLUMNS).persist()
        try:
            months = jobs.refresh_silver(
                spark, reviews, silver_path, state_path, quarantine_path, batch=f"{batch_id:012d}"
            )
            if trends_path:
                refresh_trends(spark, silver_path, trends_path, months)
            if bursts_path:
                refresh_bursts(spark, silver_path, bursts_path, reviews)
        finally:
            reviews.unpersist()

    return _run(
        lines.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_trends(spark: SparkSession, trends_path: str) -> DataFrame:
    return (
        spark.read.parquet(trends_path)
        .select(*SILVER_PARTITION_COLUMNS, "review_count", "average_rating")
        .orderBy(*SILVER_PARTITION_COLUMNS)
    )


def stream_rejection_counts(lines: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Rejected rows per (file_name, landed_at, invalid_reason) as deliveries
    arrive.  Each scanned row gets the validation rules (a broken line, all
    NULL, is ``missing_rating``); valid rows are not counted and nothing is
    deduplicated.

    Each micro-batch writes its own counts into a partition named by the
    batch id (replaced if the batch is replayed after a restart), so no
    aggregation state accumulates in the stream and each delivery's counts
    are written as soon as it has been read.  ``read_rejection_counts``
    sums the batches, so a delivery split over several batches adds up."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        tagged = refine.tag_reviews_keyed(jsonl.jsonl_scan(batch), ["file_name", "landed_at"])
        counts = (
            tagged.where(F.col("invalid_reason").isNotNull())
            .groupBy("file_name", "landed_at", "invalid_reason")
            .agg(F.count(F.lit(1)).alias("rejected_rows"))
            .withColumn("batch_id", F.lit(batch_id))
        )
        sinks.write_parquet(counts, output, partition_by=["batch_id"], dynamic=True, rebalance=False)

    return _run(
        lines.writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_rejection_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current rejection counts: the per-batch counts summed per delivery
    and reason."""
    return (
        spark.read.parquet(output)
        .groupBy("file_name", "landed_at", "invalid_reason")
        .agg(F.sum("rejected_rows").cast("bigint").alias("rejected_rows"))
    )
