"""Jobs: the steps of a run that write layers, reports and models.

Each job takes DataFrames and output locations and returns a small
DataFrame describing what it did.  Counts reported by a job come from
actions whose result is exact even when executors are lost and tasks are
retried: they are aggregates of their own or are read back from what was
written, never accumulators updated inside shuffle stages.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.features import review_date
from reviewlake.operators import marts, quality, refine, sampling, sentiment
from reviewlake.operators.rules import invalid_reason
from reviewlake.schemas import (
    BRONZE_COLUMNS,
    BRONZE_SCHEMA,
    QUARANTINE_SCHEMA,
    SILVER_PARTITION_COLUMNS,
    SILVER_SCHEMA,
    conform,
)
from reviewlake.session import checkpoint_root
from reviewlake.sources import sinks
from reviewlake.sources.tables import parquet_exists


def run_together(*steps):
    """Run independent Spark actions from separate driver threads, so their
    jobs share the cluster instead of queueing one after another; returns
    their results in order and raises the first failure."""
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


class QualityGateError(RuntimeError):
    """Raised after the quality report is written when the run fails it."""


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds")


# Transform ------------------------------------------------------------------

TRANSFORM_COUNTS = "input_rows BIGINT, output_rows BIGINT, rejected_rows BIGINT, duplicates_removed BIGINT, duplicate_keys BIGINT"


def bronze_to_silver(
    spark: SparkSession,
    bronze: DataFrame,
    silver_path: str,
    quarantine_path: str,
    history_path: str | None = None,
    table: str | None = None,
    state_path: str | None = None,
) -> DataFrame:
    """Validate bronze, write the quarantine and the partitioned silver
    (replacing the previous silver), make its partitions visible, record a
    job record, and return the run counts as one row.

    Raw reviews are rebalanced on (year, month) after the deduplicating
    aggregate, so each month is written by few tasks.  Every
    count is exact under task retries: input rows are counted on bronze,
    rejected and output rows from the written files (Parquet footers), and
    duplicate keys by their own aggregate.  These four independent actions
    are submitted together, so their jobs overlap on the cluster.

    With ``state_path`` the deduplicated raw reviews are kept there too,
    partitioned like silver: silver text is cleaned, so later incremental
    refreshes deduplicate against this raw-key state.  Silver is then
    derived from the written state, so the deduplicating shuffle runs once."""
    started = _now()
    record = {"job_name": "bronze_to_silver", "started_at": started}
    try:
        def write_quarantine():
            sinks.write_parquet(refine.quarantine_reviews(bronze), quarantine_path)
            return spark.read.parquet(quarantine_path).count()

        def write_silver():
            if state_path:
                write_dedup_state(refine.dedup_reviews(refine.valid_reviews(bronze)), state_path)
                silver = refine.enrich(read_dedup_state(spark, state_path))
                sinks.write_parquet(silver, silver_path, partition_by=SILVER_PARTITION_COLUMNS, rebalance=False)
            else:
                write_silver_months(refine.dedup_reviews(refine.valid_reviews(bronze)), silver_path)
            return spark.read.parquet(silver_path).count()

        rejected, output_rows, input_rows, dup_keys = run_together(
            write_quarantine,
            write_silver,
            bronze.count,
            lambda: quality.duplicate_key_count(bronze).first()[0],
        )
        rejected, input_rows = int(rejected), int(input_rows)
        if table:
            spark.catalog.recoverPartitions(table)
            spark.catalog.refreshTable(table)
        result = {
            "input_rows": input_rows,
            "output_rows": int(output_rows),
            "rejected_rows": rejected,
            "duplicates_removed": input_rows - rejected - int(output_rows),
            "duplicate_keys": int(dup_keys),
        }
        record.update(status="succeeded", **result)
    except Exception as exc:
        record.update(status="failed", error_message=str(exc))
        raise
    finally:
        record["finished_at"] = _now()
        if history_path:
            sinks.append_records(spark, [record], sinks.JOB_RECORD_SCHEMA, history_path)
    return spark.createDataFrame([tuple(result.values())], TRANSFORM_COUNTS)


def with_month(reviews: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Bronze columns plus the (review_year, review_month) of the review and the columns
    to ``keep``."""
    day = review_date(F.col("timestamp"))
    month = [F.year(day).alias("review_year"), F.month(day).alias("review_month")]
    return reviews.select(*BRONZE_COLUMNS, *month, *(keep or []))


def write_silver_months(survivors: DataFrame, path: str) -> None:
    """Silver of deduplicated raw reviews, partitioned by year and month.  The
    derived columns are added after the shuffle, which moves raw reviews only."""
    dealt = with_month(survivors).hint("rebalance", *SILVER_PARTITION_COLUMNS)
    sinks.write_parquet(
        refine.enrich(dealt).select(*SILVER_SCHEMA.fieldNames()), path, partition_by=SILVER_PARTITION_COLUMNS, rebalance=False
    )


def write_dedup_state(survivors: DataFrame, path: str, dynamic: bool = False) -> None:
    """Deduplicated raw reviews, partitioned by year and month."""
    sinks.write_parquet(with_month(survivors), path, partition_by=SILVER_PARTITION_COLUMNS, dynamic=dynamic)


MONTH_ROWS = 1_000_000  # reviews of one month that a task merges and writes


DEALT = [*SILVER_PARTITION_COLUMNS, "_part"]


def deal_months(rows: DataFrame) -> DataFrame:
    """``rows`` with their month dealt by it, a large month in several ``_part``s.
    Reviews with equal keys are in one part."""
    sizes = rows.groupBy(*SILVER_PARTITION_COLUMNS).agg(F.expr(f"count(*) div {MONTH_ROWS} + 1").alias("_parts"))
    large = [tuple(r) for r in sizes.where("_parts > 1").collect()]
    parts = F.lit(1)
    for year, month, n in large:
        same = F.col("review_year").eqNullSafe(F.lit(year)) & F.col("review_month").eqNullSafe(F.lit(month))
        parts = F.when(same, n).otherwise(parts)
    part = F.pmod(F.xxhash64("user_id", "asin", "timestamp"), parts)
    return rows.withColumn("_part", part).repartition(*DEALT)


def merge_months(rows: DataFrame) -> DataFrame:
    """Deduplicate bronze ``rows`` with their month, few of which share a key.

    They are dealt by month and stay there: one shuffle serves both the merge and the
    writing of months."""
    return refine.dedup_reviews(deal_months(rows), DEALT).drop("_part")


def write_silver_versions(reviews: DataFrame, path: str, changed: dict[str, Column]) -> None:
    """Silver of several versions of raw ``reviews``, each stored below
    ``path``/version=<name>.  ``versions`` names those that a review belongs to.
    ``changed`` holds, by name, columns that depend on ``version``.

    A review is shuffled once, however many versions hold it.  The merge leaves each task's
    rows in order of version and month, and they are written in that order: the months
    dealt by are kept, since Spark would sort whole rows again for ones computed anew."""
    valid = refine.tag_reviews_keyed(reviews, ["versions"]).where("invalid_reason is null")
    each = deal_months(with_month(valid, ["versions"])).withColumn("version", F.explode("versions")).withColumns(changed)
    survivors = refine.dedup_reviews(each, ["version", *DEALT])
    dealt = {f"_{c}": c for c in SILVER_PARTITION_COLUMNS}
    silver = refine.enrich(survivors, ["version", *[F.col(c).alias(kept) for kept, c in dealt.items()]])
    silver = silver.drop(*SILVER_PARTITION_COLUMNS).withColumnsRenamed(dealt)
    sinks.write_parquet(silver, path, partition_by=["version", *SILVER_PARTITION_COLUMNS], rebalance=False)


def read_dedup_state(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*BRONZE_COLUMNS, *SILVER_PARTITION_COLUMNS)


def month_filter(months) -> Column:
    """A predicate on the partition columns selecting the given (year,
    month) pairs; Spark applies it as a partition filter, so only those
    months' files are listed and read."""
    wanted = [F.struct(F.lit(y).cast("int"), F.lit(m).cast("int")) for y, m in months]
    return F.struct(F.col("review_year"), F.col("review_month")).isin(*wanted)


def refresh_silver(
    spark: SparkSession,
    new_reviews: DataFrame,
    silver_path: str,
    state_path: str,
    quarantine_path: str,
    table: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Fold new raw reviews into stored silver, rewriting only the months
    they touch.

    New rows are validated.  Rejects go to ``quarantine_path`` under a
    partition of their own, replaced on a rerun rather than repeated: the
    ``batch`` name when given (a stream's batch), else the source file
    when the rows carry ``file_name``, else they are appended.  A missing
    state is an empty one.  The touched months, a set bounded by the
    calendar, become a static partition filter on the state, so only their
    files are read.  The state is merged with the new valid rows under the same
    survivor rule, checkpointed to the shared checkpoint folder to cut the
    lineage to the files about to be replaced, and written back to the state
    with dynamic partition overwrite.  Silver's months are derived from the
    written state, which is laid out by month already.  Returns the touched
    months."""
    checkpoint_root(spark)
    extra = ["file_name"] if "file_name" in new_reviews.columns else []
    tagged = new_reviews.select(*BRONZE_COLUMNS, *extra, invalid_reason().alias("invalid_reason")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        return _fold_in(spark, tagged, silver_path, state_path, quarantine_path, table, batch)
    finally:
        tagged.unpersist()


def _fold_in(
    spark: SparkSession,
    tagged: DataFrame,
    silver_path: str,
    state_path: str,
    quarantine_path: str,
    table: str | None,
    batch: str | None,
) -> DataFrame:
    rejected = tagged.where(F.col("invalid_reason").isNotNull())
    if batch is not None:
        sinks.write_parquet(
            rejected.withColumn("batch", F.lit(batch)), quarantine_path, partition_by=["batch"], dynamic=True
        )
    elif "file_name" in tagged.columns:
        sinks.write_parquet(
            rejected.withColumnRenamed("file_name", "source_file"),
            quarantine_path,
            partition_by=["source_file"],
            dynamic=True,
        )
    else:
        sinks.write_parquet(rejected, quarantine_path, mode="append")
    valid_new = with_month(tagged.where(F.col("invalid_reason").isNull()))
    months = valid_new.select(*SILVER_PARTITION_COLUMNS).distinct().collect()
    if not months:
        return spark.createDataFrame([], "review_year INT, review_month INT")
    rows = with_month(refine.dedup_reviews(valid_new))
    if parquet_exists(spark, state_path):
        rows = read_dedup_state(spark, state_path).where(month_filter(months)).unionByName(rows)
    merged = merge_months(rows).checkpoint(eager=True)
    sinks.write_parquet(merged, state_path, partition_by=SILVER_PARTITION_COLUMNS, dynamic=True, rebalance=False)
    written = read_dedup_state(spark, state_path).where(month_filter(months))
    sinks.write_parquet(
        refine.enrich(written).select(*SILVER_SCHEMA.fieldNames()),
        silver_path,
        partition_by=SILVER_PARTITION_COLUMNS,
        dynamic=True,
        rebalance=False,
    )
    if table:
        spark.catalog.recoverPartitions(table)
        spark.catalog.refreshTable(table)
    return spark.createDataFrame(months, "review_year INT, review_month INT")


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Stored silver in declared column order (partition columns last)."""
    return conform(spark.read.parquet(path), SILVER_SCHEMA)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), QUARANTINE_SCHEMA)


# Gold -----------------------------------------------------------------------

def gold_datasets(silver: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """The six gold datasets and their partition columns."""
    return {
        "product_summary": (marts.product_summary(silver), []),
        "rating_distribution": (marts.rating_distribution(silver), []),
        "sentiment_distribution": (marts.sentiment_distribution(silver), []),
        "monthly_review_trends": (marts.monthly_review_counts(silver), ["review_year"]),
        "verified_purchase_summary": (marts.verified_purchase_gold(silver), []),
        "ml_training_data": (
            silver.where(F.col("sentiment_label") != 2).select("text", "sentiment_label"),
            [],
        ),
    }


def gold_marts(spark: SparkSession, silver: DataFrame, gold_dir: str) -> DataFrame:
    """Write each gold dataset as Parquet under ``gold_dir`` (replacing its
    previous content) and return (dataset, row_count) read back from disk.
    The six writes are independent and submitted together."""
    def writer(name: str, df: DataFrame, partitions: list[str]):
        def write() -> tuple[str, int]:
            path = f"{gold_dir.rstrip('/')}/{name}"
            sinks.write_parquet(df, path, partition_by=partitions or None)
            return name, spark.read.parquet(path).count()

        return write

    steps = [writer(name, df, parts) for name, (df, parts) in gold_datasets(silver).items()]
    return spark.createDataFrame(run_together(*steps), "dataset STRING, row_count BIGINT")


def category_summary_table(
    spark: SparkSession, silver: DataFrame, table: str = "category_summary", path: str | None = None, refresh: bool = False
) -> DataFrame:
    """Materialise the category summary once as a table; an existing table
    is left unchanged unless ``refresh`` replaces it."""
    writer = marts.category_summary(silver).write.mode("overwrite" if refresh else "ignore")
    if path:
        writer = writer.option("path", path)
    writer.format("parquet").saveAsTable(table)
    return spark.table(table)


def summary_stats_report(spark: SparkSession, silver: DataFrame, out_dir: str) -> DataFrame:
    """Write overall statistics as JSON and the rating histogram as a single
    CSV file ascending by rating; return the statistics read back."""
    base = out_dir.rstrip("/")
    sinks.write_json(marts.summary_stats(silver), f"{base}/summary_stats", single_file=True)
    sinks.write_single_csv(marts.rating_distribution(silver), f"{base}/rating_distribution")
    return spark.read.schema(
        "total_reviews BIGINT, average_rating DOUBLE, negative_reviews BIGINT, positive_reviews BIGINT, neutral_reviews BIGINT"
    ).json(f"{base}/summary_stats")


# Quality gate ----------------------------------------------------------------

QUALITY_REPORT_SCHEMA = (
    "total_records BIGINT, valid_records BIGINT, invalid_records BIGINT, null_review_text BIGINT, "
    "invalid_rating BIGINT, clean_invalid_rating BIGINT, duplicate_records BIGINT, invalid_timestamp BIGINT, "
    "negative_helpful_vote BIGINT, status STRING, "
    "failed_checks ARRAY<STRUCT<check_name: STRING, failing_rows: BIGINT, message: STRING>>"
)


def quality_gate(spark: SparkSession, bronze: DataFrame, silver: DataFrame, report_path: str, fail: bool = True) -> DataFrame:
    """Write the quality report as JSON, then raise ``QualityGateError`` with
    every failed check if it failed (and ``fail``).  Returns the written report."""
    sinks.write_json(quality.quality_report(bronze, silver), report_path, single_file=True)
    report = spark.read.schema(QUALITY_REPORT_SCHEMA).json(report_path)
    found = report.first()
    if fail and found.status != "passed":
        reasons = "; ".join(check.message for check in found.failed_checks)
        raise QualityGateError(f"quality gate failed: {reasons}; report at {report_path}")
    return report


# Analysis ---------------------------------------------------------------------

# The four business questions, asked in SQL of the registered silver table.
# Each ranks its rows by its own ordering.
BUSINESS_QUESTIONS = {
    "sentiment_distribution": """
        SELECT ROW_NUMBER() OVER (ORDER BY sentiment_label) AS rank,
               CAST(sentiment_label AS STRING) AS key, COUNT(*) AS review_count,
               CAST(NULL AS DOUBLE) AS average_rating, CAST(NULL AS BIGINT) AS helpful_votes
        FROM {table} GROUP BY sentiment_label""",
    "verified_purchase_impact": """
        SELECT ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, verified_purchase) AS rank,
               CAST(verified_purchase AS STRING) AS key, COUNT(*) AS review_count,
               ROUND(AVG(rating), 2) AS average_rating, CAST(NULL AS BIGINT) AS helpful_votes
        FROM {table} GROUP BY verified_purchase""",
    "top_categories": """
        SELECT * FROM (
          SELECT ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, category ASC NULLS FIRST) AS rank,
                 category AS key, COUNT(*) AS review_count, ROUND(AVG(rating), 2) AS average_rating,
                 SUM(helpful_vote) AS helpful_votes
          FROM {table} GROUP BY category) WHERE rank <= 10""",
    "top_products": """
        SELECT * FROM (
          SELECT ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, SUM(helpful_vote) DESC, asin) AS rank,
                 asin AS key, COUNT(*) AS review_count, ROUND(AVG(rating), 2) AS average_rating,
                 SUM(helpful_vote) AS helpful_votes
          FROM {table} GROUP BY asin) WHERE rank <= 10""",
}


def business_insights(spark: SparkSession, table: str, show: bool = True) -> DataFrame:
    """Ask the four business questions of ``table`` in SQL, print each
    answer, and return them together as (question, rank, key, review_count,
    average_rating, helpful_votes).  For the top-10 questions Spark plans
    the ranking as a top-k (each partition keeps its best ten) and numbers
    only the ten rows left; the other two rank a handful of groups."""
    answers = []
    for question, sql in BUSINESS_QUESTIONS.items():
        answer = spark.sql(sql.format(table=table)).orderBy("rank")
        if show:
            print(f"-- {question}")
            answer.show(truncate=False)
        answers.append(
            answer.select(
                F.lit(question).alias("question"),
                F.col("rank").cast("int").alias("rank"),
                "key",
                "review_count",
                "average_rating",
                F.col("helpful_votes").cast("bigint").alias("helpful_votes"),
            )
        )
    result = answers[0]
    for a in answers[1:]:
        result = result.unionByName(a)
    return result


# Training -------------------------------------------------------------------------

@dataclass
class TrainingSettings:
    min_year: int = 2023
    max_rows: int = 50_000
    fraction: float = 0.8
    seed: int = 42
    num_features: int = sentiment.NUM_FEATURES
    max_iter: int = sentiment.MAX_ITER
    reg_param: float = sentiment.REG_PARAM
    sample_size: int = 1000


@dataclass
class TrainingResult:
    model: object
    test_predictions: DataFrame
    summary: DataFrame


TRAINING_SUMMARY = (
    "source_rows BIGINT, sample_rows BIGINT, train_rows BIGINT, test_rows BIGINT, accuracy DOUBLE, "
    "weighted_precision DOUBLE, weighted_recall DOUBLE, weighted_f1 DOUBLE, roc_auc DOUBLE"
)


def train_sentiment(spark: SparkSession, silver: DataFrame, settings: TrainingSettings | None = None) -> TrainingResult:
    """Recent non-neutral silver reviews, a capped seeded sample, a seeded
    split, a fit on the train side and an evaluation on the test side."""
    s = settings or TrainingSettings()
    source = sampling.training_frame(sampling.recent_reviews(silver, s.min_year))
    source_rows = source.count()
    sample = sampling.capped_sample(source, s.max_rows, s.seed, total=source_rows).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    tagged = sampling.train_test_split(sample, s.fraction, s.seed).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = sampling.split_sides(tagged)
    model = sentiment.fit_classifier(
        train, num_features=s.num_features, max_iter=s.max_iter, reg_param=s.reg_param
    )
    predictions = sentiment.score(model, sentiment.with_label(test)).persist(StorageLevel.MEMORY_AND_DISK)
    sides = {r["side"]: r["n"] for r in tagged.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    metrics = sentiment.classification_metrics(predictions).first()
    auc = sentiment.roc_auc(predictions)
    sample_rows = min(s.max_rows, source_rows) if s.max_rows > 0 else source_rows
    tagged.unpersist()
    sample.unpersist()
    row = (
        int(source_rows),
        int(sample_rows),
        int(sides.get("train", 0)),
        int(sides.get("test", 0)),
        metrics["accuracy"],
        metrics["weighted_precision"],
        metrics["weighted_recall"],
        metrics["weighted_f1"],
        auc,
    )
    return TrainingResult(model, predictions, spark.createDataFrame([row], TRAINING_SUMMARY))


def prediction_sample(predictions: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """A seeded sample of test predictions for export."""
    cols = ["text", "sentiment_label", "label", "prediction", "probability"]
    return sampling.seeded_sample(predictions.select(*cols), n, seed)


def training_run(spark: SparkSession, silver: DataFrame, out_dir: str, settings: TrainingSettings | None = None) -> TrainingResult:
    """Train, then save the model (replacing the previous one), export the
    prediction sample as CSV and write metrics and confusion matrix as JSON;
    the four outputs are independent and written together."""
    s = settings or TrainingSettings()
    base = out_dir.rstrip("/")
    result = train_sentiment(spark, silver, s)
    run_together(
        lambda: sentiment.save_model(result.model, f"{base}/model"),
        lambda: sinks.write_single_csv(
            prediction_sample(result.test_predictions, s.sample_size, s.seed), f"{base}/predictions_sample"
        ),
        lambda: sinks.write_json(result.summary, f"{base}/metrics", single_file=True),
        lambda: sinks.write_json(
            sentiment.confusion_matrix(result.test_predictions), f"{base}/confusion_matrix", single_file=True
        ),
    )
    return result


def model_roundtrip(model, predictions: DataFrame, path: str) -> DataFrame:
    """Save ``model`` (replacing any model at ``path``), load it back and
    count test rows whose prediction or probability changed."""
    sentiment.save_model(model, path)
    reloaded = sentiment.load_model(path)
    before = predictions.select(
        "text", F.col("prediction").alias("p0"), F.col("probability").alias("q0")
    )
    after = sentiment.score(reloaded, before)
    differs = ~F.col("p0").eqNullSafe(F.col("prediction")) | ~F.col("q0").eqNullSafe(F.col("probability"))
    return after.agg(
        F.count(F.lit(1)).alias("rows_compared"),
        F.count_if(differs).alias("rows_differing"),
    )


def batch_predict(model_path: str, reviews: DataFrame, out_path: str | None = None) -> DataFrame:
    """Score every row of ``reviews`` with the saved model; optionally write
    (text, prediction, probability) as Parquet."""
    model = sentiment.load_model(model_path)
    scored = sentiment.score(model, reviews.select("text"))
    if out_path:
        sinks.write_parquet(scored, out_path)
    return scored



# The whole run ----------------------------------------------------------------------

RUN_STAGES = ["ingest", "register", "transform", "quality", "analysis", "train"]
RUN_REPORT = "stage STRING, position INT, status STRING, seconds DOUBLE, detail STRING"


def full_run(
    spark: SparkSession,
    landing_lines: DataFrame,
    base_bronze: DataFrame | None,
    out_dir: str,
    settings: TrainingSettings | None = None,
) -> DataFrame:
    """Preflight and land the delivered files, register the layers,
    transform bronze (``base_bronze`` plus the landed reviews) to silver,
    gate on quality, answer the business questions and train the model, in
    one session, stopping at the first failing stage.  Returns one row per
    stage: ok, failed (with the error) or skipped."""
    from reviewlake.sources import catalog, jsonl, landing

    base = out_dir.rstrip("/")
    zone, silver_path = f"{base}/bronze_zone", f"{base}/silver"
    report: list[tuple] = []
    state: dict = {}

    def ingest():
        rep, landed, manifests = landing.ingest_report(landing_lines)
        landing.write_landed(landed, zone)
        sinks.write_json(manifests, f"{base}/manifests", mode="append")
        sinks.write_json(rep, f"{base}/ingest_report")
        counts = {r["status"]: r["n"] for r in rep.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
        return f"deliveries passed={counts.get('passed', 0)} refused={counts.get('failed', 0)}"

    def register():
        catalog.create_database(spark, catalog.DATABASE, f"{base}/{catalog.DATABASE}.db")
        catalog.create_raw_table(spark, zone)
        spark.sql(f"DROP TABLE IF EXISTS {catalog.DATABASE}.{catalog.SILVER_TABLE}")
        state["table"] = catalog.create_silver_table(spark, silver_path, discover=False)
        return f"tables {catalog.DATABASE}.{catalog.RAW_TABLE}, {state['table']}"

    def transform():
        # Written once, since the transform and the quality gate read them several times.
        landed = jsonl.parse_review_lines(landing.read_landed(spark, zone)).select(*BRONZE_COLUMNS)
        sinks.write_parquet(landed, f"{base}/landed_reviews")
        landed = spark.read.schema(BRONZE_SCHEMA).parquet(f"{base}/landed_reviews")
        bronze = landed if base_bronze is None else base_bronze.select(*BRONZE_COLUMNS).unionByName(landed)
        state["bronze"] = bronze
        counts = bronze_to_silver(
            spark, bronze, silver_path, f"{base}/quarantine", f"{base}/job_history", table=state["table"]
        ).first()
        return ", ".join(f"{k}={v}" for k, v in counts.asDict().items())

    def gate():
        rep = quality_gate(spark, state["bronze"], read_silver(spark, silver_path), f"{base}/quality_report")
        return f"status={rep.first()['status']}"

    def analysis():
        answers = business_insights(spark, state["table"], show=False)
        sinks.write_json(answers, f"{base}/business_insights", single_file=True)
        return f"answers={answers.count()}"

    def train():
        result = training_run(spark, read_silver(spark, silver_path), f"{base}/training", settings)
        row = result.summary.first()
        return f"train_rows={row['train_rows']} test_rows={row['test_rows']} roc_auc={row['roc_auc']:.4f}"

    steps = dict(zip(RUN_STAGES, [ingest, register, transform, gate, analysis, train]))
    failed = False
    for position, (name, step) in enumerate(steps.items(), start=1):
        if failed:
            report.append((name, position, "skipped", 0.0, None))
            continue
        t0 = dt.datetime.now(dt.timezone.utc)
        try:
            detail, status = step(), "ok"
        except Exception as exc:
            detail, status, failed = f"{type(exc).__name__}: {exc}", "failed", True
        seconds = (dt.datetime.now(dt.timezone.utc) - t0).total_seconds()
        report.append((name, position, status, seconds, detail))
    return spark.createDataFrame(report, RUN_REPORT)
