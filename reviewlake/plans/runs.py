"""Runs of the jobs over the tables of a dataset folder.

Every function takes ``(spark, folder)`` and writes its outputs into a new
folder of its own under the session's checkpoint root (see
``reviewlake.session``), then returns what the job reports.  Jobs that
consume silver read it back from where the transform wrote it, as a
production run does, so later steps prune partitions and columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import copies, drift, history, quality, refine, sentiment
from reviewlake.plans import jobs, maintenance, models, storage
from reviewlake.schemas import BRONZE_COLUMNS, LAYER_SCHEMAS
from reviewlake.session import work_dir
from reviewlake.sources import catalog, jsonl, landing, sinks
from reviewlake.sources.tables import read_bronze, read_table, stored


def _silver_on_disk(spark: SparkSession, folder: str, base: str) -> DataFrame:
    jobs.bronze_to_silver(spark, read_bronze(spark, folder), f"{base}/silver", f"{base}/quarantine")
    return jobs.read_silver(spark, f"{base}/silver")


# Transform and marts -----------------------------------------------------------

def _silver_table(spark: SparkSession, base: str) -> str:
    """Register this run's silver folder as the catalog's silver table
    (partitions are discovered after each write)."""
    catalog.create_database(spark, catalog.DATABASE, f"{base}/{catalog.DATABASE}.db")
    spark.sql(f"DROP TABLE IF EXISTS {catalog.DATABASE}.{catalog.SILVER_TABLE}")
    return catalog.create_silver_table(spark, f"{base}/silver", discover=False)


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, quarantine, deduplicate and write silver, make its
    partitions visible in the catalog; run counts."""
    base = work_dir(spark, "bronze_to_silver")
    table = _silver_table(spark, base)
    return jobs.bronze_to_silver(
        spark,
        read_bronze(spark, folder),
        f"{base}/silver",
        f"{base}/quarantine",
        f"{base}/job_history",
        table=table,
    )


def gold_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver, then the six gold datasets; their row counts."""
    base = work_dir(spark, "gold_marts")
    return jobs.gold_marts(spark, _silver_on_disk(spark, folder, base), f"{base}/gold")


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The category summary materialised as the table ``category_summary``,
    refreshed from this folder's silver."""
    base = work_dir(spark, "category_summary")
    silver = refine.silver_reviews(read_bronze(spark, folder))
    return jobs.category_summary_table(spark, silver, path=f"{base}/category_summary", refresh=True)


def summary_stats_report(spark: SparkSession, folder: str) -> DataFrame:
    """Overall statistics written as JSON plus the rating histogram CSV."""
    base = work_dir(spark, "summary_stats")
    return jobs.summary_stats_report(spark, refine.silver_reviews(read_bronze(spark, folder)), base)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Quality report of bronze against written silver; raises if failed."""
    base = work_dir(spark, "quality_gate")
    bronze = read_bronze(spark, folder)
    silver = _silver_on_disk(spark, folder, base)
    return jobs.quality_gate(spark, bronze, silver, f"{base}/quality_report").drop("failed_checks")


def business_insights_report(spark: SparkSession, folder: str) -> DataFrame:
    """The four business questions in SQL over the registered silver table."""
    base = work_dir(spark, "business_insights")
    _silver_on_disk(spark, folder, base)
    catalog.create_database(spark, catalog.DATABASE, f"{base}/{catalog.DATABASE}.db")
    spark.sql(f"DROP TABLE IF EXISTS {catalog.DATABASE}.{catalog.SILVER_TABLE}")
    table = catalog.create_silver_table(spark, f"{base}/silver")
    return jobs.business_insights(spark, table)


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run the transform twice with a job history and read the history
    back: one record per run."""
    base = work_dir(spark, "audit_log")
    history = f"{base}/job_history"
    for _ in range(2):
        jobs.bronze_to_silver(
            spark, read_bronze(spark, folder), f"{base}/silver", f"{base}/quarantine", history
        )
    return sinks.read_records(spark, sinks.JOB_RECORD_SCHEMA, history)


# Training ----------------------------------------------------------------------

def _trained(spark: SparkSession, folder: str, job: str, settings: jobs.TrainingSettings | None = None):
    base = work_dir(spark, job)
    silver = _silver_on_disk(spark, folder, base)
    return base, jobs.train_sentiment(spark, silver, settings)


def training_run(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate, save the model and export predictions and metrics."""
    base = work_dir(spark, "training_run")
    silver = _silver_on_disk(spark, folder, base)
    return jobs.training_run(spark, silver, f"{base}/training").summary


def fit_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the fitted classifier (-1 is the intercept)."""
    every_review = jobs.TrainingSettings(min_year=0, max_rows=0)
    _, result = _trained(spark, folder, "fit_classifier", every_review)
    return sentiment.coefficients(result.model, spark)


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 on the test side."""
    _, result = _trained(spark, folder, "classification_metrics")
    return sentiment.classification_metrics(result.test_predictions)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve of test-side scores."""
    _, result = _trained(spark, folder, "roc_auc")
    return spark.createDataFrame([(sentiment.roc_auc(result.test_predictions),)], "roc_auc DOUBLE")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows per observed (label, prediction)."""
    _, result = _trained(spark, folder, "confusion_matrix")
    return sentiment.confusion_matrix(result.test_predictions)


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save, reload and compare test-side scores of the model."""
    base, result = _trained(spark, folder, "model_roundtrip")
    return jobs.model_roundtrip(result.model, result.test_predictions, f"{base}/model")


def prediction_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded sample of test predictions, exported as CSV and read back."""
    base, result = _trained(spark, folder, "prediction_sample")
    sample = jobs.prediction_sample(result.test_predictions)
    sinks.write_single_csv(sample, f"{base}/predictions_sample")
    return spark.read.schema(
        "text STRING, sentiment_label INT, label DOUBLE, prediction DOUBLE, probability DOUBLE"
    ).options(header=True, multiLine=True, **sinks.KEEP_SPACE).csv(f"{base}/predictions_sample")


def batch_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Score every bronze row with the model a training run saved."""
    base, result = _trained(spark, folder, "batch_predict")
    sentiment.save_model(result.model, f"{base}/model")
    jobs.batch_predict(f"{base}/model", read_bronze(spark, folder), f"{base}/predictions")
    return spark.read.parquet(f"{base}/predictions")


# Feature steps --------------------------------------------------------------------

def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Silver text and its word tokens."""
    return sentiment.tokenize(refine.silver_reviews(read_bronze(spark, folder)))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens without English stop words."""
    return sentiment.remove_stop_words(tokenize(spark, folder))


def hashed_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed term counts of the filtered tokens."""
    return sentiment.hashed_tf(remove_stop_words(spark, folder))


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts weighted by inverse document frequency."""
    return sentiment.tf_idf(remove_stop_words(spark, folder))


def label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment labels indexed by descending frequency."""
    return sentiment.label_index(refine.silver_reviews(read_bronze(spark, folder)))


# Landing ---------------------------------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def raw_file_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: passed or the first failed check."""
    return landing.preflight(_lines(spark, folder))


def ingest_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest entries, appended to a manifest folder and read back."""
    base = work_dir(spark, "ingest_manifest")
    sinks.write_json(landing.manifest(_lines(spark, folder)), f"{base}/manifests", mode="append")
    return spark.read.schema(
        "file_name STRING, landed_at TIMESTAMP, dataset STRING, line_count BIGINT, byte_size BIGINT, "
        "fingerprint STRING, recorded_at TIMESTAMP"
    ).json(f"{base}/manifests")


def land_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land the latest delivery of each landable file; the landed lines."""
    base = work_dir(spark, "land_raw_files")
    landed = landing.lines_to_land(_lines(spark, folder))
    landing.write_landed(landed, f"{base}/bronze_zone")
    return landed


def ingest_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Preflight, land passing deliveries, record manifests; per-delivery
    report."""
    base = work_dir(spark, "ingest_landing")
    report, landed, manifests = landing.ingest_report(_lines(spark, folder))
    landing.write_landed(landed, f"{base}/bronze_zone")
    sinks.write_json(manifests, f"{base}/manifests", mode="append")
    return report


def jsonl_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered line parsed with the fixed review schema."""
    return jsonl.jsonl_scan(_lines(spark, folder))


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred field types and row count, saved as JSON and read back."""
    base = work_dir(spark, "schema_profile")
    sinks.write_json(jsonl.schema_profile(_lines(spark, folder)), f"{base}/schema", single_file=True)
    return spark.read.schema("field STRING, data_type STRING, row_count BIGINT").json(f"{base}/schema")


def register_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Land raw files, write silver, register both layers; their columns."""
    base = work_dir(spark, "register_tables")
    landing.write_landed(landing.lines_to_land(_lines(spark, folder)), f"{base}/bronze_zone")
    _silver_on_disk(spark, folder, base)
    spark.sql(f"DROP TABLE IF EXISTS {catalog.DATABASE}.{catalog.SILVER_TABLE}")
    return catalog.register_tables(
        spark, f"{base}/bronze_zone", f"{base}/silver", database_dir=f"{base}/{catalog.DATABASE}.db"
    )


def schema_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Declared columns of each layer against the actual ones: bronze as
    inferred from the raw lines, silver and quarantine as produced.

    The inferred fields are stored, as both the check and the result read them."""
    base = work_dir(spark, "schema_contract")
    expected = read_table(spark, folder, "expected_columns")
    bronze = read_bronze(spark, folder)
    profile = stored(jsonl.schema_profile(_lines(spark, folder)), f"{base}/schema")
    inferred = profile.select(
        F.lit("bronze").alias("layer"), F.col("field").alias("column_name"), F.col("data_type").alias("actual_type")
    )
    actual = (
        inferred.unionByName(quality.schema_columns(spark, "silver", refine.silver_reviews(bronze).schema))
        .unionByName(quality.schema_columns(spark, "quarantine", refine.quarantine_reviews(bronze).schema))
    )
    contract = quality.schema_contract(expected, actual)
    quality.require_contract(contract, layers=list(LAYER_SCHEMAS))
    return contract


# Incremental refresh and the whole run -------------------------------------------

def silver_partition_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver from bronze, land the delivered files, then fold the
    landed reviews into silver month by month; the whole silver after."""
    base = work_dir(spark, "silver_partition_refresh")
    table = _silver_table(spark, base)
    jobs.bronze_to_silver(
        spark,
        read_bronze(spark, folder),
        f"{base}/silver",
        f"{base}/quarantine",
        table=table,
        state_path=f"{base}/state",
    )
    landing.write_landed(landing.lines_to_land(_lines(spark, folder)), f"{base}/bronze_zone")
    new_rows = jsonl.parse_review_lines(landing.read_landed(spark, f"{base}/bronze_zone"))
    jobs.refresh_silver(spark, new_rows, f"{base}/silver", f"{base}/state", f"{base}/quarantine_new", table=table)
    return spark.table(table).select(*jobs.SILVER_SCHEMA.fieldNames())


def full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered files, then register, transform bronze and the
    landed reviews, gate, analyse and train; one row per stage."""
    base = work_dir(spark, "full_run")
    return jobs.full_run(spark, _lines(spark, folder), read_bronze(spark, folder), base)


# Maintenance -----------------------------------------------------------------------

def delivery_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered files in order of arrival; what each one added."""
    base = work_dir(spark, "delivery_load")
    return maintenance.load_deliveries(spark, read_table(spark, folder, "review_deliveries"), base)


def quarantine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected reviews whose only fault was a value of the wrong JSON type."""
    return maintenance.repair_quarantine(spark, _lines(spark, folder), work_dir(spark, "quarantine_repair"))


def schema_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Fields in which later deliveries differ from the first one's schema."""
    return maintenance.schema_changes(spark, _lines(spark, folder), work_dir(spark, "schema_changes"))


def erase_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Store all layers, then delete the reviewers who asked for erasure."""
    base = work_dir(spark, "erase_reviewers")
    sinks.write_parquet(read_bronze(spark, folder), f"{base}/bronze")
    stored = spark.read.parquet(f"{base}/bronze")
    jobs.bronze_to_silver(spark, stored, f"{base}/silver", f"{base}/quarantine")
    return maintenance.erase_reviewers(
        spark,
        read_table(spark, folder, "erasure_requests"),
        f"{base}/bronze",
        f"{base}/quarantine",
        f"{base}/silver",
        f"{base}/gold",
    )


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Two versions of the sentiment model on the same held-out reviews."""
    base = work_dir(spark, "model_comparison")
    return maintenance.compare_models(spark, _silver_on_disk(spark, folder, base), base)


def model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the model, then evaluate the saved one on the held-out reviews;
    the points of its ROC curve."""
    base = work_dir(spark, "model_evaluation")
    result = jobs.training_run(spark, _silver_on_disk(spark, folder, base), f"{base}/training")
    return models.evaluate_model(spark, f"{base}/training/model", result.test_predictions, f"{base}/evaluation")


def calibrate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out reviews with the model's probability and the corrected one."""
    base = work_dir(spark, "calibrate_model")
    return models.calibrate_model(spark, _silver_on_disk(spark, folder, base), f"{base}/calibrated")


def review_history(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of product and reviewer before each review, stored as a
    feature table."""
    base = work_dir(spark, "review_history")
    sinks.write_parquet(history.review_history(_silver_on_disk(spark, folder, base)), f"{base}/review_history")
    return spark.read.parquet(f"{base}/review_history")


def length_vote_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Review lengths and votes of each month beside the year before it, from one
    stored summary per month."""
    base = work_dir(spark, "length_vote_drift")
    sinks.write_parquet(drift.month_sketches(_silver_on_disk(spark, folder, base)), f"{base}/month_sketches")
    return drift.length_vote_drift(spark.read.parquet(f"{base}/month_sketches"))


def copied_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Long texts that several reviewers posted, over bronze and the deliveries."""
    delivered = jsonl.jsonl_scan(read_table(spark, folder, "review_deliveries")).select(*BRONZE_COLUMNS)
    return copies.copied_reviews(refine.silver_reviews(read_bronze(spark, folder).unionByName(delivered)))


def linked_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of reviewers who reviewed many of the same products."""
    return copies.linked_reviewers(refine.silver_reviews(read_bronze(spark, folder)))


def review_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Products that drew many reviews in quick succession."""
    return history.review_bursts(_silver_on_disk(spark, folder, work_dir(spark, "review_bursts")))


def quarantine_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Store the rejected rows of all delivered lines, then expire old ones as of the
    latest delivery."""
    path, lines = f"{work_dir(spark, 'quarantine_retention')}/quarantine", _lines(spark, folder)
    rejected = refine.tag_reviews_keyed(jsonl.jsonl_scan(lines), landing.DELIVERY).where("invalid_reason is not null")
    storage.write_dated_quarantine(rejected, path)
    as_of = lines.agg(F.max("landed_at")).first()[0]
    return storage.expire_quarantine(spark, path, as_of)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for each reviewer that they haven't reviewed and would rate highest."""
    base = work_dir(spark, "product_recommendations")
    return models.recommend_products(spark, refine.silver_reviews(read_bronze(spark, folder)), f"{base}/recommendations")
