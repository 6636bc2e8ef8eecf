"""Answers over the review tables of a dataset folder.

Every function takes ``(spark, folder)``, where ``folder`` holds one Parquet
table per name (``bronze_reviews``, ``drift_baseline``, ``quality_rules``,
...), and returns a lazy DataFrame.  Silver is derived from bronze in the same
plan, so a report over silver runs validation and deduplication first; jobs
that keep silver on disk use the operators directly on the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions import text as text_fns
from reviewlake.operators import drift, marts, quality, refine, sampling
from reviewlake.sources import landing
from reviewlake.sources.tables import read_bronze, read_table


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze reviews of the folder, in the declared schema."""
    return read_bronze(spark, folder)


def silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver derived from the folder's bronze in the same plan."""
    return refine.silver_reviews(read_bronze(spark, folder))


# Layers -------------------------------------------------------------------

def valid_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows that break no validation rule."""
    return refine.valid_reviews(bronze(spark, folder))


def quarantine_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected bronze rows with the first broken rule."""
    return refine.quarantine_reviews(bronze(spark, folder))


def dedup_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """One valid review per identity key, stable survivor."""
    return refine.dedup_reviews(refine.valid_reviews(bronze(spark, folder)))


def silver_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The silver layer over bronze."""
    return silver(spark, folder)


def review_features(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reviews with the nine derived columns, unvalidated."""
    return refine.review_features(bronze(spark, folder))


def clean_text_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text and its thorough cleaning (entities decoded first)."""
    b = bronze(spark, folder)
    return b.select("text", text_fns.clean_text_entities(F.col("text")).alias("cleaned_text"))


def usable_text(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text and whether thorough cleaning leaves anything."""
    b = bronze(spark, folder)
    return b.select("text", text_fns.usable_text(F.col("text")).alias("usable"))


def recent_reviews(spark: SparkSession, folder: str, min_year: int = 2023) -> DataFrame:
    """Silver rows from ``min_year`` on."""
    return sampling.recent_reviews(silver(spark, folder), min_year)


# Marts and reports ----------------------------------------------------------

def monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews and mean rating per calendar month, in date order."""
    return marts.monthly_trends(silver(spark, folder))


def monthly_verified_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly reviews, mean rating and verified purchases."""
    return marts.monthly_verified_trends(silver(spark, folder))


def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Total reviews, mean rating and reviews per sentiment label."""
    return marts.summary_stats(silver(spark, folder))


def rated_summary(spark: SparkSession, folder: str) -> DataFrame:
    """All rows, rated rows and mean rating of raw bronze."""
    return marts.rated_summary(bronze(spark, folder))


def sentiment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per sentiment label: name, reviews, mean rating, mean words."""
    return marts.sentiment_profile(silver(spark, folder))


def rating_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating's percentage of silver, highest rating first."""
    return marts.rating_share(silver(spark, folder))


def top_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most reviewed products with mean rating and helpful votes."""
    return marts.top_products(silver(spark, folder), k)


def top_categories(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k categories with the most reviews."""
    return marts.top_categories(marts.category_summary(silver(spark, folder)), k)


def most_reviewed_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k products with most raw rows, missing ids skipped."""
    return marts.most_reviewed_products(bronze(spark, folder), k)


def top_rated_products(spark: SparkSession, folder: str) -> DataFrame:
    """Best-rated products with at least ten reviews."""
    return marts.top_rated_products(silver(spark, folder))


def user_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewer tiers by reviews written, with their activity and share."""
    return marts.user_engagement(silver(spark, folder))


def product_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Gold product mart per (asin, category)."""
    return marts.product_summary(silver(spark, folder))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per rating value, ascending."""
    return marts.rating_distribution(silver(spark, folder))


def sentiment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per sentiment label and class."""
    return marts.sentiment_distribution(silver(spark, folder))


def verified_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews, mean rating and votes per verified flag."""
    return marts.verified_summary(silver(spark, folder))


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in bronze and in silver."""
    b = bronze(spark, folder)
    return marts.layer_counts(b, refine.silver_reviews(b))


def review_sample(spark: SparkSession, folder: str, n: int = 20, seed: int = 42) -> DataFrame:
    """A seeded, partition-independent preview of silver."""
    cols = ["asin", "rating", "rating_class", "verified_purchase", "review_year", "review_month"]
    return sampling.seeded_sample(silver(spark, folder), n, seed).select(*cols)


def rating_text_length(spark: SparkSession, folder: str) -> DataFrame:
    """Whether unhappy reviewers write longer: words per review by rating."""
    return marts.rating_text_length(silver(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file, how many reviews are dated long before it landed."""
    return landing.late_arrivals(read_table(spark, folder, "landing_lines"))


def verified_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Verified-purchase share and mean rating per category and year."""
    return marts.verified_by_category(silver(spark, folder))


def complaint_terms(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """What unhappy customers write about: terms typical of negative reviews."""
    return marts.complaint_terms(silver(spark, folder), k)


def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Exact reviews and estimated distinct reviewers per category and year."""
    return marts.approx_distinct_reviewers(silver(spark, folder))


def word_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Word-count quartiles and 95th percentile per rating class."""
    return marts.word_count_quantiles(silver(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products drawing at least one percent of reviews."""
    return marts.approx_top_products(silver(spark, folder))


def reviewer_helpfulness(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Reviewers whose reviews drew the most helpful votes."""
    return marts.reviewer_helpfulness(silver(spark, folder), k)


def category_monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews and mean rating per category and month."""
    return marts.category_monthly_trends(silver(spark, folder))


# Quality -------------------------------------------------------------------

def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected bronze rows per validation rule and their share."""
    return quality.rejection_summary(bronze(spark, folder))


def raw_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping defect counts over raw bronze."""
    return quality.raw_quality_counts(bronze(spark, folder))


def silver_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Defects that must not occur in silver."""
    return quality.silver_quality_counts(silver(spark, folder))


def missing_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows missing each required raw field."""
    return quality.missing_value_counts(bronze(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Identity keys found more than once in bronze."""
    return quality.duplicate_keys(bronze(spark, folder))


def duplicate_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of repeated complete identity keys."""
    return quality.duplicate_key_count(bronze(spark, folder))


def rule_violations(spark: SparkSession, folder: str, include_disabled: bool = False) -> DataFrame:
    """Rows breaking each declared data-quality rule."""
    rules = read_table(spark, folder, "quality_rules")
    return quality.rule_violations(bronze(spark, folder), rules, include_disabled)


def completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Percent non-NULL per bronze column and the silver share."""
    b = bronze(spark, folder)
    return quality.completeness(b, refine.silver_reviews(b))


def label_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows whose label disagrees with their rating."""
    return quality.label_consistency(silver(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality gate's report row, without writing or raising."""
    b = bronze(spark, folder)
    return quality.quality_report(b, refine.silver_reviews(b))


# Drift ---------------------------------------------------------------------

def distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Current silver histograms against the baseline."""
    baseline = read_table(spark, folder, "drift_baseline")
    return drift.distribution_drift(drift.current_histograms(silver(spark, folder)), baseline)


def max_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Largest absolute drift per baseline histogram."""
    baseline = read_table(spark, folder, "drift_baseline")
    deltas = drift.distribution_drift(drift.current_histograms(silver(spark, folder)), baseline)
    return drift.max_drift(deltas, baseline)


# Training inputs -------------------------------------------------------------

def training_frame(spark: SparkSession, folder: str, include_neutral: bool = False) -> DataFrame:
    """Text and sentiment label to train on."""
    return sampling.training_frame(silver(spark, folder), include_neutral)


def train_test_split(spark: SparkSession, folder: str, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Training rows tagged train or test by a seeded draw."""
    return sampling.train_test_split(sampling.training_frame(silver(spark, folder)), fraction, seed)


def review_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews by category, year, purchase flag and rating class with all subtotals."""
    return marts.review_cube(silver(spark, folder))


def reviewer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many reviewers of each year come back in later ones."""
    return marts.reviewer_retention(silver(spark, folder))


def gate_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Every check of the quality gate that silver fails, and that bronze would fail
    if it were taken for silver uncleaned."""
    raw = bronze(spark, folder)
    candidates = {"silver": refine.silver_reviews(raw), "uncleaned": raw.withColumnRenamed("timestamp", "review_ts")}
    failures = [quality.gate_failures(raw, rows).select(F.lit(name).alias("candidate"), "*") for name, rows in candidates.items()]
    return failures[0].union(failures[1])
