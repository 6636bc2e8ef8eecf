"""Data-quality counts, duplicate checks, declared rules and the quality gate.

Each check is a single aggregate over its layer (``count_if`` per defect),
so a layer is scanned once per check however many defects it counts.
Multi-layer reports combine one-row aggregates as scalar subqueries, which
Spark computes once each and inlines; nothing is cross-joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.functions.features import half_up
from reviewlake.functions.text import is_blank_spaces, text_digest
from reviewlake.operators.marts import scalar_row
from reviewlake.operators.rules import rating_out_of_range
from reviewlake.schemas import REQUIRED_RAW_FIELDS, REVIEW_KEY


def _raw_defects() -> dict[str, Column]:
    c = F.col
    return {
        "invalid_rating": F.count_if(rating_out_of_range(c("rating"))),
        "invalid_timestamp": F.count_if(c("timestamp").isNull() | (c("timestamp") <= 0)),
        "negative_helpful_vote": F.count_if(c("helpful_vote") < 0),
        "null_review_text": F.count_if(is_blank_spaces(c("text"))),
    }


def raw_quality_counts(bronze: DataFrame) -> DataFrame:
    """Overlapping defect counts over raw reviews, repeats counted."""
    return bronze.agg(*[v.alias(k) for k, v in _raw_defects().items()])


def _silver_defects() -> dict[str, Column]:
    c = F.col
    return {
        "invalid_rating": F.count_if(rating_out_of_range(c("rating"))),
        "missing_rating": F.count_if(c("rating").isNull()),
        "missing_text": F.count_if(is_blank_spaces(c("text"))),
        "missing_asin": F.count_if(c("asin").isNull()),
        "missing_user_id": F.count_if(c("user_id").isNull()),
        "missing_timestamp": F.count_if(c("review_ts").isNull()),
        "negative_helpful_vote": F.count_if(c("helpful_vote") < 0),
    }


def silver_quality_counts(silver: DataFrame) -> DataFrame:
    """Defects that must not occur in silver; all zero for a correct silver."""
    return silver.agg(*[v.alias(k) for k, v in _silver_defects().items()])


def missing_value_counts(reviews: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Per field, rows where it is NULL or (for text) exactly ''.  A listed
    field absent from the table counts every row."""
    fields = list(REQUIRED_RAW_FIELDS if fields is None else fields)
    types = {f.name: f.dataType for f in reviews.schema.fields}
    aggs = []
    for i, name in enumerate(fields):
        if name not in types:
            cnt = F.count(F.lit(1))
        elif isinstance(types[name], T.StringType):
            cnt = F.count_if(F.col(name).isNull() | (F.col(name) == ""))
        else:
            cnt = F.count_if(F.col(name).isNull())
        aggs.append(F.struct(F.lit(i).alias("pos"), F.lit(name).alias("field"), cnt.alias("missing_count")))
    one_row = reviews.agg(F.array(*aggs).alias("counts"))
    return one_row.select(F.inline("counts")).orderBy("pos").select("field", "missing_count")


def duplicate_keys(reviews: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Identity keys found in more than one row (NULL equals NULL) with the
    number of rows holding each."""
    keys = list(REVIEW_KEY if keys is None else keys)
    return (
        reviews.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def has_duplicates(reviews: DataFrame, keys: list[str] | None = None) -> bool:
    """Whether any identity key (NULL equal to NULL) occurs more than once;
    stops at the first repeated key found."""
    return not duplicate_keys(reviews, keys).isEmpty()


def _digested_keys(reviews: DataFrame) -> DataFrame:
    """A digest of each complete identity key, so that counting keys shuffles
    16 bytes of a row instead of the whole review body.  The lengths in front
    tell where one part of the key ends and the next one begins."""
    complete = reviews.dropna(subset=REVIEW_KEY)
    parts = F.concat_ws(",", F.octet_length("user_id"), F.octet_length("asin"), "timestamp", "user_id", "asin", "text")
    return complete.select(text_digest(parts).alias("key_and_text_digest"))


def duplicate_key_count_column(reviews: DataFrame) -> Column:
    """Scalar subquery: repeated identity keys whose parts are all
    non-NULL."""
    digested = _digested_keys(reviews)
    return duplicate_keys(digested, digested.columns).select(F.count(F.lit(1))).scalar()


def duplicate_key_count(reviews: DataFrame) -> DataFrame:
    """Number of repeated identity keys with no NULL part (keys, not rows)."""
    digested = _digested_keys(reviews)
    return duplicate_keys(digested, digested.columns).agg(F.count(F.lit(1)).alias("duplicate_key_count"))


def label_consistency(silver: DataFrame) -> DataFrame:
    """Rows whose sentiment label differs (NULL-safely) from the label their
    rating implies."""
    r = F.col("rating")
    expected = (
        F.when(F.isnan(r), F.lit(2))
        .when(r >= 4, F.lit(1))
        .when(r <= 2, F.lit(0))
        .otherwise(F.lit(2))
    )
    return silver.agg(
        F.count_if(~F.col("sentiment_label").eqNullSafe(expected)).alias("inconsistent_labels")
    )


def completeness(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Percent non-NULL per bronze column, plus ``quality_score`` = percent
    of bronze rows that reach silver.  0.0 on empty input."""
    total = F.count(F.lit(1))

    def pct(part: Column, whole: Column) -> Column:
        return F.coalesce(half_up(F.try_divide(F.lit(100.0) * part, whole), 2), F.lit(0.0))

    silver_rows = silver.select(F.count(F.lit(1))).scalar()
    metrics = [
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("metric"), pct(F.count(F.col(f"`{c}`")), total).alias("percent"))
        for i, c in enumerate(bronze.columns)
    ]
    metrics.append(
        F.struct(
            F.lit(len(bronze.columns)).alias("pos"),
            F.lit("quality_score").alias("metric"),
            pct(silver_rows, total).alias("percent"),
        )
    )
    return (
        bronze.agg(F.array(*metrics).alias("m"))
        .select(F.inline("m"))
        .orderBy("pos")
        .select("metric", "percent")
    )


def failed_checks(bronze_rows: Column, silver_rows: Column, defects: dict[str, Column]) -> Column:
    """The checks that fail the quality gate, as an array of (check_name,
    failing_rows, message): an empty layer, or any silver defect."""
    def check(name: str, failed: Column, rows: Column, message: Column) -> Column:
        found = F.struct(
            F.lit(name).alias("check_name"), rows.cast("bigint").alias("failing_rows"), message.alias("message")
        )
        return F.when(failed, found)

    none = F.lit(0)
    checks = [
        check("empty_bronze", bronze_rows == 0, none, F.lit("raw_reviews table is empty")),
        check("empty_silver", silver_rows == 0, none, F.lit("cleaned_reviews table is empty")),
    ]
    for name, rows in defects.items():
        what = "invalid ratings" if name == "invalid_rating" else f"rows for {name}"
        checks.append(check(name, rows > 0, rows, F.concat(F.lit("cleaned_reviews contains "), rows, F.lit(f" {what}"))))
    return F.array_compact(F.array(*checks))


def gate_failures(bronze: DataFrame, candidate: DataFrame) -> DataFrame:
    """One row per check that ``candidate`` fails as silver of ``bronze``."""
    defects = _silver_defects()
    counts = candidate.agg(F.count(F.lit(1)).alias("_rows"), *[count.alias(name) for name, count in defects.items()])
    bronze_rows = bronze.select(F.count(F.lit(1))).scalar()
    return counts.select(F.inline(failed_checks(bronze_rows, F.col("_rows"), {name: F.col(name) for name in defects})))


def quality_report(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """The quality gate's one-row report.  Only silver defects or an empty
    layer fail it, each named in ``failed_checks``; bronze defects are
    reported, never fatal."""
    raw = _raw_defects()
    b = bronze.select(
        F.struct(
            F.count(F.lit(1)).alias("total"),
            raw["null_review_text"].alias("null_review_text"),
            raw["invalid_rating"].alias("invalid_rating"),
            raw["invalid_timestamp"].alias("invalid_timestamp"),
            raw["negative_helpful_vote"].alias("negative_helpful_vote"),
        )
    ).scalar()
    silver_checks = _silver_defects()
    s = silver.select(
        F.struct(
            F.count(F.lit(1)).alias("valid"),
            *[count.alias(name) for name, count in silver_checks.items()],
        )
    ).scalar()
    dup = duplicate_key_count_column(bronze)
    report = scalar_row(bronze, b=b, s=s, d=dup)
    total = F.col("b.total")
    valid = F.col("s.valid")
    failed = failed_checks(total, valid, {name: F.col(f"s.{name}") for name in silver_checks})
    return report.select(
        total.alias("total_records"),
        valid.alias("valid_records"),
        F.greatest(total - valid, F.lit(0)).alias("invalid_records"),
        F.col("b.null_review_text").alias("null_review_text"),
        F.col("b.invalid_rating").alias("invalid_rating"),
        F.col("s.invalid_rating").alias("clean_invalid_rating"),
        F.col("d").alias("duplicate_records"),
        F.col("b.invalid_timestamp").alias("invalid_timestamp"),
        F.col("b.negative_helpful_vote").alias("negative_helpful_vote"),
        F.when(F.size(failed) > 0, "failed").otherwise("passed").alias("status"),
        failed.alias("failed_checks"),
    )


# Kinds of declared data-quality rule.
RULE_KINDS = ("required", "range", "min_length", "min_words")


def rule_predicate(column: str, kind: str, min_value: float | None, max_value: float | None) -> Column:
    """Column predicate that is true for a row breaking the rule."""
    c = F.col(f"`{column}`")
    if kind == "required":
        return c.isNull()
    if kind == "range":
        broken = F.isnan(c.cast("double"))
        if min_value is not None:
            broken = broken | (c < F.lit(min_value))
        if max_value is not None:
            broken = broken | (c > F.lit(max_value))
        return c.isNotNull() & broken
    if kind == "min_length":
        return c.isNotNull() & (F.char_length(c) < F.lit(min_value))
    if kind == "min_words":
        return c.isNotNull() & (F.regexp_count(c, F.lit(r"\S+")) < F.lit(min_value))
    raise ValueError(f"unknown rule kind {kind!r}; expected one of {RULE_KINDS}")


def rule_violations(reviews: DataFrame, rules: DataFrame, include_disabled: bool = False) -> DataFrame:
    """Rows breaking each applied rule, one aggregate over ``reviews``.

    The rules table is configuration: its rows are compiled on the driver
    into column predicates, and all rules
    are counted in a single pass over the reviews."""
    applied = rules if include_disabled else rules.where(F.col("enabled"))
    specs = applied.select(
        "rule_name", "column_name", "check_kind", "min_value", "max_value"
    ).orderBy("rule_name").collect()
    if not specs:
        schema = "rule_name STRING, column_name STRING, check_kind STRING, violations BIGINT"
        return reviews.sparkSession.createDataFrame([], schema)
    counts = [
        F.struct(
            F.lit(r.rule_name).alias("rule_name"),
            F.lit(r.column_name).alias("column_name"),
            F.lit(r.check_kind).alias("check_kind"),
            F.count_if(rule_predicate(r.column_name, r.check_kind, r.min_value, r.max_value)).alias(
                "violations"
            ),
        )
        for r in specs
    ]
    return reviews.agg(F.array(*counts).alias("v")).select(F.inline("v"))


# Column contracts ----------------------------------------------------------

def schema_columns(spark, layer: str, schema: T.StructType) -> DataFrame:
    """(layer, column_name, actual_type) of a DataFrame schema."""
    rows = [(layer, f.name, f.dataType.simpleString()) for f in schema.fields]
    return spark.createDataFrame(rows, "layer STRING, column_name STRING, actual_type STRING")


def schema_contract(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Each expected column with the actual type of the column of exactly that
    name in its layer (NULL if absent), whether it is present and whether
    the types match.  Extra actual columns and order are ignored."""
    a = actual.select("layer", "column_name", "actual_type")
    present = F.col("actual_type").isNotNull()
    return (
        expected.join(a, ["layer", "column_name"], "left")
        .select(
            "layer",
            F.col("position").cast("int").alias("position"),
            "column_name",
            "data_type",
            "actual_type",
            present.alias("present"),
            (present & (F.col("actual_type") == F.col("data_type"))).alias("type_matches"),
        )
        .orderBy("layer", "position")
    )


def require_contract(contract: DataFrame, layers: list[str] | None = None) -> None:
    """Raise ``ValueError`` naming absent columns, in declared order, of the
    required layers (all layers by default)."""
    missing = contract.where(~F.col("present"))
    if layers is not None:
        missing = missing.where(F.col("layer").isin(*layers))
    rows = missing.orderBy("layer", "position").select("layer", "column_name").collect()
    if rows:
        by_layer: dict[str, list[str]] = {}
        for r in rows:
            by_layer.setdefault(r.layer, []).append(r.column_name)
        detail = "; ".join(f"{layer}: {', '.join(cols)}" for layer, cols in by_layer.items())
        raise ValueError(f"missing required columns: {detail}")


def rejection_summary(bronze: DataFrame) -> DataFrame:
    """Rejected rows per validation rule, in rule order, with their share of
    all bronze rows (percent, half-up to two places)."""
    from reviewlake.operators.refine import tag_reviews
    from reviewlake.operators.rules import REJECTION_REASONS

    total = bronze.select(F.count(F.lit(1))).scalar()
    order = F.array_position(F.array(*[F.lit(r) for r in REJECTION_REASONS]), F.col("invalid_reason"))
    return (
        tag_reviews(bronze)
        .where(F.col("invalid_reason").isNotNull())
        .groupBy("invalid_reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
        .select(
            "invalid_reason",
            "rejected_rows",
            half_up(F.lit(100.0) * F.col("rejected_rows") / total, 2).alias("percent_of_bronze"),
            order.alias("_rule"),
        )
        .orderBy("_rule")
        .drop("_rule")
    )
