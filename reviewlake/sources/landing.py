"""Landing raw review files: preflight, manifests and the bronze zone.

A delivery is one arrival of a file: the lines sharing ``file_name`` and
``landed_at``.  Every per-delivery result is one aggregate grouped by the
delivery, so a very large file is combined map-side rather than gathered
into one task.  Choosing which delivery of a name lands is a small
per-name aggregate joined back to the lines (Spark broadcasts it when its
measured size is small, and shuffles otherwise).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.sources.jsonl import jsonl_scan, parse_lines

DELIVERY = ["file_name", "landed_at"]
# Extensions the bronze zone accepts (gzip content arrives decompressed).
LANDABLE_SUFFIXES = [".jsonl", ".jsonl.gz", ".json.gz"]
# Fields whose absence a preflight counts, in report order.
PREFLIGHT_FIELDS = ["rating", "text", "asin", "user_id", "timestamp"]
SAMPLE_SIZE = 1000


def landable_name(file_name: Column) -> Column:
    cond = file_name.endswith(LANDABLE_SUFFIXES[0])
    for suffix in LANDABLE_SUFFIXES[1:]:
        cond = cond | file_name.endswith(suffix)
    return cond


def dataset_name(file_name: Column) -> Column:
    """The file name without a final .jsonl.gz, .json.gz or .jsonl."""
    return F.regexp_replace(file_name, r"(\.jsonl\.gz|\.json\.gz|\.jsonl)$", "")


def delivery_stats(lines: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Everything known about each delivery, in one pass over its lines:
    whether every line is empty, the first invalid or non-object line among
    the first ``sample_size``, the sampled line count and missing-field
    counts, the line count, byte size and two order-independent hash sums.
    Preflight, manifest and ingest report are projections of this."""
    line = F.col("line")
    in_sample = F.col("line_no") <= sample_size
    marked = lines.select(*DELIVERY, "line_no", "line", (line == "").alias("empty"), in_sample.alias("sampled"))
    parsed = parse_lines(
        marked, F.when(F.col("sampled"), line), [*DELIVERY, "line_no", "line", "empty", "sampled"]
    )
    problem = (
        F.when(~F.col("sampled"), F.lit(None))
        .when(~F.col("_ok"), F.lit("invalid_json"))
        .when(F.col("_obj").isNull(), F.lit("not_object"))
    )
    members = parsed.select(
        *DELIVERY,
        "line_no",
        "line",
        "empty",
        "sampled",
        problem.alias("problem"),
        *[F.variant_get(F.col("_obj"), f"$.{f}", "variant").alias(f"v_{f}") for f in PREFLIGHT_FIELDS],
    )

    def missing(f: str) -> Column:
        v = F.col(f"v_{f}")
        t = F.schema_of_variant(v)
        empty = (t == "STRING") & (F.variant_get(v, "$", "string") == "")
        return v.isNull() | (t == "VOID") | F.coalesce(empty, F.lit(False))

    checked = members.select(
        *DELIVERY, "line_no", "line", "empty", "sampled", "problem",
        *[missing(f).alias(f"m_{f}") for f in PREFLIGHT_FIELDS],
    )
    first_problem = F.min(
        F.when(F.col("problem").isNotNull(), F.struct(F.col("line_no"), F.col("problem")))
    )
    return checked.groupBy(*DELIVERY).agg(
        F.bool_and("empty").alias("all_empty"),
        first_problem.alias("first"),
        F.count_if("sampled").alias("sampled_rows"),
        *[F.count_if(F.col("sampled") & F.col(f"m_{f}")).alias(f"missing_{f}") for f in PREFLIGHT_FIELDS],
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.octet_length(line) + 1).cast("bigint").alias("byte_size"),
        F.sum(F.xxhash64(line).cast("decimal(20,0)")).alias("h1"),
        F.sum(F.xxhash64(F.lit("manifest"), line).cast("decimal(20,0)")).alias("h2"),
    )


def preflight_of(stats: DataFrame) -> DataFrame:
    """Preflight rows from ``delivery_stats``."""
    reason = (
        F.when(F.col("all_empty"), F.lit("empty_file"))
        .when(~landable_name(F.col("file_name")), F.lit("bad_extension"))
        .when(F.col("first").isNotNull(), F.col("first.problem"))
    )
    failed_line = F.when(
        ~F.col("all_empty") & landable_name(F.col("file_name")), F.col("first.line_no")
    )
    passed = reason.isNull()
    return stats.select(
        *DELIVERY,
        F.when(passed, F.lit("passed")).otherwise(F.lit("failed")).alias("status"),
        reason.alias("failure_reason"),
        failed_line.cast("bigint").alias("failed_line"),
        F.when(passed, F.col("sampled_rows")).alias("sampled_rows"),
        *[F.when(passed, F.col(f"missing_{f}")).alias(f"missing_{f}") for f in PREFLIGHT_FIELDS],
    )


def manifest_of(stats: DataFrame) -> DataFrame:
    """Manifest entries from ``delivery_stats``.

    The fingerprint is the line count with the decimal sums of two
    independent 64-bit hashes of each line: equal multisets of lines give
    equal fingerprints in any order, and a line added, removed, changed or
    repeated changes it except with negligible probability."""
    fingerprint = F.concat_ws(
        "-", F.col("line_count").cast("string"), F.col("h1").cast("string"), F.col("h2").cast("string")
    )
    return stats.select(
        *DELIVERY,
        dataset_name(F.col("file_name")).alias("dataset"),
        "line_count",
        "byte_size",
        fingerprint.alias("fingerprint"),
        F.current_timestamp().alias("recorded_at"),
    )


def preflight(lines: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """One row per delivery: status, failure_reason and failed_line, and for
    passed deliveries the sampled line count and missing-field counts.

    Checks in order: every line '' (empty_file); a name not ending in a
    landable extension (bad_extension); then, over the first
    ``sample_size`` lines, the first line that is not valid JSON
    (invalid_json) or not an object (not_object).  Lines are taken as they
    are: a blank line or a leading byte-order mark is invalid JSON."""
    return preflight_of(delivery_stats(lines, sample_size))


def manifest(lines: DataFrame) -> DataFrame:
    """One manifest entry per delivery: dataset, line count, byte size (UTF-8
    bytes plus one newline per line) and an order-independent fingerprint."""
    return manifest_of(delivery_stats(lines, 0))


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """The latest ``landed_at`` per file name among ``deliveries``."""
    return deliveries.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))


def lines_to_land(lines: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Lines of the delivery that lands for each name: by default the latest
    delivery of each landable name."""
    if chosen is None:
        chosen = latest_deliveries(
            lines.where(landable_name(F.col("file_name"))).select(*DELIVERY).distinct()
        )
    return lines.join(chosen.select(*DELIVERY), DELIVERY, "left_semi").select(
        *DELIVERY, "line_no", "line"
    )


def write_landed(landed: DataFrame, zone: str) -> None:
    """Write landed lines as text, one folder per source file.  Only the
    folders of files in this batch are replaced (dynamic partition
    overwrite); other landed files stay.  A large file may be written by
    several tasks: the rebalance splits it rather than funnel it to one.
    Each written part holds its lines in the order of the source file."""
    # With a name that can't be null, the writer keeps this order as it is.
    name = F.coalesce("file_name", F.lit(""))
    (
        landed.select(F.col("line").alias("value"), "line_no", name.alias("source_file"))
        .hint("rebalance", "source_file")
        .sortWithinPartitions("source_file", "line_no")
        .select("value", "source_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .text(zone)
    )


def ingest_report(lines: DataFrame, sample_size: int = SAMPLE_SIZE) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Preflight every delivery and choose what lands.

    Returns (report, landed_lines, landed_manifests).  The per-delivery
    statistics behind all three come from one pass over the lines and are
    cached (one small row per delivery).  For each name the
    landed delivery is its latest passing one, so a failing later delivery
    leaves an earlier passing one in place."""
    stats = delivery_stats(lines, sample_size).persist()
    checks = preflight_of(stats)
    passing = checks.where(F.col("status") == "passed").select(*DELIVERY)
    chosen = latest_deliveries(passing)
    entries = manifest_of(stats)
    report = (
        checks.join(entries.select(*DELIVERY, "line_count", "byte_size"), DELIVERY)
        .join(chosen.withColumn("landed", F.lit(True)), DELIVERY, "left")
        .select(
            *DELIVERY,
            "status",
            "failure_reason",
            F.coalesce(F.col("landed"), F.lit(False)).alias("landed"),
            "line_count",
            "byte_size",
        )
    )
    landed_lines = lines_to_land(lines, chosen)
    landed_manifests = entries.join(chosen, DELIVERY, "left_semi")
    return report, landed_lines, landed_manifests


def read_landed(spark, zone: str) -> DataFrame:
    """Landed lines as (file_name, line), the file name taken from its
    folder (typed as text, so a name that looks like a number stays one)."""
    # Only a newline ends a line: a carriage return may stand inside one.
    raw = spark.read.schema("value STRING, source_file STRING").text(zone, lineSep="\n")
    return raw.select(F.col("source_file").alias("file_name"), F.col("value").alias("line"))


DAY_MILLIS = 86_400_000
FIRST_DATED = 788_918_400_000  # 1995-01-01 UTC; earlier times are defects


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Per delivery: reviews with and without a usable date, those dated 60 to
    364 days and 365 days or more before landing, and the greatest age in days
    (NULL if none is dated).  Deliveries without reviews are listed too."""
    when = F.col("timestamp")
    landed = F.floor(F.unix_millis("landed_at") / DAY_MILLIS)
    age = F.when(when >= FIRST_DATED, landed - F.floor(when / DAY_MILLIS)).cast("bigint")
    reviews = jsonl_scan(lines).select(*DELIVERY, F.lit(1).alias("review"), age.alias("age"))
    deliveries = lines.select(*DELIVERY, F.lit(None).cast("int").alias("review"), F.lit(None).cast("bigint").alias("age"))
    return reviews.union(deliveries).groupBy(*DELIVERY).agg(
        F.count("age").alias("dated_reviews"),
        (F.count("review") - F.count("age")).alias("undated_reviews"),
        F.count_if(F.col("age").between(60, 364)).alias("months_late"),
        F.count_if(F.col("age") >= 365).alias("years_late"),
        F.max("age").alias("oldest_days"),
    )
