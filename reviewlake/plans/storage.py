"""Jobs on the stored layers: merging small files, comparing two versions of silver,
expiring rejected reviews.

Months and days are bounded by the calendar, so lists of them may pass through the
driver; rows never do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.features import review_date
from reviewlake.plans import jobs
from reviewlake.schemas import SILVER_COLUMNS, SILVER_PARTITION_COLUMNS
from reviewlake.session import work_dir
from reviewlake.sources import sinks
from reviewlake.sources.tables import parquet_exists, stored

MONTH = SILVER_PARTITION_COLUMNS


def month_digests(rows: DataFrame) -> DataFrame:
    """Per month, its rows and two sums of row hashes: equal for equal multisets of
    rows in any order, and for others only with negligible probability."""
    columns = [F.col(f"`{c}`") for c in sorted(rows.columns)]
    return rows.groupBy(*MONTH).agg(
        F.count("*").alias("row_count"),
        *[F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")).alias(f"digest_{seed}") for seed in (1, 2)],
    )


# Merging small files ------------------------------------------------------------------

TARGET_BYTES = 128 * 1024 * 1024
COMPACTION_REPORT = "review_year INT, review_month INT, row_count BIGINT, files_before BIGINT, files_after BIGINT, rewritten BOOLEAN"


def month_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows, data files and bytes of each stored month, from file metadata."""
    files = (
        spark.read.parquet(path)
        .select(*MONTH, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
        .groupBy(*MONTH, "file").agg(F.count("*").alias("n"), F.max("bytes").alias("bytes"))
    )
    return files.groupBy(*MONTH).agg(
        F.sum("n").alias("row_count"), F.count("*").alias("files"), F.sum("bytes").alias("bytes")
    )


def write_months(rows: DataFrame, files: dict[tuple[int, int], int], path: str) -> None:
    """Replace the months named in ``files``, each by that many files of about equal
    size; other months keep theirs."""
    spark, plan, first = rows.sparkSession, [], 0
    for (year, month), n in files.items():
        plan.append((year, month, first, n))
        first += n
    deal = F.broadcast(spark.createDataFrame(plan, "review_year INT, review_month INT, _first INT, _files INT"))
    part = F.col("_first") + F.pmod(F.xxhash64(*rows.columns), F.col("_files")).cast("int")
    dealt = rows.join(deal, MONTH).withColumn("_file", part).repartitionById(first, "_file").select(*rows.columns)
    sinks.write_parquet(dealt, path, partition_by=MONTH, dynamic=True, rebalance=False)


def compact_months(spark: SparkSession, path: str, journal: str, target: int = TARGET_BYTES) -> DataFrame:
    """Merge the files of each month stored at ``path`` that has more than its size
    divided by ``target``; what happened to every month.

    Merged months are first written below ``journal`` and compared with the old rows,
    then they replace these.  A run that broke off while replacing is finished by the
    next one from there, so start that before loading anything new."""
    merged, done = f"{journal.rstrip('/')}/merged", f"{journal.rstrip('/')}/done"
    runs = spark.read.parquet(merged).agg(F.max("run")).first()[0] if parquet_exists(spark, merged) else 0
    finished = spark.read.parquet(done).agg(F.max("run")).first()[0] if parquet_exists(spark, done) else 0
    if runs > finished:
        _replace(spark, path, merged, done, runs)

    before = {(r.review_year, r.review_month): r for r in month_files(spark, path).collect()}
    needed = {month: -(-r.bytes // target) for month, r in before.items()}
    chosen = {month: n for month, n in needed.items() if before[month].files > n}
    if chosen:
        run, old = runs + 1, spark.read.parquet(path).where(jobs.month_filter(chosen))
        check = work_dir(spark, "compaction")
        write_months(old, chosen, check)
        new = spark.read.schema(old.schema).parquet(check)
        if set(month_digests(old).collect()) != set(month_digests(new).collect()):
            raise RuntimeError(f"merged months differ from those at {path}; nothing was replaced")
        plan = [(year, month, n, check, run) for (year, month), n in chosen.items()]
        spark.createDataFrame(plan, "review_year INT, review_month INT, files INT, source STRING, run INT").coalesce(
            1
        ).write.mode("append").parquet(merged)
        _replace(spark, path, merged, done, run)
    after = {(r.review_year, r.review_month): r.files for r in month_files(spark, path).collect()}
    report = [(*month, r.row_count, r.files, after[month], month in chosen) for month, r in before.items()]
    return spark.createDataFrame(report, COMPACTION_REPORT)


def _replace(spark: SparkSession, path: str, merged: str, done: str, run: int) -> None:
    """Put a run's merged months in the place of the old ones."""
    plan = spark.read.parquet(merged).where(F.col("run") == run).collect()
    files = {(r.review_year, r.review_month): r.files for r in plan}
    write_months(spark.read.parquet(plan[0].source), files, path)
    spark.catalog.refreshByPath(path)
    spark.createDataFrame([(run,)], "run INT").write.mode("append").parquet(done)


# Comparing versions ---------------------------------------------------------------------

REVIEW = ["user_id", "asin", "review_ts", "text"]


PARTS = 1 << 25  # of all reviews, by hash; a bit for each makes 4 MB
BLOCK = 1 << 15  # bits in one of Spark's bitmaps
PART = f"int(pmod(xxhash64({', '.join(REVIEW)}), {PARTS}))"


def differing_parts(old: DataFrame, new: DataFrame) -> DataFrame:
    """The parts whose rows differ between two versions, as one bitmap per ``block``.
    Only digests are shuffled."""

    def digests(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(F.expr(PART).alias("part"), (F.xxhash64(*SILVER_COLUMNS).cast("decimal(20,0)") * sign).alias("digest"))

    sums = digests(old, 1).union(digests(new, -1)).groupBy("part").agg(F.sum("digest").alias("difference"))
    return (
        sums.where("difference <> 0").groupBy(F.expr(f"part div {BLOCK}").alias("block"))
        .agg(F.bitmap_construct_agg(F.expr(f"bigint(part % {BLOCK})")).alias("bits"))
    )


def in_parts(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """The ``rows`` that lie in one of the ``parts``."""
    placed = rows.withColumn("part", F.expr(PART)).withColumn("block", F.expr(f"part div {BLOCK}"))
    byte = f"int(conv(hex(substring(bits, int(part % {BLOCK} div 8) + 1, 1)), 16, 10))"
    return placed.join(F.broadcast(parts), "block").where(f"getbit({byte}, part % 8) = 1").select(*rows.columns)


def version_changes(old: DataFrame, new: DataFrame, out_dir: str) -> DataFrame:
    """Reviews whose rows differ between two stored versions of silver: added,
    removed or changed, with their number of rows in each.

    Months with equal digests are not compared further, nor are small parts of the
    others; so few unchanged rows are shuffled in full.  ``row_changes`` below
    ``out_dir`` holds the differing rows in full with how often each occurs in both
    versions, which is enough to turn the old version into the new one."""
    sides = month_digests(old).withColumn("side", F.lit(0)).union(month_digests(new).withColumn("side", F.lit(1)))
    same = (F.count("*") == 2) & (F.count_distinct("row_count", "digest_1", "digest_2") == 1)
    months = [tuple(r) for r in sides.groupBy(*MONTH).agg(same.alias("same")).where("not same").select(*MONTH).collect()]

    # A review's month may be NULL: its time lies beyond every calendar.
    chosen = F.coalesce(jobs.month_filter([m for m in months if None not in m] or [(0, 0)]), F.lit(True))
    old, new, base = old.where(chosen), new.where(chosen), out_dir.rstrip("/")
    parts = stored(differing_parts(old, new), f"{base}/differing_parts")

    def tagged(rows: DataFrame, in_old: int) -> DataFrame:
        return in_parts(rows, parts).select(
            *SILVER_COLUMNS, F.lit(in_old).alias("old_rows"), F.lit(1 - in_old).alias("new_rows")
        )

    counts = [F.sum(side).alias(side) for side in ("old_rows", "new_rows")]
    # Dealt by review once; both groupings keep that partitioning.
    each = tagged(old, 1).union(tagged(new, 0)).repartition(*REVIEW).groupBy(*SILVER_COLUMNS).agg(*counts)
    differs = F.when(F.col("old_rows") != F.col("new_rows"), F.struct(*SILVER_COLUMNS, "old_rows", "new_rows"))
    reviews = stored(
        each.groupBy(*REVIEW).agg(*counts, F.collect_list(differs).alias("rows")).where(F.size("rows") > 0),
        f"{base}/review_changes",
    )
    sinks.write_parquet(reviews.select(F.inline("rows")), f"{base}/row_changes")
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return reviews.select(*REVIEW, change.alias("change"), "old_rows", "new_rows")


# Expiring rejected reviews ---------------------------------------------------------------

KEEP_DAYS = 90


def write_dated_quarantine(rejected: DataFrame, path: str) -> None:
    """Rejected rows with ``landed_at``, stored by the day they landed."""
    day = review_date(F.unix_millis("landed_at"))
    sinks.write_parquet(rejected.withColumn("landed_on", day), path, partition_by=["landed_on"])


def expire_quarantine(spark: SparkSession, path: str, as_of: dt.datetime, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Delete the rejected rows at ``path`` that landed more than ``keep_days`` days
    before ``as_of``; per reason, how many went and stayed.

    Only days with expired rows are touched, so a second run changes nothing."""
    rows, stage = spark.read.parquet(path), work_dir(spark, "expired-quarantine")
    expired = F.col("landed_at") < F.lit(as_of) - F.make_interval(days=F.lit(keep_days))
    report = stored(
        rows.groupBy("invalid_reason").agg(
            F.count("*").alias("rows_before"), F.count_if(expired).alias("expired_rows"),
            F.count_if(~expired).alias("rows_left"), F.min(F.when(~expired, F.col("landed_at"))).alias("oldest_left"),
        ),
        f"{stage}/report",
    )
    days = [r.landed_on for r in rows.where(expired).select("landed_on").distinct().collect()]
    if days:
        left = stored(rows.where(F.col("landed_on").isin(days) & ~expired), f"{stage}/left")
        sinks.write_parquet(left, path, partition_by=["landed_on"], dynamic=True)
        kept = {r.landed_on for r in left.select("landed_on").distinct().collect()}
        for day in set(days) - kept:
            sinks.write_parquet(left.drop("landed_on").limit(0), f"{path}/landed_on={day}")
        spark.catalog.refreshByPath(path)
    return report
