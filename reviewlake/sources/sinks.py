"""Writers: Parquet layers, single-file CSV exports, JSON records, history.

Modes are explicit at every call: a full rebuild overwrites statically, an
incremental refresh replaces only the partitions it carries (dynamic
partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    dynamic: bool = False,
    rebalance: bool = True,
) -> None:
    """Snappy Parquet.  With ``partition_by`` the rows are first rebalanced
    on the partition columns, so each partition is written by few tasks (AQE
    splits a large one) instead of every task writing a small file into
    every partition.  Input already laid out by those columns (read from a
    table partitioned the same way) can skip it with ``rebalance=False``."""
    writer_df = df.hint("rebalance", *partition_by) if partition_by and rebalance else df
    writer = writer_df.write.mode(mode).option("compression", "snappy")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# CSV readers and writers otherwise trim white space and control characters.
KEEP_SPACE = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_single_csv(df: DataFrame, path: str) -> None:
    """A small result (a histogram, a capped sample) as one CSV file with a
    header, keeping the DataFrame's order and the values as they are.  Not for
    large tables."""
    df.coalesce(1).write.mode("overwrite").options(header=True, **KEEP_SPACE).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Records as JSON Lines.  ``single_file`` is for reports bounded to a
    few rows (a metrics row, a confusion matrix); record sets that grow with
    the data (manifests, per-delivery reports) keep their partitioning."""
    (df.coalesce(1) if single_file else df).write.mode(mode).json(path)


# A job record: one per run of a job.
JOB_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("job_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.StringType()),
        T.StructField("finished_at", T.StringType()),
        T.StructField("input_rows", T.LongType()),
        T.StructField("output_rows", T.LongType()),
        T.StructField("rejected_rows", T.LongType()),
        T.StructField("duplicates_removed", T.LongType()),
        T.StructField("duplicate_keys", T.LongType()),
        T.StructField("error_message", T.StringType()),
    ]
)


def append_records(spark: SparkSession, records: list[dict], schema: T.StructType, path: str) -> None:
    """Append a few driver-side records (job events) to a JSON Lines history."""
    rows = [tuple(r.get(f.name) for f in schema.fields) for r in records]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").json(path)


def read_records(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """A JSON Lines history read back as a table with its declared schema."""
    return spark.read.schema(schema).json(path)
