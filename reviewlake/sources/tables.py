"""Reading the review tables of a dataset folder.

A dataset folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Bronze is projected onto the declared schema on read, so later steps see the
declared column order and types whatever the file carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.schemas import BRONZE_SCHEMA, conform


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A catalog table (``folder`` empty) or the Parquet table of a folder."""
    if not folder:
        return spark.table(name)
    return spark.read.parquet(table_path(folder, name))


def read_bronze(spark: SparkSession, folder: str, name: str = "bronze_reviews") -> DataFrame:
    """Bronze reviews with the declared ten-column schema."""
    return conform(read_table(spark, folder, name), BRONZE_SCHEMA)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` as Parquet and read back.

    This cuts the lineage: a lost executor costs a re-read of shared files,
    not a second run of everything before.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parquet_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet dataset has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return False
        raise
