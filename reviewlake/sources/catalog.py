"""Registering the review layers in the catalog.

Bronze is an external JSON table over the landed folder (the files stay when
the table is dropped); silver is a Parquet table partitioned by year and
month.  Partitions are discovered after silver is written, so months a run
adds become visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.schemas import BRONZE_SCHEMA, SILVER_PARTITION_COLUMNS, SILVER_SCHEMA, ddl
from reviewlake.sources.tables import parquet_exists

DATABASE = "ecommerce_reviews"
RAW_TABLE = "raw_reviews"
SILVER_TABLE = "cleaned_reviews"


def _quote(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str = DATABASE, location: str | None = None) -> None:
    where = f" LOCATION {_quote(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")


def create_raw_table(spark: SparkSession, landed_dir: str, database: str = DATABASE, table: str = RAW_TABLE) -> str:
    """Drop and recreate the external JSON table over the landed folder.
    Landed files sit in one folder per source file; the table reads them
    all without turning the folders into a column."""
    name = f"{database}.{table}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({ddl(BRONZE_SCHEMA)}) USING json "
        f"OPTIONS (recursiveFileLookup 'true', lineSep '\\n') LOCATION {_quote(landed_dir)}"
    )
    return name


def create_silver_table(
    spark: SparkSession, silver_dir: str, database: str = DATABASE, table: str = SILVER_TABLE, discover: bool = True
) -> str:
    """Create the partitioned silver table if absent and, with ``discover``
    and silver already written, discover its partitions.  A run that
    registers before writing discovers them after the write instead."""
    name = f"{database}.{table}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl(SILVER_SCHEMA)}) USING parquet "
        f"PARTITIONED BY ({', '.join(SILVER_PARTITION_COLUMNS)}) LOCATION {_quote(silver_dir)}"
    )
    if discover and parquet_exists(spark, silver_dir):
        refresh_partitions(spark, name)
    return name


def refresh_partitions(spark: SparkSession, table: str) -> None:
    """Make partitions written since the last look visible."""
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def describe_columns(spark: SparkSession, tables: list[str]) -> DataFrame:
    """(table_name, position, column_name, data_type, is_partition) for each
    column of the tables, from catalog metadata."""
    rows = []
    for qualified in tables:
        table = qualified.rpartition(".")[2]
        for pos, col in enumerate(spark.catalog.listColumns(qualified), start=1):
            rows.append((table, pos, col.name, col.dataType.lower(), bool(col.isPartition)))
    schema = "table_name STRING, position INT, column_name STRING, data_type STRING, is_partition BOOLEAN"
    return spark.createDataFrame(rows, schema)


def register_tables(
    spark: SparkSession, landed_dir: str, silver_dir: str, database: str = DATABASE, database_dir: str | None = None
) -> DataFrame:
    """Create the database, recreate the raw table, create the silver table
    and list the columns of both."""
    create_database(spark, database, database_dir)
    raw = create_raw_table(spark, landed_dir, database)
    silver = create_silver_table(spark, silver_dir, database)
    return describe_columns(spark, [raw, silver])


def list_tables(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """(database, table_name, is_temporary) for the tables of ``database``."""
    rows = [(database, t.name, bool(t.isTemporary)) for t in spark.catalog.listTables(database)]
    return spark.createDataFrame(rows, "database STRING, table_name STRING, is_temporary BOOLEAN")


def register_views(spark: SparkSession, **layers: DataFrame) -> list[str]:
    """Expose DataFrames as temporary views for SQL, e.g.
    ``register_views(spark, raw_reviews=bronze, cleaned_reviews=silver)``;
    ``spark.sql`` over them gives the same plans as the DataFrame API."""
    for name, df in layers.items():
        df.createOrReplaceTempView(name)
    return list(layers)
