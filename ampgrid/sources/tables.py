"""Input tables and stored tables, always read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ampgrid import schemas


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema, columns in schema order.

    A partition column written by ``partitionBy`` reads back last; the select
    restores the declared order.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _input(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return read_table(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", schema)


def price_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed price points appended to the history, with lineage columns."""
    return _input(spark, tables_dir, "price_points", schemas.PRICE_POINTS)


def generation_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed generation points appended to the history, with lineage columns."""
    return _input(spark, tables_dir, "generation_points", schemas.GENERATION_POINTS)


def market_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing of landed raw files with their bytes."""
    return _input(spark, tables_dir, "market_files", schemas.MARKET_FILES)


def fetch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider fetch attempts with their response payloads."""
    return _input(spark, tables_dir, "fetch_log", schemas.FETCH_LOG)


def rebalance_enabled(spark: SparkSession) -> bool:
    """Rebalancing needs adaptive execution to split large partitions; without
    it the hint would be a plain repartition by the key."""
    return str(spark.conf.get("spark.sql.adaptive.enabled", "true")).lower() == "true"


def write_table(df: DataFrame, path: str, partition_by: str | tuple[str, ...] | None = "country", fmt: str = "parquet",
                dealt: bool = False) -> None:
    """Replace a whole table. Partitioned by zone unless ``partition_by`` names
    other columns or is None.

    A partitioned write is rebalanced first: rows are grouped by zone, and
    adaptive execution splits a large zone over several tasks and merges
    small ones, so each task writes files of one zone at the advisory size
    instead of every task writing a small file for every zone. (A plain
    repartition by zone would funnel a large zone through a single task, so
    without adaptive execution the rows are written where they are.) Rows that are
    ``dealt`` out by zone and time already are written where they are, too.
    """
    parts = (partition_by,) if isinstance(partition_by, str) else partition_by or ()
    if parts and not dealt and rebalance_enabled(df.sparkSession):
        df = df.hint("rebalance", *parts)
    writer = df.write.mode("overwrite").format(fmt)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.save(path)


def write_and_reload(df: DataFrame, path: str, schema: T.StructType, partition_by: str | None = "country") -> DataFrame:
    """Write a table, then return it read back: later steps start from the
    stored files instead of recomputing the lineage."""
    write_table(df, path, partition_by)
    return read_table(df.sparkSession, path, schema)
