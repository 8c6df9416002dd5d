"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ampgrid.schemas import MARKET_FILES
from ampgrid.sources.tables import rebalance_enabled


def table_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files appearing at ``path``: a folder, whatever its
    name, or a single ``<folder>/<name>.parquet`` file (then only that name is read)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        path = f"{path[:-1]}[{path[-1]}]"  # a stream takes a single file only by a pattern; this one fits folders too
    return reader.parquet(path)


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, path: str, partition_by: list[str], many_parts: bool = False) -> None:
    """Replace only the partitions present in ``df`` (a re-run of a batch
    rewrites the same partitions with the same rows).

    With ``many_parts``, each of them small, the time goes into files, not bytes:
    partitions are dealt over all tasks instead of filling few tasks to a size.
    """
    if many_parts:
        df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by)
    elif rebalance_enabled(df.sparkSession):
        df = df.hint("rebalance", *partition_by)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def landed_files_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of newly landed ``.xml``/``.zip`` files under ``<root>/bronze/entsoe``
    read with the binary file source, shaped like the landed-file listing
    (path relative to ``root``). A file already seen by the checkpoint is not
    read again, even when it is rewritten in place."""
    base = f"{root.rstrip('/')}/bronze/entsoe"
    binary_schema = T.StructType([
        T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
    ])
    reader = (
        spark.readStream.format("binaryFile").schema(binary_schema).option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.{xml,zip}")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.load(base)
    prefix = f"{root.rstrip('/')}/"
    rel = F.regexp_replace(F.col("path"), r"^file:", "")
    rel = F.when(F.instr(rel, prefix) > 0, F.substring_index(rel, prefix, -1)).otherwise(F.col("path"))
    return stream.select(
        rel.alias("path"), F.col("modificationTime").alias("modification_time"), "length", "content"
    ).select(*[F.col(f.name).cast(f.dataType) for f in MARKET_FILES.fields])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table that batches write to, or an empty one while none had rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
