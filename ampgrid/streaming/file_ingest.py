"""Incremental bronze-to-silver: parse only newly landed files and merge their
points into silver by key.

Progress lives in the stream checkpoint, so a restarted job neither re-reads
processed files nor skips new ones. Each micro-batch writes the per-key
winners of its own files as one delta partition (``batch_id=N``), replacing
that partition on a re-run, so re-running a batch leaves silver unchanged.
The merged table is the latest-wins merge of all deltas (or of the newest
compacted state and the deltas after it): per key, the value
from the file with the latest modification time (then the greatest path,
then the greatest value). That merge is associative and order-free, so the
result does not depend on how files fall into batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampgrid import schemas
from ampgrid.operators import documents
from ampgrid.session import new_run_folder, use_utc
from ampgrid.streaming.common import read_or_empty, run_until_caught_up, table_stream, write_batch

KEY = ["feed", "country", "datetime_utc", "psr_type"]
_DELTA = (
    "feed string, country string, datetime_utc timestamp, psr_type string, value double, path string, "
    "modification_time timestamp, batch_id bigint"
)


def file_points(files: DataFrame, judged_files: DataFrame | None = None) -> DataFrame:
    """Point rows of both feeds under each feed's parse rules, before
    deduplication, with the winning order (modification_time, path)."""
    judged_files = documents.judged_files(files) if judged_files is None else judged_files
    judged = documents.explode_judged(judged_files)
    return documents.document_points(judged, keep_all_series=False, carry=("modification_time",)).select(
        "feed", "country", "datetime_utc", F.col("psr_code").alias("psr_type"), "value", "path", "modification_time",
    )


def latest_by_key(points: DataFrame) -> DataFrame:
    """Per key, the value of the latest file (then greatest path, then value)."""
    w = points.groupBy(*KEY).agg(F.max(F.struct("modification_time", "path", "value")).alias("w"))
    return w.select(*KEY, F.col("w.value").alias("value"), F.col("w.path").alias("path"),
                    F.col("w.modification_time").alias("modification_time"))


def ingest_batch(files: DataFrame, batch_id: int, work: str) -> None:
    judged = documents.judged_files(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        errors = documents.file_parse_errors(judged).withColumn("batch_id", F.lit(batch_id))
        write_batch(errors, f"{work}/errors", ["batch_id"])
        delta = latest_by_key(file_points(files, judged)).withColumn("batch_id", F.lit(batch_id))
        write_batch(delta, f"{work}/deltas", ["batch_id"])
    finally:
        judged.unpersist()


def _deltas(spark: SparkSession, work: str) -> DataFrame:
    return read_or_empty(spark, f"{work}/deltas", _DELTA)


def _compacted_upto(spark: SparkSession, work: str) -> int | None:
    """The latest batch id covered by a stored compacted state, if any.

    Compacted states are partitions ``compacted/upto=<id>``; a write that
    failed leaves no committed files, so only complete states are found.
    """
    try:
        found = spark.read.parquet(f"{work}/compacted").agg(F.max("upto")).collect()[0][0]
    except AnalysisException:
        return None
    return None if found is None else int(found)


def merged_silver(spark: SparkSession, work: str) -> DataFrame:
    """The merged silver state: latest-wins over the newest compacted state
    and the deltas of later batches (older delta partitions are pruned)."""
    upto = _compacted_upto(spark, work)
    deltas = _deltas(spark, work)
    if upto is not None:
        base = spark.read.parquet(f"{work}/compacted/upto={upto}")
        deltas = deltas.where(F.col("batch_id") > upto).drop("batch_id").unionByName(base)
    else:
        deltas = deltas.drop("batch_id")
    return latest_by_key(deltas).select(*KEY, "value", "path")


def compact(spark: SparkSession, work: str) -> int:
    """Store the merged state of all batches so far under ``compacted/upto=<id>``
    (a new folder; nothing is removed) and return that batch id. Later reads
    start from it and only merge newer deltas."""
    latest = _deltas(spark, work).agg(F.max("batch_id")).collect()[0][0]
    if latest is None:
        return -1
    state = latest_by_key(
        _deltas(spark, work).where(F.col("batch_id") <= latest).drop("batch_id")
    )
    if _compacted_upto(spark, work) == latest:
        return latest
    state.write.mode("overwrite").parquet(f"{work}/compacted/upto={latest}")
    return latest


def incremental_file_ingest(files_stream: DataFrame, work: str) -> None:
    """Process every file not yet seen by the checkpoint under ``work``."""
    query = (
        files_stream.writeStream.option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, work))
        .trigger(availableNow=True).start()
    )
    run_until_caught_up(query)


def run_incremental_file_ingest(spark: SparkSession, tables_dir: str, work: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Stream landed files into keyed latest-wins silver; returns the merged state."""
    use_utc(spark)
    work = work or new_run_folder(spark, "file-ingest")
    stream = table_stream(spark, f"{tables_dir.rstrip('/')}/market_files.parquet", schemas.MARKET_FILES,
                          files_per_batch)
    incremental_file_ingest(stream, work)
    return merged_silver(spark, work)
