"""Keep the gold hourly market current as files land.

Each micro-batch parses its new files once and appends their point rows to
the silver point store (partitioned by zone, UTC date and batch, replaced per
batch on a re-run). It then recomputes the gold rows of just the zone-days
the batch touched, from all points of those zone-days, and replaces those
gold partitions. A price only ever joins generation of its own instant, so
a zone-day's gold rows depend on that zone-day's points alone; late
generation updates the price rows it belongs to.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ampgrid import schemas
from ampgrid.functions import utc_date
from ampgrid.operators import documents, gold
from ampgrid.operators.files import late_landed_files
from ampgrid.plans.bronze import parsed_points
from ampgrid.session import new_run_folder, use_utc
from ampgrid.sources.tables import market_files
from ampgrid.streaming.common import read_or_empty, run_until_caught_up, table_stream, write_batch

PARTS = ["country", "date"]
_BATCH = [T.StructField("date", T.DateType()), T.StructField("batch_id", T.LongType())]


def stored_points(spark: SparkSession, work: str, feed: str) -> DataFrame:
    """Points of a feed stored by all batches so far; none before the first."""
    schema = schemas.PRICES if feed == "prices" else schemas.GENERATION
    return read_or_empty(spark, f"{work}/points/{feed}", T.StructType([*schema, *_BATCH]))


def store_points(files: DataFrame, batch_id: int, work: str) -> DataFrame:
    """Parse a batch of files into the point store; returns the zone-days they touch."""
    spark = files.sparkSession
    judged_files = documents.judged_files(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        errors = documents.file_parse_errors(judged_files).withColumn("batch_id", F.lit(batch_id))
        write_batch(errors, f"{work}/errors", ["batch_id"])
        judged = documents.explode_judged(judged_files)
        for feed in ("prices", "generation"):
            pts = parsed_points(judged, feed).withColumn("date", utc_date("datetime_utc"))
            write_batch(pts.withColumn("batch_id", F.lit(batch_id)), f"{work}/points/{feed}", [*PARTS, "batch_id"], many_parts=True)
    finally:
        judged_files.unpersist()
    touched = [stored_points(spark, work, feed).where(F.col("batch_id") == batch_id).select(*PARTS) for feed in ("prices", "generation")]
    return touched[0].union(touched[1]).distinct()


def rebuild_days(days: DataFrame, work: str) -> None:
    """Replace the gold rows of the given zone-days by those that follow from all
    stored points. Days without any row now are emptied; other days keep their files."""
    spark = days.sparkSession

    def points_of(feed: str) -> DataFrame:
        return stored_points(spark, work, feed).join(days, PARTS, "left_semi").drop("batch_id")

    prices = points_of("prices").select("country", "datetime_utc", "price_eur_mwh").distinct()
    generation = points_of("generation").drop("date").distinct()
    hourly = gold.hourly_market(prices, gold.generation_mix(generation)).withColumn("date", utc_date("datetime_utc"))
    stored = gold_by_day(spark, work)
    priced = stored_points(spark, work, "prices").select(*PARTS).distinct()
    emptied = stored.select(*PARTS).distinct().join(days, PARTS, "left_semi").join(priced, PARTS, "left_anti").collect()
    write_batch(hourly, f"{work}/gold/hourly_market", PARTS, many_parts=True)
    for r in emptied:
        nothing = spark.createDataFrame([], schemas.HOURLY_MARKET).drop("country")
        nothing.write.mode("overwrite").parquet(f"{work}/gold/hourly_market/country={r.country}/date={r.date}")


def gold_by_day(spark: SparkSession, work: str) -> DataFrame:
    """The stored gold table with its ``date`` partitions."""
    return read_or_empty(spark, f"{work}/gold/hourly_market", T.StructType([*schemas.HOURLY_MARKET, _BATCH[0]]))


def update_batch(files: DataFrame, batch_id: int, work: str) -> None:
    affected = store_points(files, batch_id, work)
    if affected.take(1):
        rebuild_days(affected, work)


def streaming_hourly_market(files_stream: DataFrame, work: str) -> None:
    query = (
        files_stream.writeStream.option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(lambda df, batch_id: update_batch(df, batch_id, work))
        .trigger(availableNow=True).start()
    )
    run_until_caught_up(query)


def current_hourly_market(spark: SparkSession, work: str) -> DataFrame:
    return read_or_empty(spark, f"{work}/gold/hourly_market", schemas.HOURLY_MARKET).select(
        *schemas.HOURLY_MARKET.names
    )


def run_streaming_hourly_market(spark: SparkSession, tables_dir: str, work: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Stream landed files into a continuously updated gold hourly market."""
    use_utc(spark)
    work = work or new_run_folder(spark, "streaming-hourly")
    stream = table_stream(spark, f"{tables_dir.rstrip('/')}/market_files.parquet", schemas.MARKET_FILES,
                          files_per_batch)
    streaming_hourly_market(stream, work)
    return current_hourly_market(spark, work)


def run_hourly_market_by_day(spark: SparkSession, tables_dir: str, zone_days: list | None = None,
                             work: str | None = None) -> DataFrame:
    """Build gold from the files that landed in time, then refresh chosen zone-days
    from all files; returns the whole table with what was ``rebuilt``.

    ``zone_days`` lists (zone, UTC date) pairs, by default all that late files touch.
    """
    use_utc(spark)
    work = work or new_run_folder(spark, "hourly-by-day")
    landed = market_files(spark, tables_dir)
    late = late_landed_files(landed).select("path")
    update_batch(landed.join(late, "path", "left_anti"), 0, work)
    days = store_points(landed.join(late, "path", "left_semi"), 1, work)
    if zone_days is not None:
        days = spark.createDataFrame(zone_days, T.StructType([schemas.HOURLY_MARKET["country"], _BATCH[0]])).distinct()
    if days.take(1):
        rebuild_days(days, work)
    rebuilt = gold_by_day(spark, work).join(days.withColumn("rebuilt", F.lit(True)), PARTS, "left")
    first, *rest = schemas.HOURLY_MARKET.names
    return rebuilt.select(first, "date", *rest, F.coalesce("rebuilt", F.lit(False)).alias("rebuilt"))
