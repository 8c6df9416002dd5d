"""Hourly event-time windows of price statistics over appended price rows.

Windows close once the watermark (the latest delivery instant seen minus the
lateness allowance) passes their end; rows arriving later than that are
dropped by the watermark, as in any append-mode windowed aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampgrid import schemas
from ampgrid.session import new_run_folder, use_utc
from ampgrid.streaming.common import read_or_empty, run_until_caught_up, table_stream


def price_window_stats(prices: DataFrame, lateness: str = "2 hours", window: str = "1 hour") -> DataFrame:
    return (
        prices.where(F.col("datetime_utc").isNotNull())
        .withWatermark("datetime_utc", lateness)
        .groupBy("country", F.window("datetime_utc", window).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_points"),
            F.avg("price_eur_mwh").alias("avg_price"),
            F.min("price_eur_mwh").alias("min_price"),
            F.max("price_eur_mwh").alias("max_price"),
        )
        .select("country", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "n_points", "avg_price", "min_price", "max_price")
    )


def run_streaming_price_window_stats(spark: SparkSession, tables_dir: str, work: str | None = None,
                                     lateness: str = "2 hours") -> DataFrame:
    """Closed hourly windows after streaming the whole price history once.

    The files of a stored history are in no order of time, so they are read as one
    batch: read one by one, the latest would make the others' rows late."""
    use_utc(spark)
    work = work or new_run_folder(spark, "price-windows")
    stream = table_stream(spark, f"{tables_dir.rstrip('/')}/price_points.parquet", schemas.PRICE_POINTS)
    stats = price_window_stats(stream, lateness)
    query = (
        stats.writeStream.outputMode("append").format("parquet")
        .option("path", f"{work}/windows").option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True).start()
    )
    run_until_caught_up(query)
    return read_or_empty(spark, f"{work}/windows", stats.schema)
