"""Streaming jobs: the state after all files equals a single batch run,
whatever the batch boundaries, and a restart resumes where it stopped."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from ampgrid import schemas
from ampgrid.sources import tables
from ampgrid.streaming import file_ingest, hourly_market, landing_monitor, price_windows
from ampgrid.streaming.common import table_stream
from tests.compare import assert_same_rows, rows_of_spark


def _arrivals(spark, df, folder, order_col, n_files):
    """Write the rows as ``n_files`` Parquet files in arrival order, and
    return the file names in that order."""
    ties = "path" if "path" in df.columns else order_col
    ranked = df.withColumn("_slot", F.ntile(n_files).over(Window.orderBy(order_col, ties)))
    names = []
    for i in range(1, n_files + 1):
        name = f"part-{i:03d}"
        ranked.where(F.col("_slot") == i).drop("_slot").coalesce(1).write.parquet(os.path.join(folder, "all", name))
        names.append(name)
    return names


def _stage(folder, names, upto):
    """Expose the first ``upto`` arrival files in the stream's source folder."""
    src = os.path.join(folder, "landing")
    os.makedirs(src, exist_ok=True)
    for name in names[:upto]:
        target = os.path.join(src, f"{name}.parquet")
        if not os.path.exists(target):
            part = [f for f in os.listdir(os.path.join(folder, "all", name)) if f.endswith(".parquet")][0]
            os.link(os.path.join(folder, "all", name, part), target)
            stamp = 1_700_000_000 + 60 * names.index(name)
            os.utime(target, (stamp, stamp))  # arrival order
    return src


def test_incremental_ingest_equals_batch_and_resumes(spark, sf0001, scratch):
    files = tables.market_files(spark, sf0001)
    names = _arrivals(spark, files, scratch, "modification_time", 4)
    work = os.path.join(scratch, "work")
    src = _stage(scratch, names, 2)
    file_ingest.incremental_file_ingest(table_stream(spark, src, schemas.MARKET_FILES, 1), work)
    src = _stage(scratch, names, 4)
    file_ingest.incremental_file_ingest(table_stream(spark, src, schemas.MARKET_FILES, 1), work)
    got = file_ingest.merged_silver(spark, work)
    want = file_ingest.latest_by_key(file_ingest.file_points(files)).select(*file_ingest.KEY, "value", "path")
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))
    batches = {r.batch_id for r in spark.read.parquet(os.path.join(work, "deltas")).select("batch_id").distinct().collect()}
    assert len(batches) == 4


def test_price_windows_close_and_match_batch(spark, sf0001, scratch):
    got = price_windows.run_streaming_price_window_stats(spark, sf0001, os.path.join(scratch, "w"))
    prices = tables.price_points(spark, sf0001).where(F.col("datetime_utc").isNotNull())
    batch = prices.groupBy("country", F.window("datetime_utc", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_points"), F.avg("price_eur_mwh").alias("avg_price"))
    emitted = got.select("country", "window_start", "n_points", "avg_price")
    expected = batch.select("country", F.col("w.start").alias("window_start"), "n_points", "avg_price")
    # Every emitted window is a closed one with the batch statistics.
    assert emitted.count() > 0
    assert emitted.subtract(expected).count() == 0


def test_price_windows_drop_rows_later_than_the_watermark(spark, scratch):
    import datetime as dt

    # Made-up price rows arriving in four files. The third advances past the
    # watermark so the 08:00 window is emitted; the fourth then brings a row
    # for that closed window, which must be dropped. (A late row arriving in
    # the same micro-batch that closes its window may still be counted.)
    def t(h, m=0):
        return dt.datetime(2025, 6, 1, h, m)

    arrivals = [
        [("ZZ", t(8, 15), 10.0), ("ZZ", t(8, 45), 20.0), ("ZZ", t(9, 30), 30.0)],
        [("ZZ", t(12, 15), 40.0), ("ZZ", t(13, 10), 50.0)],
        [("ZZ", t(11, 30), 60.0)],
        [("ZZ", t(8, 30), 999.0)],
    ]
    src = os.path.join(scratch, "prices")
    for i, rows in enumerate(arrivals):
        df = spark.createDataFrame(
            [(c, ts, p, "PT15M", ts, "f") for c, ts, p in rows], schemas.PRICE_POINTS)
        df.coalesce(1).write.parquet(os.path.join(scratch, f"part{i}"))
        part = [f for f in os.listdir(os.path.join(scratch, f"part{i}")) if f.endswith(".parquet")][0]
        os.makedirs(src, exist_ok=True)
        target = os.path.join(src, f"{i:03d}.parquet")
        os.link(os.path.join(scratch, f"part{i}", part), target)
        os.utime(target, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))  # arrival order
    out = os.path.join(scratch, "out")
    stream = table_stream(spark, src, schemas.PRICE_POINTS, 1)
    query = (price_windows.price_window_stats(stream, "2 hours").writeStream.outputMode("append").format("parquet")
             .option("path", out).option("checkpointLocation", os.path.join(scratch, "ckpt"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    got = {r.window_start: (r.n_points, r.avg_price) for r in spark.read.parquet(out).collect()}
    assert got[t(8)] == (2, 15.0)          # the late 999 row is dropped
    assert got[t(9)] == (1, 30.0)
    # Windows ending after the watermark (latest instant 13:10 minus 2 hours)
    # are still open and not emitted.
    assert set(got) == {t(8), t(9)}


def test_compaction_keeps_the_merged_state(spark, sf0001, scratch):
    files = tables.market_files(spark, sf0001)
    names = _arrivals(spark, files, scratch, "modification_time", 4)
    work = os.path.join(scratch, "work")
    src = _stage(scratch, names, 2)
    file_ingest.incremental_file_ingest(table_stream(spark, src, schemas.MARKET_FILES, 1), work)
    upto = file_ingest.compact(spark, work)
    assert upto == 1 and file_ingest._compacted_upto(spark, work) == 1
    src = _stage(scratch, names, 4)
    file_ingest.incremental_file_ingest(table_stream(spark, src, schemas.MARKET_FILES, 1), work)
    got = file_ingest.merged_silver(spark, work)
    want = file_ingest.latest_by_key(file_ingest.file_points(files)).select(*file_ingest.KEY, "value", "path")
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))
    assert file_ingest.compact(spark, work) == 3 and file_ingest._compacted_upto(spark, work) == 3
    assert_same_rows(rows_of_spark(file_ingest.merged_silver(spark, work)), rows_of_spark(want))


def _dealt_tables(spark, tables_dir, folder, names, n_files=3):
    """Copies of tables stored as folders of several files, rows dealt over them."""
    for name in names:
        rows = spark.read.parquet(f"{tables_dir}/{name}.parquet")
        rows.repartition(n_files, rows.columns[0], rows.columns[1]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch):
    dealt = _dealt_tables(spark, sf0001, os.path.join(scratch, "dealt"), ["fetch_log", "market_files"])
    for run in (landing_monitor.run_streaming_landing_monitor, file_ingest.run_incremental_file_ingest,
                hourly_market.run_streaming_hourly_market):
        got = rows_of_spark(run(spark, dealt))
        assert got
        assert_same_rows(got, rows_of_spark(run(spark, sf0001)))


def test_price_windows_lose_no_rows_of_a_table_in_several_files(spark, sf0001, scratch):
    prices = spark.read.parquet(f"{sf0001}/price_points.parquet")
    newest_first = prices.repartitionByRange(3, F.col("datetime_utc").desc())
    newest_first.write.parquet(os.path.join(scratch, "dealt", "price_points.parquet"))
    columns = ["country", "window_start", "window_end", "n_points", "min_price", "max_price"]
    got = price_windows.run_streaming_price_window_stats(spark, os.path.join(scratch, "dealt")).select(*columns)
    want = price_windows.run_streaming_price_window_stats(spark, sf0001).select(*columns)
    assert got.count() > 0
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))
