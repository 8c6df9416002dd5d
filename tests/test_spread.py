"""Work is dealt out evenly, and rows are shuffled no more often than needed."""

import os

from pyspark.sql import functions as F

from ampgrid.functions import month_start
from ampgrid.operators import documents, history, silver
from ampgrid.plans.context import MarketTables
from ampgrid.sources import tables
from ampgrid.streaming.common import write_batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_files_are_parsed_by_all_tasks(spark, sf0001):
    judged = documents.judged_files(tables.market_files(spark, sf0001))
    tasks = judged.select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > 2


def test_merge_shuffles_rows_once_for_merging_and_storing(spark, sf0001):
    rows = tables.price_points(spark, sf0001)
    merged = silver.merged_with_changes(rows.limit(0), rows, silver.PRICE_KEY, "price_eur_mwh")
    assert _plan(merged).count("Exchange hashpartitioning") == 1
    assert merged.where(~F.col("month").eqNullSafe(month_start("datetime_utc"))).count() == 0


def test_small_partitions_are_written_by_several_tasks(spark, scratch):
    rows = spark.range(400).select(F.col("id"), (F.col("id") % 40).alias("part"))
    write_batch(rows, f"{scratch}/parts", ["part"], many_parts=True)
    files = [f for _, _, names in os.walk(f"{scratch}/parts") for f in names if f.endswith(".parquet")]
    assert len(files) == 40 and len({f[:10] for f in files}) > 1
    assert spark.read.parquet(f"{scratch}/parts").count() == 400


def test_stored_silver_takes_one_shuffle_by_month(spark, sf0001, scratch, monkeypatch):
    written = {}
    monkeypatch.setattr(tables, "write_table", lambda rows, path, *a, _write=tables.write_table, **k: (written.update({path.removeprefix(scratch): (rows, k)}), _write(rows, path, *a, **k)))
    MarketTables(spark, sf0001).store(scratch)
    for name, derive, points in (
        ("/silver/prices", silver.silver_prices, tables.price_points), ("/silver/prices_latest", silver.latest_prices, tables.price_points),
        ("/silver/generation", silver.silver_generation, tables.generation_points), ("/silver/generation_latest", silver.latest_generation, tables.generation_points),
    ):
        rows, how = written[name]
        assert how == {"dealt": True} and _plan(rows).count("Exchange") == 1
        expected = derive(points(spark, sf0001))
        assert rows.columns == expected.columns
        assert rows.exceptAll(expected).count() == expected.exceptAll(rows).count() == 0


def test_points_are_dealt_out_before_files_are_compared(spark):
    # Made-up points of one file, of which one was loaded with another value.
    held = spark.range(100).selectExpr("'prices' feed", "'a' path", "'NL' country", "timestamp_seconds(id) datetime_utc", "string(null) psr_type", "double(id) value")
    loaded = held.withColumn("value", F.when(F.col("value") == 7, -1.0).otherwise(F.col("value")))
    accepted = spark.createDataFrame([("prices", "a")], "feed string, path string")
    got = history.reconciled_files(held, loaded.unionByName(loaded), accepted, accepted)
    deepest = [line for line in _plan(got).split("\n") if "Exchange" in line and "REPARTITION_BY_NUM" in line]
    assert len(deepest) == 1 and "datetime_utc" in deepest[0]
    assert [(r.n_file, r.n_loaded, r.n_equal, r.status) for r in got.collect()] == [(100, 100, 99, "differs")]
