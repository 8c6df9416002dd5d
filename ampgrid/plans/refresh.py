"""Incremental refresh of a lake whose tables are published together.

Silver keeps the latest value of each key, partitioned by zone and month. New
deliveries are merged into the months they touch; all other months keep their files.
Gold and facts are far smaller, so they are partitioned by month alone and follow for
whole months: their folders don't multiply with the zones. See
``ampgrid.sources.snapshots`` for how readers see a whole refresh or none of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ampgrid import schemas
from ampgrid.functions import month_start, trim_code
from ampgrid.operators import documents, fetches, files, gold, marts, silver
from ampgrid.operators.silver import GENERATION_KEY, PRICE_KEY
from ampgrid.plans.bronze import parsed_points
from ampgrid.plans.context import MarketTables
from ampgrid.plans.ingest import land_fetched_payloads
from ampgrid.plans.jobs import report, report_count
from ampgrid.session import new_run_folder
from ampgrid.sources.snapshots import MONTH, Snapshots, partitions

FEEDS = {"prices": (PRICE_KEY, "price_eur_mwh"), "generation": (GENERATION_KEY, "quantity_mw")}
_MONTH = T.StructField("month", T.DateType())
_CHANGE = T.StructField("change", T.StringType())
SILVER = {
    "prices": T.StructType([*schemas.LATEST_PRICES, _CHANGE, _MONTH]),
    "generation": T.StructType([*schemas.LATEST_GENERATION, _CHANGE, _MONTH]),
}
GOLD = {
    "hourly_market": T.StructType([*schemas.HOURLY_MARKET, _MONTH]),
    "daily_summary": T.StructType([*schemas.DAILY_SUMMARY, _MONTH]),
    "fct_hourly_market": T.StructType([*schemas.FCT_HOURLY_MARKET, _MONTH]),
    "fct_daily_summary": T.StructType([*schemas.FCT_DAILY_SUMMARY, _MONTH]),
}
DIMENSIONS = {"dim_country": schemas.DIM_COUNTRY, "dim_date": schemas.DIM_DATE}
MERGED_FILES = T.StructType([f for f in schemas.MARKET_FILES if f.name != "content"])
MERGED_UNTIL = T.StructType([T.StructField("feed", T.StringType()), T.StructField("loaded_at", T.TimestampType())])


def merge_deliveries(lake: Snapshots, feed: str, rows: DataFrame) -> list[str]:
    """Merge point rows with their ``loaded_at`` into a feed's silver table and return
    the zone-months they touch; no other one is read or written. Merging rows again,
    or in another order, gives the same table."""
    keys, value = FEEDS[feed]
    if feed == "generation":
        rows = rows.withColumn("psr_type", trim_code("psr_type"))
    rows = rows.where(F.col("datetime_utc").isNotNull())
    known = bool(lake.folders.get(feed))
    touched = partitions(rows.select("country", month_start("datetime_utc").alias("month"))) if known else []
    if known and not touched:
        return []
    merged = silver.merged_with_changes(lake.read(feed, SILVER[feed], touched), rows, keys, value)
    if feed == "generation":
        merged = silver.label_production_types(merged)
    lake.write_months(feed, merged.select(*SILVER[feed].names), partitioned=True)
    return touched if known else lake.changed(feed)


def merge_history(lake: Snapshots, points: dict[str, DataFrame]) -> None:
    """Merge the rows appended to the point tables since the last refresh.

    Rows loaded at the very time that the last one reached may be new, so they are
    merged again.
    """
    until = {r.feed: r.loaded_at for r in lake.read("merged_until", MERGED_UNTIL).collect()}
    for feed, rows in points.items():
        if feed in until:
            rows = rows.where(F.col("loaded_at") >= F.lit(until[feed]))
        merge_deliveries(lake, feed, rows)
    reached = [rows.agg(F.max("loaded_at").alias("loaded_at")).select(F.lit(feed).alias("feed"), "loaded_at") for feed, rows in points.items()]
    lake.write("merged_until", reduce(DataFrame.unionByName, reached).where("loaded_at is not null").coalesce(1))


def merge_files(lake: Snapshots, landed: DataFrame) -> dict[str, DataFrame]:
    """Merge the points of landed files that no earlier refresh has merged.

    A file counts as delivered at its ``modification_time``; written again, it is
    a new one. Its errors are recorded and stop nothing. Returns, for each feed, the
    silver rows of the months that the files touch, with their ``change``.
    """
    identity = MERGED_FILES.names
    accepted = files.accepted_files(landed).select(*identity)
    known = lake.read("merged_files", MERGED_FILES)
    fresh = lake.append("merged_files", accepted.join(known, identity, "left_anti").distinct())
    judged = documents.judged_files(landed.join(fresh, identity, "left_semi")).persist(StorageLevel.MEMORY_AND_DISK)
    touched = {}
    try:
        lake.append("file_errors", documents.file_parse_errors(judged))
        for feed in FEEDS:
            rows = parsed_points(documents.explode_judged(judged), feed, carry=("modification_time",))
            # Read twice: for the months touched, then to merge them.
            rows = rows.select(*FEEDS[feed][0], FEEDS[feed][1], F.col("modification_time").alias("loaded_at")).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                touched[feed] = lake.read(feed, SILVER[feed], merge_deliveries(lake, feed, rows))
            finally:
                rows.unpersist()
    finally:
        judged.unpersist()
    return touched


def change_report(touched: dict[str, DataFrame]) -> DataFrame:
    """Per feed, zone and month: what the last merge did to its keys."""
    def counts(feed: str, rows: DataFrame) -> DataFrame:
        of = lambda change: F.count_if(F.coalesce(F.col("change") == change, F.lit(False))).alias(f"n_{change}")
        return rows.groupBy("country", "month").agg(of("new"), of("changed"), of("unchanged"), F.count(F.lit(1)).alias("n_keys")).select(
            F.lit(feed).alias("feed"), "*")

    return reduce(DataFrame.unionByName, [counts(feed, rows) for feed, rows in touched.items()])


def _history(t: MarketTables) -> dict[str, DataFrame]:
    return {"prices": t.price_points, "generation": t.generation_points}


def run_merge_landed_files(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Merge landed files into the silver history by key and report what changed
    in each zone and month; files merged before are passed over."""
    t = MarketTables.from_inputs(spark, tables_dir)
    lake = Snapshots(t.spark, lake_root or new_run_folder(spark, "lake"))
    merge_history(lake, _history(t))
    changes = change_report(merge_files(lake, t.market_files))
    lake.publish()
    return changes


def refresh_gold(lake: Snapshots, parts: list[str]) -> None:
    """Rebuild gold and facts of the months of the given zone-months from silver, all
    zones of a month together, and the dimensions from all of gold."""
    held = {feed: {part for _, part in lake.folders.get(feed, ())} for feed in FEEDS}
    before = {part for name in GOLD for _, part in lake.folders.get(name, ())}
    if any("/" in part for part in before):  # gold stored by zone as well, by an earlier release
        parts = [*parts, *before, *held["prices"]]
        for name in GOLD:
            lake.folders.pop(name, None)
    months = {part.split("/")[-1] for part in parts}
    of_months = lambda feed: lake.read(feed, SILVER[feed], {part for part in held[feed] if part.split("/")[-1] in months})

    def replace(name: str, rows: DataFrame, time: str, partitioned: bool = False) -> DataFrame:
        lake.write_months(name, rows.withColumn("month", month_start(time)).select(*GOLD[name].names), months, MONTH, partitioned)
        return lake.read(name, GOLD[name], months)

    hourly = replace("hourly_market", gold.hourly_market(of_months("prices"), gold.generation_mix(of_months("generation"))), "datetime_utc")
    daily = replace("daily_summary", gold.daily_summary(hourly), "date")
    # Facts have the rows of gold, whose files hold one month each.
    replace("fct_hourly_market", marts.fct_hourly_market(marts.stg_hourly_market(hourly)), "date_day", partitioned=True)
    replace("fct_daily_summary", marts.fct_daily_summary(marts.stg_daily_summary(daily)), "date_day", partitioned=True)
    all_hourly, all_daily = (lake.read(name, GOLD[name]) for name in ("hourly_market", "daily_summary"))
    stg_hourly, stg_daily = marts.stg_hourly_market(all_hourly), marts.stg_daily_summary(all_daily)
    lake.write("dim_country", marts.dim_country(stg_hourly))
    lake.write("dim_date", marts.dim_date(marts.observed_dates(stg_hourly, stg_daily)))


def nightly_refresh(lake: Snapshots, t: MarketTables, landing: str, target_days: list | None = None) -> DataFrame:
    """Land the fetched responses, merge every new delivery, rebuild the gold and
    marts of the months they touch, check the marts and publish all tables at once.

    ``target_days`` limits the run to responses for these days. Returns the daily
    summary of the whole history.
    """
    fetched = t.fetch_log
    if target_days is not None:
        fetched = fetched.where(F.col("target_day").isin([F.lit(d).cast("date") for d in target_days]) if target_days else F.lit(False))
    report_count("landed payloads", land_fetched_payloads(fetched, landing))
    payloads = fetches.winning_payloads(fetched).select(
        "path", F.col("attempted_at").alias("modification_time"), F.octet_length("content").cast("long").alias("length"), "content"
    )
    merge_history(lake, _history(t))
    merge_files(lake, t.market_files.unionByName(payloads))
    refresh_gold(lake, sorted({*lake.changed("prices"), *lake.changed("generation")}))

    stored = {name: lake.read(name, schema) for name, schema in [*DIMENSIONS.items(), *GOLD.items()]}
    for check in marts.star_schema_checks(stored).where("not passed").collect():
        report(f"check failed: {check.model}.{check.column} {check.test} ({check.n_failures})")
    for name, rows in [*((feed, lake.read(feed, SILVER[feed])) for feed in FEEDS), *stored.items()]:
        report_count(name, rows)
    lake.publish()
    return stored["daily_summary"].select(*schemas.DAILY_SUMMARY.names)


def run_nightly_refresh(spark: SparkSession, tables_dir: str, lake_root: str | None = None, target_days: list | None = None) -> DataFrame:
    """Land fetched responses, merge all new points into silver, rebuild gold and
    marts, and return the daily summary."""
    root = lake_root or new_run_folder(spark, "lake")
    t = MarketTables.from_inputs(spark, tables_dir)
    return nightly_refresh(Snapshots(t.spark, root), t, f"{root}/landing", target_days)
