"""Silver, gold, mart and dashboard jobs over the appended point tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampgrid import schemas
from ampgrid.operators import gold, marts, serving, silver
from ampgrid.plans.context import MarketTables
from ampgrid.plans.jobs import Lake, refresh_marts, report_count, silver_quality_report, silver_to_gold
from ampgrid.session import new_run_folder
from ampgrid.sources.tables import read_table, write_and_reload, write_table

# Selection used by the dashboard queries when none is given: every zone
# passed in ``countries``; the look-back and reference time follow the UI.
DEFAULT_DAYS_BACK = 14


def _lake(spark: SparkSession, lake_root: str | None, label: str) -> Lake:
    return Lake(lake_root or new_run_folder(spark, label))


# Silver.
def run_silver_prices(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Build and store silver prices (distinct rows, partitioned by zone)."""
    t = MarketTables.from_inputs(spark, tables_dir)
    lake = _lake(spark, lake_root, "silver-prices")
    return write_and_reload(t.silver_prices, lake.path("silver", "prices"), schemas.PRICES)


def run_silver_generation(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Build and store silver generation (trimmed, labelled, distinct)."""
    t = MarketTables.from_inputs(spark, tables_dir)
    lake = _lake(spark, lake_root, "silver-generation")
    return write_and_reload(t.silver_generation, lake.path("silver", "generation"), schemas.GENERATION)


def _deliveries(points: DataFrame, since) -> DataFrame:
    """Deliveries loaded at ``since`` or later (all when None); the bound reaches
    the scan. Rows of exactly that time may have been appended after the last
    run, and merging a delivery twice changes nothing."""
    if since is None:
        return points
    return points.where(F.col("loaded_at") >= F.lit(since).cast("timestamp"))


def run_upsert_latest_prices(spark: SparkSession, tables_dir: str, current_path: str | None = None,
                             target_path: str | None = None, since=None) -> DataFrame:
    """Merge price deliveries (those loaded since ``since``, else all) into the
    latest-prices table read from ``current_path``, writing a new location."""
    t = MarketTables(spark, tables_dir)
    current = read_table(spark, current_path, schemas.LATEST_PRICES) if current_path else None
    target = target_path or _lake(spark, None, "latest-prices").path("silver", "prices_latest")
    if current_path and target.rstrip("/") == current_path.rstrip("/"):
        raise ValueError("the merged table must be written to a new location, not the one read")
    merged = silver.merge_latest_prices(current, _deliveries(t.price_points, since))
    return write_and_reload(merged, target, schemas.LATEST_PRICES)


def run_upsert_latest_generation(spark: SparkSession, tables_dir: str, current_path: str | None = None,
                                 target_path: str | None = None, since=None) -> DataFrame:
    """Merge generation deliveries (those loaded since ``since``, else all) into
    the latest-generation table read from ``current_path``, writing a new location."""
    t = MarketTables(spark, tables_dir)
    current = read_table(spark, current_path, schemas.LATEST_GENERATION) if current_path else None
    target = target_path or _lake(spark, None, "latest-generation").path("silver", "generation_latest")
    if current_path and target.rstrip("/") == current_path.rstrip("/"):
        raise ValueError("the merged table must be written to a new location, not the one read")
    return write_and_reload(silver.merge_latest_generation(current, _deliveries(t.generation_points, since)), target,
                            schemas.LATEST_GENERATION)


def run_production_type_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw production-type code with its trimmed code, name and flag."""
    return silver.production_type_labels(MarketTables(spark, tables_dir).generation_points)


def run_silver_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULL times and exact duplicates of the parsed inputs."""
    t = MarketTables(spark, tables_dir)
    return silver_quality_report(t.price_points, t.generation_points)


# Gold.
def run_generation_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and renewable generation per zone and instant."""
    return MarketTables(spark, tables_dir).generation_mix


def run_hourly_market(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Silver to gold: store the hourly market table and return it."""
    t = MarketTables.from_inputs(spark, tables_dir)
    lake = _lake(spark, lake_root, "hourly-market")
    hourly = write_and_reload(t.hourly_market, lake.path("gold", "hourly_market"), schemas.HOURLY_MARKET)
    report_count("gold/hourly_market", hourly)
    return hourly


def run_daily_summary(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Silver to gold: store both gold tables and return the daily summary by date, then zone."""
    t = MarketTables.from_inputs(spark, tables_dir)
    lake = _lake(spark, lake_root, "daily-summary")
    _hourly, daily = silver_to_gold(t.silver_prices, t.silver_generation, lake)
    return gold.daily_listing(daily)


def run_store_silver_and_gold(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Nightly refresh: store whole-row and latest silver, and gold, under a
    lake folder; report each stored table's row count. Analyses given the
    same ``lake_root`` then read these tables instead of the raw history."""
    root = lake_root or new_run_folder(spark, "stored")
    stored = MarketTables(spark, tables_dir).store(root)
    from ampgrid.plans.context import STORED

    parts = [getattr(stored, name).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"),
                                                                                "n_rows")
             for name in STORED]
    return reduce(DataFrame.unionByName, parts)


def run_layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of parsed input, silver and gold, one row per table."""
    t = MarketTables(spark, tables_dir)
    layers = [
        ("prices_parsed", t.price_points),
        ("generation_parsed", t.generation_points),
        ("prices", t.silver_prices),
        ("generation", t.silver_generation),
        ("hourly_market", t.hourly_market),
        ("daily_summary", t.daily_summary),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
             for name, df in layers]
    return reduce(DataFrame.unionByName, parts)


def run_export_and_reconcile_gold(spark: SparkSession, tables_dir: str, export_root: str | None = None) -> DataFrame:
    """Export both gold tables unpartitioned, read them back and compare row counts."""
    t = MarketTables.from_inputs(spark, tables_dir)
    lake = _lake(spark, None, "export-gold")
    hourly, daily = silver_to_gold(t.silver_prices, t.silver_generation, lake)
    root = (export_root or lake.path("export", "")).rstrip("/")
    rows = []
    for name, df, schema in [("hourly_market", hourly, schemas.HOURLY_MARKET),
                             ("daily_summary", daily, schemas.DAILY_SUMMARY)]:
        path = f"{root}/{name}"
        write_table(df, path, partition_by=None)
        back = read_table(spark, path, schema)
        sides = df.select(F.lit(1).alias("s"), F.lit(0).alias("t")).unionByName(
            back.select(F.lit(0).alias("s"), F.lit(1).alias("t")))
        rows.append(sides.agg(F.sum("s").cast("long").alias("n_source"), F.sum("t").cast("long").alias("n_target"))
                    .select(F.lit(name).alias("table_name"),
                            F.coalesce("n_source", F.lit(0).cast("long")).alias("n_source"),
                            F.coalesce("n_target", F.lit(0).cast("long")).alias("n_target")))
    out = reduce(DataFrame.unionByName, rows)
    return out.withColumn("matches", F.col("n_source").eqNullSafe(F.col("n_target")))


# Marts.
def run_dim_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country dimension of the star schema."""
    return MarketTables(spark, tables_dir).marts["dim_country"]


def run_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension over the observed days."""
    return MarketTables(spark, tables_dir).marts["dim_date"]


def run_fct_hourly_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly market fact with UTC date and hour."""
    return MarketTables(spark, tables_dir).marts["fct_hourly_market"]


def run_fct_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary fact of the star schema."""
    return MarketTables(spark, tables_dir).marts["fct_daily_summary"]


def run_refresh_marts(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Store gold and the four marts, run the checks; one row per mart with its size."""
    t = MarketTables.from_inputs(spark, tables_dir)
    lake = _lake(spark, lake_root, "marts")
    hourly, daily = silver_to_gold(t.silver_prices, t.silver_generation, lake)
    stored, _checks = refresh_marts(hourly, daily, lake)
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("model"), "n_rows")
             for name, df in stored.items()]
    return reduce(DataFrame.unionByName, parts)


def run_star_schema_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen star-schema checks with failure counts.

    The checks read gold many times, so it is stored first unless it already is.
    """
    t = MarketTables(spark, tables_dir)
    if t.stored:
        return marts.star_schema_checks(t.marts)
    lake = _lake(spark, None, "star-schema-checks")
    hourly = write_and_reload(t.hourly_market, lake.path("gold", "hourly_market"), schemas.HOURLY_MARKET, None)
    daily = write_and_reload(gold.daily_summary(hourly), lake.path("gold", "daily_summary"), schemas.DAILY_SUMMARY, None)
    return marts.star_schema_checks(marts.build_marts(hourly, daily))


def run_mart_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows breaking a not-null check."""
    return marts.null_violations(MarketTables(spark, tables_dir).marts)


def run_mart_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys missing from their dimension."""
    return marts.orphan_keys(MarketTables(spark, tables_dir).marts)


def run_mart_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys occurring more than once."""
    return marts.duplicate_keys(MarketTables(spark, tables_dir).marts)


# Dashboard.
def _all_countries(t: MarketTables) -> list[str]:
    """Every zone of the dimension (a few hundred codes at most)."""
    return [r.country for r in t.marts["dim_country"].where(F.col("country").isNotNull()).collect()]


def _latest_instant(t: MarketTables):
    """Reference time for a selection: the latest priced instant held."""
    return t.silver_prices.agg(F.max("datetime_utc")).collect()[0][0]


def _selection(t: MarketTables, countries, days_back: int, as_of):
    """Zones and reference time of a selection, and the tables from its first month on."""
    if countries is None:
        countries = _all_countries(t)
    if as_of is None:
        as_of = _latest_instant(t)
    return countries, as_of, t.since(serving.first_month(as_of, days_back))


def run_country_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones in code order with display labels."""
    return serving.country_options(MarketTables(spark, tables_dir).marts["dim_country"])


def run_hourly_slice(spark: SparkSession, tables_dir: str, countries=None, days_back: int = DEFAULT_DAYS_BACK,
                     as_of=None) -> DataFrame:
    """Recent hourly rows of the chosen zones (all zones and the latest instant by default)."""
    t = MarketTables(spark, tables_dir)
    countries, as_of, t = _selection(t, countries, days_back, as_of)
    return serving.hourly_slice(t.marts["fct_hourly_market"], countries, days_back, as_of)


def run_daily_slice(spark: SparkSession, tables_dir: str, countries=None, days_back: int = DEFAULT_DAYS_BACK,
                    as_of=None) -> DataFrame:
    """Recent daily summary rows of the chosen zones."""
    t = MarketTables(spark, tables_dir)
    countries, as_of, t = _selection(t, countries, days_back, as_of)
    return serving.daily_slice(t.marts["fct_daily_summary"], countries, days_back, as_of)


def run_daily_report(spark: SparkSession, tables_dir: str, countries=None, days_back: int = DEFAULT_DAYS_BACK,
                     as_of=None) -> DataFrame:
    """The daily slice with display labels, in date then zone order."""
    t = MarketTables(spark, tables_dir)
    countries, as_of, t = _selection(t, countries, days_back, as_of)
    sel = serving.daily_slice(t.marts["fct_daily_summary"], countries, days_back, as_of)
    return serving.daily_report(sel.orderBy("date_day", "country"))


def run_market_kpis(spark: SparkSession, tables_dir: str, countries=None, days_back: int = DEFAULT_DAYS_BACK,
                    as_of=None) -> DataFrame:
    """Headline price, share and volatility figures of the selection."""
    t = MarketTables(spark, tables_dir)
    countries, as_of, t = _selection(t, countries, days_back, as_of)
    return serving.market_kpis(
        serving.hourly_slice(t.marts["fct_hourly_market"], countries, days_back, as_of),
        serving.daily_slice(t.marts["fct_daily_summary"], countries, days_back, as_of),
    )


def run_market_series(spark: SparkSession, tables_dir: str, countries=None, days_back: int = DEFAULT_DAYS_BACK,
                      as_of=None, measure: str = "price") -> DataFrame:
    """Price or share series per zone for the chart of the selection."""
    t = MarketTables(spark, tables_dir)
    countries, as_of, t = _selection(t, countries, days_back, as_of)
    return serving.market_series(serving.hourly_slice(t.marts["fct_hourly_market"], countries, days_back, as_of),
                                 measure)


def run_cheapest_hours(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The cheapest hours of the UTC day per zone."""
    return serving.cheapest_hours(MarketTables(spark, tables_dir).marts["fct_hourly_market"], k)


def run_cheapest_hours_by_weekday(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The cheapest hours of the UTC day per zone and weekday."""
    return serving.cheapest_hours(MarketTables(spark, tables_dir).marts["fct_hourly_market"], k, by_weekday=True)


def run_renewable_price_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of price on renewable share per zone."""
    return serving.renewable_price_effect(MarketTables(spark, tables_dir).marts["fct_hourly_market"])


def run_renewable_price_effect_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of price on renewable share per zone and hour."""
    return serving.renewable_price_effect(MarketTables(spark, tables_dir).marts["fct_hourly_market"], by_hour=True)
