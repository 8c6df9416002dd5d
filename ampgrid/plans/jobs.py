"""Stored-table jobs: silver, gold and marts written under a lake folder.

Each job replaces whole tables (partitioned by zone) and continues from the
files it wrote, so later steps do not recompute earlier ones and a lost
executor only costs the stage it was running.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampgrid import schemas
from ampgrid.operators import gold, marts, silver
from ampgrid.sources.tables import read_table, write_and_reload, write_table

log = logging.getLogger("ampgrid")


class Lake:
    """Folder layout of the stored tables: ``<root>/<layer>/<name>``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"


def report(message: str) -> None:
    """One line of the run report: printed for the job's output and logged."""
    print(message)
    log.info(message)


def report_count(name: str, df: DataFrame) -> int:
    """Row count of a stored table for the run report."""
    n = df.count()
    report(f"{name}: {n} rows")
    return n


def silver_to_gold(prices: DataFrame, generation: DataFrame, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Build and store the gold hourly market and daily summary.

    The daily summary is computed from the stored hourly table, not from the
    join's lineage.
    """
    mix = gold.generation_mix(generation)
    hourly = write_and_reload(gold.hourly_market(prices, mix), lake.path("gold", "hourly_market"), schemas.HOURLY_MARKET)
    report_count("gold/hourly_market", hourly)
    daily = write_and_reload(gold.daily_summary(hourly), lake.path("gold", "daily_summary"), schemas.DAILY_SUMMARY)
    report_count("gold/daily_summary", daily)
    return hourly, daily


MART_SCHEMAS = {
    "dim_country": schemas.DIM_COUNTRY,
    "dim_date": schemas.DIM_DATE,
    "fct_hourly_market": schemas.FCT_HOURLY_MARKET,
    "fct_daily_summary": schemas.FCT_DAILY_SUMMARY,
}


def refresh_marts(hourly: DataFrame, daily: DataFrame, lake: Lake) -> tuple[dict[str, DataFrame], DataFrame]:
    """Staging views, the four marts stored as tables, and the thirteen checks.

    Returns the stored marts (read back) and the check results.
    """
    spark = hourly.sparkSession
    marts.stg_hourly_market(hourly).createOrReplaceTempView("stg_hourly_market")
    marts.stg_daily_summary(daily).createOrReplaceTempView("stg_daily_summary")
    built = marts.marts_from_staging(spark.table("stg_hourly_market"), spark.table("stg_daily_summary"))
    stored = {}
    for name, df in built.items():
        path = lake.path("marts", name)
        write_table(df, path, partition_by=None)
        stored[name] = read_table(spark, path, MART_SCHEMAS[name])
    checks = marts.star_schema_checks(stored)
    for row in checks.where(~F.col("passed")).collect():
        report(f"check failed: {row.model}.{row.column} {row.test} ({row.n_failures})")
    return stored, checks


def silver_quality_report(price_points: DataFrame, generation_points: DataFrame) -> DataFrame:
    """Rows, NULL times and exact duplicates of both parsed inputs before dedupe."""
    return silver.quality_profile(silver.price_rows(price_points), "prices").unionByName(
        silver.quality_profile(silver.generation_rows(generation_points), "generation")
    )
