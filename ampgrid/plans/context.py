"""Shared derived frames of one job run.

``MarketTables`` names the input tables of a folder and derives the silver,
gold and mart frames from them on first use, so a job that needs the gold
hourly market and the daily summary builds one plan for both. Analyses
given a lake folder written by ``store_silver_and_gold`` read its silver and
gold tables instead of deriving them from the whole history again; jobs that
store tables always start from the inputs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ampgrid import schemas
from ampgrid.functions import month_start
from ampgrid.operators import gold, marts, silver
from ampgrid.session import use_utc
from ampgrid.sources import tables

# Session setting naming a lake whose stored silver and gold analyses read.
STORED_ROOT_CONF = "ampgrid.stored.root"

# Stored tables under a lake folder: name -> (layer/name, schema).
STORED = {
    "silver_prices": ("silver/prices", schemas.PRICES),
    "silver_generation": ("silver/generation", schemas.GENERATION),
    "latest_prices": ("silver/prices_latest", schemas.LATEST_PRICES),
    "latest_generation": ("silver/generation_latest", schemas.LATEST_GENERATION),
    "hourly_market": ("gold/hourly_market", schemas.HOURLY_MARKET),
    "daily_summary": ("gold/daily_summary", schemas.DAILY_SUMMARY),
}


# Stored tables that are partitioned by month as well as by zone, with the column
# that the month is taken from, so that recent days are read alone.
BY_MONTH = {"hourly_market": "datetime_utc", "daily_summary": "date"}


# Stored silver tables and the input that each is derived from.
SILVER_FROM = {
    "silver_prices": "price_points", "latest_prices": "price_points",
    "silver_generation": "generation_points", "latest_generation": "generation_points",
}


class MarketTables:
    """Input tables of ``tables_dir`` and the frames derived from them."""

    def __init__(self, spark: SparkSession, tables_dir: str, lake_root: str | None = None,
                 stored: frozenset[str] = frozenset(STORED), first_month: Column | None = None):
        """``stored`` names the tables to read from the lake, if there is one. Earlier
        months than ``first_month`` of stored gold may be passed over."""
        self.spark = use_utc(spark)
        self.tables_dir = tables_dir.rstrip("/")
        lake_root = lake_root or spark.conf.get(STORED_ROOT_CONF, None)
        self.lake_root = lake_root.rstrip("/") if lake_root else None
        self.stored = stored if self.lake_root else frozenset()
        self.first_month = first_month

    @classmethod
    def from_inputs(cls, spark: SparkSession, tables_dir: str) -> "MarketTables":
        """Tables derived from the inputs alone, whatever lake is set."""
        return cls(spark, tables_dir, stored=frozenset())

    def _stored_or(self, name: str, derive: Callable[[], DataFrame]) -> DataFrame:
        """The stored table ``name`` if it is to be read (it must exist), else ``derive()``."""
        if name not in self.stored:
            return derive()
        rel, schema = STORED[name]
        if name not in BY_MONTH or self.first_month is None:
            return tables.read_table(self.spark, f"{self.lake_root}/{rel}", schema)
        by_month = T.StructType([*schema, T.StructField("month", T.DateType())])
        rows = tables.read_table(self.spark, f"{self.lake_root}/{rel}", by_month)
        return rows.where(F.col("month") >= self.first_month).drop("month")

    def since(self, first_month: Column) -> "MarketTables":
        """The same tables for a reader of recent months only."""
        return MarketTables(self.spark, self.tables_dir, self.lake_root, self.stored, first_month)

    # Inputs.
    @cached_property
    def price_points(self) -> DataFrame:
        return tables.price_points(self.spark, self.tables_dir)

    @cached_property
    def generation_points(self) -> DataFrame:
        return tables.generation_points(self.spark, self.tables_dir)

    @cached_property
    def market_files(self) -> DataFrame:
        return tables.market_files(self.spark, self.tables_dir)

    @cached_property
    def fetch_log(self) -> DataFrame:
        return tables.fetch_log(self.spark, self.tables_dir)

    # Silver.
    @cached_property
    def silver_prices(self) -> DataFrame:
        return self._stored_or("silver_prices", lambda: silver.silver_prices(self.price_points))

    @cached_property
    def silver_generation(self) -> DataFrame:
        return self._stored_or("silver_generation", lambda: silver.silver_generation(self.generation_points))

    @cached_property
    def latest_prices(self) -> DataFrame:
        return self._stored_or("latest_prices", lambda: silver.latest_prices(self.price_points))

    @cached_property
    def latest_generation(self) -> DataFrame:
        return self._stored_or("latest_generation", lambda: silver.latest_generation(self.generation_points))

    # Gold.
    @cached_property
    def generation_mix(self) -> DataFrame:
        return gold.generation_mix(self.silver_generation)

    @cached_property
    def latest_mix(self) -> DataFrame:
        """Generation mix of the latest-wins generation rows."""
        return gold.generation_mix(self.latest_generation)

    @cached_property
    def hourly_market(self) -> DataFrame:
        return self._stored_or("hourly_market", lambda: gold.hourly_market(self.silver_prices, self.generation_mix))

    @cached_property
    def daily_summary(self) -> DataFrame:
        return self._stored_or("daily_summary", lambda: gold.daily_summary(self.hourly_market))

    def store(self, lake_root: str) -> "MarketTables":
        """Write silver (whole-row and latest), then gold, under ``lake_root``,
        each table replaced and partitioned by zone, gold by month as well. Each table is derived from
        the inputs and the tables stored before it in this run, never from
        those of an earlier run. Returns a view reading the stored tables.

        Silver rows are dealt out once, by zone and month, for merging and storing."""
        root = lake_root.rstrip("/")
        view = self.from_inputs(self.spark, self.tables_dir)
        for name, (rel, _schema) in STORED.items():
            if name in SILVER_FROM:
                points = getattr(view, SILVER_FROM[name])
                tables.write_table(getattr(silver, name)(points, by_month=True), f"{root}/{rel}", dealt=True)
                view = MarketTables(self.spark, self.tables_dir, root, view.stored | {name})
                continue
            rows, parts = getattr(view, name), "country"
            if name in BY_MONTH:
                rows, parts = rows.withColumn("month", month_start(BY_MONTH[name])), ("country", "month")
            tables.write_table(rows, f"{root}/{rel}", parts)
            view = MarketTables(self.spark, self.tables_dir, root, view.stored | {name})
        return view

    # Marts.
    @cached_property
    def marts(self) -> dict[str, DataFrame]:
        return marts.build_marts(self.hourly_market, self.daily_summary)
