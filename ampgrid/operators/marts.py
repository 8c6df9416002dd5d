"""Staging projections, the star schema (two dimensions, two facts) and its checks."""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampgrid.codes import COUNTRY_NAMES
from ampgrid.functions import day_name, utc_date



def _country_names() -> Column:
    """Literal lookup map (built per call: columns need an active session)."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(COUNTRY_NAMES.items())])


def stg_hourly_market(hourly: DataFrame) -> DataFrame:
    """Gold hourly market with its UTC date after the instant."""
    return hourly.select(
        "country", "datetime_utc", utc_date("datetime_utc").alias("date_day"), "price_eur_mwh",
        "total_generation_mw", "renewable_generation_mw", "renewable_share_pct",
    )


def stg_daily_summary(daily: DataFrame) -> DataFrame:
    """Gold daily summary with ``date`` named ``date_day``."""
    return daily.select(
        "country", F.col("date").alias("date_day"), "avg_price_eur_mwh", "min_price_eur_mwh",
        "max_price_eur_mwh", "price_volatility", "avg_renewable_share_pct",
    )


def country_name(code) -> F.Column:
    """Display name of a zone code; an unknown code is its own name."""
    c = F.col(code) if isinstance(code, str) else code
    return F.coalesce(F.try_element_at(_country_names(), c), c)


def dim_country(stg_hourly: DataFrame) -> DataFrame:
    """Distinct zones of the hourly market with their display names."""
    return stg_hourly.select("country").distinct().select("country", country_name("country").alias("country_name"))


def observed_dates(stg_hourly: DataFrame, stg_daily: DataFrame) -> DataFrame:
    """Distinct union of the dates of both gold tables; no calendar gaps filled."""
    return stg_hourly.select("date_day").union(stg_daily.select("date_day")).distinct()


def dim_date(dates: DataFrame) -> DataFrame:
    """Calendar attributes of each observed date (all NULL for the NULL date)."""
    d = F.col("date_day")
    return dates.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        day_name(d).alias("day_name"),
        F.when(d.isNotNull(), F.dayofweek(d).isin(1, 7)).alias("is_weekend"),
    )


def fct_hourly_market(stg_hourly: DataFrame) -> DataFrame:
    """Every hourly market row with its UTC date and hour of day, repeats kept."""
    return stg_hourly.select(
        "country", "date_day", "datetime_utc", F.hour("datetime_utc").alias("hour_of_day"),
        "price_eur_mwh", "total_generation_mw", "renewable_generation_mw", "renewable_share_pct",
    )


def fct_daily_summary(stg_daily: DataFrame) -> DataFrame:
    """The daily summary with its seven columns unchanged."""
    return stg_daily.select(
        "country", "date_day", "avg_price_eur_mwh", "min_price_eur_mwh", "max_price_eur_mwh",
        "price_volatility", "avg_renewable_share_pct",
    )


# The thirteen declared checks: (model, column) for not_null and unique, and
# (child model, child column, parent model, parent column) for relationships.
NOT_NULL_CHECKS = [
    ("dim_country", "country"),
    ("dim_date", "date_day"),
    ("fct_hourly_market", "country"),
    ("fct_hourly_market", "date_day"),
    ("fct_hourly_market", "price_eur_mwh"),
    ("fct_daily_summary", "country"),
    ("fct_daily_summary", "date_day"),
]
UNIQUE_CHECKS = [("dim_country", "country"), ("dim_date", "date_day")]
RELATIONSHIP_CHECKS = [
    ("fct_hourly_market", "country", "dim_country", "country"),
    ("fct_hourly_market", "date_day", "dim_date", "date_day"),
    ("fct_daily_summary", "country", "dim_country", "country"),
    ("fct_daily_summary", "date_day", "dim_date", "date_day"),
]


def _as_text(col: F.Column) -> F.Column:
    return col.cast("string")


def null_violations(marts: dict[str, DataFrame]) -> DataFrame:
    """Mart rows breaking a not-null check, one row per violating row."""
    parts = []
    for model, column in NOT_NULL_CHECKS:
        df = marts[model]
        cols = df.columns
        parts.append(
            df.where(F.col(column).isNull()).select(
                F.lit(model).alias("model"),
                F.lit(column).alias("column"),
                (F.col("country") if "country" in cols else F.lit(None).cast("string")).alias("country"),
                (F.col("date_day") if "date_day" in cols else F.lit(None).cast("date")).alias("date_day"),
                (F.col("datetime_utc") if "datetime_utc" in cols else F.lit(None).cast("timestamp")).alias("datetime_utc"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(marts: dict[str, DataFrame]) -> DataFrame:
    """Dimension key values occurring more than once, per uniqueness check."""
    parts = []
    for model, column in UNIQUE_CHECKS:
        parts.append(
            marts[model].where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n_records"))
            .where(F.col("n_records") > 1)
            .select(F.lit(model).alias("model"), F.lit(column).alias("column"),
                    _as_text(F.col(column)).alias("value"), "n_records")
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_keys(marts: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL child key values without a parent row, per relationship.

    Children are counted per key before the anti-join, so only one row per
    distinct key value crosses the join.
    """
    parts = []
    for child, column, parent, parent_col in RELATIONSHIP_CHECKS:
        counts = marts[child].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("k")).agg(
            F.count("*").alias("n_rows")
        )
        parent_keys = marts[parent].select(F.col(parent_col).alias("k")).where(F.col("k").isNotNull()).distinct()
        parts.append(
            counts.join(parent_keys, "k", "left_anti").select(
                F.lit(child).alias("model"), F.lit(column).alias("column"), _as_text(F.col("k")).alias("value"), "n_rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def star_schema_checks(marts: dict[str, DataFrame]) -> DataFrame:
    """All thirteen checks with their failure counts; never raises."""
    parts = []
    by_model: dict[str, list[str]] = {}
    for model, column in NOT_NULL_CHECKS:
        by_model.setdefault(model, []).append(column)
    for model, columns in by_model.items():
        # One scan per model counts the NULLs of all its checked columns.
        counts = marts[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        parts.append(
            counts.unpivot([], columns, "column", "n_failures").select(
                F.lit(model).alias("model"), "column", F.lit("not_null").alias("test"), "n_failures"
            )
        )
    dups = duplicate_keys(marts)
    for model, column in UNIQUE_CHECKS:
        parts.append(
            dups.where((F.col("model") == model) & (F.col("column") == column)).agg(F.count("*").alias("n_failures"))
            .select(F.lit(model).alias("model"), F.lit(column).alias("column"), F.lit("unique").alias("test"), "n_failures")
        )
    orphans = orphan_keys(marts)
    for child, column, _parent, _pcol in RELATIONSHIP_CHECKS:
        parts.append(
            orphans.where((F.col("model") == child) & (F.col("column") == column))
            .agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_failures"))
            .select(F.lit(child).alias("model"), F.lit(column).alias("column"), F.lit("relationships").alias("test"), "n_failures")
        )
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("n_failures") == 0)


def build_marts(hourly: DataFrame, daily: DataFrame) -> dict[str, DataFrame]:
    """The four marts from the two gold tables, keyed by model name."""
    return marts_from_staging(stg_hourly_market(hourly), stg_daily_summary(daily))


def marts_from_staging(stg_h: DataFrame, stg_d: DataFrame) -> dict[str, DataFrame]:
    """The four marts from the two staging projections, keyed by model name."""
    return {
        "dim_country": dim_country(stg_h),
        "dim_date": dim_date(observed_dates(stg_h, stg_d)),
        "fct_hourly_market": fct_hourly_market(stg_h),
        "fct_daily_summary": fct_daily_summary(stg_d),
    }
