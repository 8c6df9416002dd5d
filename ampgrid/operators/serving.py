"""Dashboard queries: selections, headline figures, chart series and the
two business questions (when is power cheapest, how does price move with
renewable supply)."""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ampgrid.functions import day_name


def _as_of_literal(as_of):
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    return F.lit(as_of).cast("timestamp")


def first_month(as_of=None, days_back: int = 14) -> F.Column:
    """The month in which a selection that ends at ``as_of`` begins."""
    return F.trunc(F.date_sub(F.to_date(_as_of_literal(as_of)), days_back), "month")


def _countries_filter(countries) -> F.Column:
    codes = list(dict.fromkeys(countries or []))
    if not codes:
        return F.lit(False)
    return F.col("country").isin(codes)


def hourly_slice(fct_hourly: DataFrame, countries, days_back: int = 14, as_of=None) -> DataFrame:
    """Rows of the chosen zones at or after ``as_of`` minus ``days_back`` x 24 hours.

    Rows after ``as_of`` stay; NULL times do not. The cut-off is a literal
    instant when ``as_of`` is given, so it folds and reaches the scan.
    """
    cut = _as_of_literal(as_of) - F.make_dt_interval(F.lit(days_back))
    return fct_hourly.where(_countries_filter(countries) & (F.col("datetime_utc") >= cut)).select(
        "country", "datetime_utc", "price_eur_mwh", "renewable_share_pct"
    )


def daily_slice(fct_daily: DataFrame, countries, days_back: int = 14, as_of=None) -> DataFrame:
    """Rows of the chosen zones on or after the UTC date of ``as_of`` minus ``days_back`` days."""
    cut = F.date_sub(F.to_date(_as_of_literal(as_of)), days_back)
    return fct_daily.where(_countries_filter(countries) & (F.col("date_day") >= cut))


def daily_report(daily: DataFrame) -> DataFrame:
    """The daily slice with display labels."""
    return daily.select(
        F.col("country").alias("Country"), F.col("date_day").alias("Date"),
        F.col("avg_price_eur_mwh").alias("Avg price"), F.col("min_price_eur_mwh").alias("Min price"),
        F.col("max_price_eur_mwh").alias("Max price"), F.col("price_volatility").alias("Volatility"),
        F.col("avg_renewable_share_pct").alias("Avg renewable %"),
    )


def market_kpis(hourly_sel: DataFrame, daily_sel: DataFrame) -> DataFrame:
    """One row: mean price, mean share and mean daily volatility of the selection,
    rounded half away from zero to one decimal; NULL when nothing to average."""
    none = F.lit(None).cast("double")
    rows = hourly_sel.select(
        F.col("price_eur_mwh").alias("p"), F.col("renewable_share_pct").alias("s"), none.alias("v")
    ).unionByName(daily_sel.select(none.alias("p"), none.alias("s"), F.col("price_volatility").alias("v")))
    # One global aggregate over both selections; NULL-skipping means keep
    # each figure to its own rows.
    return rows.agg(
        F.round(F.avg("p"), 1).alias("avg_price"),
        F.round(F.avg("s"), 1).alias("avg_renewable_share"),
        F.round(F.avg("v"), 1).alias("avg_daily_volatility"),
    )


def market_series(hourly_sel: DataFrame, measure: str = "price") -> DataFrame:
    """Time series per zone of price or share for the chart of the selection.

    For ``share`` the series is empty when no row has a share; otherwise every
    row is returned, NULLs included.
    """
    if measure == "price":
        return hourly_sel.select("country", "datetime_utc", F.col("price_eur_mwh").alias("value"))
    if measure != "share":
        raise ValueError(f"measure must be 'price' or 'share', not {measure!r}")
    any_share = hourly_sel.where(F.col("renewable_share_pct").isNotNull()).select(F.lit(1).alias("_k")).limit(1)
    return (
        hourly_sel.withColumn("_k", F.lit(1))
        .join(any_share, "_k", "left_semi")
        .select("country", "datetime_utc", F.col("renewable_share_pct").alias("value"))
    )


def country_options(dim_country: DataFrame) -> DataFrame:
    """Zones in code order with a label of code, an em dash and name.

    The ordering window is global, over the dimension's one row per zone (two
    capital letters: a few hundred rows at most).
    """
    w = Window.orderBy("country")
    return dim_country.select(
        F.row_number().over(w).cast("int").alias("position"),
        "country",
        "country_name",
        F.concat_ws(" — ", "country", "country_name").alias("label"),
    )


def cheapest_hours(fct_hourly: DataFrame, k: int = 3, by_weekday: bool = False) -> DataFrame:
    """Per zone (and weekday), the ``k`` hours of the UTC day with the lowest
    mean price; the earlier hour wins ties.

    The ranking runs over at most 24 (or 7 x 24) aggregated rows per zone, so
    the window is tiny whatever the size of the fact table.
    """
    keys = ["country"] + (["day_name"] if by_weekday else [])
    rows = fct_hourly.where(F.col("hour_of_day").isNotNull())
    if by_weekday:
        rows = rows.withColumn("day_name", day_name("date_day"))
    agg = rows.groupBy(*keys, "hour_of_day").agg(
        F.avg("price_eur_mwh").alias("avg_price"), F.count("*").alias("n_rows")
    )
    w = Window.partitionBy(*keys).orderBy(F.col("avg_price").asc_nulls_last(), "hour_of_day")
    return (
        agg.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(*keys, "rank", "hour_of_day", "avg_price", "n_rows")
    )


def renewable_price_effect(fct_hourly: DataFrame, by_hour: bool = False) -> DataFrame:
    """Least-squares line of price on renewable share per zone (and hour).

    Built-in regression aggregates: partial sums per partition, merged after
    one small shuffle. slope, intercept and r2 are NULL when share has no
    variance; r2 is 1 when price is constant but share is not.
    """
    keys = ["country"] + (["hour_of_day"] if by_hour else [])
    y, x = F.col("price_eur_mwh"), F.col("renewable_share_pct")
    return (
        fct_hourly.where(y.isNotNull() & x.isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.regr_slope(y, x).alias("slope"),
            F.regr_intercept(y, x).alias("intercept"),
            F.regr_r2(y, x).alias("r2"),
        )
    )
