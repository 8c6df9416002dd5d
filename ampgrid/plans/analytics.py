"""Price, generation and history analyses over the appended point tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ampgrid.operators import generation, history, prices
from ampgrid.plans.context import MarketTables


def _t(spark: SparkSession, tables_dir: str) -> MarketTables:
    return MarketTables(spark, tables_dir)


# Prices.
def run_negative_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative prices per zone and month."""
    return prices.negative_price_summary(_t(spark, tables_dir).latest_prices)


def run_negative_price_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of negative prices per zone."""
    return prices.negative_price_runs(_t(spark, tables_dir).latest_prices)


def run_peak_offpeak_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily base, peak and off-peak prices per zone."""
    return prices.peak_offpeak_prices(_t(spark, tables_dir).latest_prices)


def run_monthly_price_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price statistics rolled up from zone-month to the grand total."""
    return prices.monthly_price_rollup(_t(spark, tables_dir).latest_prices)


def run_price_duration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price point ranked high to low per zone, with its percentile of time."""
    return prices.duration_curve(_t(spark, tables_dir).latest_prices)


def run_top_price_spikes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Highest prices per zone."""
    return prices.top_price_spikes(_t(spark, tables_dir).latest_prices, k)


def run_top_price_ramps(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Largest jumps between consecutive price points per zone."""
    return prices.top_price_ramps(_t(spark, tables_dir).latest_prices, k)


def run_price_spread_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest and dearest zone and their spread per clock hour."""
    return prices.price_spread_by_hour(prices.zone_hourly_averages(_t(spark, tables_dir).latest_prices))


def run_best_charging_window(spark: SparkSession, tables_dir: str, hours: int = 4) -> DataFrame:
    """Cheapest block of consecutive clock hours per zone and UTC day."""
    return prices.best_charging_window(prices.zone_hourly_averages(_t(spark, tables_dir).latest_prices), hours)


def run_daily_arbitrage_spread(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Gap between the dearest and cheapest hours per zone and UTC day."""
    return prices.daily_arbitrage_spread(prices.zone_hourly_averages(_t(spark, tables_dir).latest_prices), n)


def run_rolling_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day mean and deviation of daily prices per zone."""
    return prices.rolling_price_stats(_t(spark, tables_dir).latest_prices)


def run_weekday_weekend_price_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday against weekend prices per zone and month."""
    return prices.weekday_weekend_price_gap(_t(spark, tables_dir).latest_prices)


def run_hourly_price_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per UTC hour of day, per zone and month."""
    return prices.hourly_price_profile(_t(spark, tables_dir).latest_prices)


def run_price_zscore_outliers(spark: SparkSession, tables_dir: str, z_limit: float = 4.0) -> DataFrame:
    """Prices far from their zone-month mean in standard deviations."""
    return prices.price_zscore_outliers(_t(spark, tables_dir).latest_prices, z_limit)


def run_approx_price_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th price percentiles per zone."""
    return prices.approx_price_percentiles(_t(spark, tables_dir).latest_prices)


def run_exact_price_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact price quartiles per zone and month."""
    return prices.exact_price_percentiles(_t(spark, tables_dir).latest_prices)


def run_price_correlation_to_reference(spark: SparkSession, tables_dir: str, ref: str = "DE") -> DataFrame:
    """Monthly correlation of each zone's hourly prices with a reference zone."""
    return prices.price_correlation_to_reference(prices.zone_hourly_averages(_t(spark, tables_dir).latest_prices),
                                                 ref)


def run_price_series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes in each zone's price series."""
    return prices.price_series_gaps(_t(spark, tables_dir).price_points).select(
        "country", "gap_start", "gap_end", "missing_minutes"
    )


def run_fill_price_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linearly interpolated prices for the holes of each zone's series."""
    t = _t(spark, tables_dir)
    return prices.fill_price_gaps(prices.price_series_gaps(t.price_points), t.latest_prices)


def run_price_convergence_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of clock hours per month in which all zones cleared alike."""
    t = _t(spark, tables_dir)
    return prices.price_convergence_monthly(prices.price_spread_by_hour(prices.zone_hourly_averages(t.latest_prices)))


def run_hourly_average_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices resampled to UTC clock hours per zone."""
    return prices.hourly_average_prices(_t(spark, tables_dir).silver_prices)


# Generation.
def run_daily_energy_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy in MWh per zone, UTC day and production type."""
    return generation.daily_energy_by_type(_t(spark, tables_dir).generation_points)


def run_generation_type_share_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each production type in monthly generation per zone."""
    return generation.generation_type_share_monthly(_t(spark, tables_dir).latest_generation)


def run_generation_mix_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean output per production type as columns, per zone and UTC day."""
    return generation.generation_mix_pivot(_t(spark, tables_dir).latest_generation)


def run_complete_generation_mix(spark: SparkSession, tables_dir: str, max_hours: float = 3) -> DataFrame:
    """The generation mix with short holes of single production types filled."""
    return generation.complete_generation_mix(_t(spark, tables_dir).generation_points, max_hours)


def run_unknown_production_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production-type codes outside the standard twenty."""
    return generation.unknown_production_codes(_t(spark, tables_dir).generation_points)


def run_daily_weighted_renewable_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output-weighted renewable share per zone and UTC day."""
    return generation.daily_weighted_renewable_share(_t(spark, tables_dir).generation_mix)


def run_renewable_surplus_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest stretch per zone with at least half renewable generation."""
    return generation.renewable_surplus_streaks(_t(spark, tables_dir).latest_mix)


def run_capture_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output-weighted price per production type, zone and month, against the base price."""
    t = _t(spark, tables_dir)
    return generation.capture_prices(t.latest_prices, t.latest_generation)


def run_price_response_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of price on each production type's output, per zone."""
    t = _t(spark, tables_dir)
    return generation.price_response_by_type(t.latest_prices, t.latest_generation)


def run_renewable_share_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price statistics per zone within bands of renewable share."""
    t = _t(spark, tables_dir)
    return generation.renewable_share_bands(t.latest_prices, t.latest_mix)


def run_price_generation_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many price points found a mix at the same instant, per zone."""
    t = _t(spark, tables_dir)
    return generation.price_generation_match_rate(t.silver_prices, t.generation_mix)


def run_renewable_share_at_negative_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renewable share at negative-price instants against the rest."""
    t = _t(spark, tables_dir)
    return generation.renewable_share_at_negative_prices(t.latest_prices, t.latest_mix)


def run_price_asof_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each price with the latest mix of its zone at most an hour old."""
    t = _t(spark, tables_dir)
    return generation.price_asof_generation(t.silver_prices, t.generation_mix)


# History checks.
def run_point_value_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered with more than one distinct value."""
    t = _t(spark, tables_dir)
    return history.point_value_conflicts(t.price_points, t.generation_points)


def run_load_latency_by_zone(spark: SparkSession, tables_dir: str, late_hours: float = 48) -> DataFrame:
    """Load delay of parsed rows per feed and zone."""
    t = _t(spark, tables_dir)
    return history.load_latency_by_zone(t.price_points, t.generation_points, late_hours)


def run_data_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest delivery instant and load time held per feed and zone."""
    t = _t(spark, tables_dir)
    return history.data_freshness(t.price_points, t.generation_points)


def run_approx_distinct_instants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and estimated distinct delivery instants per feed and zone."""
    t = _t(spark, tables_dir)
    return history.approx_distinct_instants(t.price_points, t.generation_points)


def run_storage_revenue_backtest(spark: SparkSession, tables_dir: str, capacity: int = 4) -> DataFrame:
    """The most a store could have earned from each zone's prices per month."""
    return prices.storage_revenue(prices.zone_hourly_averages(_t(spark, tables_dir).latest_prices), capacity)


def run_compute_placement_backtest(spark: SparkSession, tables_dir: str, move_cost: float = 10.0) -> DataFrame:
    """The least that batch compute could have paid per month, moved to wherever power is cheap."""
    return prices.compute_placement(prices.zone_hourly_averages(_t(spark, tables_dir).latest_prices), move_cost)


def run_day_ahead_price_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table for day-ahead price models, from earlier days only."""
    t = _t(spark, tables_dir)
    return prices.day_ahead_features(prices.zone_hourly_averages(t.latest_prices), t.latest_generation)


def run_upsert_conflict_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose latest value a later delivery changed, per feed, zone and day."""
    t = _t(spark, tables_dir)
    return history.upsert_conflict_audit(t.price_points, t.generation_points)
