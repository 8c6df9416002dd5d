"""Price, generation and history analyses against their DuckDB statements,
and the approximate ones against exact answers within their error bounds."""

import math
from datetime import datetime, timedelta, timezone

import pytest

from ampgrid.operators.generation import complete_generation_mix
from ampgrid.plans import analytics as a
from ampgrid.plans import analytics_sql as sql
from tests.compare import assert_matches_sql, duck

CASES = [
    ("negative_price_summary", a.run_negative_price_summary, sql.NEGATIVE_PRICE_SUMMARY_SQL),
    ("negative_price_runs", a.run_negative_price_runs, sql.NEGATIVE_PRICE_RUNS_SQL),
    ("peak_offpeak_prices", a.run_peak_offpeak_prices, sql.PEAK_OFFPEAK_PRICES_SQL),
    ("monthly_price_rollup", a.run_monthly_price_rollup, sql.MONTHLY_PRICE_ROLLUP_SQL),
    ("price_duration_curve", a.run_price_duration_curve, sql.PRICE_DURATION_CURVE_SQL),
    ("top_price_spikes", a.run_top_price_spikes, sql.TOP_PRICE_SPIKES_SQL),
    ("top_price_ramps", a.run_top_price_ramps, sql.TOP_PRICE_RAMPS_SQL),
    ("price_spread_by_hour", a.run_price_spread_by_hour, sql.PRICE_SPREAD_BY_HOUR_SQL),
    ("best_charging_window", a.run_best_charging_window, sql.BEST_CHARGING_WINDOW_SQL),
    ("daily_arbitrage_spread", a.run_daily_arbitrage_spread, sql.DAILY_ARBITRAGE_SPREAD_SQL),
    ("rolling_price_stats", a.run_rolling_price_stats, sql.ROLLING_PRICE_STATS_SQL),
    ("weekday_weekend_price_gap", a.run_weekday_weekend_price_gap, sql.WEEKDAY_WEEKEND_PRICE_GAP_SQL),
    ("hourly_price_profile", a.run_hourly_price_profile, sql.HOURLY_PRICE_PROFILE_SQL),
    ("price_zscore_outliers", a.run_price_zscore_outliers, sql.PRICE_ZSCORE_OUTLIERS_SQL),
    ("exact_price_percentiles", a.run_exact_price_percentiles, sql.EXACT_PRICE_PERCENTILES_SQL),
    ("price_correlation_to_reference", a.run_price_correlation_to_reference, sql.PRICE_CORRELATION_TO_REFERENCE_SQL),
    ("price_series_gaps", a.run_price_series_gaps, sql.PRICE_SERIES_GAPS_SQL),
    ("fill_price_gaps", a.run_fill_price_gaps, sql.FILL_PRICE_GAPS_SQL),
    ("hourly_average_prices", a.run_hourly_average_prices, sql.HOURLY_AVERAGE_PRICES_SQL),
    ("price_convergence_monthly", a.run_price_convergence_monthly, sql.PRICE_CONVERGENCE_MONTHLY_SQL),
    ("renewable_share_at_negative_prices", a.run_renewable_share_at_negative_prices,
     sql.RENEWABLE_SHARE_AT_NEGATIVE_PRICES_SQL),
    ("daily_energy_by_type", a.run_daily_energy_by_type, sql.DAILY_ENERGY_BY_TYPE_SQL),
    ("generation_type_share_monthly", a.run_generation_type_share_monthly, sql.GENERATION_TYPE_SHARE_MONTHLY_SQL),
    ("generation_mix_pivot", a.run_generation_mix_pivot, sql.GENERATION_MIX_PIVOT_SQL),
    ("complete_generation_mix", a.run_complete_generation_mix, sql.COMPLETE_GENERATION_MIX_SQL),
    ("unknown_production_codes", a.run_unknown_production_codes, sql.UNKNOWN_PRODUCTION_CODES_SQL),
    ("daily_weighted_renewable_share", a.run_daily_weighted_renewable_share, sql.DAILY_WEIGHTED_RENEWABLE_SHARE_SQL),
    ("renewable_surplus_streaks", a.run_renewable_surplus_streaks, sql.RENEWABLE_SURPLUS_STREAKS_SQL),
    ("capture_prices", a.run_capture_prices, sql.CAPTURE_PRICES_SQL),
    ("renewable_share_bands", a.run_renewable_share_bands, sql.RENEWABLE_SHARE_BANDS_SQL),
    ("price_response_by_type", a.run_price_response_by_type, sql.PRICE_RESPONSE_BY_TYPE_SQL),
    ("price_generation_match_rate", a.run_price_generation_match_rate, sql.PRICE_GENERATION_MATCH_RATE_SQL),
    ("price_asof_generation", a.run_price_asof_generation, sql.PRICE_ASOF_GENERATION_SQL),
    ("point_value_conflicts", a.run_point_value_conflicts, sql.POINT_VALUE_CONFLICTS_SQL),
    ("load_latency_by_zone", a.run_load_latency_by_zone, sql.LOAD_LATENCY_BY_ZONE_SQL),
    ("data_freshness", a.run_data_freshness, sql.DATA_FRESHNESS_SQL),
    ("day_ahead_price_features", a.run_day_ahead_price_features, sql.DAY_AHEAD_PRICE_FEATURES_SQL),
    ("upsert_conflict_audit", a.run_upsert_conflict_audit, sql.UPSERT_CONFLICT_AUDIT_SQL),
]


@pytest.mark.parametrize("name,run,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, sf001, name, run, statement):
    assert_matches_sql(run(spark, sf001), sf001, statement)


def test_approx_price_percentiles_within_rank_bound(spark, sf001):
    got = {r.country: r for r in a.run_approx_price_percentiles(spark, sf001).collect()}
    con = duck(sf001)
    lists = con.sql(sql.with_ctes(sql.LATEST_PRICES_CTE, body="""
        SELECT country, list(price_eur_mwh ORDER BY price_eur_mwh) FROM latest_prices GROUP BY 1""")).fetchall()
    assert set(got) == {c for c, _ in lists}
    for country, prices in lists:
        n = len(prices)
        row = got[country]
        assert row.n_points == n
        assert row.p05 <= row.p50 <= row.p95
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(prices) if x == v]
            assert ranks, f"{country}: {v} is not a price of the zone"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_distinct_instants_within_bound(spark, sf001):
    got = {(r.feed, r.country): r for r in a.run_approx_distinct_instants(spark, sf001).collect()}
    con = duck(sf001)
    exact = con.sql("""
        SELECT 'prices', country, count(*), count(DISTINCT datetime_utc) FROM price_points GROUP BY 2
        UNION ALL SELECT 'generation', country, count(*), count(DISTINCT datetime_utc) FROM generation_points GROUP BY 2
    """).fetchall()
    assert set(got) == {(f, c) for f, c, _, _ in exact}
    for feed, country, n_rows, n_distinct in exact:
        row = got[(feed, country)]
        assert row.n_rows == n_rows
        if n_distinct <= 100:
            assert row.approx_instants == n_distinct
        else:
            assert abs(row.approx_instants - n_distinct) <= 0.05 * n_distinct


def test_short_holes_of_a_type_are_filled(spark):
    # Made-up output: solar (b16) lacks 01:00 and 04:00 to 06:00 and ends at 07:00; gas has every hour.
    at = lambda h: datetime(2024, 1, 31, 20, tzinfo=timezone.utc) + timedelta(hours=h)
    rows = [("NL", at(h), "B04", 100.0, at(0)) for h in range(10)]
    rows += [("NL", at(h), code, 10.0 * h, at(0)) for h, code in ((0, "B16"), (2, " b16"), (3, "B16"), (7, "b16"))]
    points = spark.createDataFrame(rows, "country string, datetime_utc timestamp, psr_type string, quantity_mw double, loaded_at timestamp")
    got = sorted(complete_generation_mix(points).collect(), key=lambda r: r.datetime_utc)
    assert [r.renewable_generation_mw for r in got] == [0, 10, 20, 30, 0, 0, 0, 70, 0, 0]
    assert [(r.n_filled, r.n_open) for r in got] == [(0, 0), (1, 0), (0, 0), (0, 0), (0, 1), (0, 1), (0, 1), (0, 0), (0, 0), (0, 0)]
    assert {r.n_open for r in complete_generation_mix(points, max_hours=4).collect()} == {0}
    assert complete_generation_mix(points.limit(0)).count() == 0


def test_holes_are_filled_without_joining_the_history(spark):
    # Made-up output around the end of a four-week stretch: wind lacks the last and the first hour.
    edge = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(weeks=4 * 700)
    at = lambda h: edge + timedelta(hours=h)
    rows = [("NL", at(h), "B04", 50.0, at(0)) for h in range(-3, 4)]
    rows += [("NL", at(-2), "B19", 10.0, at(0)), ("NL", at(1), "B19", 40.0, at(0)), ("NL", at(1), "B19", 99.0, at(-1)), ("NL", at(2), "B19", None, at(0))]
    points = spark.createDataFrame(rows, "country string, datetime_utc timestamp, psr_type string, quantity_mw double, loaded_at timestamp")
    mix = complete_generation_mix(points)
    assert "Join" not in mix._jdf.queryExecution().executedPlan().toString()
    got = sorted(mix.collect(), key=lambda r: r.datetime_utc)
    assert [r.renewable_generation_mw for r in got] == pytest.approx([0, 10, 20, 30, 40, 0, 0])
    assert [(r.n_filled, r.n_open) for r in got] == [(0, 0), (0, 0), (1, 0), (1, 0), (0, 0), (0, 0), (0, 0)]
