"""Silver, gold, marts and dashboard jobs against their DuckDB statements."""

import pytest

from ampgrid.plans import market
from ampgrid.plans import market_sql as sql
from tests.compare import assert_matches_sql

CASES = [
    ("silver_prices", market.run_silver_prices, sql.SILVER_PRICES_SQL),
    ("silver_generation", market.run_silver_generation, sql.SILVER_GENERATION_SQL),
    ("upsert_latest_prices", market.run_upsert_latest_prices, sql.UPSERT_LATEST_PRICES_SQL),
    ("upsert_latest_generation", market.run_upsert_latest_generation, sql.UPSERT_LATEST_GENERATION_SQL),
    ("production_type_labels", market.run_production_type_labels, sql.PRODUCTION_TYPE_LABELS_SQL),
    ("silver_quality_profile", market.run_silver_quality_profile, sql.SILVER_QUALITY_PROFILE_SQL),
    ("generation_mix", market.run_generation_mix, sql.GENERATION_MIX_SQL),
    ("hourly_market", market.run_hourly_market, sql.HOURLY_MARKET_SQL),
    ("daily_summary", market.run_daily_summary, sql.DAILY_SUMMARY_SQL),
    ("layer_row_counts", market.run_layer_row_counts, sql.LAYER_ROW_COUNTS_SQL),
    ("export_and_reconcile_gold", market.run_export_and_reconcile_gold, sql.EXPORT_AND_RECONCILE_GOLD_SQL),
    ("dim_country", market.run_dim_country, sql.DIM_COUNTRY_SQL),
    ("dim_date", market.run_dim_date, sql.DIM_DATE_SQL),
    ("fct_hourly_market", market.run_fct_hourly_market, sql.FCT_HOURLY_MARKET_SQL),
    ("fct_daily_summary", market.run_fct_daily_summary, sql.FCT_DAILY_SUMMARY_SQL),
    ("refresh_marts", market.run_refresh_marts, sql.REFRESH_MARTS_SQL),
    ("star_schema_checks", market.run_star_schema_checks, sql.STAR_SCHEMA_CHECKS_SQL),
    ("mart_null_violations", market.run_mart_null_violations, sql.MART_NULL_VIOLATIONS_SQL),
    ("mart_orphan_keys", market.run_mart_orphan_keys, sql.MART_ORPHAN_KEYS_SQL),
    ("mart_duplicate_keys", market.run_mart_duplicate_keys, sql.MART_DUPLICATE_KEYS_SQL),
    ("country_options", market.run_country_options, sql.COUNTRY_OPTIONS_SQL),
    ("cheapest_hours", market.run_cheapest_hours, sql.CHEAPEST_HOURS_SQL),
    ("cheapest_hours_by_weekday", market.run_cheapest_hours_by_weekday, sql.CHEAPEST_HOURS_BY_WEEKDAY_SQL),
    ("renewable_price_effect", market.run_renewable_price_effect, sql.RENEWABLE_PRICE_EFFECT_SQL),
    ("renewable_price_effect_by_hour", market.run_renewable_price_effect_by_hour, sql.RENEWABLE_PRICE_EFFECT_BY_HOUR_SQL),
]


@pytest.mark.parametrize("name,run,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, sf001, name, run, statement):
    assert_matches_sql(run(spark, sf001), sf001, statement)


def test_upserts_are_order_free_and_idempotent(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from ampgrid import schemas
    from ampgrid.operators import silver
    from ampgrid.sources import tables
    from tests.compare import assert_same_rows, rows_of_spark

    pts = tables.price_points(spark, sf001)
    cut = pts.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).collect()[0][0]
    a = pts.where(F.unix_micros("loaded_at") <= cut)
    b = pts.where(F.unix_micros("loaded_at") > cut)
    full = rows_of_spark(silver.latest_prices(pts))
    ab = silver.merge_latest_prices(silver.merge_latest_prices(None, a), b)
    ba = silver.merge_latest_prices(silver.merge_latest_prices(None, b), a)
    abb = silver.merge_latest_prices(ab, b)
    for merged in (ab, ba, abb):
        assert_same_rows(rows_of_spark(merged), full)
    # Stored merge: the merged table goes to a new location, never the one read.
    first = market.run_upsert_latest_prices(spark, sf001, target_path=f"{scratch}/v1")
    second = market.run_upsert_latest_prices(spark, sf001, current_path=f"{scratch}/v1", target_path=f"{scratch}/v2")
    assert_same_rows(rows_of_spark(second), rows_of_spark(first))
    with pytest.raises(ValueError):
        market.run_upsert_latest_prices(spark, sf001, current_path=f"{scratch}/v2", target_path=f"{scratch}/v2")
    assert schemas.LATEST_PRICES.names == second.columns

    gen = tables.generation_points(spark, sf001)
    g_full = rows_of_spark(silver.latest_generation(gen))
    g_cut = gen.where(F.unix_micros("loaded_at") <= cut)
    g_rest = gen.where(F.unix_micros("loaded_at") > cut)
    g_merged = silver.merge_latest_generation(silver.merge_latest_generation(None, g_rest), g_cut)
    assert_same_rows(rows_of_spark(g_merged), g_full)


def test_incremental_upsert_equals_full_merge(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from ampgrid.sources import tables
    from tests.compare import assert_same_rows, rows_of_spark

    pts = tables.price_points(spark, sf001)
    cut = pts.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).collect()[0][0]
    import datetime as dt

    since = dt.datetime.fromtimestamp(cut / 1e6, dt.timezone.utc).replace(tzinfo=None)
    from ampgrid.operators import silver

    # Earlier run: the state after merging only deliveries up to the cut.
    silver.merge_latest_prices(None, pts.where(F.col("loaded_at") <= F.lit(since))).write.parquet(f"{scratch}/v1")
    # This run: only deliveries after the cut, merged into that state.
    second = market.run_upsert_latest_prices(spark, sf001, current_path=f"{scratch}/v1",
                                             target_path=f"{scratch}/v2", since=since)
    full = market.run_upsert_latest_prices(spark, sf001, target_path=f"{scratch}/full")
    assert_same_rows(rows_of_spark(second), rows_of_spark(full))
    g = market.run_upsert_latest_generation(spark, sf001, target_path=f"{scratch}/g1", since=since)
    assert g.where(F.col("loaded_at") <= F.lit(since)).count() == 0
