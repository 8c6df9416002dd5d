"""Analyses over stored silver and gold equal those derived from the history."""

from ampgrid.plans import analytics, market
from ampgrid.plans.context import STORED_ROOT_CONF, MarketTables
from tests.compare import assert_same_rows, rows_of_spark


def test_stored_tables_feed_the_same_results(spark, sf001, scratch):
    counts = {r.table_name: r.n_rows for r in market.run_store_silver_and_gold(spark, sf001, scratch).collect()}
    derived = MarketTables(spark, sf001)
    assert counts["latest_prices"] == derived.latest_prices.count()
    assert counts["hourly_market"] == derived.hourly_market.count()
    stored = MarketTables(spark, sf001, scratch)
    assert_same_rows(rows_of_spark(stored.daily_summary), rows_of_spark(derived.daily_summary))
    before = rows_of_spark(analytics.run_negative_price_runs(spark, sf001))
    spark.conf.set(STORED_ROOT_CONF, scratch)
    try:
        after = rows_of_spark(analytics.run_negative_price_runs(spark, sf001))
        inputs = analytics.run_negative_price_runs(spark, sf001).inputFiles()
        assert inputs and all("prices_latest" in f for f in inputs)
    finally:
        spark.conf.unset(STORED_ROOT_CONF)
    assert_same_rows(after, before)


def test_selection_prunes_zone_partitions_of_stored_tables(spark, sf001, scratch):
    market.run_store_silver_and_gold(spark, sf001, scratch)
    spark.conf.set(STORED_ROOT_CONF, scratch)
    try:
        df = market.run_hourly_slice(spark, sf001, countries=["DE"], days_back=3, as_of="2025-12-20 00:00:00")
        plan = df._jdf.queryExecution().executedPlan().toString()
        rows = df.collect()
    finally:
        spark.conf.unset(STORED_ROOT_CONF)
    scans = [line for line in plan.split("\n") if "PartitionFilters" in line]
    assert scans and all("country" in line and "DE" in line for line in scans), scans
    assert rows and {r.country for r in rows} == {"DE"}


def test_selection_reads_recent_months_only(spark, data_root, scratch):
    tables = f"{data_root}/sf0.1"
    chosen = {"countries": ["DE", "EC"], "as_of": "2025-11-05 12:00:00"}
    runs = (market.run_hourly_slice, market.run_daily_slice, market.run_market_series)
    derived = [rows_of_spark(run(spark, tables, **chosen)) for run in runs]
    market.run_store_silver_and_gold(spark, tables, scratch)
    spark.conf.set(STORED_ROOT_CONF, scratch)
    try:
        for run, expected in zip(runs, derived):
            got = run(spark, tables, **chosen)
            scan = next(line for line in got._jdf.queryExecution().executedPlan().toString().split("\n") if "PartitionFilters" in line)
            assert "month" in scan.split("PartitionFilters")[1].split("PushedFilters")[0]
            assert expected
            assert_same_rows(rows_of_spark(got), expected)
    finally:
        spark.conf.unset(STORED_ROOT_CONF)
