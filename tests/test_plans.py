"""Plan properties: results independent of partitioning, filters reaching
the scan, and ordered work never windowed by zone alone."""

import datetime as dt
import re

from pyspark.sql import functions as F

from ampgrid.operators import prices
from ampgrid.operators.sequence import with_previous, with_running_totals
from ampgrid.plans import analytics, market
from tests.compare import assert_same_rows, rows_of_spark


def test_results_do_not_depend_on_partitioning(spark, sf001):
    runs = [analytics.run_negative_price_runs, analytics.run_price_duration_curve, analytics.run_top_price_ramps,
            analytics.run_price_series_gaps, analytics.run_renewable_surplus_streaks,
            analytics.run_price_asof_generation, analytics.run_capture_prices, analytics.run_best_charging_window,
            analytics.run_daily_arbitrage_spread, analytics.run_rolling_price_stats, analytics.run_fill_price_gaps]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [rows_of_spark(r(spark, sf001)) for r in runs]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = [rows_of_spark(r(spark, sf001)) for r in runs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for a, b in zip(one, many):
        assert_same_rows(a, b)


def test_slice_filters_reach_the_price_scan(spark, sf001):
    df = market.run_hourly_slice(spark, sf001, countries=["DE"], days_back=3, as_of="2025-12-20 00:00:00")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "price_points.parquet" in line or "PushedFilters" in line]
    pushed = " ".join(line for line in plan.split("\n") if "PushedFilters" in line)
    assert "EqualTo(country,DE)" in pushed or "In(country, [DE])" in pushed, scans
    assert "GreaterThanOrEqual(datetime_utc" in pushed, scans


def test_hot_zone_is_split_across_months(spark):
    # Made-up prices: one zone holds almost every row, over several months.
    start = dt.datetime(2025, 1, 1)
    rows = [("HOT", start + dt.timedelta(hours=h), float((h * 37) % 101 - 50)) for h in range(24 * 120)]
    rows += [("COLD", start + dt.timedelta(days=d), float(d % 7 - 3)) for d in range(120)]
    df = spark.createDataFrame(rows, "country string, datetime_utc timestamp, price_eur_mwh double")
    prev = with_previous(df, ["country"], "datetime_utc", ["price_eur_mwh"])
    lines = prev._jdf.queryExecution().executedPlan().toString().split("\n")
    windows = [(i, re.search(r"Window \[.*?\], \[([^\]]*)\]", line)) for i, line in enumerate(lines)]
    windows = [(i, m.group(1)) for i, m in windows if m]
    assert any("_bucket" in spec for _i, spec in windows)
    for i, spec in windows:
        if "_bucket" in spec:
            continue
        # A window by zone alone only ever reads the per-bucket aggregate.
        below = lines[i + 1:]
        exchange = next(j for j, line in enumerate(below) if "Exchange" in line)
        assert "Aggregate" in below[exchange + 1], below[:exchange + 2]
    got = {(r.country, r.datetime_utc): (r.prev_datetime_utc, r.prev_price_eur_mwh) for r in prev.collect()}
    by_zone = {}
    for c, t, p in sorted(rows):
        by_zone.setdefault(c, []).append((t, p))
    for c, pts in by_zone.items():
        for i, (t, _p) in enumerate(pts):
            want = (pts[i - 1][0], pts[i - 1][1]) if i else (None, None)
            assert got[(c, t)] == want
    totals = with_running_totals(df, ["country"], "datetime_utc", {"n": F.lit(1)})
    numbered = {(r.country, r.datetime_utc): r.n for r in totals.collect()}
    for c, pts in by_zone.items():
        assert [numbered[(c, t)] for t, _ in pts] == list(range(1, len(pts) + 1))
    runs = prices.negative_price_runs(df.withColumn("loaded_at", F.lit(None).cast("timestamp")))
    n_neg = sum(1 for _c, _t, p in rows if p < 0)
    assert runs.agg(F.sum("n_points")).collect()[0][0] == n_neg
