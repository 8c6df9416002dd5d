"""Edge cases of the gold, mart and dashboard operators on small made-up rows."""

import datetime as dt

from ampgrid import schemas
from ampgrid.operators import marts, serving


def ts(day, h=0, m=0):
    return dt.datetime(2025, 3, day, h, m)


def test_cheapest_hours_tie_goes_to_the_earlier_hour(spark):
    rows = [("NL", dt.date(2025, 3, 1), ts(1, h), h, p, None, None, None)
            for h, p in [(5, 10.0), (3, 10.0), (4, 20.0), (1, 30.0)]]
    fct = spark.createDataFrame(rows, schemas.FCT_HOURLY_MARKET)
    got = [(r.rank, r.hour_of_day) for r in serving.cheapest_hours(fct, k=3).orderBy("rank").collect()]
    assert got == [(1, 3), (2, 5), (3, 4)]


def test_price_effect_edge_variances(spark):
    rows = [("AA", ts(1, h), 5.0, float(h)) for h in range(3)] + [("BB", ts(1, h), float(h), 7.0) for h in range(3)]
    fct = spark.createDataFrame(
        [(c, t.date(), t, t.hour, p, None, None, s) for c, t, p, s in rows], schemas.FCT_HOURLY_MARKET)
    got = {r.country: r for r in serving.renewable_price_effect(fct).collect()}
    assert got["AA"].r2 == 1.0 and got["AA"].slope == 0.0
    assert got["BB"].slope is None and got["BB"].r2 is None and got["BB"].n == 3


def test_slices_include_the_cut_off_and_later_rows(spark):
    as_of = ts(15, 12)
    rows = [("NL", ts(1, 12)), ("NL", ts(1, 11, 45)), ("NL", ts(16)), ("NL", None), ("BE", ts(10))]
    fct = spark.createDataFrame(
        [(c, t.date() if t else None, t, t.hour if t else None, 1.0, None, None, None) for c, t in rows],
        schemas.FCT_HOURLY_MARKET)
    got = sorted(r.datetime_utc for r in serving.hourly_slice(fct, ["NL", "NL"], 14, as_of).collect())
    assert got == [ts(1, 12), ts(16)]
    assert serving.hourly_slice(fct, [], 14, as_of).count() == 0
    share = serving.market_series(serving.hourly_slice(fct, ["NL"], 14, as_of), "share")
    assert share.count() == 0


def test_dates_stay_utc_whatever_the_session_zone(spark, sf0001):
    from ampgrid.plans.context import MarketTables
    from tests.compare import assert_same_rows, rows_of_spark

    utc = rows_of_spark(MarketTables(spark, sf0001).marts["fct_hourly_market"].select(
        "country", "date_day", "hour_of_day", "price_eur_mwh"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Amsterdam")
        other = rows_of_spark(MarketTables(spark, sf0001).marts["fct_hourly_market"].select(
            "country", "date_day", "hour_of_day", "price_eur_mwh"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(other, utc)


def test_flat_zone_month_has_no_outliers_and_no_error(spark):
    from ampgrid.operators import prices

    # Made-up prices: a zone-month with one constant price (zero deviation).
    rows = [("FL", ts(d, h), 42.0, ts(d, h)) for d in range(1, 4) for h in range(24)]
    latest = spark.createDataFrame(rows, schemas.LATEST_PRICES)
    assert prices.price_zscore_outliers(latest, 0.0).count() == 0


def test_asof_join_tolerance_and_bucket_edges(spark):
    from ampgrid.operators import generation

    # Made-up prices and mix instants around hour boundaries.
    prices = spark.createDataFrame([
        ("NL", ts(1, 10, 0), 1.0),    # 09:00 (exactly 60 min old) and 09:15 qualify
        ("NL", ts(1, 10, 1), 2.0),    # 09:00 is 61 min old; 09:15 is 46 min old
        ("NL", ts(1, 12, 30), 3.0),   # latest candidate 12:15 wins over 11:45
        ("NL", ts(1, 15, 0), 4.0),    # nothing within the hour
        ("BE", ts(1, 10, 0), 5.0),    # other zone's mix never matches
        ("NL", None, 6.0),            # no time: not output
    ], schemas.PRICES)
    mix = spark.createDataFrame([
        ("NL", ts(1, 9, 0), 100.0, 50.0, 50.0),
        ("NL", ts(1, 9, 15), 200.0, 50.0, 25.0),
        ("NL", ts(1, 11, 45), 300.0, 30.0, 10.0),
        ("NL", ts(1, 12, 15), 400.0, 40.0, 10.0),
        ("NL", ts(1, 13, 59), 500.0, 50.0, 10.0),
    ], schemas.GENERATION_MIX)
    got = {(r.country, r.datetime_utc): r.mix_datetime_utc
           for r in generation.price_asof_generation(prices, mix).collect()}
    assert got == {
        ("NL", ts(1, 10, 0)): ts(1, 9, 15),       # the latest within the hour, not the oldest
        ("NL", ts(1, 10, 1)): ts(1, 9, 15),
        ("NL", ts(1, 12, 30)): ts(1, 12, 15),
        ("NL", ts(1, 15, 0)): None,
        ("BE", ts(1, 10, 0)): None,
    }


def test_asof_join_includes_a_mix_exactly_at_the_tolerance(spark):
    from ampgrid.operators import generation

    prices = spark.createDataFrame([("NL", ts(1, 10, 0), 1.0), ("NL", ts(1, 10, 0), 2.0)], schemas.PRICES)
    mix = spark.createDataFrame([("NL", ts(1, 9, 0), 100.0, 50.0, 50.0)], schemas.GENERATION_MIX)
    rows = generation.price_asof_generation(prices, mix).collect()
    assert len(rows) == 2 and all(r.mix_datetime_utc == ts(1, 9, 0) for r in rows)
    late = spark.createDataFrame([("NL", ts(1, 10, 1), 1.0)], schemas.PRICES)
    assert generation.price_asof_generation(late, mix).collect()[0].mix_datetime_utc is None
