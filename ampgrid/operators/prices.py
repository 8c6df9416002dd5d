"""Price analytics over the latest-wins price table (one price per zone and instant).

Plain statistics are group-bys with partial aggregation. Ordered work per
zone (runs, ramps, duration ranks, gaps) goes through ``sequence`` so that a
large zone is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ampgrid.functions import hour_of_day, month_start, utc_date
from ampgrid.operators.sequence import ranked, with_previous, with_running_totals

PRICE_COL = "price_eur_mwh"


def negative_price_summary(latest: DataFrame) -> DataFrame:
    """Negative prices per zone and month: count, share of points, lowest price."""
    return (
        latest.groupBy("country", month_start("datetime_utc").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_points"),
            F.count_if(F.col(PRICE_COL) < 0).alias("n_negative"),
            F.min(F.col(PRICE_COL)).alias("min_price"),
        )
        .withColumn("negative_pct", F.col("n_negative") * 100.0 / F.col("n_points"))
        .select("country", "month", "n_points", "n_negative", "negative_pct", "min_price")
    )


def runs_of(rows: DataFrame, by: list[str], order: str, flag: Column) -> DataFrame:
    """Tag rows that belong to maximal runs of consecutive flagged rows.

    Adds ``_run``: rows of one run share it (global row number minus the
    number of flagged rows so far is constant along a run). Unflagged rows
    are dropped.
    """
    totals = with_running_totals(rows.withColumn("_flag", flag), by, order,
                                 {"_rn": F.lit(1), "_nflag": F.col("_flag").cast("int")})
    return totals.where(F.col("_flag")).withColumn("_run", F.col("_rn") - F.col("_nflag")).drop(
        "_flag", "_rn", "_nflag"
    )


def negative_price_runs(latest: DataFrame) -> DataFrame:
    """Each maximal run of consecutive negative prices per zone (neighbours in
    time order, whatever the gap between them)."""
    runs = runs_of(latest.select("country", "datetime_utc", "price_eur_mwh"), ["country"], "datetime_utc", F.col(PRICE_COL) < 0)
    return runs.groupBy("country", "_run").agg(
        F.min("datetime_utc").alias("run_start"),
        F.max("datetime_utc").alias("run_end"),
        F.count(F.lit(1)).alias("n_points"),
        F.min(F.col(PRICE_COL)).alias("min_price"),
        F.avg(F.col(PRICE_COL)).alias("avg_price"),
    ).drop("_run")


def peak_offpeak_prices(latest: DataFrame) -> DataFrame:
    """Daily base, peak (07-18 UTC on weekdays) and off-peak means per zone."""
    d = utc_date("datetime_utc")
    is_peak = (hour_of_day("datetime_utc").between(7, 18)) & (F.dayofweek(d).between(2, 6))
    return latest.groupBy("country", d.alias("date")).agg(
        F.avg(F.col(PRICE_COL)).alias("base_price"),
        F.avg(F.when(is_peak, F.col(PRICE_COL))).alias("peak_price"),
        F.avg(F.when(~is_peak, F.col(PRICE_COL))).alias("offpeak_price"),
        F.count(F.lit(1)).alias("n_points"),
    )


def monthly_price_rollup(latest: DataFrame) -> DataFrame:
    """Price statistics at zone-month, zone-year, zone and grand-total level."""
    rolled = (
        latest.select(
            "country",
            F.year("datetime_utc").alias("year"),
            F.month("datetime_utc").alias("month"),
            "price_eur_mwh",
        )
        .rollup("country", "year", "month")
        .agg(
            F.grouping_id().alias("_gid"),
            F.count(F.lit(1)).alias("n_points"),
            F.avg(F.col(PRICE_COL)).alias("avg_price"),
            F.min(F.col(PRICE_COL)).alias("min_price"),
            F.max(F.col(PRICE_COL)).alias("max_price"),
        )
    )
    level = (
        F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "year")
        .when(F.col("_gid") == 3, "country").otherwise("all")
    )
    return rolled.select(level.alias("level"), "country", "year", "month", "n_points", "avg_price", "min_price",
                         "max_price")


def duration_curve(latest: DataFrame) -> DataFrame:
    """Every price point ranked from highest to lowest per zone, with its
    percentile of time; the earlier instant first on ties."""
    r = ranked(latest.select("country", "datetime_utc", "price_eur_mwh"), ["country"],
               [F.col("price_eur_mwh").desc(), F.col("datetime_utc").asc()], size_col="_n")
    return r.select(
        "country", F.col("rank").cast("long").alias("rank"), "datetime_utc", "price_eur_mwh",
        (F.col("rank") * 100.0 / F.col("_n")).alias("pct_of_time"),
    )


def top_k_per_zone(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows per zone under ``order``, ranked 1..k.

    Spark applies the rank limit inside each partition before the shuffle,
    so only ``k`` rows per zone and partition move.
    """
    w = Window.partitionBy("country").orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_price_spikes(latest: DataFrame, k: int = 10) -> DataFrame:
    return top_k_per_zone(latest, [F.col(PRICE_COL).desc(), F.col("datetime_utc").asc()], k).select(
        "country", "rank", "datetime_utc", "price_eur_mwh"
    )


def top_price_ramps(latest: DataFrame, k: int = 10) -> DataFrame:
    """Largest absolute changes between consecutive price points per zone."""
    prev = with_previous(latest.select("country", "datetime_utc", "price_eur_mwh"), ["country"], "datetime_utc",
                         ["price_eur_mwh"])
    ramps = prev.where(F.col("prev_datetime_utc").isNotNull()).select(
        "country", "datetime_utc", "prev_datetime_utc", "price_eur_mwh",
        F.col("prev_price_eur_mwh").alias("prev_price"),
        (F.col(PRICE_COL) - F.col("prev_price_eur_mwh")).alias("delta"),
    )
    return top_k_per_zone(ramps, [F.abs("delta").desc(), F.col("datetime_utc").asc()], k).select(
        "country", "rank", "datetime_utc", "prev_datetime_utc", "price_eur_mwh", "prev_price", "delta"
    )


def zone_hourly_averages(latest: DataFrame) -> DataFrame:
    """Mean price per zone and UTC clock hour."""
    return latest.groupBy("country", F.date_trunc("hour", "datetime_utc").alias("hour_start")).agg(
        F.avg(F.col(PRICE_COL)).alias("avg_price")
    )


def price_spread_by_hour(hourly_avg: DataFrame) -> DataFrame:
    """Per clock hour: zones priced, cheapest and dearest zone and the spread
    (ties go to the smallest zone code)."""
    a = F.col("avg_price")
    return hourly_avg.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("n_zones"),
        F.min(a).alias("min_price"),
        F.max(a).alias("max_price"),
        F.min(F.struct(a, F.col("country"))).getField("country").alias("cheapest_zone"),
        F.min(F.struct((-a).alias("neg"), F.col("country"))).getField("country").alias("dearest_zone"),
    ).withColumn("spread", F.col("max_price") - F.col("min_price")).select(
        "hour_start", "n_zones", "min_price", "max_price", "spread", "cheapest_zone", "dearest_zone"
    )


def best_charging_window(hourly_avg: DataFrame, hours: int = 4) -> DataFrame:
    """Per zone and UTC date, the cheapest block of ``hours`` consecutive
    clock hours (all present), earliest on ties."""
    d = utc_date("hour_start")
    w = Window.partitionBy("country", "date").orderBy("hour_start").rowsBetween(0, hours - 1)
    blocks = (
        hourly_avg.withColumn("date", d)
        .withColumn("_n", F.count(F.lit(1)).over(w))
        .withColumn("_end", F.max("hour_start").over(w))
        .withColumn("_mean", F.avg("avg_price").over(w))
        .where((F.col("_n") == hours)
               & (F.col("_end") == F.col("hour_start") + F.make_dt_interval(F.lit(0), F.lit(hours - 1))))
    )
    best = blocks.groupBy("country", "date").agg(F.min(F.struct("_mean", "hour_start")).alias("_b"))
    return best.select("country", "date", F.col("_b.hour_start").alias("window_start"),
                       F.col("_b._mean").alias("avg_price"))


def daily_arbitrage_spread(hourly_avg: DataFrame, n: int = 4) -> DataFrame:
    """Per zone and UTC date with at least 2n hours: mean of the n dearest
    minus mean of the n cheapest hourly averages (at most 24 values a day)."""
    day = hourly_avg.groupBy("country", utc_date("hour_start").alias("date")).agg(
        F.sort_array(F.collect_list("avg_price")).alias("_p"), F.count(F.lit(1)).alias("n_hours")
    ).where(F.col("n_hours") >= 2 * n)

    def mean_of(arr: Column) -> Column:
        return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.lit(float(n))

    top = mean_of(F.slice(F.reverse("_p"), 1, n))
    bottom = mean_of(F.slice("_p", 1, n))
    return day.select("country", "date", top.alias("top_avg"), bottom.alias("bottom_avg"),
                      (top - bottom).alias("spread"), "n_hours")


def rolling_price_stats(latest: DataFrame) -> DataFrame:
    """Trailing seven-day mean and sample deviation of daily mean prices.

    The window runs over one row per zone and day, so its size is bounded by
    the number of days, not of price points.
    """
    daily = latest.groupBy("country", utc_date("datetime_utc").alias("date")).agg(F.avg(F.col(PRICE_COL)).alias("daily_avg"))
    w = Window.partitionBy("country").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return daily.select(
        "country", "date", "daily_avg",
        F.avg("daily_avg").over(w).alias("rolling_avg_7d"),
        F.stddev_samp("daily_avg").over(w).alias("rolling_std_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_days"),
    )


def weekday_weekend_price_gap(latest: DataFrame) -> DataFrame:
    weekend = F.dayofweek(utc_date("datetime_utc")).isin(1, 7)
    out = latest.groupBy("country", month_start("datetime_utc").alias("month")).agg(
        F.avg(F.when(~weekend, F.col(PRICE_COL))).alias("weekday_avg"),
        F.avg(F.when(weekend, F.col(PRICE_COL))).alias("weekend_avg"),
    )
    return out.withColumn("gap", F.col("weekday_avg") - F.col("weekend_avg"))


def hourly_price_profile(latest: DataFrame) -> DataFrame:
    return latest.groupBy(
        "country", month_start("datetime_utc").alias("month"), hour_of_day("datetime_utc").alias("hour_of_day")
    ).agg(F.avg(F.col(PRICE_COL)).alias("avg_price"), F.count(F.lit(1)).alias("n_points"))


def price_zscore_outliers(latest: DataFrame, z_limit: float = 4.0) -> DataFrame:
    """Points more than ``z_limit`` population deviations from their zone-month mean.

    The statistics window covers one zone-month (at most a few thousand
    points), not a whole zone.
    """
    w = Window.partitionBy("country", "_month")
    stats = (
        latest.withColumn("_month", month_start("datetime_utc"))
        .withColumn("month_mean", F.avg(F.col(PRICE_COL)).over(w))
        .withColumn("month_std", F.stddev_pop(F.col(PRICE_COL)).over(w))
    )
    z = F.try_divide(F.col(PRICE_COL) - F.col("month_mean"), F.col("month_std"))
    return stats.where((F.col("month_std") > 0) & (F.abs(z) > z_limit)).select(
        "country", "datetime_utc", "price_eur_mwh", "month_mean", "month_std", z.alias("z")
    )


def approx_price_percentiles(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """5th, 50th and 95th percentiles per zone from a mergeable sketch."""
    p = F.percentile_approx(F.col(PRICE_COL), [0.05, 0.5, 0.95], accuracy)
    return latest.groupBy("country").agg(F.count(F.lit(1)).alias("n_points"), p.alias("_p")).select(
        "country", "n_points", F.col("_p")[0].alias("p05"), F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p95")
    )


def exact_price_percentiles(latest: DataFrame) -> DataFrame:
    """Exact quartiles per zone and month, linear interpolation between ranks
    (a zone-month holds at most a few thousand points)."""
    p = F.percentile(F.col(PRICE_COL), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return latest.groupBy("country", month_start("datetime_utc").alias("month")).agg(
        F.count(F.lit(1)).alias("n_points"), p.alias("_p")
    ).select("country", "month", "n_points", F.col("_p")[0].alias("p25"), F.col("_p")[1].alias("p50"),
             F.col("_p")[2].alias("p75"))


def price_correlation_to_reference(hourly_avg: DataFrame, ref: str = "DE", min_hours: int = 24) -> DataFrame:
    """Monthly Pearson correlation of each zone's hourly averages with the
    reference zone's over shared hours.

    The reference side has one row per hour, so the join on ``hour_start`` is
    one-to-one per zone and cannot fan out.
    """
    ref_side = hourly_avg.where(F.col("country") == ref).select("hour_start", F.col("avg_price").alias("_ref"))
    pairs = hourly_avg.where(F.col("country") != ref).join(ref_side, "hour_start")
    x, y = F.col("avg_price"), F.col("_ref")
    g = pairs.groupBy("country", month_start("hour_start").alias("month")).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.covar_pop(x, y).alias("_cov"),
        F.stddev_pop(x).alias("_sx"),
        F.stddev_pop(y).alias("_sy"),
        F.avg(x - y).alias("mean_diff"),
    )
    corr = F.when((F.col("_sx") > 0) & (F.col("_sy") > 0), F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy")))
    return g.where(F.col("n_hours") >= min_hours).select("country", "month", "n_hours", corr.alias("correlation"),
                                                          "mean_diff")


def step_minutes_of(resolution: Column) -> Column:
    return (
        F.when(resolution == "PT15M", 15).when(resolution == "PT30M", 30).when(resolution == "PT60M", 60)
    )


def price_series_gaps(price_points: DataFrame) -> DataFrame:
    """Holes between consecutive priced instants longer than the step at the
    earlier instant (its smallest resolution)."""
    instants = price_points.where(F.col("datetime_utc").isNotNull()).groupBy("country", "datetime_utc").agg(
        F.min(step_minutes_of(F.col("resolution"))).alias("step")
    )
    prev = with_previous(instants, ["country"], "datetime_utc", ["step"])
    gap_start = F.col("prev_datetime_utc") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("prev_step"))
    gaps = prev.where(
        F.col("prev_datetime_utc").isNotNull()
        & ((F.unix_seconds("datetime_utc") - F.unix_seconds("prev_datetime_utc")) > F.col("prev_step") * 60)
    )
    return gaps.select(
        "country",
        gap_start.alias("gap_start"),
        F.col("datetime_utc").alias("gap_end"),
        ((F.unix_seconds("datetime_utc") - F.unix_seconds(gap_start)) / 60).cast("long").alias("missing_minutes"),
        F.col("prev_datetime_utc").alias("_t1"),
        F.col("prev_step").alias("_step"),
    )


def fill_price_gaps(gaps: DataFrame, latest: DataFrame) -> DataFrame:
    """Straight-line prices for every missing instant of every gap, from the
    latest prices on both sides."""
    p1 = latest.select("country", F.col("datetime_utc").alias("_t1"), F.col("price_eur_mwh").alias("_p1"))
    p2 = latest.select("country", F.col("datetime_utc").alias("gap_end"), F.col("price_eur_mwh").alias("_p2"))
    g = gaps.join(p1, ["country", "_t1"], "left").join(p2, ["country", "gap_end"], "left")
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.col("_step"))
    # Instants from gap_start while before gap_end; the gap need not be a
    # whole number of steps.
    before_end = F.col("gap_end") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0.000001))
    filled = g.withColumn("datetime_utc", F.explode(F.sequence("gap_start", before_end, step)))
    frac = (F.unix_seconds("datetime_utc") - F.unix_seconds("_t1")) / (
        F.unix_seconds("gap_end") - F.unix_seconds("_t1")
    )
    return filled.select(
        "country", "datetime_utc", (F.col("_p1") + (F.col("_p2") - F.col("_p1")) * frac).alias("price_eur_mwh"),
        F.lit(True).alias("filled"),
    )


def hourly_average_prices(prices: DataFrame) -> DataFrame:
    """Silver prices resampled to UTC clock hours."""
    return prices.where(F.col("datetime_utc").isNotNull()).groupBy(
        "country", F.date_trunc("hour", "datetime_utc").alias("hour_start")
    ).agg(F.avg(F.col(PRICE_COL)).alias("avg_price"), F.min(F.col(PRICE_COL)).alias("min_price"), F.max(F.col(PRICE_COL)).alias("max_price"),
          F.count(F.lit(1)).alias("n_points"))


def price_convergence_monthly(spread_by_hour: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per UTC month: clock hours with at least two zones priced, and how many
    of them had every zone within ``tolerance`` EUR/MWh (a coupled market)."""
    hours = spread_by_hour.where(F.col("n_zones") >= 2)
    out = hours.groupBy(month_start("hour_start").alias("month")).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.count_if(F.col("spread") < tolerance).alias("n_converged"),
        F.avg("spread").alias("avg_spread"),
    )
    return out.withColumn("converged_pct", F.col("n_converged") * 100.0 / F.col("n_hours"))


def storage_revenue(hourly_avg: DataFrame, capacity: int = 4) -> DataFrame:
    """The most a store of ``capacity`` MWh could have earned per zone and UTC month.

    Each priced hour it may buy or sell 1 MWh; it is empty when a month starts and
    ends. Going through a month's hours in order, the best income so far is kept for
    each level of the store. A zone-month has at most 744 hours.
    """
    hours = hourly_avg.groupBy("country", month_start("hour_start").alias("month")).agg(
        F.count(F.lit(1)).alias("n_hours"), F.sort_array(F.collect_list(F.struct("hour_start", "avg_price"))).alias("_hours")
    )
    unreachable = F.lit(float("-inf"))
    start = F.array(F.lit(0.0), *[unreachable] * capacity)

    def after(best: Column, hour: Column) -> Column:
        price = hour["avg_price"]
        bought = [unreachable, *(best[level] - price for level in range(capacity))]
        sold = [*(best[level + 1] + price for level in range(capacity)), unreachable]
        return F.array(*(F.greatest(best[level], bought[level], sold[level]) for level in range(capacity + 1)))

    return hours.select("country", "month", "n_hours", F.aggregate("_hours", start, after)[0].alias("max_revenue"))


def compute_placement(hourly_avg: DataFrame, move_cost: float = 10.0) -> DataFrame:
    """The least a movable load of 1 MW could have paid per UTC month.

    It runs in every priced hour, each time in one zone that has a price, and pays
    ``move_cost`` for each change of zone. Going through a month's hours in order, the
    least cost so far is kept for each zone the load may be in: it stayed there, or came
    from the cheapest place. A month has at most 744 hours, with one price for each zone.
    """
    hours = hourly_avg.groupBy("hour_start").agg(
        F.collect_list(F.struct("country", "avg_price")).alias("zones"), F.min("avg_price").alias("_least"), F.avg("avg_price").alias("_mean")
    )
    months = hours.groupBy(month_start("hour_start").alias("month")).agg(
        F.count(F.lit(1)).alias("n_hours"), F.sort_array(F.collect_list(F.struct("hour_start", "zones"))).alias("_hours"),
        F.sum("_least").alias("free_move_cost"), F.sum("_mean").alias("mean_cost"),
    )
    cheapest = lambda costs: F.array_min(F.map_values(costs))

    def after(costs: Column, hour: Column) -> Column:
        before = lambda zone: F.coalesce(F.least(F.try_element_at(costs, zone), cheapest(costs) + F.lit(float(move_cost))), F.lit(0.0))
        return F.map_from_entries(F.transform(
            hour["zones"], lambda z: F.struct(z["country"].alias("zone"), (z["avg_price"] + before(z["country"])).alias("cost"))
        ))

    nowhere = F.create_map().cast("map<string,double>")
    return months.select("month", "n_hours", cheapest(F.aggregate("_hours", nowhere, after)).alias("min_cost"), "free_move_cost", "mean_cost")


def day_ahead_features(hourly_avg: DataFrame, latest_generation: DataFrame) -> DataFrame:
    """Each zone-hour's price beside what was known before its UTC day began.

    Earlier prices are found without joining the hours to themselves: every hour is
    also offered to the hours one day and one week after it, and one grouping picks
    up what arrives.
    """
    def offered(days: int, name: str) -> DataFrame:
        columns = {c: F.lit(None).cast("double") for c in ("price", "price_1d_ago", "price_7d_ago")} | {name: F.col("avg_price")}
        later = F.col("hour_start") + F.make_dt_interval(F.lit(days))
        return hourly_avg.select("country", later.alias("hour_start"), *(c.alias(n) for n, c in columns.items()))

    offers = offered(0, "price").unionByName(offered(1, "price_1d_ago")).unionByName(offered(7, "price_7d_ago"))
    hours = offers.groupBy("country", "hour_start").agg(*(F.max(c).alias(c) for c in ("price", "price_1d_ago", "price_7d_ago")))
    next_day = lambda time: F.date_add(utc_date(time), 1).alias("_date")
    price_before = hourly_avg.groupBy("country", next_day("hour_start")).agg(F.avg("avg_price").alias("prev_day_avg_price"))
    total, renewable = F.sum("quantity_mw"), F.sum(F.when(F.col("is_renewable"), F.col("quantity_mw")).otherwise(0.0))
    share_before = latest_generation.groupBy("country", next_day("datetime_utc")).agg(
        F.when(total > 0, 100 * renewable / total).alias("prev_day_renewable_pct")
    )
    known = hours.where("price is not null").withColumn("_date", utc_date("hour_start"))
    known = known.join(price_before, ["country", "_date"], "left").join(share_before, ["country", "_date"], "left")
    return known.select(
        "country", "hour_start", "price", hour_of_day("hour_start").alias("hour_of_day"),
        (F.weekday("_date") + 1).alias("day_of_week"), "price_1d_ago", "price_7d_ago", "prev_day_avg_price", "prev_day_renewable_pct",
    )
