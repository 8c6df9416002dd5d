"""Generation analytics: energy, type shares, the mix pivot, streaks and the
joins of generation with prices."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ampgrid.codes import PRODUCTION_TYPE_NAMES, RENEWABLE_CODES
from ampgrid.functions import is_renewable, month_start, production_type_name, trim_code, utc_date
from ampgrid.operators.gold import renewable_share
from ampgrid.operators.prices import runs_of
from ampgrid.session import ship_by_value

ship_by_value(__name__)

QTY_COL = "quantity_mw"
# Hours per point of each series resolution, for energy from average MW.
STEP_HOURS = {"PT15M": 0.25, "PT30M": 0.5, "PT60M": 1.0}


def daily_energy_by_type(generation_points: DataFrame) -> DataFrame:
    """MWh per zone, UTC day and production type from average MW x step."""
    rows = (
        generation_points.where(F.col("datetime_utc").isNotNull())
        .select("country", "datetime_utc", trim_code("psr_type").alias("psr_type"), "quantity_mw", "resolution")
        .distinct()
    )
    step = F.try_element_at(F.create_map(*[F.lit(x) for kv in STEP_HOURS.items() for x in kv]), F.col("resolution"))
    return rows.groupBy("country", utc_date("datetime_utc").alias("date"), "psr_type").agg(
        F.sum(F.col(QTY_COL) * step).alias("energy_mwh"), F.count(F.lit(1)).alias("n_points")
    ).select(
        "country", "date", "psr_type", production_type_name(F.col("psr_type")).alias("psr_type_name"),
        is_renewable(F.col("psr_type")).alias("is_renewable"), "energy_mwh", "n_points",
    )


def generation_type_share_monthly(latest_gen: DataFrame) -> DataFrame:
    """Share of each production type in its zone's monthly generation.

    The window runs over one row per type of a zone-month (a few dozen).
    """
    by_type = latest_gen.groupBy("country", month_start("datetime_utc").alias("month"), "psr_type").agg(
        F.sum(F.col(QTY_COL)).alias("type_mw")
    )
    total = F.sum("type_mw").over(Window.partitionBy("country", "month"))
    return by_type.select(
        "country", "month", "psr_type", is_renewable(F.col("psr_type")).alias("is_renewable"), "type_mw",
        F.when(total > 0, F.col("type_mw") * 100.0 / total).alias("share_pct"),
    )


def generation_mix_pivot(latest_gen: DataFrame) -> DataFrame:
    """One row per zone and UTC date with the mean output of each standard
    type as its own column and of all other codes together."""
    codes = list(PRODUCTION_TYPE_NAMES)
    code = F.col("psr_type")
    aggs = [F.avg(F.when(code == c, F.col(QTY_COL))).alias(c.lower()) for c in codes]
    aggs.append(F.avg(F.when(~code.isin(codes), F.col(QTY_COL))).alias("other_mw"))
    aggs.append(F.count(F.lit(1)).alias("n_rows"))
    return latest_gen.groupBy("country", utc_date("datetime_utc").alias("date")).agg(*aggs)


def unknown_production_codes(generation_points: DataFrame) -> DataFrame:
    """Trimmed codes outside B01-B20 (case-sensitive) with the output they carry."""
    codes = list(PRODUCTION_TYPE_NAMES)
    rows = generation_points.select("country", "datetime_utc", trim_code("psr_type").alias("psr_type"), "quantity_mw")
    return rows.where(~F.col("psr_type").isin(codes)).groupBy("psr_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("country").alias("n_countries"),
        F.min("datetime_utc").alias("first_datetime_utc"),
        F.max("datetime_utc").alias("last_datetime_utc"),
        F.sum(F.col(QTY_COL)).alias("total_mw"),
    )


def daily_weighted_renewable_share(mix: DataFrame) -> DataFrame:
    rows = mix.where(F.col("datetime_utc").isNotNull() & (F.col("total_generation_mw") > 0))
    out = rows.groupBy("country", utc_date("datetime_utc").alias("date")).agg(
        F.count(F.lit(1)).alias("n_instants"),
        F.sum("renewable_generation_mw").alias("renewable_mw_sum"),
        F.sum("total_generation_mw").alias("total_mw_sum"),
    )
    return out.withColumn("weighted_share_pct", F.col("renewable_mw_sum") * 100.0 / F.col("total_mw_sum"))


def renewable_surplus_streaks(latest_mix: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Per zone, the longest run of consecutive instants (with a share) whose
    renewable share is at least ``threshold``; the earliest on ties."""
    rows = latest_mix.where(F.col("renewable_share_pct").isNotNull() & F.col("datetime_utc").isNotNull()).select(
        "country", "datetime_utc", "renewable_share_pct"
    )
    runs = runs_of(rows, ["country"], "datetime_utc", F.col("renewable_share_pct") >= threshold)
    per_run = runs.groupBy("country", "_run").agg(
        F.min("datetime_utc").alias("run_start"),
        F.max("datetime_utc").alias("run_end"),
        F.count(F.lit(1)).alias("n_instants"),
        F.avg("renewable_share_pct").alias("avg_share"),
    )
    # Longest first, then earliest start: max over (length, -start).
    best = per_run.groupBy("country").agg(
        F.max(F.struct("n_instants", (-F.unix_micros("run_start")).alias("_neg_start"), "run_start", "run_end",
                       "avg_share")).alias("_b")
    )
    return best.select("country", "_b.run_start", "_b.run_end", "_b.n_instants", "_b.avg_share")


def capture_prices(latest_prices: DataFrame, latest_gen: DataFrame) -> DataFrame:
    """Output-weighted price earned per production type, zone and month, and
    its ratio to the plain mean price of that zone-month."""
    pairs = latest_gen.where(F.col(QTY_COL) > 0).join(latest_prices, ["country", "datetime_utc"])
    m = month_start("datetime_utc").alias("month")
    cap = pairs.groupBy("country", m, "psr_type").agg(
        (F.sum(F.col("price_eur_mwh") * F.col(QTY_COL)) / F.sum(F.col(QTY_COL))).alias("capture_price"), F.sum(F.col(QTY_COL)).alias("mwh_weight")
    )
    base = latest_prices.groupBy("country", month_start("datetime_utc").alias("month")).agg(
        F.avg("price_eur_mwh").alias("base_price")
    )
    out = cap.join(base, ["country", "month"], "left")
    return out.select(
        "country", "month", "psr_type", "capture_price", "base_price",
        F.when(F.col("base_price") != 0, F.col("capture_price") / F.col("base_price")).alias("capture_ratio"),
        "mwh_weight",
    )


def renewable_share_bands(latest_prices: DataFrame, latest_mix: DataFrame) -> DataFrame:
    """Price statistics per zone within 10-point bands of renewable share (0..90)."""
    pairs = latest_prices.join(latest_mix.where(F.col("renewable_share_pct").isNotNull()),
                               ["country", "datetime_utc"])
    band = F.least(F.greatest(F.floor(F.col("renewable_share_pct") / 10) * 10, F.lit(0)), F.lit(90)).cast("int")
    return pairs.groupBy("country", band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("price_eur_mwh").alias("avg_price"),
        F.min("price_eur_mwh").alias("min_price"), F.max("price_eur_mwh").alias("max_price"),
    )


def price_generation_match_rate(prices: DataFrame, mix: DataFrame) -> DataFrame:
    """Per zone: price rows that found a mix at the same instant, and mix
    instants without any price.

    Prices are counted per instant and meet the mix in one full outer join, so
    both tables are read once.
    """
    priced = prices.groupBy("country", "datetime_utc").agg(F.count(F.lit(1)).alias("n"))
    mixed = mix.select("country", "datetime_utc", F.col("total_generation_mw").isNotNull().alias("has_total"))
    instant = F.col("has_total").isNotNull() & F.col("datetime_utc").isNotNull()
    counts = priced.join(mixed, ["country", "datetime_utc"], "full").groupBy("country").agg(
        F.sum(F.coalesce("n", F.lit(0))).alias("n_price_rows"),
        F.sum(F.when(F.col("has_total"), F.coalesce("n", F.lit(0))).otherwise(0)).alias("n_matched"),
        F.count_if(instant).alias("n_mix_instants"),
        F.count_if(instant & F.col("n").isNull()).alias("n_mix_unmatched"),
    )
    share = F.when(F.col("n_price_rows") > 0, F.col("n_matched") * 100.0 / F.col("n_price_rows"))
    return counts.select("country", "n_price_rows", "n_matched", share.alias("match_pct"), "n_mix_instants", "n_mix_unmatched")


def price_asof_generation(prices: DataFrame, mix: DataFrame, tolerance_minutes: int = 60) -> DataFrame:
    """Every price row with a time, and the latest mix of its zone at or before
    it and at most ``tolerance_minutes`` older.

    An as-of join as an equi-join on (zone, hour bucket): each mix row is
    offered to the buckets it can serve (its own hour and the hours covered
    by the tolerance), so every price meets a bounded set of candidates.
    The pick per price row happens in the join's own partitioning.
    """
    hour = F.date_trunc("hour", "datetime_utc")
    p = prices.where(F.col("datetime_utc").isNotNull()).withColumn("_bucket", hour)
    n_extra = (tolerance_minutes + 59) // 60
    m = mix.where(F.col("datetime_utc").isNotNull()).select(
        "country",
        F.col("datetime_utc").alias("mix_datetime_utc"),
        "total_generation_mw", "renewable_generation_mw", "renewable_share_pct",
        F.explode(F.sequence(F.lit(0), F.lit(n_extra))).alias("_k"),
    ).withColumn("_bucket", F.date_trunc("hour", "mix_datetime_utc") + F.make_dt_interval(F.lit(0), F.col("_k")))
    cond = [
        p["country"] == m["country"],
        p["_bucket"] == m["_bucket"],
        m["mix_datetime_utc"] <= p["datetime_utc"],
        m["mix_datetime_utc"] >= p["datetime_utc"] - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(tolerance_minutes)),
    ]
    joined = p.alias("p").join(m.alias("m"), cond, "left")
    best = joined.groupBy(
        F.col("p.country").alias("country"), F.col("p._bucket").alias("_bucket"),
        F.col("p.datetime_utc").alias("datetime_utc"), F.col("p.price_eur_mwh").alias("price_eur_mwh"),
    ).agg(
        F.max_by(
            F.struct("m.mix_datetime_utc", "m.total_generation_mw", "m.renewable_generation_mw",
                     "m.renewable_share_pct"),
            F.col("m.mix_datetime_utc"),
        ).alias("_m"),
    )
    return best.select(
        "country", "datetime_utc", "price_eur_mwh",
        F.col("_m.mix_datetime_utc").alias("mix_datetime_utc"),
        F.col("_m.total_generation_mw").alias("total_generation_mw"),
        F.col("_m.renewable_generation_mw").alias("renewable_generation_mw"),
        F.col("_m.renewable_share_pct").alias("renewable_share_pct"),
    )


def renewable_share_at_negative_prices(latest_prices: DataFrame, latest_mix: DataFrame) -> DataFrame:
    """Per zone and month: how green generation was when prices went negative,
    against the other hours (mean instant share over priced instants with a
    share; instants without a mix count only in the point totals)."""
    share = latest_mix.select("country", "datetime_utc", "renewable_share_pct")
    pairs = latest_prices.join(share, ["country", "datetime_utc"], "left")
    neg = F.col("price_eur_mwh") < 0
    s = F.col("renewable_share_pct")
    out = pairs.groupBy("country", month_start("datetime_utc").alias("month")).agg(
        F.count_if(neg).alias("n_negative"),
        F.count_if(~neg).alias("n_other"),
        F.avg(F.when(neg, s)).alias("share_negative_pct"),
        F.avg(F.when(~neg, s)).alias("share_other_pct"),
    )
    return out.withColumn("share_gap_pct", F.col("share_negative_pct") - F.col("share_other_pct"))


def price_response_by_type(latest_prices: DataFrame, latest_gen: DataFrame) -> DataFrame:
    """Per zone and production type: least-squares line of price on that
    type's output (EUR/MWh per MW) over instants having both, which shows
    which technologies move the price. NULL slope when the output is constant."""
    pairs = latest_gen.join(latest_prices, ["country", "datetime_utc"])
    y, x = F.col("price_eur_mwh"), F.col(QTY_COL)
    return pairs.groupBy("country", "psr_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
    )


#: Least length of the stretches of time that holes are filled in, in microseconds: four weeks.
_STRETCH = 28 * 24 * 3_600_000_000


def _filled_stretch(span: int, width: int, renewable: tuple[str, ...]) -> Callable[[tuple, pa.Table], pa.Table]:
    """Fill the holes of one zone in one stretch of time, and add up its instants.

    ``rows`` has the deliveries of the stretch and up to ``span`` around it, and for
    each production type a row with its first time (``at``) and its last (``until``).
    """

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        country, stretch = (k.as_py() for k in key)
        codes = rows["psr_type"].combine_chunks().dictionary_encode(null_encoding="encode")
        names = codes.dictionary.to_pylist()
        code, at = codes.indices.to_numpy(), rows["at"].to_numpy()
        ends = rows["until"].is_valid().to_numpy()
        begun, ended = np.sort(at[ends]), np.sort(rows["until"].drop_null().to_numpy())
        known = rows["quantity_mw"].is_valid().to_numpy()
        mw = rows["quantity_mw"].fill_null(0.0).to_numpy()

        # The latest delivery of each type and instant, then its greatest quantity.
        loaded = rows["loaded"].fill_null(np.iinfo(np.int64).min).to_numpy()
        order = np.lexsort((mw, known, loaded, at, code))
        order = order[~ends[order]]
        last = np.ones(len(order), bool)
        last[:-1] = (code[order[1:]] != code[order[:-1]]) | (at[order[1:]] != at[order[:-1]])
        code, at, mw, known = (c[order[last]] for c in (code, at, mw, known))
        instants, place = np.unique(at, return_inverse=True)

        # Instants that lie between two neighbouring rows of a type are its holes.
        named = np.array([n is not None for n in names], bool)
        short = (code[1:] == code[:-1]) & (at[1:] - at[:-1] <= span) & named[code[1:]]
        n_between = np.where(short, place[1:] - place[:-1] - 1, 0)
        before = np.repeat(np.arange(len(n_between)), n_between)
        hole = place[before] + 1 + np.arange(len(before)) - np.repeat(np.cumsum(n_between) - n_between, n_between)
        part = (instants[hole] - at[before]) / (at[before + 1] - at[before])
        between = mw[before] + part * (mw[before + 1] - mw[before])

        n = len(instants)
        present, n_filled = np.bincount(place, minlength=n), np.bincount(hole, minlength=n)
        place, code = np.concatenate([place, hole]), np.concatenate([code, code[before]])
        known = np.concatenate([known, known[before] & known[before + 1]])
        mw = np.where(known, np.concatenate([mw, between]), 0.0)
        green = np.array([name in renewable for name in names], bool)[code]
        total = np.bincount(place, mw, n)
        green_total = np.bincount(place, np.where(green, mw, 0.0), n)
        without = np.bincount(place, known, n) == 0
        green_without = np.bincount(place, known | ~green, n) == 0
        running = np.searchsorted(begun, instants, "right") - np.searchsorted(ended, instants, "left")
        own = instants - instants % width == stretch
        return pa.table({
            "country": pa.array([country] * int(own.sum()), pa.string()),
            "at": instants[own],
            "total_generation_mw": pa.array(total[own], pa.float64(), mask=without[own]),
            "renewable_generation_mw": pa.array(green_total[own], pa.float64(), mask=green_without[own]),
            "n_filled": n_filled[own].astype(np.int64),
            "n_open": (running - present - n_filled)[own].astype(np.int64),
        })

    return run


def complete_generation_mix(generation_points: DataFrame, max_hours: float = 3) -> DataFrame:
    """The generation mix with short holes of single production types filled.

    A missing type distorts the renewable share. A type has a hole at an instant
    of its zone if it has rows before and after, but none there. Holes between
    rows at most ``max_hours`` apart get the value on the straight line between
    them (``n_filled``), others stay open (``n_open``). Codes count in upper case.

    Rows are dealt out once, by zone and stretch of time; those within ``max_hours``
    of a neighbouring stretch go there too, as its holes may lie between them. So a
    task holds one stretch of one zone at a time, however long the history is.
    """
    span = int(max_hours * 3_600_000_000)
    width = max(_STRETCH, 4 * span)
    clean = trim_code(F.upper("psr_type")).alias("psr_type")
    points = generation_points.where(F.col("datetime_utc").isNotNull() & F.col("country").isNotNull())
    start = lambda at: at - F.pmod(at, F.lit(width))
    in_stretches = lambda first, last: F.explode(F.sequence(start(first), start(last), F.lit(width))).alias("stretch")

    at = F.unix_micros("datetime_utc")
    rows = points.select(
        "country", clean, at.alias("at"), F.lit(None).cast("long").alias("until"), F.unix_micros("loaded_at").alias("loaded"), QTY_COL,
        in_stretches(at - span, at + span),
    )
    # Raw codes are few, so they are cleaned after the first count.
    ends = points.groupBy("country", "psr_type").agg(F.min(at).alias("at"), F.max(at).alias("until"))
    ends = ends.groupBy("country", clean).agg(F.min("at").alias("at"), F.max("until").alias("until"))
    ends = ends.select("*", F.lit(None).cast("long").alias("loaded"), F.lit(None).cast("double").alias(QTY_COL), in_stretches(F.col("at"), F.col("until")))
    mix = rows.unionByName(ends).groupBy("country", "stretch").applyInArrow(
        _filled_stretch(span, width, RENEWABLE_CODES),
        "country string, at long, total_generation_mw double, renewable_generation_mw double, n_filled long, n_open long",
    )
    total, renewable = F.col("total_generation_mw"), F.col("renewable_generation_mw")
    return mix.select(
        "country", F.timestamp_micros("at").alias("datetime_utc"), total, renewable,
        renewable_share(total, renewable).alias("renewable_share_pct"), "n_filled", "n_open",
    )
