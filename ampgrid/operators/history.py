"""Checks on the appended point history: conflicting deliveries, load
latency, freshness and coverage, for both feeds side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ampgrid.functions import trim_code, utc_date


def _feeds(price_points: DataFrame, generation_points: DataFrame, build) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [build(price_points, "prices"), build(generation_points, "generation")],
    )


def point_value_conflicts(price_points: DataFrame, generation_points: DataFrame) -> DataFrame:
    """Keys delivered with two or more distinct values (NULL times ignored)."""
    p = price_points.where(F.col("datetime_utc").isNotNull()).select(
        F.lit("prices").alias("feed"), "country", "datetime_utc", F.lit(None).cast("string").alias("psr_type"),
        F.col("price_eur_mwh").alias("value"),
    )
    g = generation_points.where(F.col("datetime_utc").isNotNull()).select(
        F.lit("generation").alias("feed"), "country", "datetime_utc", trim_code("psr_type").alias("psr_type"),
        F.col("quantity_mw").alias("value"),
    )
    rows = p.unionByName(g)
    keys = ["feed", "country", "datetime_utc", "psr_type"]
    # Two-step count of distinct values: per (key, value) first, then per key,
    # each step with a partial aggregate.
    per_value = rows.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("_n").alias("n_rows"),
    ).where(F.col("n_values") >= 2)


def load_latency_by_zone(price_points: DataFrame, generation_points: DataFrame, late_hours: float = 48) -> DataFrame:
    """Hours from delivery instant to load, per feed and zone."""

    def build(df: DataFrame, feed: str) -> DataFrame:
        latency = (F.unix_micros("loaded_at") - F.unix_micros("datetime_utc")) / 3.6e9
        return df.where(F.col("datetime_utc").isNotNull()).groupBy("country").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(latency > late_hours).alias("n_late"),
            F.max(latency).alias("max_latency_hours"),
            F.countDistinct("source_file").alias("n_files"),
        ).select(F.lit(feed).alias("feed"), "country", "n_rows", "n_late", "max_latency_hours", "n_files")

    return _feeds(price_points, generation_points, build)


def data_freshness(price_points: DataFrame, generation_points: DataFrame) -> DataFrame:
    """Latest delivery instant held and latest load per feed and zone."""

    def build(df: DataFrame, feed: str) -> DataFrame:
        return df.groupBy("country").agg(
            F.min("datetime_utc").alias("first_datetime_utc"),
            F.max("datetime_utc").alias("latest_datetime_utc"),
            F.max("loaded_at").alias("latest_loaded_at"),
            F.countDistinct(utc_date("datetime_utc")).alias("n_utc_days"),
        ).select(F.lit(feed).alias("feed"), "country", "first_datetime_utc", "latest_datetime_utc",
                 "latest_loaded_at", "n_utc_days")

    return _feeds(price_points, generation_points, build)


def approx_distinct_instants(price_points: DataFrame, generation_points: DataFrame) -> DataFrame:
    """Exact row counts and HyperLogLog estimates of distinct instants per
    feed and zone (exact for small counts, within about 1 % beyond); one pass,
    mergeable partial sketches."""

    def build(df: DataFrame, feed: str) -> DataFrame:
        return df.groupBy("country").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.unix_micros("datetime_utc"), F.lit(14))).alias("approx_instants"),
        ).select(F.lit(feed).alias("feed"), "country", "n_rows", "approx_instants")

    return _feeds(price_points, generation_points, build)


def upsert_conflict_audit(price_points: DataFrame, generation_points: DataFrame) -> DataFrame:
    """How often, and by how much, later deliveries changed the latest value of a
    key, per feed, zone and UTC day with any change.

    A delivery is what a key got at one ``loaded_at`` (its greatest value). Rows are
    dealt out by key once, for the deliveries as well as for their order.
    """
    def build(df: DataFrame, feed: str) -> DataFrame:
        keys, value = (["country", "datetime_utc"], "price_eur_mwh") if feed == "prices" else (["country", "datetime_utc", "psr_type"], "quantity_mw")
        if feed == "generation":
            df = df.withColumn("psr_type", trim_code("psr_type"))
        rows = df.where(F.col("datetime_utc").isNotNull()).select(*keys, "loaded_at", value).repartition(*keys)
        deliveries = rows.groupBy(*keys, "loaded_at").agg(F.max(value).alias("value"))
        before = F.lag("value").over(Window.partitionBy(*keys).orderBy("loaded_at"))
        steps = deliveries.withColumn("_by", F.abs(F.col("value") - before)).withColumn("_changed", F.coalesce(F.col("_by") > 0, F.lit(False)))
        changed = F.col("_changed")
        per_key = steps.groupBy(*keys).agg(
            F.count_if(changed).alias("n"), F.sum(F.when(changed, F.col("_by"))).alias("total"), F.max(F.when(changed, F.col("_by"))).alias("most"),
            F.max(F.when(changed, F.col("loaded_at"))).alias("last"),
        )
        return per_key.groupBy("country", utc_date("datetime_utc").alias("date")).agg(
            F.count(F.lit(1)).alias("n_keys"), F.count_if(F.col("n") > 0).alias("n_changed_keys"), F.sum("n").alias("n_changes"),
            (F.sum("total") / F.sum("n")).alias("mean_abs_change"), F.max("most").alias("max_abs_change"), F.max("last").alias("last_changed_at"),
        ).where("n_changes > 0").select(F.lit(feed).alias("feed"), "*")

    return _feeds(price_points, generation_points, build)


#: Tasks that points are compared in: the most that Spark deals rows out to as it reads
#: them, without gathering them in memory first.
_TASKS = 200


def reconciled_files(file_points: DataFrame, loaded_points: DataFrame, accepted: DataFrame, paths: DataFrame) -> DataFrame:
    """Per feed and file, the distinct points that it holds against those loaded from it.

    Both sides have ``feed``, ``path`` and the columns of a point. ``accepted`` lists
    the files to report even if neither side has a point of them, ``paths`` all files
    that still exist. Points are dealt out by file and time into many small tasks
    before they are grouped: one task may read far more points than it can hold, as
    they take little room in the stored table.
    """
    point = [c for c in file_points.columns if c not in ("feed", "path")]
    both = file_points.withColumn("_loaded", F.lit(0)).unionByName(loaded_points.withColumn("_loaded", F.lit(1)))
    both = both.repartition(_TASKS, "feed", "path", "datetime_utc")
    sides = both.groupBy("feed", "path", *point).agg(F.min("_loaded").alias("_least"), F.max("_loaded").alias("_most"))
    counts = sides.groupBy("feed", "path").agg(
        F.count_if(F.col("_least") == 0).alias("n_file"), F.count_if(F.col("_most") == 1).alias("n_loaded"),
        F.count_if(F.col("_least") < F.col("_most")).alias("n_equal"),
    )
    known = counts.join(accepted.select("feed", "path"), ["feed", "path"], "full").join(
        paths.select("path", F.lit(True).alias("_exists")), "path", "left"
    )
    n_file, n_loaded, n_equal = (F.coalesce(c, F.lit(0)) for c in ("n_file", "n_loaded", "n_equal"))
    status = (
        F.when(F.col("_exists").isNull(), "file_gone").when((n_file == n_equal) & (n_loaded == n_equal), "equal")
        .when(n_loaded == 0, "not_loaded").otherwise("differs")
    )
    return known.select("feed", "path", n_file.alias("n_file"), n_loaded.alias("n_loaded"), n_equal.alias("n_equal"), status.alias("status"))
