"""Silver layer: clean, typed point tables built from appended parsed rows.

Two flavours exist side by side:

* the whole-row silver tables (``silver_prices``, ``silver_generation``) keep
  every distinct delivered row, so one key with two values keeps both;
* the keyed "latest" tables (``latest_prices``, ``latest_generation``) keep,
  per zone and instant (and production type), the most recently loaded value.

The latest-wins merge is a ``max`` over ``struct(loaded_at, value)``: it is
associative, commutative and idempotent, so batches can be merged in any
order, or twice, with the same result, and Spark computes it with a partial
(map-side) aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampgrid.functions import is_renewable, month_start, production_type_name, trim_code

PRICE_KEY = ["country", "datetime_utc"]
GENERATION_KEY = ["country", "datetime_utc", "psr_type"]


def label_production_types(df: DataFrame, code_col: str = "psr_type") -> DataFrame:
    """Trim the production-type code and add its name and renewable flag."""
    return df.withColumn(code_col, trim_code(code_col)).withColumns({
        "psr_type_name": production_type_name(F.col(code_col)),
        "is_renewable": is_renewable(F.col(code_col)),
    })


def price_rows(price_points: DataFrame) -> DataFrame:
    """Price rows without lineage columns, duplicates kept."""
    return price_points.select("country", "datetime_utc", "price_eur_mwh")


def generation_rows(generation_points: DataFrame) -> DataFrame:
    """Generation rows without lineage, codes trimmed and labelled, duplicates kept."""
    return label_production_types(generation_points).select(
        "country", "datetime_utc", "psr_type", "psr_type_name", "is_renewable", "quantity_mw"
    )


def _by_month(rows: DataFrame) -> DataFrame:
    """Rows with their ``month``, dealt out by zone and month.

    Deliveries cover days of one zone, so their rows stay together and pack well,
    and a table stored by zone needs no second shuffle.
    """
    return rows.withColumn("month", month_start("datetime_utc")).repartition("country", "month")


def silver_prices(price_points: DataFrame, co_partition: bool = True, by_month: bool = False) -> DataFrame:
    """Distinct (country, datetime_utc, price) rows; NULL times kept.

    With ``co_partition`` the rows are hash-partitioned by zone and instant
    first. The distinct, the mix join and the daily roll-up downstream then
    reuse that one shuffle; duplicates are rare, so a map-side pre-dedupe
    would save little. ``by_month`` deals them out for a stored table instead.
    """
    rows = price_rows(price_points)
    if by_month:
        return _by_month(rows).distinct().drop("month")
    if co_partition:
        rows = rows.repartition(*PRICE_KEY)
    return rows.distinct()


def silver_generation(generation_points: DataFrame, co_partition: bool = True, by_month: bool = False) -> DataFrame:
    """Distinct labelled generation rows; ' B16 ' and 'B16' collapse, 'b16' does not.

    Name and flag are functions of the trimmed code, so rows are deduplicated
    on (zone, instant, code, quantity) and labelled after the shuffle, which
    then moves four narrow columns instead of six. ``by_month`` deals them out for
    a stored table.
    """
    rows = generation_points.select("country", "datetime_utc", trim_code("psr_type").alias("psr_type"), "quantity_mw")
    if by_month:
        rows = _by_month(rows)
    elif co_partition:
        rows = rows.repartition("country", "datetime_utc")
    return label_production_types(rows.distinct()).select(
        "country", "datetime_utc", "psr_type", "psr_type_name", "is_renewable", "quantity_mw"
    )


def latest_prices(price_points: DataFrame, by_month: bool = False) -> DataFrame:
    """Per zone and instant, the price with the greatest loaded_at (then the greatest
    price). ``by_month`` deals rows out for a stored table."""
    rows = price_points.where(F.col("datetime_utc").isNotNull()).select(*PRICE_KEY, "loaded_at", "price_eur_mwh")
    return (
        (_by_month(rows) if by_month else rows)
        .groupBy(*PRICE_KEY, *(["month"] if by_month else []))
        .agg(F.max(F.struct("loaded_at", "price_eur_mwh")).alias("w"))
        .select(*PRICE_KEY, F.col("w.price_eur_mwh").alias("price_eur_mwh"), F.col("w.loaded_at").alias("loaded_at"))
    )


def latest_generation(generation_points: DataFrame, by_month: bool = False) -> DataFrame:
    """Per zone, instant and trimmed type, the quantity with the greatest loaded_at
    (then the greatest quantity).

    Rows are partitioned by zone and instant, as the generation mix needs them, so
    that both take one shuffle and one sort; keys delivered twice are rare.
    ``by_month`` deals them out for a stored table instead.
    """
    keyed = generation_points.where(F.col("datetime_utc").isNotNull()).select(
        "country", "datetime_utc", trim_code("psr_type").alias("psr_type"), "loaded_at", "quantity_mw"
    )
    keyed = _by_month(keyed) if by_month else keyed.repartition("country", "datetime_utc")
    # Instants come first in the sort: they tell most rows apart at once.
    latest = keyed.groupBy("datetime_utc", "psr_type", "country", *(["month"] if by_month else [])).agg(
        F.max(F.struct("loaded_at", "quantity_mw")).alias("w")
    )
    return label_production_types(latest).select(
        *GENERATION_KEY,
        "psr_type_name",
        "is_renewable",
        F.col("w.quantity_mw").alias("quantity_mw"),
        F.col("w.loaded_at").alias("loaded_at"),
    )


def merge_latest_prices(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Keyed merge of a price delivery into a stored latest-prices table."""
    cols = ["country", "datetime_utc", "price_eur_mwh", "loaded_at"]
    merged = updates.select(*cols) if current is None else current.select(*cols).unionByName(updates.select(*cols))
    return latest_prices(merged)


def merge_latest_generation(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Keyed merge of a generation delivery into a stored latest-generation table."""
    cols = ["country", "datetime_utc", "psr_type", "quantity_mw", "loaded_at"]
    merged = updates.select(*cols) if current is None else current.select(*cols).unionByName(updates.select(*cols))
    return latest_generation(merged)


def merged_with_changes(current: DataFrame, updates: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Keyed latest-wins merge that also says what the updates did to each key.

    ``change`` is 'new' for a key that only the updates have, 'changed' if its
    value is no longer the current one, 'unchanged' for other keys of the updates,
    and NULL for keys that they don't have. Rows without a time are ignored.

    The result is partitioned and sorted by zone and ``month``, as it is stored, so that
    one sort serves both the merge and the write.
    """
    cols = [*keys, "loaded_at", value]
    rows = current.select(*cols, F.lit(False).alias("_update")).unionByName(updates.select(*cols, F.lit(True).alias("_update")))
    delivery = F.struct("loaded_at", value)
    rows = rows.where(F.col("datetime_utc").isNotNull()).withColumn("month", month_start("datetime_utc")).repartition("country", "month")
    merged = rows.groupBy("country", "month", *keys[1:]).agg(
        F.max(F.when(~F.col("_update"), delivery)).alias("_old"), F.max(F.when(F.col("_update"), delivery)).alias("_new")
    ).withColumn("_latest", F.greatest("_old", "_new"))
    same = F.col("_latest").getField(value).eqNullSafe(F.col("_old").getField(value))
    change = F.when(F.col("_old").isNull(), "new").when(~same, "changed").otherwise("unchanged")
    return merged.select(*keys, "month", F.col("_latest").getField(value).alias(value), F.col("_latest.loaded_at").alias("loaded_at"),
                         F.when(F.col("_new").isNotNull(), change).alias("change"))


def production_type_labels(generation_points: DataFrame) -> DataFrame:
    """Every raw production-type code seen, with its trimmed code, name, flag and row count."""
    counts = generation_points.groupBy(F.col("psr_type").alias("raw_code")).agg(F.count("*").alias("n_rows"))
    labelled = counts.withColumn("psr_type", trim_code("raw_code"))
    return labelled.select(
        "raw_code",
        "psr_type",
        production_type_name(F.col("psr_type")).alias("psr_type_name"),
        is_renewable(F.col("psr_type")).alias("is_renewable"),
        "n_rows",
    )


def quality_profile(rows: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULL times and exact duplicates of a table before deduplication.

    Duplicates are counted as surplus copies per distinct row, in one pass:
    a group-by over all columns (NULLs group together) and one global sum.
    """
    groups = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.sum(F.when(F.col("datetime_utc").isNull(), F.col("n")).otherwise(0)).cast("long").alias("n_null_datetimes"),
        F.sum(F.col("n") - 1).cast("long").alias("n_exact_duplicates"),
    ).select(F.lit(table_name).alias("table_name"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
             F.coalesce("n_null_datetimes", F.lit(0)).alias("n_null_datetimes"),
             F.coalesce("n_exact_duplicates", F.lit(0)).alias("n_exact_duplicates"))
