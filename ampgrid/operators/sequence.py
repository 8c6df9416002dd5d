"""Ordered operations per zone that never put a whole zone into one task.

A zone can hold a large share of all rows, so a window partitioned by zone
alone would sort that share in a single task. These helpers window within
(zone, time bucket) instead, and stitch bucket boundaries together through a
small per-bucket table (one row per zone and bucket) whose size depends on
the time span, not on the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ampgrid.session import new_run_folder


def month_bucket(ts: str = "datetime_utc") -> Column:
    return F.date_trunc("month", F.col(ts))


def _keyed(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with all key and order columns present.

    The stitching joins would infer these conditions for one branch only;
    stating them on the shared input keeps both branches identical, so Spark
    reuses one shuffle for both.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def with_previous(
    df: DataFrame,
    by: list[str],
    order: str,
    carry: list[str],
    bucket: Column | None = None,
    prefix: str = "prev_",
) -> DataFrame:
    """Add the previous row's ``order`` and ``carry`` columns, per ``by``, in
    ``order`` order (which must be unique per ``by``; rows with a NULL key or
    order value are not sequenced).

    Inside a bucket the predecessor comes from ``lag``; the first row of a
    bucket takes the last row of the nearest earlier non-empty bucket.
    """
    bucket = month_bucket(order) if bucket is None else bucket
    cols = [order] + [c for c in carry if c != order]
    b = _keyed(df, [*by, order]).withColumn("_bucket", bucket)
    w = Window.partitionBy(*by, "_bucket").orderBy(order)
    local = b.withColumn("_rn", F.row_number().over(w))
    for c in cols:
        local = local.withColumn(prefix + c, F.lag(c).over(w))
    # The per-bucket table comes from the windowed frame itself, so both
    # branches share one shuffle of the rows.
    last = local.groupBy(*by, "_bucket").agg(F.max_by(F.struct(*cols), F.col(order)).alias("_last"))
    wb = Window.partitionBy(*by).orderBy("_bucket")
    carry_over = last.select(*by, "_bucket", F.lag("_last").over(wb).alias("_prev_bucket_last"))
    out = local.join(carry_over, [*by, "_bucket"], "left")
    for c in cols:
        out = out.withColumn(
            prefix + c,
            F.when(F.col("_rn") == 1, F.col("_prev_bucket_last").getField(c)).otherwise(F.col(prefix + c)),
        )
    return out.drop("_bucket", "_rn", "_prev_bucket_last")


def with_running_totals(
    df: DataFrame,
    by: list[str],
    order: str,
    totals: dict[str, Column],
    bucket: Column | None = None,
) -> DataFrame:
    """Add running sums (inclusive) of the given expressions per ``by`` in
    ``order`` order; ``{"rn": F.lit(1)}`` yields a global row number.

    Local running sums within (by, bucket) plus the sums of all earlier
    buckets, taken from the small per-bucket table.
    """
    bucket = month_bucket(order) if bucket is None else bucket
    b = _keyed(df, [*by, order]).withColumn("_bucket", bucket)
    for name, expr in totals.items():
        b = b.withColumn("_v_" + name, expr.cast("long"))
    w = Window.partitionBy(*by, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = b
    for name in totals:
        local = local.withColumn("_local_" + name, F.sum("_v_" + name).over(w))
    # Bucket totals are the running sums at each bucket's last row, taken from
    # the windowed frame so that both branches share one shuffle.
    per_bucket = local.groupBy(*by, "_bucket").agg(
        F.max_by(F.struct(*[F.col("_local_" + n).alias("_b_" + n) for n in totals]), F.col(order)).alias("_b")
    ).select(*by, "_bucket", "_b.*")
    wb = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *by, "_bucket", *[F.coalesce(F.sum("_b_" + n).over(wb), F.lit(0)).alias("_off_" + n) for n in totals]
    )
    out = local.join(offsets, [*by, "_bucket"], "left")
    for name in totals:
        out = out.withColumn(name, F.col("_local_" + name) + F.col("_off_" + name))
    drop = ["_bucket"] + [f"_{p}_{n}" for n in totals for p in ("v", "local", "off")]
    return out.drop(*drop)


def ranked(df: DataFrame, by: list[str], order: list[Column], rank_col: str = "rank",
           size_col: str | None = None) -> DataFrame:
    """Dense 1-based position of every row within ``by`` under a total ``order``
    (and the group's size in ``size_col`` when given).

    The rows are range-partitioned on (by, order), so a large group is split
    over many tasks; each task numbers its rows locally and adds the number
    of rows of the same group held by earlier range partitions. The numbered
    rows are stored: range limits are sampled, so working them out again could
    deal rows out differently from the counts.
    """
    keys = [F.col(c) for c in by] + order
    parted = _keyed(df, by).repartitionByRange(*keys).withColumn("_pid", F.spark_partition_id())
    w = Window.partitionBy("_pid", *by).orderBy(*order)
    numbered = parted.withColumn("_local", F.row_number().over(w))
    path = new_run_folder(df.sparkSession, "ranked")
    numbered.write.parquet(path)
    local = df.sparkSession.read.schema(numbered.schema).parquet(path)
    counts = local.groupBy(*by, "_pid").agg(F.max("_local").alias("_n"))
    wp = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *by, "_pid", F.coalesce(F.sum("_n").over(wp), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(*by)).alias("_size"),
    )
    out = local.join(offsets, [*by, "_pid"], "left").withColumn(rank_col, F.col("_local") + F.col("_off"))
    if size_col:
        out = out.withColumnRenamed("_size", size_col)
    return out.drop("_pid", "_local", "_off", "_size")
