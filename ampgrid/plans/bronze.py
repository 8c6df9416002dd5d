"""Bronze jobs: inventory of landed files, decoding, parse errors, the
bronze-to-silver parse and the end-to-end refresh."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ampgrid import schemas
from ampgrid.functions import is_renewable, production_type_name, trim_code
from ampgrid.operators import documents, fetches, files, history
from ampgrid.operators.documents import series_counted
from ampgrid.plans.context import MarketTables
from ampgrid.plans.jobs import Lake, refresh_marts, report, silver_to_gold
from ampgrid.session import new_run_folder
from ampgrid.sources.landing import write_files
from ampgrid.sources.tables import read_table, rebalance_enabled, write_and_reload



def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MarketTables(spark, tables_dir).market_files


def run_bronze_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files the parse jobs accept, with feed, day, zone and content kind."""
    return files.bronze_file_inventory(_files(spark, tables_dir))


def run_late_landed_files(spark: SparkSession, tables_dir: str, lag_hours: float = 30) -> DataFrame:
    """Landed files written later than expected after their day."""
    return files.late_landed_files(_files(spark, tables_dir), lag_hours)


def run_coexisting_day_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed, zone and day combinations landed as both .xml and .zip."""
    f = _files(spark, tables_dir)
    zips = f.where(F.col("path").endswith(".zip") & documents.is_zip(F.col("content")))
    return files.coexisting_day_files(f, documents.zip_member_digests(zips).select("path", "digest"))


def run_unpack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted landed file as its XML documents."""
    return documents.unpack_documents(_files(spark, tables_dir))


def run_file_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that could not be fully parsed, one row each."""
    return documents.file_parse_errors(documents.judged_files(_files(spark, tables_dir)))


def run_parse_error_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten file parse errors in path order."""
    return documents.parse_error_sample(run_file_parse_errors(spark, tables_dir))


def run_market_document_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point of every good landed document, with lineage."""
    return documents.document_points(documents.judged_documents(_files(spark, tables_dir)))


def run_landed_point_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and zone, how many landed points reach silver, and why others don't."""
    return documents.landed_point_accounting(documents.judged_documents(_files(spark, tables_dir)))


def run_generation_series_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series of good generation documents, and whether the parse keeps it."""
    judged = documents.judged_documents(_files(spark, tables_dir))
    good = judged.where(F.col("contributes") & (F.col("feed") == "generation"))
    series = good.select("path", "member_no", "country",
                         F.posexplode(F.coalesce(F.col("doc.TimeSeries"), F.array())).alias("_s", "s"))
    psr = F.col("s.MktPSRType.psrType")
    n_points = F.aggregate(
        F.filter(F.coalesce(F.col("s.Period"), F.array()), lambda p: documents.known_resolution(p.getField("resolution"))),
        F.lit(0).cast("long"),
        lambda acc, p: acc + F.size(F.filter(F.coalesce(p.getField("Point"), F.array()),
                                             lambda pt: pt.getField("quantity").isNotNull())),
    )
    return series.select(
        "path", "member_no", (F.col("_s") + 1).cast("int").alias("series_no"), "country",
        trim_code(psr).alias("psr_code"),
        F.when(F.col("s").getField("outBiddingZone_Domain.mRID").isNotNull(), "consumption")
        .when(psr.isNull(), "no_type").otherwise("kept").alias("outcome"),
        n_points.alias("n_points"),
    )


def parsed_points(judged: DataFrame, feed: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Point rows a feed's parse yields, before deduplication, with the
    ``carry`` columns of their file (``path``, ``dt``, ``modification_time``)."""
    of_file = tuple(c for c in carry if c != "path")
    pts = documents.document_points(judged.where(F.col("feed") == feed), keep_all_series=False, carry=of_file)
    if feed == "prices":
        return pts.select("country", "datetime_utc", F.col("value").alias("price_eur_mwh"), *carry)
    return pts.select(
        "country", "datetime_utc", F.col("psr_code").alias("psr_type"),
        production_type_name(F.col("psr_code")).alias("psr_type_name"),
        is_renewable(F.col("psr_code")).alias("is_renewable"), F.col("value").alias("quantity_mw"), *carry,
    )


def _stored_days(df: DataFrame, path: str, days: list) -> set:
    """Which of ``days`` a table stored by day has rows of."""
    schema = df.select("dt").schema
    try:
        stored = df.sparkSession.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing stored yet
        return set()
    return {r.dt for r in stored.where(F.col("dt").isin(days)).distinct().collect()}


def _write_by_day(df: DataFrame, path: str, days: list | None) -> None:
    """Store rows partitioned by landing day: all days replaced, or only
    ``days``, of which those without rows any more are emptied."""
    plain = df.drop("dt")
    if rebalance_enabled(df.sparkSession):
        df = df.hint("rebalance", "dt")
    writer = df.write.mode("overwrite").partitionBy("dt")
    if days is None:
        writer.parquet(path)
        return
    days = [F.lit(d).cast("date") for d in dict.fromkeys(days)]
    before = _stored_days(df, path, days) if days else set()
    emptied = before - {r.dt for r in df.select("dt").distinct().collect()} if before else set()
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)
    for day in sorted(emptied):
        plain.limit(0).write.mode("overwrite").parquet(f"{path}/dt={day}")


def _pick_days(market_files: DataFrame, days: list) -> DataFrame:
    wanted = [F.lit(d).cast("date") for d in dict.fromkeys(days)]
    acc = files.accepted_files(market_files)
    return acc.where(acc["dt"].isin(wanted) if wanted else F.lit(False)).select(*market_files.columns)


def parse_feeds_to_silver(market_files: DataFrame, lake: Lake, feeds=("prices", "generation"),
                          days: list | None = None) -> dict[str, DataFrame]:
    """Bronze to silver for the given feeds in one pass over the landed files:
    parse, record file errors, profile, deduplicate and store partitioned by
    zone. Returns the stored silver table of each feed.

    Parsed rows are first staged by landing day, so that re-parsing chosen
    days (``days``) replaces only what those days' files contributed. The
    judged files are persisted once for every feed's two passes (errors,
    staged points). Silver is the distinct rows of the whole staging table.
    """
    feeds = list(feeds)
    picked = market_files.where(F.col("path").rlike("/(" + "|".join(feeds) + ")/"))
    if days is not None:
        picked = _pick_days(picked, days)
    judged = documents.judged_files(picked).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for feed in feeds:
            mine = judged.where(F.col("feed") == feed)
            errors = documents.file_parse_errors(mine).join(mine.select("path", "dt"), "path")
            _write_by_day(errors, lake.path("errors", feed), days)
            staged = parsed_points(documents.explode_judged(mine), feed, carry=("dt",))
            _write_by_day(staged, lake.path("staging", feed), days)
    finally:
        judged.unpersist()
    stored = {}
    for feed in feeds:
        schema = schemas.PRICES if feed == "prices" else schemas.GENERATION
        staging = read_table(market_files.sparkSession, lake.path("staging", feed), schema)
        stored[feed] = write_and_reload(staging.distinct(), lake.path("silver", feed), schema)
        # Profile before deduplication: a shuffle-free count of the staged rows;
        # the duplicates are the difference to the stored distinct rows.
        n_rows, n_null = staging.agg(F.count(F.lit(1)), F.count_if(F.col("datetime_utc").isNull())).collect()[0]
        n_dups = n_rows - stored[feed].count()
        report(f"{feed}: {n_rows} rows, {n_null} null datetimes, {n_dups} exact duplicates")
        profile = [(feed, n_rows, n_null, n_dups)]
        market_files.sparkSession.createDataFrame(
            profile, "table_name string, n_rows bigint, n_null_datetimes bigint, n_exact_duplicates bigint"
        ).coalesce(1).write.mode("overwrite").parquet(lake.path("reports", f"{feed}_profile"))
    return stored


def parse_feed_to_silver(market_files: DataFrame, feed: str, lake: Lake, days: list | None = None) -> DataFrame:
    """Bronze to silver for one feed (see ``parse_feeds_to_silver``)."""
    return parse_feeds_to_silver(market_files, lake, (feed,), days)[feed]


def run_parse_prices_to_silver(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Parse landed price files into the silver price table."""
    lake = Lake(lake_root or new_run_folder(spark, "parse-prices"))
    return parse_feed_to_silver(_files(spark, tables_dir), "prices", lake)


def run_parse_generation_to_silver(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Parse landed generation files into the silver generation table."""
    lake = Lake(lake_root or new_run_folder(spark, "parse-generation"))
    return parse_feed_to_silver(_files(spark, tables_dir), "generation", lake)


def full_refresh(market_files: DataFrame, lake: Lake) -> DataFrame:
    """Landed files to silver, gold and marts; returns the stored daily summary."""
    silver = parse_feeds_to_silver(market_files, lake)
    hourly, daily = silver_to_gold(silver["prices"], silver["generation"], lake)
    refresh_marts(hourly, daily, lake)
    return daily


def run_full_refresh(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Landed files to silver, gold and marts; returns the daily summary."""
    lake = Lake(lake_root or new_run_folder(spark, "full-refresh"))
    return full_refresh(_files(spark, tables_dir), lake)


def _both_feeds(prices: DataFrame, generation: DataFrame) -> DataFrame:
    """Distinct rows of both feeds in one table, named by ``feed``."""
    return prices.distinct().select(F.lit("prices").alias("feed"), "*").unionByName(
        generation.distinct().select(F.lit("generation").alias("feed"), "*"), allowMissingColumns=True
    )


def reprocess_days(market_files: DataFrame, days: list) -> DataFrame:
    """Rows the parse of both feeds yields from the accepted files of the
    given landing days alone; each feed's rows distinct."""
    judged = documents.judged_documents(_pick_days(market_files, days or []))
    return _both_feeds(parsed_points(judged, "prices"), parsed_points(judged, "generation"))


def staged_days(spark: SparkSession, lake: Lake, days: list) -> DataFrame:
    """The rows that files of the given landing days contributed to a lake, as
    ``reprocess_days`` would parse them again."""
    def rows(feed: str, schema: T.StructType) -> DataFrame:
        by_day = T.StructType([*schema, T.StructField("dt", T.DateType())])
        staged = spark.read.schema(by_day).parquet(lake.path("staging", feed))
        return staged.where(F.col("dt").isin([F.lit(d).cast("date") for d in days]) if days else F.lit(False)).drop("dt")

    return _both_feeds(rows("prices", schemas.PRICES), rows("generation", schemas.GENERATION))


def replace_days_in_silver(market_files: DataFrame, days: list, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Re-parse the chosen landing days into a lake built by ``full_refresh``
    or ``parse_feed_to_silver``: their staged rows and file errors are
    replaced, other days stay, and both silver tables are rebuilt."""
    silver = parse_feeds_to_silver(market_files, lake, days=days)
    return silver["prices"], silver["generation"]


def run_reprocess_landed_days(spark: SparkSession, tables_dir: str, days: list | None = None,
                              lake_root: str | None = None) -> DataFrame:
    """Re-parse chosen landing days (by default every landing day held) into
    a lake, replacing those days' contributions, and return their rows."""
    f = _files(spark, tables_dir)
    if days is None:
        days = [r.dt for r in files.accepted_files(f).select("dt").distinct().collect()]
    lake = Lake(lake_root or new_run_folder(spark, "reprocess"))
    replace_days_in_silver(f, days, lake)
    return staged_days(spark, lake, days)


def _counted_points(doc: F.Column, feed: F.Column) -> F.Column:
    """Point rows a parsed document yields under its feed's rules."""
    return F.aggregate(
        F.filter(F.coalesce(doc.getField("TimeSeries"), F.array()), lambda s: series_counted(feed, s)),
        F.lit(0).cast("long"),
        lambda acc, s: acc + F.aggregate(
            F.filter(F.coalesce(s.getField("Period"), F.array()),
                     lambda p: documents.known_resolution(p.getField("resolution"))),
            F.lit(0).cast("long"),
            lambda acc2, p: acc2 + F.size(F.filter(F.coalesce(p.getField("Point"), F.array()),
                                                   lambda pt: documents._value_field(feed, pt).isNotNull())),
        ),
    )


def file_verdicts(judged: DataFrame) -> DataFrame:
    """One row per judged file: whether it has a bad document, the first error, and
    how many documents and point rows it yields, counted in place."""
    first_bad = F.col("first_bad_member")
    good_docs = F.filter(
        "docs", lambda d: d.getField("error").isNull() & (first_bad.isNull() | (d.getField("member_no") < first_bad))
    )
    return judged.select(
        "path", first_bad.isNotNull().alias("_bad"), F.col("first_error").alias("_error"),
        F.size("docs").alias("_n_docs"),
        F.aggregate(good_docs, F.lit(0).cast("long"),
                    lambda acc, d: acc + _counted_points(d.getField("doc"), F.col("feed"))).alias("_n_rows"),
    )


def validate_landed_files(market_files: DataFrame, quarantine_root: str | None = None) -> DataFrame:
    """Classify every landed file as ignored, empty, quarantined or parsed,
    with the documents and point rows it yields; copy quarantined files (and
    their error) under ``quarantine_root``.

    Counts come from each judged file's own row (documents and points are
    counted in place), so the only join is the one back to the listing. With a
    quarantine, the verdicts are stored first: the listing and the copies read
    them instead of parsing all files again.
    """
    summary = file_verdicts(documents.judged_files(market_files))
    if quarantine_root:
        spark = market_files.sparkSession
        verdicts = new_run_folder(spark, "verdicts")
        summary.write.parquet(verdicts)
        summary = spark.read.schema(summary.schema).parquet(verdicts)
    listing = files.accepted_files(market_files).select("path", F.lit(True).alias("_is_accepted"))
    out = (
        market_files.select("path", F.octet_length("content").alias("_len"))
        .join(listing, "path", "left")
        .join(summary, "path", "left")
    )
    accepted = F.coalesce(F.col("_is_accepted"), F.lit(False))
    status = (
        F.when(~accepted, "ignored").when(F.col("_len") == 0, "empty")
        .when(F.col("_bad"), "quarantined").otherwise("parsed")
    )
    result = out.select(
        "path", status.alias("status"),
        F.coalesce("_n_docs", F.lit(0)).cast("int").alias("n_documents"),
        F.coalesce("_n_rows", F.lit(0)).cast("long").alias("n_rows"),
    )
    if quarantine_root:
        bad = market_files.join(summary.where("_bad").select("path", F.col("_error").alias("error")), "path")
        copies = bad.select("path", "content").unionByName(
            bad.select(F.concat(F.col("path"), F.lit(".error.txt")).alias("path"),
                       F.encode(F.col("error"), "UTF-8").alias("content"))
        )
        n = write_files(copies, quarantine_root).count()
        report(f"quarantined {n // 2} files (with error notes) under {quarantine_root}")
    return result


def run_validate_landed_files(spark: SparkSession, tables_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Classify every landed file; copy quarantined ones with their error."""
    root = quarantine_root or new_run_folder(spark, "quarantine")
    return validate_landed_files(_files(spark, tables_dir), root)


def run_reconcile_loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, its points against those loaded from it into the history."""
    t = MarketTables.from_inputs(spark, tables_dir)
    judged = documents.judged_documents(t.market_files)
    point = ["country", "datetime_utc", "psr_type", "value"]

    def of_feed(rows: DataFrame, feed: str, path: str) -> DataFrame:
        value, code = ("price_eur_mwh", F.lit(None).cast("string")) if feed == "prices" else ("quantity_mw", trim_code("psr_type"))
        return rows.select(F.lit(feed).alias("feed"), F.col(path).alias("path"), "country", "datetime_utc", code.alias("psr_type"), F.col(value).alias("value"))

    held = [of_feed(parsed_points(judged, feed, carry=("path",)), feed, "path") for feed in ("prices", "generation")]
    loaded = of_feed(t.price_points, "prices", "source_file").unionByName(of_feed(t.generation_points, "generation", "source_file"))
    return history.reconciled_files(
        held[0].unionByName(held[1]).select("feed", "path", *point), loaded, files.accepted_files(t.market_files), t.market_files
    )


def run_refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed, zone and delivery days to request again, with the reason.

    Fetched responses count as the files that landing them gives.
    """
    t = MarketTables.from_inputs(spark, tables_dir)
    payloads = fetches.winning_payloads(t.fetch_log).select(
        "path", F.col("attempted_at").alias("modification_time"), F.octet_length("content").cast("long").alias("length"), "content"
    )
    held = t.market_files.unionByName(payloads)
    # An empty file has no documents to judge, but it is there.
    of_path = lambda rows, *more: files.accepted_files(rows).select("feed", "country", F.col("dt").alias("day"), *more)
    judged = of_path(file_verdicts(documents.judged_files(held)), (~F.col("_bad") & (F.col("_n_rows") > 0)).alias("usable"))
    empty = of_path(held.where("length = 0"), F.lit(False).alias("usable"))

    def loaded(points: DataFrame, feed: str) -> DataFrame:
        rows = points.select("country", F.col("source_file").alias("path")).distinct()
        return files.accepted_files(rows.withColumnRenamed("country", "zone")).where(F.col("feed") == feed).select("feed", F.col("zone").alias("country"), F.col("dt").alias("day"))

    return fetches.refetch_plan(
        loaded(t.price_points, "prices").unionByName(loaded(t.generation_points, "generation")), judged.unionByName(empty), t.fetch_log
    )
