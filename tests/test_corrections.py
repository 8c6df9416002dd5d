"""Second runs, corrected files and odd documents. All documents are made up."""

import datetime as dt
import io
import zipfile

import pytest

from ampgrid.operators import documents, files, history, sequence
from ampgrid.plans import bronze, market
from ampgrid.plans.context import STORED_ROOT_CONF, MarketTables
from ampgrid.plans.jobs import Lake
from ampgrid.schemas import MARKET_FILES
from ampgrid.streaming import file_ingest, hourly_market
from pyspark.sql import functions as F
from tests.compare import assert_same_rows, rows_of_spark

GOOD = (
    '<Doc xmlns="urn:x"><TimeSeries><Period><timeInterval><start>2025-12-30T23:00Z</start></timeInterval>'
    "<resolution>PT60M</resolution><Point><position>1</position><price.amount>5</price.amount></Point>"
    "</Period></TimeSeries></Doc>"
)


def landed(spark, contents, feed="prices"):
    """Files of zones AA, AB, ... on the day 2025-12-31, or on the day given with the content."""
    rows = []
    for i, content in enumerate(contents):
        day, content = content if isinstance(content, tuple) else ("2025-12-31", content)
        data = content.encode() if isinstance(content, str) else content
        rows.append((f"bronze/entsoe/{feed}/dt={day}/A{chr(65 + i)}.xml", dt.datetime(2026, 1, 1), len(data), data))
    return spark.createDataFrame(rows, MARKET_FILES)


def test_odd_documents_neither_stop_nor_vanish(spark):
    prefixed = GOOD.replace("</", "</n:").replace("<", "<n:").replace("<n:/n:", "</n:").replace("xmlns=", "xmlns:n=")
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as z:
        z.writestr("a.xml", GOOD)
    data = bytearray(archive.getvalue())
    at = data.index(b"PK\x01\x02")
    data[at + 6] = 99
    found = landed(spark, [
        GOOD, prefixed, GOOD.replace("TimeSeries", "timeseries"), GOOD + " more", GOOD + "<!-- end -->\n",
        GOOD.replace("<position>1<", "<position>2000000000<"), bytes(data), GOOD.replace("Point>", "POINT>"),
    ])
    judged = documents.judged_files(found)
    assert {r.country: r.error for r in documents.file_parse_errors(judged).collect()} == {
        "AD": "document is not well-formed XML", "AF": "point outside the calendar", "AG": "unreadable zip archive",
    }
    points = bronze.parsed_points(documents.explode_judged(judged), "prices").collect()
    assert sorted(r.country for r in points) == ["AA", "AB", "AE"]


def test_long_tails_and_comments_parse(spark):
    found = landed(spark, [
        GOOD + "\n" * 200_000, GOOD + "<!-- x -->\n" * 50_000, "<!-- has a <Point> -->" + GOOD,
        "<!-- a -->\n" * 50_000 + GOOD, "<?note <Point> ?>" + GOOD, GOOD + "\n" * 200_000 + "more", GOOD,
    ])
    judged = documents.judged_files(found)
    assert {r.country for r in documents.file_parse_errors(judged).collect()} == {"AF"}
    points = bronze.parsed_points(documents.explode_judged(judged), "prices").collect()
    assert sorted(r.country for r in points) == ["AA", "AB", "AC", "AD", "AE", "AG"]


def test_storing_again_refreshes_every_table(spark, sf0001, sf001, tmp_path):
    market.run_store_silver_and_gold(spark, sf0001, str(tmp_path / "lake"))
    spark.conf.set(STORED_ROOT_CONF, str(tmp_path / "lake"))
    try:
        again = rows_of_spark(market.run_store_silver_and_gold(spark, sf001, str(tmp_path / "lake")))
    finally:
        spark.conf.unset(STORED_ROOT_CONF)
    assert_same_rows(again, rows_of_spark(market.run_store_silver_and_gold(spark, sf001, str(tmp_path / "fresh"))))


def test_missing_stored_table_is_an_error(spark, sf0001, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        MarketTables(spark, sf0001, str(tmp_path / "none")).silver_prices.count()


def test_reprocessed_day_loses_what_its_files_lost(spark, tmp_path):
    lake = Lake(str(tmp_path))
    bad = GOOD.replace("<price.amount>5<", "<price.amount>abc<")
    bronze.parse_feeds_to_silver(landed(spark, [GOOD, ("2026-01-01", bad), ("2026-01-02", GOOD)]), lake)
    days = [dt.date(2025, 12, 31), dt.date(2026, 1, 1)]
    silver, _ = bronze.replace_days_in_silver(landed(spark, [bad, ("2026-01-01", GOOD)]), days, lake)
    assert sorted(r.country for r in silver.collect()) == ["AB", "AC"]
    assert [r.country for r in spark.read.parquet(lake.path("errors", "prices")).collect()] == ["AA"]


@pytest.mark.parametrize("contents", [[GOOD], ["<broken"], []])
def test_streams_start_from_any_batch(spark, tmp_path, contents):
    batch = landed(spark, contents)
    hourly_market.update_batch(batch, 0, str(tmp_path / "gold"))
    assert hourly_market.current_hourly_market(spark, str(tmp_path / "gold")).count() == contents.count(GOOD)
    file_ingest.ingest_batch(batch, 0, str(tmp_path / "silver"))
    assert file_ingest.merged_silver(spark, str(tmp_path / "silver")).count() == contents.count(GOOD)


def test_small_distinct_counts_are_exact(spark):
    rows = spark.range(20_000).select(
        (F.col("id") % 200).cast("string").alias("country"), F.timestamp_seconds(F.col("id") * 900).alias("datetime_utc")
    )
    got = history.approx_distinct_instants(rows, rows).select("approx_instants").distinct().collect()
    assert [r[0] for r in got] == [100]


def test_damaged_second_member_is_not_the_same_content(spark):
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as z:
        z.writestr("a.xml", GOOD)
        z.writestr("b.xml", "unreadable")
    data = archive.getvalue().replace(b"unreadable", b"unreadablf")
    xml = landed(spark, [GOOD])
    both = xml.unionByName(landed(spark, [data]).withColumn("path", F.regexp_replace("path", "xml$", "zip")))
    members = documents.zip_member_digests(both).select("path", "digest")
    assert [r.same_content for r in files.coexisting_day_files(both, members).collect()] == [False]


def test_ranks_do_not_depend_on_exchange_reuse(spark):
    settings = {"spark.sql.exchange.reuse": "false", "spark.sql.execution.rangeExchange.sampleSizePerPartition": "2", "spark.sql.shuffle.partitions": "64"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(5_000).select((F.col("id") % 3).alias("zone"), F.xxhash64("id").alias("price"))
        ranks = sequence.ranked(rows, ["zone"], [F.col("price")])
        got = ranks.groupBy("zone").agg(F.count_distinct("rank"), F.min("rank"), F.max("rank"), F.count(F.lit(1))).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert all(r[1] == r[3] == r[4] and r[2] == 1 for r in got)
