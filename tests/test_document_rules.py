"""One made-up landed file per document rule, judged by the Spark jobs and
by the plain-Python statement of the rules."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from ampgrid import schemas
from ampgrid.operators import documents
from ampgrid.plans import bronze
from tests.brute_parser import parse_files
from tests.compare import assert_same_rows, rows_of_spark

DOC = '<?xml version="1.0" encoding="UTF-8"?>\n<Publication_MarketDocument xmlns="urn:example:doc">{}</Publication_MarketDocument>'


def series(points, start="2025-12-30T23:00Z", res="PT60M", tag="price.amount", psr=None, consumption=None):
    head = ""
    if consumption is not None:
        head += f"<outBiddingZone_Domain.mRID>{consumption}</outBiddingZone_Domain.mRID>"
    if psr is not None:
        head += f"<MktPSRType><psrType>{psr}</psrType></MktPSRType>"
    start_el = f"<timeInterval><start>{start}</start></timeInterval>" if start is not None else ""
    res_el = f"<resolution>{res}</resolution>" if res is not None else ""
    pts = ""
    for pos, val in points:
        pos_el = f"<position>{pos}</position>" if pos is not None else ""
        val_el = f"<{tag}>{val}</{tag}>" if val is not None else ""
        pts += f"<Point>{pos_el}{val_el}</Point>"
    return f"<TimeSeries>{head}<Period>{start_el}{res_el}{pts}</Period></TimeSeries>"


def doc(*parts):
    return DOC.format("".join(parts))


def zipped(*members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for i, m in enumerate(members):
            z.writestr(f"m{i}.xml", m if isinstance(m, bytes) else m.encode())
    return buf.getvalue()


GOOD = doc(series([(1, 10), (2, 11)]))
# Made-up landed files for the test; each exercises one rule.
FILES = {
    "prices/dt=2025-12-31/AA.xml": GOOD.encode(),
    "prices/dt=2025-12-31/AB.xml": zipped(GOOD),                        # zip bytes under an .xml name
    "prices/dt=2025-12-31/AC.zip": zipped(GOOD, doc(series([(1, "abc")])), GOOD),  # good, bad, good
    "prices/dt=2025-12-31/AD.xml": doc(series([(1, "")])).encode(),     # empty value
    "prices/dt=2025-12-31/AE.xml": doc(series([(None, 5)])).encode(),   # no position
    "prices/dt=2025-12-31/AF.xml": doc(series([(1, 5), (3, None)])).encode(),  # no value: skipped
    "prices/dt=2025-12-31/AG.xml": doc(series([(1, 5)], res="PT1H")).encode(),  # unknown resolution
    "prices/dt=2025-12-31/AH.xml": doc(series([(2, 5)], res="P1D")).encode(),   # a day per step
    "prices/dt=2025-12-31/AI.xml": doc(series([(1, 5)], res=None)).encode(),    # no resolution
    "prices/dt=2025-12-31/AJ.xml": doc(series([(1, 5)], start="yesterday")).encode(),
    "prices/dt=2025-12-31/AK.xml": GOOD.encode()[:60],                  # truncated
    "prices/dt=2025-12-31/AL.xml": b"\xff\xfe<bad/>",                    # not UTF-8
    "prices/dt=2025-12-31/AM.zip": b"PK\x03\x04junk",                    # unreadable archive
    "prices/dt=2025-12-31/AN.xml": "﻿ \n".encode() + GOOD.encode(),  # BOM and white space
    "prices/dt=2025-12-31/AO.xml": doc("").encode(),                    # no series
    "prices/dt=2025-12-31/AP.xml": doc(series([(1, "NaN")])).encode(),
    "prices/dt=2025-12-31/AQ.xml": doc(series([(1, "1e999")])).encode(),
    "prices/dt=2025-12-31/AR.xml": b"",                                 # empty file
    "prices/dt=2025-12-31/aa.xml": GOOD.encode(),                       # ignored: lower case
    "prices/dt=2025-12-31/AAA.xml": GOOD.encode(),                      # ignored: three letters
    "prices/latest/AA.xml": GOOD.encode(),                              # ignored: no dt folder
    "generation/dt=2025-12-31/GA.xml": doc(
        series([(1, 100)], tag="quantity", psr=" B16 "),
        series([(1, "abc")], tag="quantity", psr="B04", consumption=""),  # consumption: bad value never counts
        series([(1, 7)], tag="quantity"),                                # no type: skipped
        series([(1, 3)], tag="quantity", psr="B99"),
    ).encode(),
}


@pytest.fixture(scope="module")
def files(spark):
    when = dt.datetime(2026, 1, 1, 6, 0)
    rows = [(f"bronze/entsoe/{p}", when, len(c), bytearray(c)) for p, c in FILES.items()]
    return spark.createDataFrame(rows, schemas.MARKET_FILES), parse_files([(r[0], r[3]) for r in rows])


def test_errors_per_file(spark, files):
    df, expected = files
    got = {r.path.split("/")[-1]: r.first_bad_member
           for r in documents.file_parse_errors(documents.judged_files(df)).collect()}
    assert got == {"AC.zip": 2, "AD.xml": 1, "AE.xml": 1, "AI.xml": 1, "AJ.xml": 1, "AK.xml": 1, "AL.xml": 1,
                   "AM.zip": 0, "AP.xml": 1, "AQ.xml": 1}
    assert {k.split("/")[-1]: v for k, v in expected["errors"].items()} == got


def test_points_match_the_rules(spark, files):
    df, expected = files
    got = rows_of_spark(documents.document_points(documents.judged_documents(df)))
    assert_same_rows(got, expected["points"])
    by_file = {}
    for p in expected["points"]:
        by_file.setdefault(p[0].split("/")[-1], []).append(p)
    assert len(by_file["AC.zip"]) == 2                  # only the member before the bad one
    assert len(by_file["AF.xml"]) == 1                  # the point without a value is skipped
    assert "AG.xml" not in by_file                      # unknown resolution drops the period
    assert by_file["AH.xml"][0][10] == dt.datetime(2025, 12, 31, 23, 0)  # P1D: start + 1 day
    assert len(by_file["AN.xml"]) == 2                  # BOM and white space stripped


def test_generation_parse_drops_consumption_and_untyped(spark, files, tmp_path):
    df, _ = files
    from ampgrid.plans.jobs import Lake

    out = bronze.parse_feed_to_silver(df, "generation", Lake(str(tmp_path)))
    got = sorted((r.psr_type, r.psr_type_name, r.is_renewable, r.quantity_mw) for r in out.collect())
    assert got == [("B16", "Solar", True, 100.0), ("B99", "Unknown (B99)", False, 3.0)]


def test_inventory_and_unpack(spark, files):
    df, expected = files
    inv = {r.path.split("/")[-1]: r.content_kind for r in bronze.files.bronze_file_inventory(df).collect()}
    assert "aa.xml" not in inv and "AAA.xml" not in inv and len(inv) == 19
    assert inv["AB.xml"] == "zip" and inv["AR.xml"] == "empty" and inv["AA.xml"] == "xml"
    docs = rows_of_spark(documents.unpack_documents(df).select("path", "country", "member_no", "n_bytes", "ok"))
    assert_same_rows(docs, expected["docs"])
    text = documents.unpack_documents(df).where(F.col("path").endswith("AN.xml")).collect()[0].text
    assert text.startswith("<?xml")


def test_unzip_output_batches_are_bounded(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(documents, "OUTPUT_BATCH_BYTES", 1)
    contents = [zipped(GOOD), zipped(GOOD, GOOD), b"PK\x03\x04junk"]
    batch = pa.RecordBatch.from_pydict({
        "path": ["a", "b", "c"], "feed": ["prices"] * 3, "dt": [dt.date(2025, 12, 31)] * 3,
        "country": ["AA"] * 3, "modification_time": [dt.datetime(2026, 1, 1)] * 3, "content": contents,
    })
    out = list(documents._unzipper(True)([batch]))
    assert [b.num_rows for b in out] == [1, 1, 1]
    members = [b.column("docs").to_pylist()[0] for b in out]
    assert [len(m) for m in members] == [1, 2, 1]
    assert members[2][0]["member_no"] == 0 and members[2][0]["ok"] is False


def test_no_files_give_empty_typed_tables(spark, tmp_path):
    from ampgrid.plans.jobs import Lake

    empty = spark.createDataFrame([], schemas.MARKET_FILES)
    lake = Lake(str(tmp_path))
    daily = bronze.full_refresh(empty, lake)
    assert daily.count() == 0
    assert daily.schema.names == schemas.DAILY_SUMMARY.names
    prices = spark.read.schema(schemas.PRICES).parquet(lake.path("silver", "prices"))
    assert prices.count() == 0
    assert documents.file_parse_errors(documents.judged_files(empty)).count() == 0


def test_impossible_landing_day_is_kept_as_null_lineage(spark):
    # Made-up file whose folder names a day that does not exist.
    row = ("bronze/entsoe/prices/dt=2025-13-45/ZZ.xml", dt.datetime(2026, 1, 1), len(GOOD), bytearray(GOOD.encode()))
    df = spark.createDataFrame([row], schemas.MARKET_FILES)
    inv = bronze.files.bronze_file_inventory(df).collect()
    assert len(inv) == 1 and inv[0].dt is None
    assert documents.document_points(documents.judged_documents(df)).count() == 2


def test_generation_series_catalog_outcomes(spark, files, monkeypatch):
    df, _ = files
    monkeypatch.setattr(bronze, "_files", lambda spark_, dir_: df)
    rows = sorted((r.series_no, r.psr_code, r.outcome, r.n_points)
                  for r in bronze.run_generation_series_catalog(spark, "unused").collect())
    assert rows == [(1, "B16", "kept", 1), (2, "B04", "consumption", 1), (3, None, "no_type", 1),
                    (4, "B99", "kept", 1)]
