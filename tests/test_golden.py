"""A small hand-computed case from raw files through to the dashboard figures."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from ampgrid import schemas
from ampgrid.operators import marts, serving
from ampgrid.plans import bronze
from ampgrid.plans.jobs import Lake

NS = 'xmlns="urn:example:document"'


def _doc(series: str) -> str:
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<Market_Document {NS}>{series}</Market_Document>'


def _series(start, resolution, points, value_tag, psr=None, consumption=False):
    head = ""
    if consumption:
        head += '<outBiddingZone_Domain.mRID codingScheme="A01">10Y</outBiddingZone_Domain.mRID>'
    if psr:
        head += f"<MktPSRType><psrType>{psr}</psrType></MktPSRType>"
    pts = "".join(
        f"<Point><position>{p}</position>" + (f"<{value_tag}>{v}</{value_tag}>" if v is not None else "") + "</Point>"
        for p, v in points
    )
    return (f"<TimeSeries>{head}<Period><timeInterval><start>{start}</start></timeInterval>"
            f"<resolution>{resolution}</resolution>{pts}</Period></TimeSeries>")


def _zip(*members: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for i, m in enumerate(members):
            z.writestr(f"doc{i}.xml", m)
    return buf.getvalue()


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    # Made-up documents for the test, dated January 2024.
    price = "price.amount"
    files = {
        "prices/dt=2024-01-06/NL.xml": _doc(_series("2024-01-05T23:30Z", "PT15M",
                                                    [(1, 50), (2, -10), (3, 20), (5, 40), (6, None)], price)).encode(),
        "prices/dt=2024-01-06/BE.zip": _zip(*[_doc(_series("2024-01-06T00:00Z", "PT60M", [(1, 80)], price))] * 2),
        "prices/dt=2024-01-06/CH.xml": _doc(_series("2024-01-06T00:00Z", "PT5M", [(1, 70)], price)).encode(),
        "generation/dt=2024-01-06/NL.xml": _doc(
            _series("2024-01-05T23:30Z", "PT30M", [(1, 100), (2, 0)], "quantity", psr="B16")
            + _series("2024-01-05T23:30Z", "PT30M", [(1, 200), (2, 0)], "quantity", psr="B04")
            + _series("2024-01-05T23:30Z", "PT30M", [(1, 999)], "quantity", psr="B10", consumption=True)
            + _series("2024-01-06T00:30Z", "PT30M", [(1, 10)], "quantity", psr="B19")
            + _series("2024-01-06T00:30Z", "PT30M", [(1, 30)], "quantity", psr="B25")
            + _series("2024-01-06T01:00Z", "PT60M", [(1, 5)], "quantity", psr="B17")
        ).encode(),
        "generation/dt=2024-01-06/BE.xml": _doc(
            _series("2024-01-06T00:00Z", "PT60M", [(1, 400)], "quantity", psr="B14")
            + _series("2024-01-06T00:00Z", "PT60M", [(1, 100)], "quantity", psr="B01")
        ).encode(),
    }
    when = dt.datetime(2024, 1, 7, 6, 0)
    rows = [(f"bronze/entsoe/{p}", when, len(c), bytearray(c)) for p, c in files.items()]
    market_files = spark.createDataFrame(rows, schemas.MARKET_FILES)
    lake = Lake(str(tmp_path_factory.mktemp("golden")))
    daily = bronze.full_refresh(market_files, lake)
    hourly = spark.read.schema(schemas.HOURLY_MARKET).parquet(lake.path("gold", "hourly_market"))
    return spark, lake, market_files, hourly, daily


def _t(day, h, m):
    return dt.datetime(2024, 1, day, h, m)


def test_hourly_market(golden):
    _spark, _lake, _files, hourly, _daily = golden
    got = sorted(tuple(r) for r in hourly.select(*schemas.HOURLY_MARKET.names).collect())
    want = sorted([
        ("NL", _t(5, 23, 30), 50.0, 300.0, 100.0, 33.3),
        ("NL", _t(5, 23, 45), -10.0, None, None, None),
        ("NL", _t(6, 0, 0), 20.0, 0.0, 0.0, None),
        ("NL", _t(6, 0, 30), 40.0, 40.0, 10.0, 25.0),
        ("BE", _t(6, 0, 0), 80.0, 500.0, 100.0, 20.0),
    ])
    assert got == want


def test_daily_summary(golden):
    _spark, _lake, _files, _hourly, daily = golden
    got = sorted(tuple(r) for r in daily.collect())
    want = sorted([
        ("NL", dt.date(2024, 1, 5), 20.0, -10.0, 50.0, 42.43, 33.3),
        ("NL", dt.date(2024, 1, 6), 30.0, 20.0, 40.0, 14.14, 25.0),
        ("BE", dt.date(2024, 1, 6), 80.0, 80.0, 80.0, None, 20.0),
    ])
    assert got == want


def test_marts_checks_and_kpis(golden):
    spark, lake, _files, hourly, daily = golden
    built = marts.build_marts(hourly, daily)
    assert sorted(tuple(r) for r in built["dim_country"].collect()) == [("BE", "Belgium"), ("NL", "Netherlands")]
    dates = sorted((r.date_day, r.day_name, r.is_weekend, r.month_name) for r in built["dim_date"].collect())
    assert dates == [(dt.date(2024, 1, 5), "Fri", False, "January"), (dt.date(2024, 1, 6), "Sat", True, "January")]
    checks = spark.read.parquet(lake.path("marts", "dim_date"))
    assert checks.count() == 2
    assert all(r.passed for r in marts.star_schema_checks(built).collect())
    sel_h = serving.hourly_slice(built["fct_hourly_market"], ["NL", "BE"], 30, "2024-01-06 12:00:00")
    sel_d = serving.daily_slice(built["fct_daily_summary"], ["NL", "BE"], 30, "2024-01-06 12:00:00")
    kpi = serving.market_kpis(sel_h, sel_d).collect()[0]
    assert (kpi.avg_price, kpi.avg_renewable_share, kpi.avg_daily_volatility) == (36.0, 26.1, 28.3)


def test_no_errors_and_ignored_resolution(golden):
    spark, lake, files, _hourly, _daily = golden
    assert bronze.documents.file_parse_errors(bronze.documents.judged_files(files)).count() == 0
    prices = spark.read.parquet(lake.path("silver", "prices"))
    assert prices.where(F.col("country") == "CH").count() == 0
    assert prices.count() == 5
