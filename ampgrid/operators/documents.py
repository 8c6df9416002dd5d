"""Market documents: unpacking landed files, parsing the XML tree into points,
and judging each document whole.

Plain files are decoded and parsed inside the JVM (``is_valid_utf8``,
``from_xml``, higher-order array functions). Only zip archives pass through
Python, one Arrow batch at a time, because Spark has no zip codec.

Document rules:

* A file yields one document, or one per zip member in archive order; an
  unreadable archive yields a single failed member 0.
* A document is bad when it is not UTF-8, not well-formed XML, or, inside a
  counted series and period, lacks start, resolution or position, or has an
  unparsable start, position or value (empty, text, NaN or infinite).
  Generation series with an ``outBiddingZone_Domain.mRID`` element (even an
  empty one) or without a production type are skipped and never count;
  periods with an unknown resolution and points with no value element never
  count either.
* A file contributes its documents before its first bad one.
"""

from __future__ import annotations

import hashlib
import io
import zipfile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ampgrid.codes import RESOLUTION_MINUTES
from ampgrid.functions import parse_instant, step_minutes, trim_code
from ampgrid.operators.files import accepted_files
from ampgrid.session import ship_by_value

ship_by_value(__name__)

# Characters removed before the first '<': byte-order mark and white space.
LEADING_JUNK = "﻿ \t\n\r\x0b\x0c"

_POINT = T.StructType([
    T.StructField("position", T.StringType()),
    T.StructField("price.amount", T.StringType()),
    T.StructField("quantity", T.StringType()),
])
_PERIOD = T.StructType([
    T.StructField("timeInterval", T.StructType([T.StructField("start", T.StringType())])),
    T.StructField("resolution", T.StringType()),
    T.StructField("Point", T.ArrayType(_POINT)),
])
_SERIES = T.StructType([
    T.StructField("outBiddingZone_Domain.mRID", T.StringType()),
    T.StructField("MktPSRType", T.StructType([T.StructField("psrType", T.StringType())])),
    T.StructField("Period", T.ArrayType(_PERIOD)),
])
# Only the elements the jobs read; everything else in a document is ignored.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("TimeSeries", T.ArrayType(_SERIES)),
    T.StructField("_corrupt_record", T.StringType()),
])

_MEMBER = T.StructType([
    T.StructField("member_no", T.IntegerType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("text", T.StringType()),
    T.StructField("digest", T.StringType()),
])
_ARROW_MEMBER = pa.struct([
    ("member_no", pa.int32()), ("n_bytes", pa.int64()), ("ok", pa.bool_()), ("text", pa.string()),
    ("digest", pa.string()),
])
FILE_COLUMNS = ["path", "feed", "dt", "country", "modification_time"]


def _members_of(content: bytes, with_digest: bool = True) -> list[dict]:
    """The documents of one zip archive, in archive order (with the SHA-256
    digest of each member's bytes when asked)."""
    def member(no, n, ok, text, digest):
        return {"member_no": no, "n_bytes": n, "ok": ok, "text": text, "digest": digest}

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        infos = archive.infolist()
    except (zipfile.BadZipFile, NotImplementedError, ValueError, OSError, EOFError):
        return [member(0, len(content), False, None, None)]
    out = []
    for no, info in enumerate(infos, start=1):
        try:
            data = archive.read(info)
        except Exception:  # a damaged member: later members may still read
            out.append(member(no, info.file_size, False, None, None))
            continue
        digest = hashlib.sha256(data).hexdigest() if with_digest else None
        try:
            out.append(member(no, len(data), True, data.decode("utf-8").lstrip(LEADING_JUNK), digest))
        except UnicodeDecodeError:
            out.append(member(no, len(data), False, None, digest))
    return out


# Flush an output batch once this much decoded text has accumulated, so
# decompression cannot inflate one Arrow batch far beyond its input.
OUTPUT_BATCH_BYTES = 32 * 1024 * 1024


def _unzipper(with_digest: bool):
    """The executor-side step of ``file_documents`` for zip archives."""

    def unzip_batches(batches):
        """Arrow batches of zip files -> the same rows with a ``docs`` array."""
        for batch in batches:
            contents = batch.column("content").to_pylist()
            start, size, docs = 0, 0, []
            for i, content in enumerate(contents):
                members = _members_of(content, with_digest)
                docs.append(members)
                size += sum(m["n_bytes"] or 0 for m in members)
                if size >= OUTPUT_BATCH_BYTES or i == len(contents) - 1:
                    part = batch.slice(start, i + 1 - start)
                    columns = [part.column(name) for name in FILE_COLUMNS]
                    columns.append(pa.array(docs, type=pa.list_(_ARROW_MEMBER)))
                    yield pa.RecordBatch.from_arrays(columns, names=FILE_COLUMNS + ["docs"])
                    start, size, docs = i + 1, 0, []

    return unzip_batches


def is_zip(content: Column) -> Column:
    return F.substring(content, 1, 2) == F.lit(bytearray(b"PK"))


def file_documents(files: DataFrame, with_digest: bool = False) -> DataFrame:
    """Accepted, non-empty landed files, each with its documents as an array.

    The documents of a file stay on the file's row, so judging a file by its
    first bad document needs no shuffle. Content digests are computed only
    when asked (they cost a pass over every byte).
    """
    acc = accepted_files(files).where(F.octet_length("content") > 0)
    decoded = F.col("content").cast("string")
    ok = F.is_valid_utf8(decoded)
    plain = acc.where(~is_zip(F.col("content"))).select(
        *FILE_COLUMNS,
        F.array(F.struct(
            F.lit(1).alias("member_no"), F.octet_length("content").cast("long").alias("n_bytes"), ok.alias("ok"),
            F.when(ok, F.ltrim(decoded, F.lit(LEADING_JUNK))).alias("text"),
            (F.sha2("content", 256) if with_digest else F.lit(None).cast("string")).alias("digest"),
        )).alias("docs"),
    )
    schema = T.StructType([acc.schema[c] for c in FILE_COLUMNS] + [T.StructField("docs", T.ArrayType(_MEMBER))])
    zips = acc.where(is_zip(F.col("content"))).select(*FILE_COLUMNS, "content").mapInArrow(_unzipper(with_digest), schema)
    return plain.unionByName(zips)


def unpack_documents(files: DataFrame, with_digest: bool = False) -> DataFrame:
    """Every accepted, non-empty landed file as its documents, one row each."""
    docs = file_documents(files, with_digest).select("path", "country", F.explode("docs").alias("d")).select(
        "path", "country", "d.member_no", "d.n_bytes", "d.ok", "d.text", "d.digest"
    )
    return docs if with_digest else docs.drop("digest")


def zip_member_digests(files: DataFrame) -> DataFrame:
    """SHA-256 digest of every zip member, NULL where it can't be read:
    (path, member_no, digest)."""
    return unpack_documents(files, with_digest=True).where("member_no > 0").select("path", "member_no", "digest")


_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "ignoreNamespace": "true"}
# Tags that the parse reads. They count only when written exactly like this.
_TAGS = "|".join(t.replace(".", r"\.") for t in (
    "TimeSeries", "MktPSRType", "psrType", "outBiddingZone_Domain.mRID", "Period", "timeInterval", "start",
    "resolution", "Point", "position", "price.amount", "quantity",
))
_MISSPELT_TAG = rf"(</?(?:[\w.-]+:)?)(?!(?:{_TAGS})[\s/>])(?=(?i:{_TAGS})[\s/>])"
# Parts of a document that aren't elements. Each runs to its first end mark.
_ASIDE = r"(?s)<!--.*?-->|<\?.*?\?>|<!\[CDATA\[.*?\]\]>"
# The last instant that a timestamp can show.
_LAST_MICROS = 253402300799999999


def _exact_tags(text: Column) -> Column:
    """Rename tags that differ from the known ones in case only, so that the
    parser, which ignores case, passes over them as it does over unknown tags."""
    return F.regexp_replace(text, _MISSPELT_TAG, "$1other-")


def _runs_on(text: Column) -> Column:
    """Whether anything but comments and white space follows the root element.

    Comments, instructions and quoted sections are taken out first, wherever
    they stand, so that a tag named in one isn't taken for the root.
    """
    declared = F.when(text.startswith("<?xml "), 2).otherwise(1)
    asides = (F.locate("<!", text) > 0) | (F.call_function("locate", F.lit("<?"), text, declared) > 0)
    bare = F.when(asides, F.regexp_replace(text, _ASIDE, "")).otherwise(text)
    root = F.regexp_extract(bare, r"<([^\s/>!?][^\s/>]*)", 1)
    rest = F.call_function("substring_index", bare, F.concat(F.lit("</"), root), F.lit(-1))
    return (rest != bare) & (F.trim(rest, F.lit(" \t\r\n")) != ">")


def _instant_micros(start: Column, resolution: Column, position: Column) -> Column:
    return F.unix_micros(start) + step_minutes(resolution).cast("bigint") * 60_000_000 * (position.cast("bigint") - 1)


def _value_field(feed: Column | str, point: Column) -> Column:
    if isinstance(feed, str):
        return point.getField("price.amount") if feed == "prices" else point.getField("quantity")
    return F.when(feed == "prices", point.getField("price.amount")).otherwise(point.getField("quantity"))


def _bad_int(text: Column) -> Column:
    return text.isNull() | ~text.rlike(r"^[+-]?[0-9]+$") | text.try_cast("int").isNull()


def _bad_number(text: Column) -> Column:
    parsed = text.try_cast("double")
    return (
        ~text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
        | parsed.isNull()
        | F.isnan(parsed)
        | (F.abs(parsed) == F.lit(float("inf")))
    )


def series_counted(feed: Column | str, series: Column) -> Column:
    """Whether a series takes part in the parse of its feed."""
    gen = series.getField("outBiddingZone_Domain.mRID").isNull() & series.getField("MktPSRType").getField(
        "psrType"
    ).isNotNull()
    if isinstance(feed, str):
        return F.lit(True) if feed == "prices" else gen
    return (feed == "prices") | gen


def known_resolution(res: Column) -> Column:
    return res.isin(list(RESOLUTION_MINUTES))


def document_error(d: Column, feed: Column | str) -> Column:
    """First problem of a parsed document struct ``d``, or NULL for a good one."""
    doc = d.getField("doc")

    def in_counted_periods(pred) -> Column:
        return F.exists(
            F.coalesce(doc.getField("TimeSeries"), F.array()),
            lambda s: series_counted(feed, s)
            & F.exists(F.coalesce(s.getField("Period"), F.array()), pred),
        )

    def start_bad(p):
        start = p.getField("timeInterval").getField("start")
        return known_resolution(p.getField("resolution")) & (start.isNull() | parse_instant(start).isNull())

    def points(p, pred):
        return known_resolution(p.getField("resolution")) & F.exists(
            F.coalesce(p.getField("Point"), F.array()),
            lambda pt: _value_field(feed, pt).isNotNull() & pred(pt),
        )

    return (
        F.when(~d.getField("ok") & (d.getField("member_no") == 0), F.lit("unreadable zip archive"))
        .when(~d.getField("ok"), F.lit("document is not valid UTF-8"))
        .when(doc.getField("_corrupt_record").isNotNull() | _runs_on(d.getField("text")),
              F.lit("document is not well-formed XML"))
        .when(in_counted_periods(lambda p: p.getField("resolution").isNull()), F.lit("period without resolution"))
        .when(in_counted_periods(start_bad), F.lit("period without a parsable start"))
        .when(in_counted_periods(lambda p: points(p, lambda pt: _bad_int(pt.getField("position")))),
              F.lit("point without a parsable position"))
        .when(in_counted_periods(lambda p: points(p, lambda pt: _bad_number(_value_field(feed, pt)))),
              F.lit("point with an unparsable value"))
        .when(in_counted_periods(lambda p: points(p, lambda pt: ~_instant_micros(
            parse_instant(p.getField("timeInterval").getField("start")), p.getField("resolution"),
            pt.getField("position").try_cast("int")).between(0, _LAST_MICROS))),
              F.lit("point outside the calendar"))
    )


def judged_files(files: DataFrame) -> DataFrame:
    """Accepted files with each document parsed and judged in place, and the
    file's first bad member (NULL when every document is good).

    Files are dealt over all tasks first: a listing packs thousands of similar
    documents into few megabytes, which would otherwise be parsed by few tasks.
    """
    files = files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    feed = F.col("feed")
    parsed = F.transform(
        "docs", lambda d: d.withField("doc", F.when(d.getField("ok"),
                                                     F.from_xml(_exact_tags(d.getField("text")), DOCUMENT_SCHEMA, _XML_OPTIONS)))
    )
    judged = F.transform(parsed, lambda d: d.withField("error", document_error(d, feed)))
    out = file_documents(files).withColumn("docs", judged)
    bad = F.filter("docs", lambda d: d.getField("error").isNotNull())
    return out.withColumn("first_bad_member", F.array_min(F.transform(bad, lambda d: d.getField("member_no")))) \
        .withColumn("first_error", F.try_element_at(bad, F.lit(1)).getField("error"))


def explode_judged(judged_files_df: DataFrame) -> DataFrame:
    """One row per document of judged files, with its parsed tree, error and
    whether it contributes (good and before the first bad document).

    The outer explode keeps Spark from testing the parsed array below the
    explode as well, which would parse every document twice.
    """
    return judged_files_df.select(
        *FILE_COLUMNS, "first_bad_member", F.explode_outer("docs").alias("d")
    ).select(
        *FILE_COLUMNS, "first_bad_member", "d.member_no", "d.n_bytes", "d.ok", "d.doc", "d.error",
    ).withColumn(
        "contributes",
        F.col("error").isNull() & (F.col("first_bad_member").isNull() | (F.col("member_no") < F.col("first_bad_member"))),
    )


def judged_documents(files: DataFrame) -> DataFrame:
    """Documents of accepted files, judged (see ``explode_judged``)."""
    return explode_judged(judged_files(files))


def file_parse_errors(judged_files_df: DataFrame) -> DataFrame:
    """One row per accepted file with a bad document or unreadable archive.

    The error leaves through an outer explode, so that the filter on it stays
    above the parse instead of repeating it.
    """
    found = F.array(F.struct(F.col("first_bad_member").cast("int").alias("first_bad_member"), F.col("first_error").alias("error")))
    return judged_files_df.select("path", "feed", "country", F.explode_outer(found).alias("found")).select(
        "path", "feed", "country", "found.*"
    ).where(F.col("first_bad_member").isNotNull())


def parse_error_sample(errors: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` file errors in path order, ranked."""
    top = errors.orderBy("path").limit(n)
    return top.select(F.row_number().over(Window.orderBy("path")).cast("int").alias("rank"), *errors.columns)


def document_points(judged: DataFrame, keep_all_series: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every point with a value in a known-resolution period of every
    contributing document, with lineage to file, member, series and period, and
    the file's ``carry`` columns (``dt``, ``modification_time``)."""
    good = judged.where(F.col("contributes"))
    series = good.select(
        "path", *carry, "member_no", "feed", "country",
        F.posexplode(F.coalesce(F.col("doc.TimeSeries"), F.array())).alias("_s", "s"),
    )
    if not keep_all_series:
        series = series.where(series_counted(F.col("feed"), F.col("s")))
    periods = series.select(
        "path", *carry, "member_no", "feed", "country", (F.col("_s") + 1).cast("int").alias("series_no"),
        F.when(F.col("feed") == "generation", trim_code(F.col("s.MktPSRType.psrType")))
        .alias("psr_code"),
        F.col("s").getField("outBiddingZone_Domain.mRID").isNotNull().alias("is_consumption"),
        F.posexplode(F.coalesce(F.col("s.Period"), F.array())).alias("_p", "p"),
    )
    known = periods.where(known_resolution(F.col("p.resolution")))
    points = known.select(
        "path", *carry, "member_no", "series_no", (F.col("_p") + 1).cast("int").alias("period_no"), "feed", "country",
        "psr_code", "is_consumption",
        F.col("p.resolution").alias("resolution"),
        parse_instant(F.col("p.timeInterval.start")).alias("_start"),
        F.explode(F.coalesce(F.col("p.Point"), F.array())).alias("pt"),
    )
    value_text = _value_field(F.col("feed"), F.col("pt"))
    with_value = points.where(value_text.isNotNull())
    # Skipped series are never validated, so their texts may not parse.
    position = F.when(~_bad_int(F.col("pt.position")), F.col("pt.position").try_cast("int"))
    instant = _instant_micros(F.col("_start"), F.col("resolution"), position)
    return with_value.select(
        "path", "member_no", "series_no", "period_no", "feed", "country", "psr_code", "is_consumption",
        "resolution", position.alias("position"),
        F.when(instant.between(0, _LAST_MICROS), F.timestamp_micros(instant)).alias("datetime_utc"),
        F.when(~_bad_number(value_text), value_text.try_cast("double")).alias("value"),
        *carry,
    )


#: Errors of documents in which no points can be told apart.
UNREADABLE = ("unreadable zip archive", "document is not valid UTF-8", "document is not well-formed XML")


def landed_point_accounting(judged: DataFrame) -> DataFrame:
    """Where the points of landed documents end: per feed and zone, how many
    reach silver and why the others don't.

    Each point counts once, under the first reason that applies. Points that
    give equal silver rows are one kept row and otherwise repeats. Documents are
    parsed once; points without a silver row are counted before the shuffle.
    """
    feed, s, p, pt = (F.col(c) for c in ("feed", "s", "p", "pt"))
    unreadable = F.coalesce(F.col("error").isin(*UNREADABLE), F.lit(False))
    series = judged.select(
        "feed", "country", "contributes", unreadable.alias("unreadable"), F.explode_outer(F.when(~unreadable, F.col("doc.TimeSeries"))).alias("s")
    )
    periods = series.select(
        "feed", "country", "contributes", "unreadable", series_counted(feed, s).alias("counted"),
        F.when(feed == "generation", trim_code(F.col("s.MktPSRType.psrType"))).alias("psr_code"), F.explode_outer("s.Period").alias("p"),
    )
    points = periods.select(
        "feed", "country", "contributes", "unreadable", "counted", "psr_code", p.getField("resolution").alias("resolution"),
        parse_instant(F.col("p.timeInterval.start")).alias("start"), F.posexplode_outer("p.Point").alias("point_no", "pt"),
    )
    value = _value_field(feed, pt)
    fate = (
        F.when(F.col("unreadable"), "unreadable")
        .when(F.col("point_no").isNull(), "none")
        .when(~F.col("contributes"), "bad_file")
        .when(~F.col("counted"), "skipped_series")
        .when(~known_resolution(F.col("resolution")), "unknown_resolution")
        .when(value.isNull(), "no_value")
        .otherwise("silver")
    )
    instant = _instant_micros(F.col("start"), F.col("resolution"), pt.getField("position").try_cast("int"))
    silver = lambda c: F.when(F.col("fate") == "silver", c)
    rows = (
        points.withColumn("fate", fate)
        .groupBy("feed", "country", "fate", silver(F.col("psr_code")).alias("code"), silver(instant).alias("instant"),
                 silver(value.try_cast("double")).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = lambda which, n=F.col("n"): F.coalesce(F.sum(F.when(which, n)), F.lit(0))
    is_ = lambda name: F.col("fate") == name
    return rows.groupBy("feed", "country").agg(
        total(is_("unreadable")).alias("n_unreadable_documents"),
        total(~F.col("fate").isin("unreadable", "none")).alias("n_points"),
        *(total(is_(f)).alias(f"n_{f}") for f in ("bad_file", "skipped_series", "unknown_resolution", "no_value")),
        F.count_if(is_("silver")).alias("n_kept"),
        total(is_("silver"), F.col("n") - 1).alias("n_repeated"),
    )
