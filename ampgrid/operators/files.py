"""Landed raw files: which ones the parse jobs accept, and what they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A landed market file: '.../<feed>/dt=<YYYY-MM-DD>/<CC>.<xml|zip>' at the
# end of its path, CC being exactly two capital ASCII letters.
ACCEPTED_PATH = r"/(prices|generation)/dt=(\d{4}-\d{2}-\d{2})/([A-Z]{2})\.(xml|zip)$"


def accepted_files(files: DataFrame) -> DataFrame:
    """Files the parse jobs read, with feed, day, zone and declared extension.

    Any other path (lower-case or three-letter codes, other extensions, no
    ``dt=`` folder, marker files) is left out silently.
    """
    p = F.col("path")
    return (
        files.where(p.rlike(ACCEPTED_PATH))
        .withColumn("feed", F.regexp_extract(p, ACCEPTED_PATH, 1))
        # The day is lineage only: an impossible date gives NULL, not a failed job.
        .withColumn("dt", F.try_to_timestamp(F.regexp_extract(p, ACCEPTED_PATH, 2), F.lit("yyyy-MM-dd")).cast("date"))
        .withColumn("country", F.regexp_extract(p, ACCEPTED_PATH, 3))
        .withColumn("ext", F.regexp_extract(p, ACCEPTED_PATH, 4))
    )


def content_kind(content) -> F.Column:
    """'zip' for bytes starting 'PK', 'empty' for zero bytes, else 'xml'."""
    c = F.col(content) if isinstance(content, str) else content
    return (
        F.when(F.substring(c, 1, 2) == F.lit(bytearray(b"PK")), "zip")
        .when(F.octet_length(c) == 0, "empty")
        .otherwise("xml")
    )


def bronze_file_inventory(files: DataFrame) -> DataFrame:
    return accepted_files(files).select(
        "path", "feed", "dt", "country", "ext", content_kind("content").alias("content_kind"),
        F.octet_length("content").cast("long").alias("n_bytes"), "modification_time",
    )


def late_landed_files(files: DataFrame, lag_hours: float = 30) -> DataFrame:
    """Accepted files written more than 24 + ``lag_hours`` hours after their day began."""
    day_end = F.col("dt").cast("timestamp") + F.make_dt_interval(F.lit(1))
    hours_late = (F.unix_micros("modification_time") - F.unix_micros(day_end)) / 3.6e9
    return accepted_files(files).where(hours_late > lag_hours).select(
        "path", "feed", "dt", "country", "modification_time", hours_late.alias("hours_late")
    )


def coexisting_day_files(files: DataFrame, members: DataFrame) -> DataFrame:
    """Feed, zone and day landed under both an .xml and a .zip name.

    Contents are compared by SHA-256 digest, so no file body crosses the
    join. ``members`` holds one row per zip member with its digest
    (``zip_member_digests``).
    """
    acc = accepted_files(files).select(
        "path", "feed", "dt", "country", "ext", F.octet_length("content").cast("long").alias("n_bytes"),
        F.sha2("content", 256).alias("digest"),
    )
    xml = acc.where(F.col("ext") == "xml").select(
        "feed", "dt", "country", F.col("n_bytes").alias("xml_bytes"), F.col("digest").alias("xml_digest")
    )
    z = acc.where(F.col("ext") == "zip").select(
        "path", "feed", "dt", "country", F.col("n_bytes").alias("zip_bytes"), F.col("digest").alias("zip_digest")
    )
    single = members.groupBy("path").agg(
        F.count(F.lit(1)).alias("_n"), F.max("digest").alias("_member_digest")
    ).where(F.col("_n") == 1)
    pairs = xml.join(z, ["feed", "dt", "country"]).join(single, "path", "left")
    same = (F.col("xml_digest") == F.col("zip_digest")) | F.coalesce(
        F.col("xml_digest") == F.col("_member_digest"), F.lit(False)
    )
    return pairs.select("feed", "dt", "country", "xml_bytes", "zip_bytes", same.alias("same_content"))
