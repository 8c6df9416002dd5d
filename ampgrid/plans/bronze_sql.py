"""DuckDB statements for the landed-file listings (see ``market_sql``)."""

ACCEPTED = r"/(prices|generation)/dt=(\d{4}-\d{2}-\d{2})/([A-Z]{2})\.(xml|zip)$"

ACCEPTED_FILES_CTE = f"""
accepted AS (
  SELECT path, modification_time, content,
    regexp_extract(path, '{ACCEPTED}', 1) AS feed,
    CAST(regexp_extract(path, '{ACCEPTED}', 2) AS DATE) AS dt,
    regexp_extract(path, '{ACCEPTED}', 3) AS country,
    regexp_extract(path, '{ACCEPTED}', 4) AS ext
  FROM market_files WHERE regexp_matches(path, '{ACCEPTED}')
)"""

BRONZE_FILE_INVENTORY_SQL = f"""WITH {ACCEPTED_FILES_CTE}
SELECT path, feed, dt, country, ext,
  CASE WHEN hex(content) LIKE '504B%' THEN 'zip' WHEN octet_length(content) = 0 THEN 'empty' ELSE 'xml' END
    AS content_kind,
  octet_length(content) AS n_bytes, modification_time
FROM accepted"""

LATE_LANDED_FILES_SQL = f"""WITH {ACCEPTED_FILES_CTE}
SELECT path, feed, dt, country, modification_time, hours_late FROM (
  SELECT *, (epoch_us(modification_time) - epoch_us(CAST(dt AS TIMESTAMP) + INTERVAL 1 DAY)) / 3.6e9 AS hours_late
  FROM accepted
) WHERE hours_late > 30"""
