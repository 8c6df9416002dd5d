"""DuckDB statements for the fetch-log jobs (see ``market_sql``)."""

from ampgrid.plans.bronze_sql import ACCEPTED_FILES_CTE

FETCH_ATTEMPT_SUMMARY_SQL = """
SELECT feed, country, target_day, count(*) AS n_attempts,
  count(*) FILTER (WHERE status = 'ok') AS n_ok,
  count(*) FILTER (WHERE status = 'no_data') AS n_no_data,
  count(*) FILTER (WHERE status = 'failed') AS n_failed,
  min(attempted_at) FILTER (WHERE status = 'ok') AS first_ok_at,
  arg_max(status, (attempted_at, fetch_id)) AS last_status,
  (epoch_us(min(attempted_at) FILTER (WHERE status = 'ok')) - epoch_us(min(attempted_at))) / 3.6e9 AS retry_hours
FROM fetch_log GROUP BY 1, 2, 3"""

LAND_FETCHED_PAYLOADS_SQL = """
WITH keyed AS (
  SELECT *, 'bronze/entsoe/' || feed || '/dt=' || strftime(target_day, '%Y-%m-%d') || '/' || country || '.' || ext
    AS path
  FROM (SELECT *, CASE WHEN hex(payload) LIKE '504B%' THEN 'zip' ELSE 'xml' END AS ext
        FROM fetch_log WHERE status = 'ok' AND payload IS NOT NULL)
)
SELECT path, arg_max(feed, (attempted_at, fetch_id)) AS feed, arg_max(country, (attempted_at, fetch_id)) AS country,
  arg_max(target_day, (attempted_at, fetch_id)) AS target_day, arg_max(ext, (attempted_at, fetch_id)) AS ext,
  octet_length(arg_max(payload, (attempted_at, fetch_id))) AS n_bytes,
  arg_max(fetch_id, (attempted_at, fetch_id)) AS fetch_id
FROM keyed GROUP BY path"""

LANDING_STATUS_SQL = f"""WITH {ACCEPTED_FILES_CTE},
grid AS (
  SELECT f.feed, c.country, d.day
  FROM (VALUES ('prices'), ('generation')) f(feed)
  CROSS JOIN (SELECT DISTINCT country FROM accepted) c
  CROSS JOIN (SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS day FROM accepted) d
),
landed AS (
  SELECT DISTINCT regexp_extract(path, '([^/]*)/dt=([^/]*)/([^/]*)\\.(xml|zip)$', 1) AS seg,
    regexp_extract(path, '([^/]*)/dt=([^/]*)/([^/]*)\\.(xml|zip)$', 2) AS day,
    regexp_extract(path, '([^/]*)/dt=([^/]*)/([^/]*)\\.(xml|zip)$', 3) AS country
  FROM market_files WHERE regexp_matches(path, '([^/]*)/dt=([^/]*)/([^/]*)\\.(xml|zip)$')
)
SELECT g.feed, g.country, g.day, CAST(g.day AS TIMESTAMP) AT TIME ZONE 'UTC' AS window_start,
  (CAST(g.day AS TIMESTAMP) + INTERVAL 1 DAY) AT TIME ZONE 'UTC' AS window_end,
  EXISTS (SELECT 1 FROM landed l WHERE l.country = g.country AND l.day = strftime(g.day, '%Y-%m-%d')
          AND ends_with(l.seg, g.feed)) AS landed
FROM grid g"""

LANDED_PAYLOAD_INVENTORY_SQL = """
WITH landed AS (""" + LAND_FETCHED_PAYLOADS_SQL + """
)
SELECT path, feed, target_day AS dt, country, ext, ext AS content_kind, n_bytes
FROM landed
WHERE regexp_matches(path, '/(prices|generation)/dt=(\\d{4}-\\d{2}-\\d{2})/([A-Z]{2})\\.(xml|zip)$')"""
