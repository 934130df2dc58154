"""DuckDB batch queries that compute the expected final results of the streaming jobs, for tests."""

from boardwatch.plans.daily.sql import PAGE_CHANGES
from boardwatch.plans.extraction.sql import LINKS
from boardwatch.plans.sql import IS_COMPLETE_PAGE, DEDUPED_LOG_ENTRIES, job_key

ADDED_AND_REMOVED_JOBS = f"""
WITH {PAGE_CHANGES}
SELECT snapshot_date, prev_date, job_key, change_type,
       if(change_type = 'added', after_row.title, before_row.title) AS title
FROM changes WHERE change_type <> 'changed'
"""

SIGHTING_SESSIONS = """
WITH sightings AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY job_key ORDER BY fetched_at)
                           + INTERVAL 60 HOUR AS starts
    FROM (SELECT DISTINCT page_id, job_key, fetched_at
          FROM job_snapshots WHERE job_key IS NOT NULL))
SELECT job_key, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS sightings,
       last_seen + INTERVAL 60 HOUR < (SELECT max(fetched_at) FROM sightings) AS expired
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY job_key ORDER BY fetched_at) AS number
      FROM sightings)
GROUP BY job_key, number
"""

CURRENT_JOBS = """
SELECT job_key, change_id, snapshot_date AS last_change, after_row.* FROM logged_changes
QUALIFY change_type IN ('added', 'changed')
    AND row_number() OVER (PARTITION BY job_key ORDER BY snapshot_date DESC, change_id DESC) = 1
"""

CHANGES_BY_COUNTRY = f"""
WITH {DEDUPED_LOG_ENTRIES}
SELECT snapshot_date, country, count(*) FILTER (change_type = 'added') AS added,
       count(*) FILTER (change_type = 'removed') AS removed,
       count(*) FILTER (change_type = 'changed') AS changed
FROM entries
LEFT JOIN places ON location = if(change_type = 'removed', before_row.location, after_row.location)
GROUP BY ALL
"""

FETCH_WINDOWS = """
SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(back) AS window_start,
       count(*) AS fetches, count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
       failures / fetches AS failure_share
FROM (SELECT DISTINCT page_id, fetched_at, http_status, unnest([0, 15, 30, 45]) AS back
      FROM job_pages)
GROUP BY window_start
"""

LISTING_DETAIL_MATCHES = f"""
WITH {LINKS}
SELECT DISTINCT l.page_id AS listing_page_id, l.job_key, d.page_id AS detail_page_id,
       date_sub('second', l.fetched_at, d.fetched_at) AS wait_seconds
FROM listed l LEFT JOIN (SELECT *, {job_key("url")} AS job_key FROM job_pages WHERE {IS_COMPLETE_PAGE}) d
  ON d.job_key = l.job_key AND d.fetched_at BETWEEN l.fetched_at AND l.fetched_at + INTERVAL 8 HOUR
"""
