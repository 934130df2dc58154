"""DuckDB reference queries for testing the diff and history plans."""

from boardwatch.plans.sql import (
    CAPTURE_DAYS,
    IS_COMPLETE_PAGE,
    COMPLETED_DAYS,
    DEDUPED_LOG_ENTRIES,
    FIELDS,
    changes,
    clean,
    build_days_cte,
    diff_fields,
    iso_date,
    job_key,
    tag_set,
)

LATEST_CHANGES = f"""
WITH {CAPTURE_DAYS}, {changes("jobs")}
SELECT snapshot_date, prev_date, job_key, change_type,
       {diff_fields("before_row", "after_row")} AS changed_fields, before_row, after_row
FROM changes WHERE snapshot_date = (SELECT max(snapshot_date) FROM days)
"""

NEW_BY_FULL_ROW = f"""
WITH {CAPTURE_DAYS}
SELECT {FIELDS} FROM job_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM days)
EXCEPT
SELECT {FIELDS} FROM job_snapshots WHERE snapshot_date = (SELECT max(prev_date) FROM days)
"""

NEW_BY_COMPOSITE_KEY = f"""
WITH {CAPTURE_DAYS}
SELECT snapshot_date, job_key, company, title, location
FROM jobs j ANTI JOIN jobs p
  ON p.snapshot_date = j.prev_date AND p.company IS NOT DISTINCT FROM j.company
 AND p.title IS NOT DISTINCT FROM j.title AND p.location IS NOT DISTINCT FROM j.location
"""

SCRAPED_CHANGES = f"""
WITH records AS (
    SELECT snapshot_date, job_key, [title, company, location, salary] AS fields
    FROM (SELECT *, {job_key("url")} AS job_key FROM scraped_jobs) WHERE job_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, job_key ORDER BY page_id DESC) = 1),
{build_days_cte("records")}, {changes("records")}
SELECT snapshot_date, job_key,
       if([{clean("x")} FOR x IN before_row] IS DISTINCT FROM [{clean("x")} FOR x IN after_row],
          change_type, 'cosmetic') AS change_type
FROM changes
"""

USER_STATE_CHANGES = f"""
WITH states AS (
    SELECT ts::DATE AS snapshot_date, user_id, struct_pack(event_type, value) AS fields
    FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, user_id
                               ORDER BY ts DESC, event_id DESC, event_type DESC, value DESC) = 1),
{build_days_cte("states")}, {changes("states", "user_id")}
SELECT snapshot_date, prev_date, user_id, change_type, before_row.event_type AS old_event_type,
       after_row.event_type AS new_event_type
FROM changes
"""

_EDITABLE_FIELDS = [*FIELDS.split(", "), "seniority", "job_type", "description"]
_PREV_SNAPSHOT_JOIN = (
    "jobs j JOIN jobs p ON p.job_key = j.job_key AND p.snapshot_date = j.prev_date"
)

FIELD_EDITS = f"""
WITH {CAPTURE_DAYS}
FROM (SELECT j.snapshot_date, j.job_key, unnest({_EDITABLE_FIELDS}) AS field_name,
             unnest([{", ".join(f"p.{name}::TEXT" for name in _EDITABLE_FIELDS)}]) AS old_value,
             unnest([{", ".join(f"j.{name}::TEXT" for name in _EDITABLE_FIELDS)}]) AS new_value
      FROM {_PREV_SNAPSHOT_JOIN})
WHERE old_value IS DISTINCT FROM new_value
"""

TAG_EDITS = f"""
WITH {CAPTURE_DAYS}
SELECT snapshot_date, job_key,
       list_sort([t FOR t IN later IF NOT list_contains(earlier, t)]) AS tags_added,
       list_sort([t FOR t IN earlier IF NOT list_contains(later, t)]) AS tags_dropped
FROM (SELECT j.snapshot_date, j.job_key, {tag_set("p.tags")} AS earlier, {tag_set("j.tags")} later
      FROM {_PREV_SNAPSHOT_JOIN})
WHERE list_sort(earlier) <> list_sort(later)
"""

DAILY_CHANGE_COUNTS = f"""
WITH {COMPLETED_DAYS}, {changes("jobs")}
SELECT snapshot_date, count(*) FILTER (change_type = 'added') AS added,
       count(*) FILTER (change_type = 'removed') AS removed,
       count(*) FILTER (change_type = 'changed') AS changed,
       (SELECT count(*) FROM jobs j WHERE j.snapshot_date = d.snapshot_date) AS open_jobs
FROM days d LEFT JOIN changes USING (snapshot_date) GROUP BY d.snapshot_date
"""

VERSION_HISTORY = f"""
WITH {CAPTURE_DAYS},
runs AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY job_key, fields ORDER BY day_no) AS run
    FROM jobs)
SELECT job_key, (row_number() OVER (PARTITION BY job_key ORDER BY min(day_no)))::INT AS version_no,
       min(snapshot_date) AS valid_from, arg_max_null(next_date, day_no) AS valid_to, {FIELDS}
FROM runs GROUP BY job_key, run, {FIELDS}
"""

LISTING_PERIODS = f"""
WITH {CAPTURE_DAYS},
spells AS (
    SELECT job_key, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
           count(*)::INT AS days_seen, arg_max_null(next_date, day_no) AS removed_on
    FROM (SELECT *, day_no - row_number() OVER (PARTITION BY job_key ORDER BY day_no) AS run
          FROM jobs)
    GROUP BY job_key, run)
SELECT job_key, (row_number() OVER w)::INT AS spell_no, first_day, last_day, days_seen, removed_on,
       (first_day - lag(removed_on) OVER w)::INT AS days_away
FROM spells WINDOW w AS (PARTITION BY job_key ORDER BY first_day)
"""

FIRST_TIME_AND_RETURNING = f"""
WITH {CAPTURE_DAYS},
arrivals AS (
    SELECT j.snapshot_date, j.job_key, j.snapshot_date - max(p.snapshot_date) AS gap
    FROM jobs j LEFT JOIN jobs p ON p.job_key = j.job_key AND p.day_no < j.day_no
    WHERE j.is_new GROUP BY j.snapshot_date, j.job_key)
SELECT snapshot_date, count(job_key) - count(gap) AS first_time, count(gap) AS returned,
       avg(gap) AS avg_gap_days,
       (SELECT count(DISTINCT job_key) FROM jobs j WHERE j.snapshot_date <= d.snapshot_date)
       AS jobs_ever
FROM days d LEFT JOIN arrivals USING (snapshot_date) GROUP BY d.snapshot_date
"""

REPLAYED_SNAPSHOTS = """
SELECT as_of, job_key, snapshot_date AS last_change, after_row.*
FROM (SELECT *, unnest(['2023-11-15', '2023-11-30', '2023-12-31'])::DATE AS as_of
      FROM logged_changes)
WHERE snapshot_date <= as_of
QUALIFY change_type IN ('added', 'changed') AND
    row_number() OVER (PARTITION BY as_of, job_key ORDER BY snapshot_date DESC, change_id DESC) = 1
"""

MONTHLY_NET_CHANGES = f"""
WITH {DEDUPED_LOG_ENTRIES},
months AS (
    SELECT date_trunc('month', snapshot_date)::DATE AS month_start, job_key, count(*) AS entries,
           first(e ORDER BY snapshot_date) AS earliest, last(e ORDER BY snapshot_date) AS latest
    FROM entries e GROUP BY ALL)
SELECT month_start, job_key,
       CASE WHEN earliest.change_type = 'added'
                THEN if(latest.change_type = 'removed', NULL, 'added')
            WHEN latest.change_type = 'removed' THEN 'removed'
            WHEN earliest.before_row IS DISTINCT FROM latest.after_row THEN 'changed'
       END AS net_type,
       if(net_type = 'added', NULL, earliest.before_row) AS before_row,
       if(net_type = 'removed', NULL, latest.after_row) AS after_row, entries
FROM months WHERE net_type IS NOT NULL
"""

CHANGE_LOG_ERRORS = f"""
WITH {DEDUPED_LOG_ENTRIES}
SELECT e.change_id, e.snapshot_date, e.job_key,
       CASE WHEN e.change_type NOT IN ('added', 'changed', 'removed') THEN 'unknown_type'
            WHEN e.change_type = 'added' AND p.change_type IN ('added', 'changed')
                THEN 'added_while_open'
            WHEN e.change_type = 'added' THEN NULL
            WHEN coalesce(p.change_type, '') NOT IN ('added', 'changed') THEN 'not_open'
            WHEN e.before_row IS DISTINCT FROM p.after_row THEN 'before_mismatch' END AS problem,
       p.change_id AS previous_change_id
FROM entries e
ASOF LEFT JOIN entries p ON e.job_key = p.job_key AND e.snapshot_date > p.snapshot_date
WHERE problem IS NOT NULL
"""

MERGED_CHANGES = f"""
WITH exported AS (
    SELECT split_part(line_text, ',', 1) AS day, split_part(line_text, ',', 2) AS url
    FROM export_lines WHERE line_text LIKE '%,%,%'),
offered(snapshot_date, job_key, rank) AS (
    SELECT d.snapshot_date, job_key, 1
    FROM (SELECT DISTINCT snapshot_date FROM logged_changes) d
    JOIN logged_changes e ON e.snapshot_date <= d.snapshot_date GROUP BY 1, 2
    HAVING max_by(change_type, (e.snapshot_date, change_id)) IN ('added', 'changed')
    UNION SELECT {iso_date("day")}, {job_key("url")}, 2 FROM exported
    UNION SELECT snapshot_date, job_key, 3
          FROM job_snapshots SEMI JOIN capture_markers USING (snapshot_date)
    UNION SELECT snapshot_date, {job_key("url")}, 4 FROM scraped_jobs
    UNION SELECT snapshot_date, {job_key("url")}, 5
          FROM job_pages SEMI JOIN capture_markers USING (snapshot_date) WHERE {IS_COMPLETE_PAGE}),
history AS (
    SELECT *, true AS fields FROM offered WHERE snapshot_date IS NOT NULL AND job_key IS NOT NULL
    QUALIFY rank = max(rank) OVER (PARTITION BY snapshot_date)),
{build_days_cte("history")}, {changes("history")}
SELECT snapshot_date, prev_date, job_key, change_type,
       ['log', 'export', 'snapshot', 'scrape', 'pages'][rank] AS source
FROM changes JOIN (SELECT DISTINCT snapshot_date, rank FROM history) USING (snapshot_date)
"""
