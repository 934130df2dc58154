"""DuckDB reference queries for redirect, repost and ownership tests. CTEs recurse hop by hop."""

from boardwatch.plans.sql import CAPTURE_DAYS, FIRST_ROWS, changes, normalize_label

_REPOST_PAIRS = f"""{FIRST_ROWS},
reposts AS (
    SELECT b.job_key, a.job_key AS earlier_key, (b.first_date - a.last_date)::INT AS gap_days
    FROM first_rows a JOIN first_rows b
      ON a.company = b.company AND a.location IS NOT DISTINCT FROM b.location
     AND {normalize_label("a.title")} = {normalize_label("b.title")} AND {normalize_label("a.title")} <> ''
    WHERE gap_days BETWEEN 1 AND 14)"""

RESOLVED_REDIRECTS = """
WITH RECURSIVE latest AS (
    SELECT from_url AS url, to_url FROM url_redirects
    QUALIFY row_number() OVER (PARTITION BY from_url ORDER BY seen_at DESC, redirect_id DESC) = 1),
walk AS (
    SELECT url AS from_url, [url] AS visited, to_url AS url FROM latest
    UNION ALL
    SELECT from_url, list_append(visited, url), to_url
    FROM walk JOIN latest USING (url) WHERE NOT list_contains(visited, url))
SELECT from_url,
       if(url IS NULL, 'dead_end', if(list_contains(visited, url), 'loop', 'resolved')) AS status,
       if(status = 'resolved', url, NULL) AS final_url,
       if(status = 'resolved', len(visited), NULL)::INT AS hops
FROM walk QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY from_url)
"""

MOVED_JOBS = f"""
WITH RECURSIVE {CAPTURE_DAYS}, {changes("jobs")},
walk AS (
    SELECT snapshot_date, job_key AS old_key, job_key AS url, [job_key] AS visited
    FROM changes WHERE change_type = 'removed'
    UNION
    SELECT snapshot_date, old_key, to_url, list_append(visited, to_url)
    FROM walk JOIN url_redirects ON from_url = url WHERE NOT list_contains(visited, to_url))
SELECT w.snapshot_date, old_key, url AS new_key, (len(visited) - 1)::INT AS hops
FROM walk w JOIN jobs j ON j.snapshot_date = w.snapshot_date AND j.job_key = url AND is_new
QUALIFY row_number() OVER (PARTITION BY w.snapshot_date, old_key ORDER BY hops, url) = 1
"""

REPOSTS = f"""
WITH {_REPOST_PAIRS}
FROM reposts QUALIFY row_number() OVER (PARTITION BY job_key ORDER BY gap_days, earlier_key) = 1
"""

OPENINGS = f"""
WITH RECURSIVE {_REPOST_PAIRS},
pairs AS (
    SELECT job_key AS a, earlier_key AS b FROM reposts
    UNION SELECT from_url, to_url FROM url_redirects
    WHERE from_url IN (SELECT job_key FROM first_rows)
      AND to_url IN (SELECT job_key FROM first_rows)),
reach AS (
    SELECT job_key, job_key AS a FROM first_rows
    UNION SELECT job_key, b FROM reach JOIN (FROM pairs UNION SELECT b, a FROM pairs) USING (a))
SELECT reach.job_key, min(a) AS opening_key, count(*) AS key_count, min(first_date) AS opened_on
FROM reach JOIN first_rows f ON f.job_key = a GROUP BY reach.job_key
"""

COMPANY_GROUP_TOTALS = f"""
WITH RECURSIVE {CAPTURE_DAYS},
walk AS (
    SELECT DISTINCT company, []::TEXT[] AS passed, company AS owner FROM open_jobs
    UNION ALL
    SELECT w.company, list_append(passed, owner), parent_company
    FROM walk w JOIN companies c ON c.company = owner
    WHERE parent_company IS NOT NULL AND NOT list_contains(passed, owner)),
tops AS (
    SELECT company, coalesce(list_min(passed[list_position(passed, owner):]), owner) group_company
    FROM walk QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY company))
SELECT group_company, count(*) AS open_jobs, count(DISTINCT company) AS hiring_companies,
       count(*) FILTER (company = group_company) AS own_jobs
FROM open_jobs JOIN tops USING (company) GROUP BY group_company
"""
