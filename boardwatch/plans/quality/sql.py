"""DuckDB reference queries for testing the capture quality checks."""

from boardwatch.plans.daily.sql import PAGE_CHANGES
from boardwatch.plans.extraction.sql import (
    DETAILS,
    LINKS,
    VISIBLE_HTML,
    resolve_href,
    class_text,
    extract_href,
    start_tag_pattern,
)
from boardwatch.plans.sql import CAPTURE_DAYS, IS_COMPLETE_PAGE, FIELDS, job_key

JOB_AVAILABILITY = f"""
WITH {LINKS}, {DETAILS}
SELECT snapshot_date, job_key,
       if(page_id IS NULL, 'no_details', if(pages IS NULL, 'not_listed', 'complete')) AS status,
       coalesce(pages, 0) AS listings, page_id, title
FROM (SELECT snapshot_date, job_key, count(DISTINCT page_id) AS pages FROM listed GROUP BY ALL)
FULL JOIN details USING (snapshot_date, job_key)
"""

FETCH_QUEUE = f"""
WITH {LINKS},
fetches AS (SELECT *, {job_key("url")} AS job_key, {IS_COMPLETE_PAGE} AS good FROM job_pages)
SELECT job_key, count(DISTINCT f.page_id) FILTER (f.snapshot_date = l.snapshot_date) AS attempts,
       max(f.snapshot_date) FILTER (good AND f.snapshot_date < l.snapshot_date) AS last_good_date
FROM listed l LEFT JOIN fetches f USING (job_key)
WHERE l.snapshot_date = (SELECT max(snapshot_date) FROM listing_pages)
GROUP BY job_key HAVING count(*) FILTER (good AND f.snapshot_date = l.snapshot_date) = 0
"""

SUSPECT_REMOVALS = f"""
WITH {LINKS}, {PAGE_CHANGES}
SELECT snapshot_date, job_key, count(DISTINCT page_id) AS attempts,
       arg_max_null(http_status, page_id) AS last_status
FROM changes SEMI JOIN listed USING (snapshot_date, job_key)
LEFT JOIN (SELECT *, {job_key("url")} AS job_key FROM job_pages) USING (snapshot_date, job_key)
WHERE change_type = 'removed' GROUP BY snapshot_date, job_key
"""

PAGINATION_REACHABILITY = f"""
WITH RECURSIVE good AS (
    SELECT snapshot_date, url, {extract_href("tag")} AS href, {resolve_href("href")} AS next_url
    FROM (SELECT *, regexp_extract({VISIBLE_HTML}, '{start_tag_pattern("next", "a")}') AS tag
          FROM listing_pages WHERE {IS_COMPLETE_PAGE})
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, url ORDER BY page_id DESC) = 1),
walk AS (
    SELECT DISTINCT snapshot_date, url AS start_url, []::TEXT[] AS visited, url
    FROM listing_pages WHERE url NOT LIKE '%?%'
    UNION ALL
    SELECT snapshot_date, start_url, list_append(visited, url), next_url
    FROM walk JOIN good USING (snapshot_date, url) WHERE NOT list_contains(visited, url))
SELECT snapshot_date, start_url, len(visited)::INT AS pages_reached,
       if(url IS NULL, 'complete', if(list_contains(visited, url), 'loop', 'broken')) AS outcome,
       if(outcome = 'broken', url, NULL) AS missing_url
FROM walk QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY snapshot_date, start_url)
"""

CAPTURE_HEALTH = f"""
SELECT snapshot_date, count(DISTINCT page_id) AS fetches, count(page_id) - fetches AS repeated_rows,
       count(DISTINCT page_id) FILTER (http_status IS NULL) AS no_answer,
       count(DISTINCT page_id) FILTER (http_status <> 200) AS http_errors,
       count(DISTINCT page_id) FILTER ({IS_COMPLETE_PAGE}) AS complete_pages,
       fetches - no_answer - http_errors - complete_pages AS cut_off, max(fetched_at) AS last_fetch,
       (SELECT count(*) FROM capture_markers m WHERE m.snapshot_date = d.snapshot_date) AS markers
FROM (SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
             AS snapshot_date FROM job_pages) d
LEFT JOIN job_pages USING (snapshot_date) GROUP BY d.snapshot_date
"""

CAPTURE_ALERTS = f"""
WITH {CAPTURE_DAYS},
counts AS (
    SELECT snapshot_date, unnest(['jobs', 'title', 'company', 'location', 'salary']) AS metric,
           unnest([count(job_key), count(title), count(company), count(location), count(salary)])
           AS observed
    FROM days LEFT JOIN jobs USING (snapshot_date) GROUP BY snapshot_date)
SELECT *, median(observed) OVER (PARTITION BY metric ORDER BY snapshot_date
                                 ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline,
       coalesce(observed < 0.75 * baseline, false) AS alert
FROM counts
"""

SELECTOR_COVERAGE = f"""
SELECT snapshot_date, field_name, count(*) AS pages, count(value) AS found, found / pages AS share
FROM (SELECT DISTINCT snapshot_date, page_id, unnest({FIELDS.split(", ")}) AS field_name,
             unnest([{", ".join(map(class_text, FIELDS.split(", ")))}]) AS value
      FROM job_pages WHERE {IS_COMPLETE_PAGE})
GROUP BY snapshot_date, field_name
"""

DEDUPED_SNAPSHOTS = f"""
SELECT snapshot_date, job_key, page_id, title, location, salary,
       count(DISTINCT page_id) OVER job AS captures,
       count(DISTINCT struct_pack({FIELDS})) OVER job > 1 AS conflicting
FROM job_snapshots WHERE job_key IS NOT NULL WINDOW job AS (PARTITION BY snapshot_date, job_key)
QUALIFY row_number() OVER (job ORDER BY page_id DESC) = 1
"""

QUARANTINED_CAPTURES = """
SELECT page_id, snapshot_date, job_key, [r FOR r IN verdicts IF r IS NOT NULL] AS reasons
FROM (SELECT DISTINCT page_id, snapshot_date, job_key, [
        if(job_key IS NULL, 'missing_key', NULL),
        if(title IS NULL OR trim(title, ' ') = '', 'blank_title', NULL),
        if(salary <= 0, 'bad_salary', NULL),
        if(posted_date > snapshot_date, 'posted_in_future', NULL),
        if(s.company IS DISTINCT FROM c.company, 'unknown_company', NULL),
        if(s.location IS DISTINCT FROM p.location, 'unknown_location', NULL)] AS verdicts
      FROM job_snapshots s
      LEFT JOIN companies c USING (company) LEFT JOIN places p USING (location))
WHERE len(reasons) > 0
"""
