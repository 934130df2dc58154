"""DuckDB reference queries for testing the daily pipeline."""

from boardwatch.plans.extraction.sql import DETAILS
from boardwatch.plans.sql import (
    CAPTURE_DAYS,
    COMPLETED_DAYS,
    FIELDS,
    changes,
    build_days_cte,
    diff_fields,
    parse_dollars,
    iso_date,
)

# Defines the CTEs `marked` (jobs extracted on days marked complete) and `changes` (their diffs).
PAGE_CHANGES = f"""{DETAILS},
marked AS (
    SELECT *, struct_pack({FIELDS}) AS fields FROM details
    WHERE snapshot_date IN (SELECT snapshot_date FROM capture_markers)),
{build_days_cte("marked")}, {changes("marked")}"""

NEW_JOBS_FROM_PAGES = f"""
WITH {PAGE_CHANGES}
SELECT snapshot_date, prev_date, job_key, after_row.title, after_row.company, after_row.location
FROM changes WHERE change_type = 'added'
"""

LATEST_SNAPSHOT_FROM_PAGES = f"""
WITH {PAGE_CHANGES}
SELECT snapshot_date, job_key, page_id, title, company, location, {parse_dollars("salary")} AS salary,
       {iso_date("posted_date")} AS posted_date
FROM marked WHERE snapshot_date = (SELECT max(snapshot_date) FROM marked)
"""

LATEST_NEW_JOBS = f"""
WITH {CAPTURE_DAYS} SELECT snapshot_date, prev_date, job_key, {FIELDS} FROM open_jobs WHERE is_new
"""

CHANGE_LOG = f"""
WITH {COMPLETED_DAYS}, {changes("jobs")}
SELECT snapshot_date, prev_date, job_key, change_type,
       {diff_fields("before_row", "after_row")} AS changed_fields
FROM changes
"""

SNAPSHOT_WRITE_STATUS = f"""
WITH {COMPLETED_DAYS}
SELECT snapshot_date, if(count(job_key) > 0, 'written', 'refused') AS status,
       count(job_key) AS jobs, sum(salary)::DECIMAL(22,2) AS salary_sum, max(page_id) AS max_page_id
FROM days LEFT JOIN jobs USING (snapshot_date) GROUP BY snapshot_date
"""

SNAPSHOT_PAIRS = f"""
WITH {CAPTURE_DAYS}
SELECT d.snapshot_date AS run_date, if(j.snapshot_date = run_date, 'current', 'previous') AS side,
       j.snapshot_date, job_key, page_id, title
FROM days d JOIN jobs j ON j.snapshot_date IN (d.snapshot_date, d.prev_date)
WHERE d.snapshot_date IN ('2024-01-01', '2024-01-08', '2024-01-11', '2024-01-25')
"""
