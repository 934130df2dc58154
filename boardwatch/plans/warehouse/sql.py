"""DuckDB reference queries for testing the warehouse jobs."""

from boardwatch.plans.sql import CAPTURE_DAYS, FIELDS, diff_fields

_LATEST_DATE = "(SELECT max(snapshot_date) FROM days)"
_STORED_JOBS_CTE = (
    f"stored AS (SELECT *, struct_pack({FIELDS}) AS fields FROM warehouse_jobs)"
)

ALL_NEW_JOBS = f"WITH {CAPTURE_DAYS} SELECT snapshot_date, job_key, {FIELDS} FROM jobs WHERE is_new"

OPEN_JOBS = f"WITH {CAPTURE_DAYS} SELECT job_key, page_id, {FIELDS} FROM open_jobs"

MERGED_WAREHOUSE = f"""
WITH {CAPTURE_DAYS}, {_STORED_JOBS_CTE},
actions AS (
    SELECT job_key, note, {_LATEST_DATE} AS t, CASE
        WHEN s.job_key IS NULL THEN 'inserted'
        WHEN o.job_key IS NOT NULL AND updated_on <= {_LATEST_DATE}
             AND (NOT is_open OR s.fields IS DISTINCT FROM o.fields) THEN 'updated'
        WHEN o.job_key IS NULL AND updated_on <= {_LATEST_DATE} AND is_open THEN 'closed'
        ELSE 'kept' END AS action
    FROM stored s FULL JOIN open_jobs o USING (job_key))
SELECT job_key, {FIELDS}, true AS is_open, t AS updated_on, note, action
FROM actions JOIN open_jobs USING (job_key) WHERE action IN ('inserted', 'updated')
UNION ALL
SELECT job_key, {FIELDS}, is_open AND action = 'kept', if(action = 'kept', updated_on, t),
       stored.note, action
FROM actions JOIN stored USING (job_key) WHERE action IN ('kept', 'closed')
"""

WAREHOUSE_RECONCILIATION = f"""
WITH {_STORED_JOBS_CTE}, captures AS (SELECT *, struct_pack({FIELDS}) AS fields FROM job_snapshots)
SELECT s.job_key, snapshot_date AS source_date,
       CASE WHEN c.job_key IS NULL THEN 'no_source'
            WHEN s.fields IS DISTINCT FROM c.fields THEN 'differs' ELSE 'matches' END AS verdict,
       {diff_fields("s.fields", "c.fields")} AS differing_fields
FROM stored s LEFT JOIN captures c ON c.job_key = s.job_key AND snapshot_date <= updated_on
QUALIFY row_number() OVER (PARTITION BY s.job_key ORDER BY snapshot_date DESC, page_id DESC) = 1
"""

JOBS_WITH_DIMENSIONS = f"""
WITH {CAPTURE_DAYS}
SELECT job_key, title, salary, min(snapshot_date) OVER job AS first_seen,
       snapshot_date AS last_seen, (count(*) OVER job)::INT AS days_seen,
       company, sector, location, country, world_region
FROM day_rows LEFT JOIN companies USING (company) LEFT JOIN places USING (location)
WINDOW job AS (PARTITION BY job_key) QUALIFY snapshot_date = max(snapshot_date) OVER job
"""
