"""DuckDB reference queries for testing the dashboard metrics."""

from boardwatch.plans.daily.sql import PAGE_CHANGES
from boardwatch.plans.sql import (
    CAPTURE_DAYS,
    COMPLETED_DAYS,
    FIELDS,
    FIRST_ROWS,
    LATEST_ROWS,
    parse_dollars,
    normalize_label,
    tag_set,
)

_COUNT_AGGS = """count(*) AS open_jobs, count(*) FILTER (is_new) AS new_jobs,
    count(DISTINCT company) AS companies"""
_SALARY_AGGS = """avg(salary) FILTER (salary > 0) AS avg_salary,
    min(salary) FILTER (salary > 0) AS min_salary, max(salary) FILTER (salary > 0) AS max_salary"""

DASHBOARD = f"""
WITH {CAPTURE_DAYS}
SELECT dimension, label, {_COUNT_AGGS}, {_SALARY_AGGS}
FROM (SELECT *, unnest(['title', 'company', 'location', 'seniority', 'job_type']) AS dimension,
             unnest([title, company, location, seniority, job_type]) AS label FROM open_jobs)
GROUP BY ALL
UNION ALL SELECT 'total', NULL, {_COUNT_AGGS}, {_SALARY_AGGS} FROM open_jobs
"""

DAILY_DASHBOARD_FROM_PAGES = f"""
WITH {PAGE_CHANGES}
SELECT snapshot_date, dimension, label, count(*) AS open_jobs,
       count(*) FILTER (change_type = 'added') AS new_jobs, avg(pay) FILTER (pay > 0) AS avg_salary
FROM (SELECT snapshot_date, change_type, {parse_dollars("salary")} AS pay,
             unnest(['title', 'company', 'location', 'total']) AS dimension,
             unnest([title, company, location, NULL]) AS label
      FROM marked LEFT JOIN changes USING (snapshot_date, job_key))
GROUP BY ALL
"""

RELEASES = f"""
WITH {COMPLETED_DAYS},
offers AS (
    SELECT snapshot_date, count(job_key) AS offered_jobs
    FROM days LEFT JOIN day_rows USING (snapshot_date) GROUP BY ALL),
published AS (
    SELECT snapshot_date AS live_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
    FROM offers o
    WHERE offered_jobs > 0 AND 4 * offered_jobs >= 3 * (
        SELECT coalesce(max_by(p.offered_jobs, p.snapshot_date), 0) FROM offers p
        WHERE p.snapshot_date < o.snapshot_date AND p.offered_jobs > 0)),
releases AS (
    SELECT live_date, count(*) AS live_jobs, count(*) - count(p.job_key) AS new_jobs,
           sum(j.salary)::DECIMAL(22,2) AS salary_sum
    FROM published JOIN day_rows j ON j.snapshot_date = live_date
    LEFT JOIN day_rows p ON p.snapshot_date = earlier AND p.job_key = j.job_key GROUP BY ALL)
SELECT snapshot_date, offered_jobs, if(live_date = snapshot_date, 'published', 'refused') AS status,
       releases.*
FROM offers ASOF LEFT JOIN releases ON snapshot_date >= live_date
"""

PUBLISHED_JOBS = f"""
WITH {CAPTURE_DAYS}
SELECT unnest(['view', 'parquet', 'csv', 'json']) AS target, job_key, {FIELDS}, description
FROM open_jobs
"""


def _count_term_matches(column: str) -> str:
    tokens = (
        rf"[lower(w) FOR w IN regexp_extract_all(coalesce({column}, ''), '[\pL\pN]+')]"
    )
    return f"len(list_intersect({tokens}, ['senior', 'forecasting', 'remote']))"


SEARCH_RESULTS = f"""
WITH {CAPTURE_DAYS}
SELECT (row_number() OVER (ORDER BY score DESC, posted_date DESC, job_key))::INT AS place,
       job_key, title, score, is_new
FROM (SELECT *, (3 * {_count_term_matches("title")} + {_count_term_matches("description")})::INT AS score FROM open_jobs)
WHERE score > 0 QUALIFY place <= 50
"""

NEW_JOBS_BY_TITLE = f"""
WITH {CAPTURE_DAYS}
SELECT title, count(*) AS new_jobs, count(DISTINCT company) AS companies
FROM jobs WHERE is_new AND snapshot_date = DATE '2024-01-08' GROUP BY title
"""

TOP_COMPANIES = f"""
WITH {CAPTURE_DAYS}
SELECT (row_number() OVER (ORDER BY count(*) DESC, company))::INT AS place, company, sector,
       count(*) AS open_jobs, count(DISTINCT location) AS locations,
       (sum(salary) FILTER (salary > 0))::DECIMAL(22,2) AS salary_sum, {_SALARY_AGGS}
FROM open_jobs LEFT JOIN companies USING (company) GROUP BY company, sector QUALIFY place <= 20
"""

TOP_TITLES = f"""
WITH {CAPTURE_DAYS},
titles AS (
    SELECT country, {normalize_label("title")} AS title, count(*) AS jobs
    FROM open_jobs JOIN places USING (location) GROUP BY ALL)
SELECT country, (row_number() OVER (w ORDER BY jobs DESC, title))::INT AS place, title, jobs,
       jobs / sum(jobs) OVER w AS share
FROM titles WHERE country IS NOT NULL AND title <> ''
WINDOW w AS (PARTITION BY country) QUALIFY place <= 5
"""

GEOGRAPHY = f"""
WITH {CAPTURE_DAYS}
SELECT CASE grouping(world_region, country, location)
            WHEN 0 THEN 'location' WHEN 1 THEN 'country' WHEN 3 THEN 'region' ELSE 'world'
       END AS geo_level, world_region, country, location, {_COUNT_AGGS}
FROM open_jobs LEFT JOIN places USING (location)
GROUP BY ROLLUP (world_region, country, location) HAVING count(*) > 0
"""

FILTER_CUBE = f"""
WITH {CAPTURE_DAYS}
SELECT snapshot_date, grouping(seniority, job_type, sector)::INT AS rolled_up,
       seniority, job_type, sector, count(*) AS jobs, count(*) FILTER (salary > 0) AS with_salary,
       avg(salary) FILTER (salary > 0) AS avg_salary
FROM jobs LEFT JOIN companies USING (company)
GROUP BY snapshot_date, CUBE (seniority, job_type, sector)
"""

SALARY_PERCENTILES = f"""
WITH {LATEST_ROWS}
SELECT country, seniority, count(*) AS jobs, quantile_cont(salary::DOUBLE, 0.1) AS p10,
       quantile_cont(salary::DOUBLE, 0.5) AS p50, quantile_cont(salary::DOUBLE, 0.9) AS p90
FROM latest_rows LEFT JOIN places USING (location) WHERE salary > 0 GROUP BY ALL
"""

NEW_JOBS_TREND = f"""
WITH {CAPTURE_DAYS},
counts AS (
    SELECT snapshot_date AS report_date, count(*) FILTER (is_new) AS new_jobs
    FROM days LEFT JOIN jobs USING (snapshot_date) WHERE days.day_no > 1 GROUP BY ALL),
averages AS (
    SELECT *, avg(new_jobs) OVER (ORDER BY report_date ROWS 6 PRECEDING) AS avg_7d
    FROM (SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))
                 ::DATE AS report_date FROM days)
    LEFT JOIN counts USING (report_date))
SELECT a.*, a.avg_7d / nullif(p.avg_7d, 0) AS week_ratio
FROM averages a LEFT JOIN averages p ON p.report_date = a.report_date - 7
"""

WEEKLY_TAG_DEMAND = f"""
WITH {FIRST_ROWS},
weeks AS (
    SELECT date_trunc('week', first_date)::DATE AS week_start, {tag_set("tags")} AS tags,
           count(*) OVER (PARTITION BY week_start) AS total
    FROM first_rows),
counts AS (
    SELECT week_start, tag, total, count(*) AS jobs
    FROM (SELECT *, unnest(tags) AS tag FROM weeks) GROUP BY ALL)
SELECT c.week_start, c.tag, c.jobs, c.jobs / c.total AS share,
       if(c.week_start > (SELECT min(week_start) FROM weeks), c.jobs - coalesce(p.jobs, 0), NULL)
       AS jobs_change,
       (rank() OVER (PARTITION BY c.week_start ORDER BY c.jobs DESC))::INT AS demand_rank
FROM counts c LEFT JOIN counts p ON p.tag = c.tag AND p.week_start = c.week_start - 7
"""

HIRING_FLOWS = f"""
WITH {CAPTURE_DAYS},
today AS (SELECT snapshot_date AS day, job_key, company FROM jobs),
carried AS (SELECT next_date AS day, job_key, company FROM jobs WHERE next_date IS NOT NULL),
flows AS (
    SELECT company, date_trunc('week', day)::DATE AS week_start,
           count(*) FILTER (opens) AS opened, count(*) FILTER (NOT opens) AS closed
    FROM (SELECT *, true AS opens FROM (FROM today EXCEPT FROM carried)
          UNION ALL SELECT *, false FROM (FROM carried EXCEPT FROM today))
    WHERE company IS NOT NULL GROUP BY ALL),
stocks AS (
    SELECT company, date_trunc('week', snapshot_date)::DATE AS week_start, count(*) AS stock
    FROM jobs WHERE next_date IS NULL OR next_date >= week_start + 7 GROUP BY ALL)
SELECT flows.*, coalesce(stock, 0) AS open_at_end
FROM flows LEFT JOIN stocks USING (company, week_start)
"""

SALARY_REVISIONS = f"""
WITH {CAPTURE_DAYS}, paid AS (SELECT *, if(salary > 0, salary, NULL) AS pay FROM jobs)
SELECT date_trunc('week', j.snapshot_date)::DATE AS week_start,
       CASE WHEN j.pay > p.pay THEN 'raised' WHEN j.pay < p.pay THEN 'cut'
            WHEN j.pay IS NULL THEN 'withdrawn' ELSE 'disclosed' END AS revision,
       count(*) AS edits, avg(j.pay::DOUBLE / p.pay::DOUBLE - 1) AS avg_change
FROM paid j JOIN paid p ON p.job_key = j.job_key AND p.snapshot_date = j.prev_date
WHERE j.pay IS DISTINCT FROM p.pay GROUP BY ALL
"""

SURVIVAL_CURVE = f"""
WITH {CAPTURE_DAYS},
lives AS (
    SELECT job_type, snapshot_date,
           (SELECT min(d.snapshot_date) FROM days d WHERE d.day_no > s.day_no
              AND d.day_no NOT IN (SELECT day_no FROM jobs j WHERE j.job_key = s.job_key))
           AS gone_on
    FROM (FROM jobs QUALIFY day_no = min(day_no) OVER (PARTITION BY job_key)) s WHERE day_no > 1),
ages AS (
    SELECT job_type, age_days,
           (sum(count(*)) OVER (PARTITION BY job_type ORDER BY age_days DESC))::BIGINT AS at_risk,
           count(gone_on) AS removed, count(*) - removed AS still_open
    FROM (SELECT *, (coalesce(gone_on, (SELECT max(snapshot_date) FROM days)) - snapshot_date)::INT
                 AS age_days FROM lives)
    GROUP BY job_type, age_days)
SELECT *, product(1 - removed / at_risk) OVER (PARTITION BY job_type ORDER BY age_days) AS survival
FROM ages
"""

DISCOVERY_LAG = f"""
WITH {CAPTURE_DAYS}
SELECT CASE WHEN lag >= 8 THEN '8+' WHEN lag >= 4 THEN '4-7' WHEN lag >= 2 THEN '2-3'
            WHEN lag >= 0 THEN lag::TEXT WHEN lag < 0 THEN 'future' ELSE 'unknown'
       END AS lag_bucket,
       count(*) AS jobs, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT snapshot_date - posted_date AS lag FROM jobs
      QUALIFY day_no > 1 AND day_no = min(day_no) OVER (PARTITION BY job_key))
GROUP BY lag_bucket
"""
