"""DuckDB reference query for frequent skill sets, used in tests. Each recursion adds one tag."""

from boardwatch.plans.sql import LATEST_ROWS, tag_set

FREQUENT_TAG_SETS = f"""
WITH RECURSIVE {LATEST_ROWS},
tagged AS (SELECT job_key, unnest({tag_set("tags")}) AS tag FROM latest_rows),
shares AS (
    SELECT *, count(DISTINCT job_key) OVER () AS n, count(*) OVER (PARTITION BY tag) AS tag_jobs
    FROM tagged),
sets AS (
    SELECT job_key, [tag] AS tag_set, tag_jobs AS jobs, n, tag_jobs / n AS expected FROM shares
    UNION ALL
    SELECT job_key, list_append(tag_set, tag), count(*) OVER (PARTITION BY tag_set, tag) AS grown,
           n, expected * tag_jobs / n
    FROM sets JOIN shares USING (job_key, n) WHERE tag > tag_set[-1]
    QUALIFY grown >= 10 AND grown * 100 >= n)
SELECT tag_set, jobs, any_value(jobs / n / expected) AS lift
FROM sets WHERE len(tag_set) > 1 GROUP BY ALL
"""
