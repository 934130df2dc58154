"""DuckDB reference queries for the extraction plans, used in tests.

HTML is parsed with regular expressions, which only works for the board's own page templates.
"""

from html import unescape

from boardwatch.plans.sql import (
    IS_COMPLETE_PAGE,
    WHITESPACE_PATTERN,
    clean,
    parse_dollars,
    iso_date,
    job_key,
)

# HTML entities used on the board's pages. The ampersand comes last to avoid double decoding.
_ENTITIES = ("&nbsp;", "&eacute;", "&quot;", "&#x27;", "&lt;", "&gt;", "&amp;")
_HIDDEN_HTML_PATTERN = (
    "(?is)<!--.*?(-->|$)|<script.*?(</script>|$)|<style.*?(</style>|$)|<[^>]*$"
)
VISIBLE_HTML = f"""regexp_replace(html, '{_HIDDEN_HTML_PATTERN}|<span class="icon"></span>', '', 'g')"""


def extract_text(markup: str) -> str:
    text = f"regexp_replace({markup}, '<[^>]*>', '', 'g')"
    for entity in _ENTITIES:
        text = f"regexp_replace({text}, '{entity}?', chr({ord(unescape(entity))}), 'g')"
    return clean(text)


def start_tag_pattern(css_class: str, tag_name: str = r"\w+") -> str:
    return rf"""(?is)<{tag_name}(?: [^>]*)? class=["''](?:[^"'']* )?{css_class}[ "''][^>]*>"""


def class_text(css_class: str, closed_by: str = "span|h1") -> str:
    return extract_text(
        f"regexp_extract({VISIBLE_HTML}, '{start_tag_pattern(css_class)}(.*?)</({closed_by})>', 1)"
    )


def extract_href(tag: str) -> str:
    value = f"""regexp_extract({tag}, '(?i) href=["'']([^"'']*)', 1)"""
    return (
        f"if(regexp_matches({tag}, '(?i) href='), replace({value}, '&amp;', '&'), NULL)"
    )


def resolve_href(href: str) -> str:
    return f"""CASE
        WHEN regexp_matches({href}, '^[a-zA-Z]+:') THEN {href}
        WHEN {href} LIKE '//%' THEN regexp_extract(url, '^[^/]*') || {href}
        WHEN {href} LIKE '/%' THEN regexp_extract(url, '^[^/]*//[^/]*') || {href}
        WHEN {href} LIKE '?%' THEN split_part(url, '?', 1) || {href}
        WHEN {href} LIKE '../%' THEN regexp_replace(url, '[^/]*/[^/]*$', '') || {href}[4:] END"""


# Defines the `links` CTE: one row per job link on a complete listing page.
LINKS = f"""
links AS (
    SELECT page_id, snapshot_date, fetched_at, (place - 1)::INT AS pos, {extract_href("a")} AS href,
           {resolve_href("href")} AS link_url, {extract_text("a")} AS link_text
    FROM (SELECT *, unnest(anchors) AS a, generate_subscripts(anchors, 1) AS place
          FROM (SELECT DISTINCT *,
                    [a FOR a IN regexp_extract_all({VISIBLE_HTML}, '{start_tag_pattern("job", "a")}.*?</a>')
                       IF regexp_matches(a, '(?i) href=')] AS anchors
                FROM listing_pages WHERE {IS_COMPLETE_PAGE}))),
listed AS (SELECT *, {job_key("link_url")} AS job_key FROM links WHERE job_key IS NOT NULL)"""

# Defines the `details` CTE: the latest complete detail page per snapshot date and job.
DETAILS = f"""
details AS (
    SELECT snapshot_date, job_key, page_id, {class_text("title")} AS title,
           {class_text("company")} AS company, {class_text("location")} AS location,
           {class_text("salary")} AS salary, {class_text("posted_date")} AS posted_date
    FROM (SELECT *, {job_key("url")} AS job_key FROM job_pages WHERE {IS_COMPLETE_PAGE})
    WHERE job_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, job_key ORDER BY page_id DESC) = 1)"""

CAPTURED_PAGES = """
SELECT unnest(['json', 'parquet']) AS file_format, snapshot_date, page_id, fetched_at, url,
       http_status, sha256(html) AS html_sha256
FROM job_pages WHERE snapshot_date = DATE '2024-03-13'
"""

LISTING_LINKS = f"WITH {LINKS} SELECT page_id, pos, link_url, link_text FROM links"

DETAIL_FIELDS = f"""
SELECT DISTINCT page_id, {class_text("title")} AS title, {class_text("company")} AS company,
    {class_text("location")} AS location, {class_text("salary")} AS salary,
    {class_text("posted_date")} AS posted_date, {class_text("description", "div")} AS description,
    nullif([t FOR t IN [{extract_text("item")} FOR item IN items] IF t IS NOT NULL], []) AS tags,
    {extract_href("apply_tag")} AS apply_href
FROM (SELECT *, regexp_extract_all({VISIBLE_HTML}, '{start_tag_pattern("tag", "li")}(.*?)</li>', 1) AS items,
             regexp_extract({VISIBLE_HTML}, '{start_tag_pattern("apply", "a")}') AS apply_tag
      FROM job_pages WHERE {IS_COMPLETE_PAGE})
"""

PATTERN_FIELDS = r"""
SELECT DISTINCT page_id,
    nullif(regexp_extract(html, 'Ref: ([A-Z]{2}-[0-9]+)', 1), '') AS job_ref,
    try_cast(regexp_extract(html, ' ([0-9]{1,2})\+ years', 1) AS INT) AS years_required,
    nullif(regexp_extract(html, '<html lang="([a-z]+)"', 1), '') AS page_lang,
    nullif(regexp_extract_all(html, '\$([0-9][0-9,]*)', 1), []) AS amounts
FROM job_pages
"""

EMBEDDED_JOB_DATA = f"""
WITH blocks AS (
    SELECT DISTINCT page_id,
        regexp_extract_all(html, ' type="application/ld.json">(.*?)</script>', 1)[1] AS block,
        CASE WHEN json_valid(block) AND block LIKE '{{%' THEN block END AS j
    FROM job_pages WHERE {IS_COMPLETE_PAGE})
SELECT page_id, if(block IS NULL, 'absent', if(j IS NULL, 'broken', 'parsed')) AS status,
       j->>'$.title' AS title, j->>'$.employer.name' AS company,
       try_cast(j->>'$.pay.yearly' AS DECIMAL(12,2)) AS salary,
       {iso_date("(j->>'$.posted')")} AS posted_date
FROM blocks
"""

OTHER_SITE_PAGES = f"""
SELECT page_id, {extract_text("regexp_extract(visible, '(?is)<title>(.*?)(</title>|$)', 1)")} AS title,
       {extract_text("regexp_extract(visible, '(?is)<h1>(.*?)(</h1>|$)', 1)")} AS heading,
       nullif(regexp_extract(visible, '<html lang="([^"]*)"', 1), '') AS page_lang,
       coalesce(len(regexp_extract_all(visible, '(?i)<a [^>]*href=')), 0) AS links
FROM (SELECT page_id, {VISIBLE_HTML} AS visible FROM pages)
"""

JOB_KEYS = f"""
SELECT DISTINCT page_id, {job_key("url")} AS job_key,
       if(job_key IS NULL, if(url <> '', 'invalid', 'missing'), NULL) AS reject_reason
FROM job_pages
"""

CONFORMED_FIELDS = f"""
WITH texts AS (
    SELECT DISTINCT *, {clean("salary")} AS s, {clean("posted_date")} AS d, {clean("openings")} AS o
    FROM scraped_jobs),
typed AS (
    SELECT page_id, {clean("title")} AS title, {clean("company")} AS company,
        {clean("location")} AS location, {parse_dollars("s")} AS salary, {iso_date("d")} AS posted_date,
        if(regexp_full_match(o, '[0-9]+'), try_cast(o AS INT), NULL) AS openings,
        nullif([{clean("t")} FOR t IN string_split(tags, ',') IF {clean("t")} <> ''], []) AS tags,
        list_count([s, d, o]) AS filled
    FROM texts)
SELECT * EXCLUDE filled,
       (filled - list_count([salary::TEXT, posted_date::TEXT, openings::TEXT]))::INT AS bad_fields
FROM typed
"""

_AMOUNT_PATTERN = r"\$(\d+|\d{1,3}(,\d{3})+)(\.\d\d)?k?"

SALARY_RANGES = f"""
WITH texts AS (
    SELECT DISTINCT page_id, lower(regexp_replace(salary, '{WHITESPACE_PATTERN}', '', 'g')) AS pay,
        regexp_full_match(pay, '{_AMOUNT_PATTERN}([-–]{_AMOUNT_PATTERN})?(/hour|/month)?') AS shaped,
        coalesce(nullif(split_part(pay, '/', 2), ''), 'year') AS period
    FROM scraped_jobs),
amounts AS (
    SELECT *, [try_cast(try_cast(translate(a, '$,k', '') AS DECIMAL(24,2))
                        * if(a LIKE '%k', 1000, 1)
                        * CASE period WHEN 'hour' THEN 2080 WHEN 'month' THEN 12 ELSE 1 END
                        AS DECIMAL(12,2))
               FOR a IN regexp_extract_all(pay, '[$][0-9,.k]+')] AS bounds
    FROM texts)
SELECT page_id,
       CASE WHEN shaped AND list_count(bounds) = len(bounds) THEN 'parsed'
            WHEN pay <> '' THEN 'unparsed' ELSE 'missing' END AS status,
       if(status = 'parsed', period, NULL) AS pay_period,
       if(status = 'parsed', list_min(bounds), NULL) AS yearly_min,
       if(status = 'parsed', list_max(bounds), NULL) AS yearly_max
FROM amounts
"""

POSTED_DATES = rf"""
WITH texts AS (
    SELECT DISTINCT page_id, snapshot_date, lower({clean("posted_date")}) AS said,
           try_cast(regexp_extract(said, '^\d{{1,3}}') AS INT) AS n
    FROM scraped_jobs),
kinds AS (
    SELECT *, CASE
        WHEN said IS NULL THEN 'missing'
        WHEN {iso_date("said")} IS NOT NULL THEN 'stated'
        WHEN regexp_full_match(said, 'today|yesterday|\d{{1,3}} days? ago') THEN 'relative'
        WHEN regexp_full_match(said, '\d{{1,3}}( weeks?|\+ days) ago') THEN 'at_latest'
        ELSE 'unparsed' END AS kind
    FROM texts)
SELECT page_id,
       CASE WHEN kind NOT IN ('relative', 'at_latest') THEN {iso_date("said")}
            WHEN said = 'today' THEN snapshot_date
            WHEN said = 'yesterday' THEN snapshot_date - 1
            ELSE snapshot_date - if(said LIKE '%week%', 7 * n, n) END AS posted_on,
       kind
FROM kinds
"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

EXPORT_LINE_STATUS = rf"""
WITH records AS (
    SELECT line_id, regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{5,6}}') AS formed,
           [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(',' || line_text, ',{_CSV_FIELD_PATTERN}', 1)] AS f
    FROM export_lines WHERE NOT starts_with(coalesce(line_text, ''), 'snapshot_date,')),
valid AS (
    SELECT line_id, {iso_date("f[1]")} AS snapshot_date, f[2] AS job_key, f[3] AS title,
           f[4] AS company, f[5] AS location, {iso_date("f[6]")} AS posted_date,
           try_cast(f[7] AS DECIMAL(12,2)) AS salary
    FROM records
    WHERE formed AND snapshot_date IS NOT NULL AND job_key IS NOT NULL
      AND (f[6] IS NULL OR posted_date IS NOT NULL)
      AND (f[7] IS NULL OR regexp_full_match(f[7], '-?\d{{1,10}}(\.\d\d?)?')))
SELECT line_id,
       CASE WHEN job_key IS NULL THEN if(formed, 'invalid', 'malformed')
            WHEN line_id < max(line_id) OVER (PARTITION BY snapshot_date, job_key) THEN 'superseded'
            ELSE 'loaded' END AS status,
       valid.* EXCLUDE line_id
FROM records LEFT JOIN valid USING (line_id)
"""
