"""Shared parts of the `sql` modules, which restate the jobs' results in DuckDB's dialect.

Those statements are written for plainness, not speed. Tests compare each job with its statement.
"""

FIELDS = "title, company, location, salary, posted_date"
IS_COMPLETE_PAGE = "http_status = 200 AND contains(html, '</html>')"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def _build_job_ctes(dates: str) -> str:
    return f"""
days AS (
    SELECT snapshot_date, lag(snapshot_date) OVER w AS prev_date,
           lead(snapshot_date) OVER w AS next_date, row_number() OVER w AS day_no
    FROM ({dates}) WINDOW w AS (ORDER BY snapshot_date)),
day_rows AS (
    SELECT DISTINCT ON (snapshot_date, job_key) *, struct_pack({FIELDS}) AS fields
    FROM job_snapshots JOIN days USING (snapshot_date)
    WHERE job_key IS NOT NULL ORDER BY page_id DESC),
jobs AS (
    SELECT j.*, p.job_key IS NULL AS is_new
    FROM day_rows j
    LEFT JOIN day_rows p ON p.job_key = j.job_key AND p.snapshot_date = j.prev_date),
open_jobs AS (FROM jobs WHERE next_date IS NULL)"""


# Each defines `days`, `jobs` (one row per day and key) and `open_jobs` (those of the last day).
CAPTURE_DAYS = _build_job_ctes(
    "SELECT snapshot_date FROM job_snapshots INTERSECT SELECT snapshot_date FROM capture_markers"
)
COMPLETED_DAYS = _build_job_ctes("""SELECT DISTINCT snapshot_date FROM capture_markers
    WHERE snapshot_date BETWEEN (SELECT min(snapshot_date) FROM job_snapshots)
                            AND (SELECT max(snapshot_date) FROM job_snapshots)""")

FIRST_ROWS = """
first_rows AS (
    SELECT *, snapshot_date AS first_date, max(snapshot_date) OVER (PARTITION BY job_key) last_date
    FROM job_snapshots WHERE job_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_key ORDER BY snapshot_date, page_id DESC) = 1)"""

LATEST_ROWS = """
latest_rows AS (
    SELECT DISTINCT ON (job_key) * FROM job_snapshots
    WHERE job_key IS NOT NULL ORDER BY snapshot_date DESC, page_id DESC)"""

DEDUPED_LOG_ENTRIES = """
entries AS (
    FROM logged_changes
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, job_key ORDER BY change_id DESC) = 1)"""


def changes(table: str, key: str = "job_key") -> str:
    """Defines `changes` between the consecutive `days` of a table that has a struct of `fields`."""
    return f"""
changes AS (
    SELECT snapshot_date, prev_date, {key}, before_row, after_row,
           CASE WHEN before_row IS NULL THEN 'added' WHEN after_row IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type
    FROM (SELECT snapshot_date, {key}, fields AS after_row FROM {table})
    FULL JOIN (SELECT d.snapshot_date, {key}, fields AS before_row
               FROM {table} t JOIN days d ON t.snapshot_date = d.prev_date)
         USING (snapshot_date, {key})
    JOIN days USING (snapshot_date)
    WHERE before_row IS DISTINCT FROM after_row)"""


def build_days_cte(table: str) -> str:
    """Defines `days` as the dates on which a table has rows."""
    return f"""
days AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
    FROM (SELECT DISTINCT snapshot_date FROM {table}))"""


def diff_fields(before: str, after: str) -> str:
    names = ", ".join(
        f"if({before}.{name} IS DISTINCT FROM {after}.{name}, '{name}', NULL)"
        for name in FIELDS.split(", ")
    )
    return f"if({before} IS NULL OR {after} IS NULL, [], [n FOR n IN [{names}] IF n IS NOT NULL])"


def clean(text: str) -> str:
    return f"nullif(trim(regexp_replace({text}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' '), '')"


def normalize_label(text: str) -> str:
    # Unicode keeps the dot of İ as a combining mark, which DuckDB's `lower` would drop.
    return f"lower(replace(trim({text}, ' '), 'İ', '{'İ'.lower()}'))"


def tag_set(tags: str) -> str:
    return f"coalesce(list_distinct([{normalize_label('t')} FOR t IN {tags} IF {normalize_label('t')} <> '']), [])"


def iso_date(text: str) -> str:
    shaped = rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'"
    return f"if({shaped}, try_cast({text} AS DATE), NULL)"


def parse_dollars(text: str) -> str:
    shaped = rf"regexp_full_match({text}, '\$\d{{1,3}}(,\d{{3}})*(\.\d\d)?')"
    return f"if({shaped}, try_cast(translate({text}, '$,', '') AS DECIMAL(12,2)), NULL)"


def job_key(url: str) -> str:
    parameters = f"string_split(regexp_extract({url}, '^[^?#]*\\?([^#]*)', 1), '&')"
    kept = f"[p FOR p IN {parameters} IF NOT regexp_matches(p, '^($|ref$|ref=|utm_)')]"
    return f"""if(
        regexp_matches({url}, '^(?i:https?)://[^/?#:]') AND NOT regexp_matches({url}, '{WHITESPACE_PATTERN}'),
        lower(regexp_extract({url}, '^[^/]*//[^/?#]*'))
            || regexp_extract({url}, '^[^/]*//[^/?#]*([^?#]*)', 1)
            || coalesce('?' || nullif(array_to_string(list_sort({kept}), '&'), ''), ''),
        NULL)"""
