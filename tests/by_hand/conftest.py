import pytest

from tests.support import day, markers, write_tables


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a job on the given input tables, generating default page IDs and capture markers."""

    def run_job(job, captures=(), arguments=(), **tables):
        tables["job_snapshots"] = captures
        for name in tables.keys() & {
            "job_snapshots",
            "job_pages",
            "listing_pages",
            "scraped_jobs",
        }:
            tables[name] = [
                {"page_id": page_id} | row for page_id, row in enumerate(tables[name])
            ]
        dates = {
            row["snapshot_date"] for row in [*captures, *tables.get("job_pages", [])]
        }
        tables.setdefault(
            "capture_markers", markers(*sorted((d - day(0)).days for d in dates))
        )
        return job(
            spark, write_tables(tmp_path_factory.mktemp("tables"), **tables), *arguments
        )

    return run_job
