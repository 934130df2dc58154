import pytest

from boardwatch import cli
from tests.support import assert_rows_equal, captures, day, markers, write_tables


def test_runs_job_with_options_and_saves_result(spark, tmp_path):
    rows = captures(0, d1="a", d2="abc")
    data_dir = write_tables(tmp_path, job_snapshots=rows, capture_markers=markers(1, 2))
    cli.main(
        [
            "new_jobs_by_title",
            data_dir,
            "--day",
            "2024-01-02",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/result"), [(None, 2, 0)])


def test_cli_options_match_job_signature():
    parser = cli.build_parser()
    args = parser.parse_args(
        "replay_change_log data --as-of 2024-01-01 2024-01-02".split()
    )
    assert args.as_of == [day(1), day(2)]
    with pytest.raises(SystemExit):
        parser.parse_args(["repair_change_log", "data"])
