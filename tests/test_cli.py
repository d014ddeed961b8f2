"""End-to-end CLI tests, from file ingestion to reports."""

import pytest

from tallylake import cli
from tallylake.schemas import (
    BRONZE,
    NOTIFICATION,
    PURCHASE,
    RATES,
    SUMMARY,
    UNROUNDED_GOLD,
)
from tests.support import (
    date,
)

FIRST_DAY_ARGS = ("--year", 2024, "--month", 3, "--day", 1)
MARCH_RANGE_ARGS = ("--first", "2024-03-01", "--last", "2024-03-31")


@pytest.fixture
def run(lake, capsys):
    """Provide a function that runs a CLI command, asserts success and returns its stdout."""

    def run_command(command, *args, with_lake=True):
        lake_args = ["--lake", lake.root] if with_lake else []
        assert cli.main([command, *lake_args, *map(str, args)]) == 0
        return capsys.readouterr().out

    return run_command


def test_runs_query_by_name(run, data_dir):
    args = ("--name", "top_five_customers", "--tables", f"{data_dir}/sf0.001")
    assert "total_spent_aud" in run("query", *args, with_lake=False)


def test_failure_is_logged_and_returns_exit_code_one(lake, bronze, caplog):
    day_args = ["--lake", lake.root, *map(str, FIRST_DAY_ARGS)]
    assert cli.main(["run-day", *day_args, "--input-path", bronze]) == 1
    assert cli.main(["merge-day", *day_args]) == 1
    assert (
        "Stage SILVER failed" in caplog.text and "has no day 2024-03-01" in caplog.text
    )
