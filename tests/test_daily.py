"""Tests for the daily job: stage order, run reports and failure handling at each step."""

import os

import pytest
from tallylake.jobs import daily
from tallylake.jobs.daily import Stage, StageError
from tallylake.schemas import BRONZE
from tallylake.sources.day_table import DayTable
from tests.support import (
    fail_once,
    create_df,
    march_dates,
    purchase_row,
)

TOTALS_AFTER_FIRST_DAY = {1: 15}
TOTALS_AFTER_BOTH_DAYS = {1: 18, 2: 6}


def test_missing_input_fails_silver_stage_and_leaves_nothing_to_resume(lake, bronze):
    with pytest.raises(StageError, match="SILVER"):
        daily.run_day(lake, 2024, 3, 1, bronze)
    assert daily.resume(lake) is None


def test_resume_fails_while_silver_rows_are_missing(spark, lake, monkeypatch):
    bronze_df = create_df(spark, BRONZE, [purchase_row()])
    fail_once(monkeypatch, DayTable, "replace")
    with pytest.raises(StageError):
        daily.run_days(lake, march_dates(1), bronze_df)
    with pytest.raises(StageError, match="run these days again"):
        daily.resume(lake)
    assert daily.run_days(lake, march_dates(1), bronze_df) == daily.resume(lake)
