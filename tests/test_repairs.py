"""Test that repairs are idempotent and rewrite only the affected date partitions."""

import pytest

from tallylake import Lake
from tallylake.jobs import repairs
from tallylake.schemas import BRONZE, RATES, UNROUNDED_GOLD
from tests.support import (
    to_multiset,
    date,
    list_data_files,
    create_gold_df,
    gold_row,
    march_dates,
)


def list_first_day_files(lake):
    files = {
        path
        for path in list_data_files(lake.root)
        if "=2024-03-01/" in path or "/day=1/" in path
    }
    assert files
    return files


def test_deduplicate_gold_removes_exact_duplicates_and_keeps_conflicting_rows(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path), UNROUNDED_GOLD)
    duplicate_row = gold_row(None, float("nan"), 2)
    distinct_rows = [
        gold_row(1),
        duplicate_row,
        gold_row(3, 1.0, 2),
        gold_row(3, 2.0, 2),
    ]
    lake.gold.replace(
        create_gold_df(spark, *distinct_rows, duplicate_row, duplicate_row)
    )
    files_before = list_first_day_files(lake)

    result = repairs.deduplicate_gold(lake)
    assert result.days == march_dates(2)
    assert to_multiset(
        result.report.select("customer_id", "copies", "conflicting")
    ) == to_multiset([(1, 1, False), (None, 3, False), (3, 1, True), (3, 1, True)])
    assert to_multiset(lake.gold.read()) == to_multiset(
        create_gold_df(spark, *distinct_rows)
    )
    assert repairs.deduplicate_gold(lake).days == []
    assert list_first_day_files(lake) == files_before
