"""Tests for duplicate purchase ID detection with edge-case rows and hot keys."""

import pytest

from tallylake.operators import skew
from tallylake.operators.purchase_checks import find_duplicate_purchase_ids
from tallylake.schemas import BRONZE, PURCHASE
from tests.support import to_multiset, date, create_df, purchase_row


@pytest.mark.parametrize("hot_rows", [skew.HOT_GROUP_ROWS, 2, 0])
def test_edge_case_counts_are_independent_of_hot_key_threshold(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", hot_rows)
    null_row = purchase_row() | dict.fromkeys(PURCHASE.names)
    # All customer names are fictional.
    rows_by_purchase_id = {
        None: [purchase_row(), purchase_row()],
        1: [purchase_row()],
        2: [
            purchase_row(amount=float("nan"), ingestion_date=date(day))
            for day in (3, 1, 2)
        ],
        3: [
            purchase_row(amount=0.0),
            purchase_row(amount=0.0, currency="EUR"),
            purchase_row(amount=-0.0),
        ],
        4: [null_row, null_row],
        5: [purchase_row(None), purchase_row(1)],
        6: [
            purchase_row(2),
            purchase_row(None),
            purchase_row(1),
            purchase_row(2, amount=None),
            purchase_row(2),
        ],
        7: [
            purchase_row(first_name=name)
            for name in ("Zo\u00e9", "Zoe\u0301", "zo\u00e9", "", " ", None)
        ],
        8: [null_row | {"first_name": "Ada"}, null_row | {"last_name": "Ada"}],
    }
    rows = [
        row | {"purchase_id": key}
        for key, rows in rows_by_purchase_id.items()
        for row in rows
    ]
    single_day_range = date(1), date(1)
    assert to_multiset(
        find_duplicate_purchase_ids(create_df(spark, BRONZE, rows))
    ) == to_multiset(
        [
            (2, 3, 1, 1, date(1), date(3), "copy"),
            (3, 3, 2, 1, *single_day_range, "changed"),
            (4, 2, 1, 0, *single_day_range, "copy"),
            (5, 2, 2, 1, *single_day_range, "changed"),
            (6, 5, 4, 2, *single_day_range, "clash"),
            (7, 6, 6, 1, *single_day_range, "changed"),
            (8, 2, 2, 0, *single_day_range, "changed"),
        ]
    )
    assert find_duplicate_purchase_ids(create_df(spark, BRONZE, [])).isEmpty()


def test_detects_hot_key_with_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("if(id % 5 = 0, -1, id) AS purchase_id")
    non_hot_df = df.filter(~skew.is_hot_key_candidate(df, "purchase_id"))
    assert (
        non_hot_df.filter("purchase_id = -1").isEmpty() and non_hot_df.count() > 79_000
    )
