"""Tests for reports on amounts that overflow the decimal money type. All data is synthetic."""

import pytest

from tallylake.plans.catalog import QUERIES
from tests.support import to_multiset, date, export_tables, gold_row, purchase_row

# Customer 1 has both valid and out-of-range amounts. Customer 2's overflow only when summed.
TABLES = {
    "purchases": [
        purchase_row(
            customer_id,
            amount,
            day=customer_id,
            purchase_id=index,
            email=f"{customer_id}@mail.test",
        )
        for index, (customer_id, amount) in enumerate(
            [
                (1, 10.0),
                (1, -2.0),
                (1, 9e15),
                (1, 1e19),
                (1, -1e300),
                (2, 6e15),
                (2, 6e15),
            ]
        )
    ],
    "conversion_rates": [("USD", date(1), 1.5)],
    "gold_days": [
        gold_row(1, 12.0),
        gold_row(1, 1e16),
        gold_row(2, 9e15),
        gold_row(2, 9e15),
    ],
}
EXPECTED_TOTALS = [(1, 12), (2, None)]


@pytest.mark.parametrize(
    "name, columns, expected",
    [
        ("all_currency_totals", ["customer_id", "total_spent_aud"], EXPECTED_TOTALS),
        ("deduplicated_totals", ["customer_id", "kept_total"], EXPECTED_TOTALS),
        ("recency_frequency_spend", ["customer_id", "spend_aud"], EXPECTED_TOTALS),
        ("top_five_households", ["group_id", "total_spent_aud"], EXPECTED_TOTALS),
        ("daily_spend_trend", ["day(purchase_date)", "spend_aud"], EXPECTED_TOTALS),
        ("customer_refunds", ["customer_id", "sales_aud", "refunds_aud"], [(1, 15, 3)]),
        (
            "monthly_top_five_customers",
            ["customer_id", "total_spent_aud"],
            EXPECTED_TOTALS[:1],
        ),
    ],
)
def test_out_of_range_amounts_and_overflowing_sums_become_null(
    spark, tmp_path, name, columns, expected
):
    result_df = QUERIES[name](spark, export_tables(tmp_path, TABLES))
    assert len(result_df.collect()) == len(expected)
    assert to_multiset(result_df.selectExpr(*columns)) == to_multiset(expected)
