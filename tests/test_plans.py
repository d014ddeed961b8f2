"""Tests for the physical plans of the highest-volume queries."""

import pytest

from tallylake.operators.gold import to_gold
from tallylake.operators.silver import to_silver
from tallylake.plans.catalog import QUERIES
from tallylake.sources.tables import read_table
from tests.support import get_physical_plan


@pytest.fixture
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def test_gold_pushes_down_filters_and_preaggregates_before_single_shuffle(
    spark, tables, settings
):
    settings("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(to_gold(to_silver(read_table(spark, tables, "purchases"))))
    assert plan.count("Exchange") == 1 and plan.count("HashAggregate") == 2
    assert "EqualTo(currency,USD)" in plan
    assert "purchase_id" not in plan and "arrived_at" not in plan


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("top_five_customers", 0),
        ("header_drift", 0),
        ("arrival_routing", 1),
        ("bronze_row_counts", 1),
        ("nulled_totals", 1),
        ("duplicate_purchases", 1),
        ("purchases_to_top_five", 2),
        ("deduplicated_totals", 2),
        ("summary_history", 2),
        ("contact_history", 2),
        ("monthly_top_five_customers", 2),
    ],
)
def test_query_does_not_exceed_shuffle_limit(spark, tables, name, shuffles):
    plan = get_physical_plan(QUERIES[name](spark, tables))
    assert plan.count("Exchange") <= shuffles
    assert "SinglePartition" not in plan and "Python" not in plan
