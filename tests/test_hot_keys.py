"""Force the skew-handling code paths on small tables and compare results with plain Python."""

import itertools
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, spark_partition_id
from pyspark.sql.types import LongType

from tallylake.operators import (
    drop_checks,
    linking,
    matching,
    rates,
    skew,
    table_checks,
)
from tallylake.schemas import BRONZE, CUSTOMER, LINES, PURCHASE, RATES, columns
from tests.support import (
    to_multiset,
    csv_line,
    date,
    create_df,
    create_gold_df,
    gold_row,
    make_line_rows,
    get_physical_plan,
    purchase_row,
)

ROW_SCHEMA = columns(id=LongType(), key=LongType(), value=LongType())
LINK_SCHEMA = columns(high=LongType(), low=LongType())


@pytest.fixture
def rows():
    """Return skewed rows in which key 0 and value 7 each appear about a third of the time."""
    rng = random.Random(3)
    return [
        (
            n,
            rng.choice([0, rng.randrange(4), rng.randrange(90)]),
            rng.choice([7, n % 50, -n]),
        )
        for n in range(1500)
    ]


@pytest.fixture
def many_tasks(settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


def group_values_by_key(rows):
    groups = defaultdict(list)
    for _, key, value in rows:
        groups[key].append(value)
    return groups


def test_group_value_spreads_hot_key_across_all_partitions(
    spark, settings, many_tasks, rows
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = create_df(spark, ROW_SCHEMA, rows)
    groups = group_values_by_key(rows)
    result_df = skew.with_group_value(
        df, ["key"], "sum", F.sum, col("value"), col("id")
    )
    result_rows = result_df.withColumn("task", spark_partition_id()).collect()
    assert sorted((row.id, row.sum) for row in result_rows) == [
        (row_id, sum(groups[key])) for row_id, key, _ in rows
    ]
    assert len({row.task for row in result_rows if row.key == 0}) == 4


def test_running_sums_accumulate_across_range_partitions(spark, many_tasks, rows):
    order_by = [desc("value"), asc("id")]
    result_df = skew.with_running_sums(
        create_df(spark, ROW_SCHEMA, rows), order_by, {"sum": col("value")}
    )
    ids, _, values = zip(*sorted(rows, key=lambda row: (-row[2], row[0])))
    expected = zip(ids, itertools.accumulate(values), itertools.repeat(sum(values)))
    assert to_multiset(result_df.select("id", "sum", "sum_overall")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("hot_rows, most_hot_groups", [(10_000, 9), (100, 9), (1, 2)])
def test_group_median_is_exact_with_and_without_skew_handling(
    spark, many_tasks, monkeypatch, rows, hot_rows, most_hot_groups
):
    monkeypatch.setattr(skew, "MOST_HOT_GROUPS", most_hot_groups)
    result_df = skew.with_group_median(
        create_df(spark, ROW_SCHEMA, rows), "key", "value", hot_rows
    )
    groups = group_values_by_key(rows)
    expected = [
        (row_id, len(groups[key]), statistics.median_low(groups[key]))
        for row_id, key, _ in rows
    ]
    assert to_multiset(result_df.select("id", "group_rows", "median")) == to_multiset(
        expected
    )


def find_component_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[high] != roots[low] for high, low in edges):
        for high, low in edges:
            roots[high] = roots[low] = min(roots[high], roots[low])
    return [(node, root) for node, root in roots.items() if node != root]


@pytest.mark.parametrize("links_per_task", [0, 1000])
def test_finds_connected_components_in_chain_star_and_random_graphs(
    spark, links_per_task
):
    rng = random.Random(4)
    chain_edges = itertools.pairwise(rng.sample(range(-10, 14), 24))
    star_edges = [(300, leaf) for leaf in range(100, 300)]
    random_edges = [rng.sample(range(400, 440), 2) for _ in range(30)]
    edges = [
        (max(edge), min(edge)) for edge in (*chain_edges, *star_edges, *random_edges)
    ]
    components_df = linking.find_connected_components(
        create_df(spark, LINK_SCHEMA, edges), links_per_task
    )
    assert to_multiset(components_df) == to_multiset(find_component_roots(edges))


def test_rates_above_row_limit_are_joined_without_broadcast(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    purchases_df = create_df(
        spark, BRONZE, [purchase_row(day, day=day) for day in (1, 2, 4, 5, 30)]
    )
    rate_rows = [("USD", date(2), 1.4), ("USD", date(5), 1.6), ("EUR", date(9), 2)]
    rates_df = create_df(spark, RATES, [*rate_rows, ("USD", date(31, 12, 9999), 9.0)])
    for limit, is_broadcast in ((4, True), (3, False)):
        result_df = rates.with_rate(purchases_df, rates_df, limit).select(
            "customer_id", "conversion_rate"
        )
        assert dict(result_df.collect()) == {1: None, 2: 1.4, 4: 1.4, 5: 1.6, 30: 1.6}
        assert ("Broadcast" in get_physical_plan(result_df)) == is_broadcast


def read_single_reordered_file(spark):
    header = ",".join(reversed(PURCHASE.names))
    lines = make_line_rows("bronze/2024/03/01/a.csv", header, *[csv_line()] * 200)
    return drop_checks.read_reordered_files(create_df(spark, LINES, lines))


def connect_skewed_links(spark):
    edges = [(leaf, 0) for leaf in range(1, 200)] + [(300, 299), (301, 300)]
    return linking.find_connected_components(
        create_df(spark, LINK_SCHEMA, edges)
    ).filter("low = 0")


def deduplicate_skewed_gold_rows(spark):
    return table_checks.deduplicate_gold_rows(
        create_gold_df(spark, *[gold_row(1, total) for total in range(200)])
    )


def match_skewed_customers(spark):
    customers = [gold_row(customer_id) for customer_id in range(200)]
    return matching.find_duplicate_customers(create_df(spark, CUSTOMER, customers))


def join_rates_to_skewed_purchases(spark):
    purchases_df = create_df(spark, BRONZE, map(purchase_row, range(200)))
    return rates.with_rate(
        purchases_df, create_df(spark, RATES, [("USD", date(1), 1.4)]), 0
    )


@pytest.mark.parametrize(
    "joined",
    [
        read_single_reordered_file,
        connect_skewed_links,
        deduplicate_skewed_gold_rows,
        match_skewed_customers,
        join_rates_to_skewed_purchases,
    ],
)
def test_shuffle_join_splits_hot_key_across_partitions(
    spark, settings, many_tasks, monkeypatch, joined
):
    expected = to_multiset(joined(spark))
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", -1)
    result_df = joined(spark).withColumn("task", spark_partition_id())
    result_rows = result_df.collect()
    assert to_multiset(row[:-1] for row in result_rows) == expected
    assert len(
        {row.task for row in result_rows}
    ) >= 4 and "Broadcast" not in get_physical_plan(result_df)
