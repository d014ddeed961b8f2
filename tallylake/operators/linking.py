"""Find connected components of customer ids linked, directly or transitively, by shared emails.

An edge is a row ``(high, low)`` with ``high > low``. Ids that share an email are linked to their
minimum id rather than pairwise, so even a very common address produces only one edge per id. Longer
paths are contracted by the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), which need a logarithmic number of iterations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, when

from tallylake.functions.text import normalize_email
from tallylake.operators.skew import join_lookup_table, with_group_value
from tallylake.sources.workspace import keep

EDGES_PER_TASK = 200_000
_EDGE_COLUMNS = ("high", "low")


def link_by_email(
    purchases: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each customer id with the minimum id and size of its connected component."""
    customer_id = col("customer_id")
    email = normalize_email(col("email"))
    customer_emails = (
        purchases.filter(customer_id.isNotNull())
        .select(customer_id, email.alias("email"))
        .distinct()
    )
    customer_emails = keep(customer_emails, "email-uses")
    valid_emails = customer_emails.filter(col("email").contains("@")).select(
        customer_id.alias("high"), "email"
    )
    high = col("high")
    edges = with_group_value(
        valid_emails, ["email"], "low", F.min, high, spread=high
    ).drop("email")
    leaves = find_connected_components(edges, edges_per_task)

    members = leaves.union(leaves.select("low", "low").distinct()).toDF(
        "customer_id", "group_id"
    )
    members_with_size = with_group_value(
        members, ["group_id"], "group_size", F.sum, lit(1), spread=customer_id
    )
    return (
        customer_emails.select(customer_id)
        .distinct()
        .join(members_with_size, "customer_id", "left")
        .select(
            customer_id,
            coalesce("group_id", customer_id).alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one edge from each id to the minimum id of its component, excluding self-loops.

    Each iteration removes converged components, so later ones process only the rest. Once at most
    ``edges_per_task`` edges remain, a single task resolves them faster than more iterations would.
    """
    converged = []
    while True:
        edges = keep(edges.filter(col("high") != col("low")).distinct(), "links")
        stars, edges = _split_star_components(edges)
        converged.append(stars)
        if (remaining_count := edges.count()) <= edges_per_task:
            remainder = (
                [_resolve_remaining_components(edges)] if remaining_count else []
            )
            return reduce(DataFrame.union, [*converged, *remainder])
        edges = _small_star(keep(_large_star(edges), "links"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _split_star_components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split edges into star components (all ids link directly to the minimum) and the rest."""
    inner_nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(((count("*") > 1) & (F.min("other") < col("node"))).alias("is_inner"))
        .filter("is_inner")
        .select(col("node").alias("high"))
    )
    inner_nodes = keep(inner_nodes, "inner-ids")
    if inner_nodes.isEmpty():
        return edges.select(*_EDGE_COLUMNS), edges.limit(0)
    unresolved_ids = (
        join_lookup_table(edges, inner_nodes, ["high"], col("low"))
        .select("low")
        .union(inner_nodes)
    )
    unresolved_ids = keep(
        unresolved_ids.distinct().withColumn("tangled", lit(True)), "unfinished-ids"
    )
    flagged = join_lookup_table(edges, unresolved_ids, ["low"], col("high"), "left")
    return flagged.filter("tangled IS NULL").select(*_EDGE_COLUMNS), flagged.filter(
        "tangled"
    ).select(*_EDGE_COLUMNS)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    node, neighbour = col("node"), col("other")
    edges_with_min = with_group_value(
        _symmetrize_edges(edges), ["node"], "least", F.min, neighbour, spread=neighbour
    )
    return (
        edges_with_min.filter(neighbour > node)
        .select(neighbour, least(node, "least"))
        .toDF(*_EDGE_COLUMNS)
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    low = col("low")
    edges_with_min = with_group_value(edges, ["high"], "least", F.min, low, spread=low)
    new_high = when(low == col("least"), col("high")).otherwise(low)
    return edges_with_min.select(new_high, "least").toDF(*_EDGE_COLUMNS)


def _resolve_remaining_components(edges: DataFrame) -> DataFrame:
    """Resolve components in one task by hooking and pointer jumping. ``edges`` must be small."""

    def resolve_partition(batches):
        import numpy as np
        import pyarrow as pa

        pairs = [
            np.column_stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not pairs:
            return
        ids, indices = np.unique(np.concatenate(pairs), return_inverse=True)
        endpoints = indices.reshape(-1, 2)
        parent = np.arange(len(ids))
        while (parent[endpoints[:, 0]] != parent[endpoints[:, 1]]).any():
            roots = parent[endpoints]
            np.minimum.at(parent, roots.max(axis=1), roots.min(axis=1))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        is_leaf = ids != ids[parent]
        yield pa.record_batch({"high": ids[is_leaf], "low": ids[parent][is_leaf]})

    remainder = edges.select(*_EDGE_COLUMNS).repartition(1)
    return keep(remainder.mapInArrow(resolve_partition, "high long, low long"), "links")
