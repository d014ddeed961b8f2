"""Cluster near-duplicate documents using an exact Jaccard self-join on a token-group matrix.

The method follows Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021):

1. Deduplicate the shingle sets, and prune those with too many unshared tokens to match any other.
2. Partition similar sets into groups. Each set is compared with the most representative set that
   shares one of its MinHash values, and groups are the connected components of the verified pairs.
   Small groups of variants of one text are combined into a bundle, which is then treated as a unit.
3. Store each group's token union in the matrix, omitting tokens that occur in no other group.
4. Use every set as a query. Its overlap with a group's union is an upper bound on its overlap with
   any member. The bound is computed only for groups that share one of the query's rarest tokens at
   an early enough position. These are the prefix and positional filters of Xiao et al., "Efficient
   Similarity Joins" (2008).
5. Verify the query exactly against the members of the remaining candidate groups.

MinHash only affects how much work is left for the last two steps; the result is exact. A large
group is already connected, so even a huge group of near duplicates takes work linear in its size.
Verification is a matrix product of two bounded blocks, which emits at most one edge per set.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallylake.llm import arrays, shingles
from tallylake.llm.frames import (
    broadcast_if_small,
    join_on_row_key,
    row_key,
    unique_column_name,
)
from tallylake.llm.link_counts import count_similar_rows
from tallylake.operators.linking import find_connected_components
from tallylake.operators.skew import MOST_HOT_GROUPS, join_lookup_table
from tallylake.sources.workspace import keep

WIDTH = 5
PERCENT = 80
# Groups are stored and verified in blocks of about this many members, which can run in parallel.
MEMBERS_PER_PART = 128
HOT_TOKEN_HOLDERS = 256
_CLASS_COLUMNS = (
    "row.doc_id",
    "size AS n_shingles",
    "first.doc_id AS component_id",
    "component_size",
)


@dataclass(frozen=True)
class _JaccardThreshold:
    """Size and overlap conditions for a Jaccard similarity of at least ``percent``."""

    percent: int

    def links(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap that a set of this size needs to match any other set."""
        return call_function("div", self.percent * size + 99, lit(100))

    def is_tight(self, overlap: Column, size: Column) -> Column:
        """Check whether ``overlap`` is enough for a set to match one at least as large.

        This holds for the smaller set of every matching pair.
        """
        return self.links(overlap, size, size)

    def verifies(
        self, tokens: Column, other_tokens: Column, size: Column, other_size: Column
    ) -> Column:
        """Check the overlap against the threshold, intersecting only if there are enough tokens."""
        overlap = F.size(array_intersect(other_tokens, tokens)).cast("long")
        max_overlap = least(F.size(tokens), F.size(other_tokens)).cast("long")
        return self.links(max_overlap, size, other_size) & self.links(
            overlap, size, other_size
        )

    def prefix(self, tokens: Column, size: Column) -> Column:
        """Return the prefix of the shared ``tokens`` that every matching set must intersect."""
        return F.slice(
            tokens, 1, (F.size(tokens) - self.least_overlap(size) + 1).cast("int")
        )


class _ComponentTables(NamedTuple):
    """Materialized row fingerprints, candidate token sets, and those sets' component roots."""

    rows: DataFrame
    sets: DataFrame
    roots: DataFrame


def near_duplicate_classes(
    docs: DataFrame, width: int = WIDTH, percent: int = PERCENT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for every row.

    Each text becomes a set of distinct ``width``-word shingles, with A-Z lowercased; a shorter text
    is a single shingle. Shingles and sets are compared by 64-bit hashes. Two rows match if their
    Jaccard similarity is at least ``percent``. ``component_id`` is the smallest id in the row's
    connected component.

    A null text, or one without words, matches nothing. Each row is evaluated on its own text, even
    if its id is duplicated, and null ids sort last. Other columns are ignored.
    """
    return _summarize_classes(
        _connect(docs, width, _JaccardThreshold(percent))
    ).selectExpr(*_CLASS_COLUMNS)


def similarity_join(
    docs: DataFrame, width: int = WIDTH, percent: int = PERCENT
) -> DataFrame:
    """Extend ``near_duplicate_classes`` with ``n_links``, the number of other rows each matches.

    Identical texts match, including duplicate rows. A null text, or one without words, matches
    nothing.
    """
    tables = _connect(docs, width, _JaccardThreshold(percent))
    join_keys = ["set", "size"]
    duplicate_counts = (
        tables.rows.filter("size > 0")
        .groupBy(*join_keys)
        .agg(count("*").alias("copies"))
    )
    duplicate_counts = keep(duplicate_counts.filter("copies > 1"), "copied-sets")
    multi_set_roots = keep(
        tables.roots.filter("set != root").select("root").distinct(), "varied-classes"
    )
    variants = join_lookup_table(
        tables.roots, multi_set_roots, ["root"], col("set")
    ).join(duplicate_counts, join_keys, "left")
    variants = keep(variants.fillna(1, "copies"), "varied-sets")
    match_counts = count_similar_rows(
        tables.sets.join(broadcast_if_small(variants), join_keys), percent
    )
    link_counts = (
        match_counts.union(duplicate_counts)
        .groupBy(*join_keys)
        .agg((F.max("reach") - 1).alias("n_links"))
    )
    rows = join_lookup_table(
        _summarize_classes(tables),
        keep(link_counts, "link-counts"),
        join_keys,
        col("row"),
        "left",
    )
    return rows.selectExpr(*_CLASS_COLUMNS, "coalesce(n_links, 0) AS n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = WIDTH, percent: int = PERCENT
) -> DataFrame:
    """Keep the full row with the smallest id from each ``near_duplicate_classes`` component."""
    near_duplicates = _summarize_classes(
        _connect(docs, width, _JaccardThreshold(percent))
    ).filter("component_size > 1")
    key_counts = near_duplicates.groupBy(
        "row", (col("row") == col("first")).alias("stays")
    ).count()
    duplicate_keys = keep(
        key_counts.filter("NOT stays OR count > 1"), "near-duplicates"
    )
    unique_docs = join_on_row_key(docs, duplicate_keys.select("row"), "left_anti")
    repeated_canonical_keys = duplicate_keys.filter("stays").select("row")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "row")
    canonical_copies = join_on_row_key(
        docs, repeated_canonical_keys, "left_semi"
    ).withColumn(key_col, row_key())
    return unique_docs.union(canonical_copies.dropDuplicates([key_col]).drop(key_col))


def _connect(
    docs: DataFrame, width: int, threshold: _JaccardThreshold
) -> _ComponentTables:
    if width < 1 or not 0 < threshold.percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the percentage lies from 1 to 100"
        )
    docs = docs.select("doc_id", "text")
    fingerprints = keep(shingles.fingerprints(docs, width), "fingerprints")
    sets = _find_candidate_sets(docs, fingerprints.filter("size > 0"), width, threshold)
    members = _partition(sets, threshold)
    group_roots = find_connected_components(
        _find_cross_group_edges(sets, members, threshold)
    ).toDF("group", "root")
    roots = join_lookup_table(
        members, keep(group_roots, "merged-groups"), ["group"], col("set"), "left"
    )
    roots = keep(
        roots.select("set", "size", coalesce("root", "group").alias("root")), "roots"
    )
    return _ComponentTables(fingerprints, sets, roots)


def _join_class_labels(tables: _ComponentTables) -> DataFrame:
    """Return the rows that have words, labeled with their component key ``(class, witness)``."""
    # Match on size as well as fingerprint to guard against hash collisions.
    size_key = when(col("root").isNull(), col("size")).otherwise(0)
    rows = join_lookup_table(
        tables.rows.filter("size > 0"),
        tables.roots,
        ["set", "size"],
        col("row"),
        "left",
    )
    return rows.withColumns({"class": coalesce("root", "set"), "witness": size_key})


def _summarize_classes(tables: _ComponentTables) -> DataFrame:
    """Return each ``row`` with its ``size``, its component's ``first`` row and ``component_size``."""
    labeled_rows = _join_class_labels(tables)
    nulls_last_key = struct(isnull("row.doc_id"), "row")
    multi_row_components = (
        labeled_rows.groupBy("class", "witness")
        .agg(
            F.min(nulls_last_key)["row"].alias("first"),
            count("*").alias("component_size"),
        )
        .filter("component_size > 1")
    )
    return (
        join_lookup_table(
            labeled_rows,
            keep(multi_row_components, "classes"),
            ["class", "witness"],
            col("row"),
            "left",
        )
        .unionByName(tables.rows.filter("size = 0"), allowMissingColumns=True)
        .withColumn("first", coalesce("first", "row"))
        .fillna(1, "component_size")
    )


def _find_candidate_sets(
    docs: DataFrame, fingerprints: DataFrame, width: int, threshold: _JaccardThreshold
) -> DataFrame:
    """Return the distinct sets that may match, with ``shared``, an upper bound on their overlap."""
    # Sample twice the unshared fraction needed for pruning, so nearly all unrelated sets are pruned.
    sample_fraction = min(1.0, 2 * (1.01 - threshold.percent / 100))
    unshared_counts = shingles.count_unshared_tokens(
        docs, width, sample_fraction, fingerprints.agg(F.sum("size")).first()[0] or 0
    )
    candidates = (
        fingerprints.groupBy("set", "size")
        .agg(F.min("row").alias("row"))
        .join(unshared_counts, "set", "left")
        .withColumn("shared", col("size") - coalesce("private", lit(0)))
        .filter(col("shared") >= threshold.least_overlap(col("size")))
    )
    candidates = keep(candidates.select("row", "set", "size", "shared"), "linkable")
    sets = shingles.token_sets(
        join_on_row_key(docs, candidates.select("row"), "left_semi"), width
    )
    sets = keep(
        sets.join(broadcast_if_small(candidates.drop("row")), "set"), "token-sets"
    )

    # Rows with the same id and text produce duplicate sets. Shuffle only those to deduplicate.
    if sets.count() == candidates.count():
        return sets
    duplicate_ids = keep(
        sets.groupBy("set").count().filter("count > 1").select("set"), "repeated-sets"
    )
    duplicate_ids = broadcast_if_small(duplicate_ids)
    deduplicated_sets = sets.join(duplicate_ids, "set", "left_semi").distinct()
    return keep(
        sets.join(duplicate_ids, "set", "left_anti").union(deduplicated_sets),
        "distinct-sets",
    )


def _partition(sets: DataFrame, threshold: _JaccardThreshold) -> DataFrame:
    """Return each ``set`` with its ``size``, its ``group`` and the group's ``members`` count."""
    set_id = col("set")
    leader_sort_key = struct((-col("shared") / col("size")).alias("rank"), set_id)
    buckets = sets.select(
        "set", "size", "shared", explode("min_hashes").alias("bucket")
    )
    bucket_stats = buckets.groupBy("bucket").agg(
        F.min(leader_sort_key)["set"].alias("leader"), _count_members()
    )
    bucket_leaders = keep(bucket_stats.filter("members > 1"), "bucket-leaders")
    pairs = (
        join_lookup_table(buckets, bucket_leaders, ["bucket"], set_id)
        .filter("set != leader")
        .groupBy("set", "leader")
        .agg(pmod(set_id, _count_parts(F.max("members"))).alias("part"))
    )
    pairs = keep(pairs, "leader-pairs")

    # Salt the join: replicate each leader once per block of its followers.
    leader_salts = broadcast_if_small(pairs.select("leader", "part").distinct())
    leaders = sets.selectExpr("set AS leader", "tokens AS leader_tokens").join(
        leader_salts, "leader"
    )
    followers = sets.select("set", "tokens").join(broadcast_if_small(pairs), "set")
    token_cols = col("tokens"), col("leader_tokens")
    verified_pairs = followers.join(leaders, ["leader", "part"]).filter(
        threshold.verifies(
            *token_cols, *[F.size(tokens).cast("long") for tokens in token_cols]
        )
    )
    groups = find_connected_components(_to_edges(verified_pairs, "set", "leader")).toDF(
        "set", "group"
    )
    members = sets.select("set", "size").distinct().join(groups, "set", "left")
    members = members.withColumn("group", coalesce("group", set_id))
    group_sizes = keep(members.groupBy("group").agg(_count_members()), "group-sizes")
    return keep(join_lookup_table(members, group_sizes, ["group"], set_id), "members")


def _count_members() -> Column:
    return count("*").alias("members")


def _count_parts(num_members: Column) -> Column:
    return ceil(num_members / MEMBERS_PER_PART)


def _to_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return pairs.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )


def _find_cross_group_edges(
    sets: DataFrame, members: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Find edges between groups by pruning on the overlap bound and verifying the candidates.

    Each unit of work pairs one block of a bundle (``part``) with one block of queries (``lane``).
    """

    def explode_block_ids(count_col: str) -> Column:
        return explode(sequence(lit(0), _count_parts(col(count_col)) - 1))

    set_id = col("set")
    block_keys = ["bundle", "part", "lane"]
    queries = _build_query_sets(sets, members, threshold)
    bundle_sizes = keep(queries.groupBy("bundle").agg(_count_members()), "bundle-sizes")
    bundle_members = join_lookup_table(queries, bundle_sizes, ["bundle"], set_id)
    bundle_members = bundle_members.withColumn(
        "part", pmod(set_id, _count_parts(col("members")))
    )
    token_union = array_distinct(flatten(collect_list("tokens"))).alias("union")
    matrix = keep(
        bundle_members.groupBy("bundle", "part").agg(
            token_union, F.min("size").alias("least")
        ),
        "matrix",
    )

    candidate_bundles = keep(
        _find_candidate_bundles(bundle_members, threshold), "nearby-groups"
    )
    query_counts = keep(
        candidate_bundles.groupBy("bundle").agg(count("*").alias("askers")),
        "asked-groups",
    )
    probes = queries.drop("bundle").join(broadcast_if_small(candidate_bundles), "set")
    probes = (
        join_lookup_table(probes, query_counts, ["bundle"], set_id)
        .withColumn("lane", pmod(set_id, _count_parts(col("askers"))))
        .withColumn("part", explode_block_ids("members"))
    )
    matrix, candidate_members = (
        join_lookup_table(df, query_counts, ["bundle"], col("part")).withColumn(
            "lane", explode_block_ids("askers")
        )
        for df in (matrix, bundle_members)
    )
    passes_bound = threshold.verifies(*map(col, ("tokens", "union", "size", "least")))
    candidate_queries, candidate_members = (
        df.select(
            *[
                col(name).alias(name)
                for name in (*block_keys, "group", "size", "tokens")
            ]
        )
        for df in (
            probes.join(matrix, block_keys).filter(passes_bound),
            candidate_members,
        )
    )
    block_pairs = candidate_queries.groupBy(*block_keys).cogroup(
        candidate_members.groupBy(*block_keys)
    )
    return block_pairs.applyInArrow(
        lambda left, right: _compare_blocks(left, right, threshold),
        "high long, low long",
    )


def _compare_blocks(
    queries: pa.Table, members: pa.Table, threshold: _JaccardThreshold
) -> pa.Table:
    """Compare two blocks of sets and emit edges from each group to its smallest connected group id."""
    sizes, groups = (
        np.concatenate([queries[name].to_numpy(), members[name].to_numpy()])
        for name in ("size", "group")
    )
    num_queries = len(queries)
    overlaps = arrays.count_pairwise_overlaps(queries["tokens"], members["tokens"])
    src, dst = np.nonzero(
        threshold.links(overlaps, sizes[:num_queries, None], sizes[num_queries:])
    )
    dst, labels = dst + num_queries, groups.copy()
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
    return pa.table({"high": groups[labels < groups], "low": labels[labels < groups]})


def _build_query_sets(
    sets: DataFrame, members: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Return sets that may match outside their group, with their cross-group tokens, rarest first."""
    members = broadcast_if_small(members)
    set_tokens = sets.join(members, ["set", "size"]).withColumn(
        "token", explode("tokens")
    )
    cross_group_tokens = (
        set_tokens.groupBy("token")
        .agg(
            (F.min("group") != F.max("group")).alias("crosses"),
            count("*").alias("holders"),
        )
        .filter("crosses")
        .drop("crosses")
    )
    cross_group_tokens = keep(cross_group_tokens, "crossing-tokens")

    # Broadcast the most frequent tokens. The rest each cover too few rows to skew the join.
    frequent_tokens = cross_group_tokens.filter(
        col("holders") > HOT_TOKEN_HOLDERS
    ).orderBy(desc("holders"), "token")
    hot_tokens = broadcast(keep(frequent_tokens.limit(MOST_HOT_GROUPS), "hot-tokens"))
    set_tokens = sets.select("set", explode("tokens").alias("token"))
    queries = (
        set_tokens.join(hot_tokens, "token", "left_anti")
        .join(cross_group_tokens, "token")
        .union(set_tokens.join(hot_tokens, "token"))
        .groupBy("set")
        .agg(
            sort_array(collect_list(struct("holders", "token")))["token"].alias(
                "tokens"
            )
        )
        .join(members, "set")
        .filter(F.size("tokens") >= threshold.least_overlap(col("size")))
    )
    # Variants of a text differ in their rarest tokens, but usually share the end of the prefix.
    prefix = threshold.prefix(col("tokens"), col("size"))
    half_length = ((F.size(prefix) + 1) / 2).cast("int")
    is_large = col("members") >= MEMBERS_PER_PART
    bundle_key = when(is_large, col("group")).otherwise(
        array_min(F.slice(prefix, -half_length, half_length))
    )
    bundled_queries = queries.withColumns(
        {"bundle": xxhash64(is_large, bundle_key), "is_connected": is_large}
    )
    return keep(bundled_queries.drop("members"), "queries")


def _find_candidate_bundles(
    queries: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """For each query ``set``, find the bundles at least as large as its own that may hold a match.

    The overlap of two sets is bounded by ``rest``, the number of tokens in either from their first
    common token onward. In a matching pair, that bound satisfies ``is_tight`` for at least one set.
    The inverted index therefore has a second layer with only the tight positions, which avoids
    joining many loosely similar variants of one text with each other.
    """
    size, suffix_length = col("size"), col("rest")
    prefix_positions = posexplode(threshold.prefix(col("tokens"), size)).alias(
        "at", "token"
    )
    probes = (
        queries.withColumn("shared", F.size("tokens").cast("long"))
        .select(
            "set", "bundle", "members", "is_connected", size, "shared", prefix_positions
        )
        .withColumn("rest", col("shared") - col("at"))
    )
    is_tight = threshold.is_tight(suffix_length, size)
    index_layers = when(is_tight, lit([False, True])).otherwise(lit([False]))
    inverted_index = (
        probes.withColumn("tight_only", explode(index_layers))
        .groupBy("token", "tight_only", struct("members", "bundle").alias("other"))
        .agg(F.min(size).alias("other_size"), F.max(suffix_length).alias("other_rest"))
    )
    probes = probes.withColumn("tight_only", ~is_tight)
    query_bundle = struct("members", "bundle")
    other_bundle = col("other")
    return (
        join_lookup_table(
            probes,
            keep(inverted_index, "rare-tokens"),
            ["token", "tight_only"],
            col("set"),
        )
        .filter(
            (query_bundle < other_bundle)
            | (query_bundle == other_bundle) & expr("members > 1 AND NOT is_connected")
        )
        .filter(
            threshold.links(least(suffix_length, "other_rest"), size, col("other_size"))
        )
        .select("set", "other.*")
        .distinct()
    )
