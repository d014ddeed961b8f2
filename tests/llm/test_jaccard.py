import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, lit, pmod, spark_partition_id

from tallylake.llm import jaccard, link_counts, queries, shingles
from tallylake.operators import skew
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    preserves_colliding_columns,
    make_corpus,
    generate_text,
    sample,
    with_colliding_columns,
    split_words,
)
from tests.support import to_multiset, get_physical_plan


def build_shingles(text, width=5):
    words = split_words(text, lower_case=True)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard(texts, width=5, percent=80, with_links=False):
    shingle_sets = [build_shingles(text, width) for text in texts]
    inverted_index = defaultdict(list)
    component_ids, degrees = list(range(len(texts))), Counter()
    for doc_id, shingle_set in enumerate(shingle_sets):
        for other_id, overlap in Counter(
            n for shingle in shingle_set for n in inverted_index[shingle]
        ).items():
            if 100 * overlap >= percent * (
                len(shingle_set) + len(shingle_sets[other_id]) - overlap
            ):
                degrees.update([doc_id, other_id])
                min_id, max_id = sorted(
                    [component_ids[doc_id], component_ids[other_id]]
                )
                component_ids = [
                    min_id if label == max_id else label for label in component_ids
                ]
        for shingle in shingle_set:
            inverted_index[shingle].append(doc_id)
    component_sizes = Counter(component_ids)
    rows = [
        (n, len(shingle_sets[n]), label, component_sizes[label])
        for n, label in enumerate(component_ids)
    ]
    return to_multiset((*row, degrees[row[0]]) if with_links else row for row in rows)


def generate_near_duplicates(seed, count):
    """Generate texts by applying small cumulative edits, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed + n, 20 + 30 * n) for n in range(5)]
    while len(texts) < count:
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 3)):
            position = rng.randrange(len(words))
            inserted = generate_text(rng.random(), rng.randint(0, 2)).split()
            words[position : position + rng.randint(0, 2)] = inserted
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


def test_near_duplicate_classes_match_brute_force(spark, either_join):
    texts = [
        *generate_near_duplicates(1, 300),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a  B",
        "b a",
        "É",
        "é",
    ]
    docs = with_colliding_columns(make_corpus(spark, texts))
    assert to_multiset(jaccard.near_duplicate_classes(docs)) == brute_force_jaccard(
        texts
    )


def test_link_counts_match_brute_force(spark, either_join, monkeypatch):
    monkeypatch.setattr(link_counts, "SETS_PER_BLOCK", 8)
    monkeypatch.setattr(link_counts, "CHANGES_PER_BLOCK", 150)
    texts = [
        *generate_near_duplicates(9, 300),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a  B",
        "b a",
    ]
    docs = with_colliding_columns(make_corpus(spark, texts))
    assert to_multiset(jaccard.similarity_join(docs)) == brute_force_jaccard(
        texts, with_links=True
    )


def test_near_and_exact_duplicates_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    intermediates = {}
    original_keep = link_counts.keep
    monkeypatch.setattr(
        link_counts,
        "keep",
        lambda df, name: intermediates.setdefault(name, original_keep(df, name)),
    )
    ids = [*range(400), *[7] * 200, None]
    texts = [
        f"{generate_text(4, 100)} {generate_text(100 + (doc_id or 0), 3)}"
        for doc_id in ids
    ]
    result = jaccard.similarity_join(make_corpus(spark, texts, ids))
    assert to_multiset(
        result.select("doc_id", "component_id", "n_links")
    ) == to_multiset((n, 0, 600) for n in ids)
    assert intermediates["variants"].count() == 400
    assert to_multiset(
        intermediates["class-cores"].select("core_rows", "lanes")
    ) == to_multiset([(601, 0)])


@pytest.mark.parametrize("width, percent", [(5, 80), (2, 93)])
def test_matrix_finds_all_links_when_minhash_recall_is_low(
    spark, monkeypatch, width, percent
):
    original_token_sets = shingles.token_sets
    low_recall_hashes = array(pmod("set", lit(40)))
    monkeypatch.setattr(
        shingles,
        "token_sets",
        lambda *args: original_token_sets(*args).withColumn(
            "min_hashes", low_recall_hashes
        ),
    )
    monkeypatch.setattr(jaccard, "MEMBERS_PER_PART", 2)
    texts = generate_near_duplicates(2, 300)
    result = jaccard.near_duplicate_classes(make_corpus(spark, texts), width, percent)
    assert to_multiset(result) == brute_force_jaccard(texts, width, percent)


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = generate_text(3, 129).split()
    texts = [" ".join(words[: size + 4]) for size in (125, 100, 80, 63)]
    result = jaccard.near_duplicate_classes(make_corpus(spark, texts))
    assert to_multiset(result) == to_multiset(
        [(0, 125, 0, 3), (1, 100, 0, 3), (2, 80, 0, 3), (3, 63, 3, 1)]
    )


def test_large_near_duplicate_group_is_not_expanded_into_all_pairs(spark, monkeypatch):
    intermediates, original_keep = {}, jaccard.keep
    monkeypatch.setattr(
        jaccard,
        "keep",
        lambda df, name: intermediates.setdefault(name, original_keep(df, name)),
    )
    texts = [
        f"{generate_text(4, 100)} {generate_text(100 + i, 3)}" for i in range(1500)
    ]
    result = jaccard.near_duplicate_classes(make_corpus(spark, texts))
    assert to_multiset(result.select("component_id")) == {(0,): 1500}
    assert (
        intermediates["leader-pairs"].count() < 2 * 1500
        and intermediates["nearby-groups"].isEmpty()
    )


def test_class_label_join_spreads_exact_duplicates_across_partitions(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", -1)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    fingerprints_df = shingles.fingerprints(
        make_corpus(spark, [generate_text(4, 20)] * 200), 5
    )
    roots_df = fingerprints_df.selectExpr("set", "size", "7L AS root").distinct()
    labeled_df = jaccard._join_class_labels(
        jaccard._ComponentTables(fingerprints_df, None, roots_df)
    )
    partition_counts = to_multiset(labeled_df.select("class", spark_partition_id()))
    assert (
        set(partition_counts) == {(7, partition) for partition in range(4)}
        and partition_counts.total() == 200
    )


def test_variants_without_their_original_are_compared_in_blocks(spark, monkeypatch):
    intermediates, original_keep = {}, jaccard.keep
    monkeypatch.setattr(
        jaccard,
        "keep",
        lambda df, name: intermediates.setdefault(name, original_keep(df, name)),
    )
    rng = random.Random(8)
    words = generate_text(8, 150).split()
    edits = [rng.sample(range(5, 145), 2) for _ in range(400)]
    texts = [
        " ".join(
            f"typo{i}" if position in edit_positions else word
            for position, word in enumerate(words)
        )
        for i, edit_positions in enumerate(edits)
    ]
    assert to_multiset(
        jaccard.near_duplicate_classes(make_corpus(spark, texts))
    ) == brute_force_jaccard(texts)
    assert intermediates["nearby-groups"].count() < 10 * len(texts)


@pytest.mark.parametrize("share", [1.0, 0.4])
def test_unshared_tokens_are_never_overcounted(spark, share):
    texts = generate_near_duplicates(5, 80) * 2
    docs = make_corpus(spark, texts)
    shingle_sets = {
        row.set: frozenset(build_shingles(texts[row.row.doc_id]))
        for row in shingles.fingerprints(docs, 5).collect()
    }
    frequencies = Counter(
        shingle for shingle_set in shingle_sets.values() for shingle in shingle_set
    )
    actual = dict(
        shingles.count_unshared_tokens(
            docs, 5, share, tokens=1000, per_bucket=100
        ).collect()
    )
    for key, shingle_set in shingle_sets.items():
        num_unshared = sum(frequencies[shingle] == 1 for shingle in shingle_set)
        assert (
            actual.get(key, 0) == num_unshared
            if share == 1
            else actual.get(key, 0) <= num_unshared
        )


@pytest.mark.parametrize("batch_rows", [1, 7])
def test_duplicates_across_batches_do_not_affect_unshared_token_counts(
    spark, settings, batch_rows
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    texts = [*generate_near_duplicates(5, 30), *EDGE_CASE_TEXTS]
    texts += [*texts[::2], *texts[::3], None, None]
    fingerprints = shingles.fingerprints(make_corpus(spark, texts), 5).collect()
    shingle_sets = {
        row.set: build_shingles(texts[row.row.doc_id]) for row in fingerprints
    }
    frequencies = Counter(
        shingle for shingle_set in shingle_sets.values() for shingle in shingle_set
    )
    docs = make_corpus(spark, texts, [i % 3 or None for i in range(len(texts))])
    actual = dict(
        shingles.count_unshared_tokens(
            docs, 5, 1.0, tokens=1000, per_bucket=100
        ).collect()
    )
    for key, shingle_set in shingle_sets.items():
        assert actual.get(key, 0) == sum(
            frequencies[shingle] == 1 for shingle in shingle_set
        )


def partition_tokens(texts, buckets):
    batch = pa.record_batch({"place": range(len(texts)), "text": texts})
    return pa.Table.from_batches(shingles._partition_tokens([batch], 5, 1.0, buckets))


def test_partitioning_tokens_into_many_buckets_has_low_size_overhead():
    texts = [generate_text(i, 200) for i in range(500)]
    assert partition_tokens(texts, 200).nbytes < 1.1 * partition_tokens(texts, 2).nbytes


def test_set_indices_do_not_collide_in_large_batch():
    rows = partition_tokens([f"word{i}" for i in range(70_000)], 1).to_pylist()
    assert len({row["sets"][i] for row in rows for i in row["holders"]}) == 70_000


def test_batch_with_missing_bucket_counts_reports_no_unshared_tokens():
    partitioned = partition_tokens([generate_text(1, 50), generate_text(2, 60)], 2)
    bucket_counts = pa.concat_tables(
        shingles._count_shared_tokens(partitioned.slice(n, 1)) for n in range(2)
    )
    assert sorted(
        shingles._merge_bucket_counts(bucket_counts)["tokens"].to_pylist()
    ) == [46, 56]
    partial_counts = pa.concat_tables(
        shingles._merge_bucket_counts(bucket_counts.slice(n, 1)) for n in range(2)
    )
    assert (
        partial_counts["tokens"].to_pylist()
        == partial_counts["senders"].to_pylist()
        == [0, 0]
    )


def test_delta_encoding_uses_one_shuffle_and_multiple_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(1, n, [*range(1000, 1020), n], 21, 20, 1) for n in range(999)]
    schema = (
        "root long, set long, tokens array<long>, size long, shared long, copies long"
    )
    variants_df = link_counts._delta_encode_sets(
        spark.createDataFrame(rows, schema), 80
    )
    plan = get_physical_plan(variants_df)
    assert plan.count("Exchange hashpartitioning") == 1 and "model:array" not in plan
    actual = variants_df.select(
        "set", "changes", spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (0, []),
        *[(n, [n, 0]) for n in range(1, 999)],
    ]
    assert len({row.task for row in actual}) > 1


def test_deduplication_keeps_one_row_per_class(spark):
    text = generate_text(6, 80)
    other_text = generate_text(7, 80)
    rows = [
        (5, text),
        (2, text + " end"),
        (None, text),
        (8, other_text),
        (8, other_text),
        (8, "x"),
        (9, ""),
        (9, ""),
    ]
    docs = make_corpus(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduplicated_df = jaccard.drop_near_duplicates(with_colliding_columns(docs))
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [rows[1], *rows[4:]]
    )
    assert preserves_colliding_columns(deduplicated_df)


def test_empty_table(spark):
    assert jaccard.near_duplicate_classes(make_corpus(spark, [])).isEmpty()
    assert jaccard.similarity_join(make_corpus(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    docs = sorted(sample(data_dir, "documents"), key=lambda doc: doc["doc_id"])
    result = queries.near_duplicates(spark, f"{data_dir}/sf0.01")
    assert to_multiset(result) == brute_force_jaccard(
        [doc["text"] for doc in docs], with_links=True
    )
