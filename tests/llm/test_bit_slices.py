import math
import random

import pytest

from tallylake.llm.bit_slices import build_index, quantize, search
from tests.llm.support import with_colliding_columns
from tests.support import to_multiset


def run_search(spark, rows, k=5, rows_per_block=70, queries_per_block=40):
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = quantize(with_colliding_columns(embeddings))
    return to_multiset(
        search(build_index(vectors, rows_per_block), vectors, k, queries_per_block)
    )


def brute_force_search(rows, k=5):
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    results = []
    for query_id, query in vectors.items():
        scores = [
            (-sum(map(math.prod, zip(query, candidate))), n)
            for n, candidate in vectors.items()
        ]
        top_k = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        results += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    return to_multiset(results)


@pytest.mark.parametrize("spread", [0.004, 1.0, 3e6])
def test_search_is_exact_with_ties_and_large_values(spark, spread):
    rng = random.Random(10)
    rows = [
        (n - 50, [rng.uniform(-spread, spread) for _ in range(7)]) for n in range(200)
    ]
    assert run_search(spark, rows) == brute_force_search(rows)


def test_search_is_exact_with_many_duplicate_vectors(spark):
    rng = random.Random(11)
    rows = [
        (n, [rng.gauss(0, 1) if n % 3 else 2.0 for _ in range(4)]) for n in range(150)
    ]
    assert run_search(spark, rows, k=3, rows_per_block=20) == brute_force_search(
        rows, k=3
    )


def test_skips_invalid_vectors_and_zero_pads_short_vectors(spark):
    valid = [(1, [1.0, 2.0]), (2, [-1.0]), (3, []), (4, [0.0, 0.0, 5.0])]
    invalid = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (9, [1e30]),
        (None, [1.0]),
    ]
    duplicates = [(1, [1.0, 2.0]), (2, [3.0])]
    assert run_search(
        spark, valid + invalid + duplicates, 5, 1, 1
    ) == brute_force_search(valid)


def test_returns_no_neighbors_for_empty_table_or_single_vector(spark):
    assert not run_search(spark, []) and not run_search(spark, [(1, [1.0])])
