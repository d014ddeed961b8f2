import random
from collections import defaultdict

from tallylake.llm.boilerplate import remove_boilerplate
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    preserves_colliding_columns,
    make_corpus,
    has_no_python_udfs,
    with_colliding_columns,
)
from tests.support import to_multiset


def run_remove_boilerplate(docs, **options):
    return to_multiset(
        remove_boilerplate(docs, **options).select("doc_id", "text", "n_removed_lines")
    )


def test_threshold_counts_distinct_sites_not_occurrences(spark, either_join):
    texts = [
        "Accept\nmenu\nfirst\n\nAccept",
        "  Accept\r\nsecond\n",
        "Accept",
        "menu",
        "menu",
    ]
    docs = make_corpus(spark, texts, sources=["a", "b", "c", "a", "a"])
    assert run_remove_boilerplate(docs, min_sites=3) == to_multiset(
        [
            (0, "menu\nfirst\n", 2),
            (1, "second\n", 1),
            (2, "", 1),
            (3, "menu", 0),
            (4, "menu", 0),
        ]
    )


def test_spare_originals_keeps_original_article_but_removes_banners(spark):
    texts = ["Ad\nstory", "Ad\nstory", "story", "story", "Ad\nown words"]
    docs = make_corpus(
        spark, texts, ids=[7, 3, None, 9, 1], sources=["a", "b", "c", "d", "e"]
    )
    assert run_remove_boilerplate(
        docs, min_sites=3, spare_originals=True
    ) == to_multiset(
        [(1, "own words", 1), (3, "story", 1), (7, "", 2), (9, "", 1), (None, "", 1)]
    )


def test_low_precision_sketches_give_exact_results_near_threshold(spark):
    rng = random.Random(5)
    lines_by_site = defaultdict(list)
    for num_sites in [3, 40, *range(190, 211), 400]:
        for site in rng.sample(range(400), num_sites):
            lines_by_site[site].append(num_sites)
    texts = ["\n".join(map(str, lines_by_site[site])) for site in range(400)]
    docs = make_corpus(spark, texts, sources=[*map(str, range(400))])
    remaining_lines = {
        line
        for _, text, _ in run_remove_boilerplate(docs, min_sites=200, precision=7)
        for line in text.split()
    }
    assert remaining_lines == set(map(str, [3, 40, *range(190, 200)]))


def test_null_sites_count_as_one_site_and_duplicate_rows_are_preserved(
    spark, either_join
):
    docs = make_corpus(
        spark, ["x\ny", "x\ny", "x\nz", "y"], [1, 1, 1, None], [None, None, None, "a"]
    )
    assert run_remove_boilerplate(docs, min_sites=2) == to_multiset(
        [(1, "x", 1), (1, "x", 1), (1, "x\nz", 0), (None, "", 1)]
    )


def test_preserves_edge_case_texts_and_extra_columns(spark):
    result = remove_boilerplate(
        with_colliding_columns(make_corpus(spark, EDGE_CASE_TEXTS))
    )
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        enumerate(EDGE_CASE_TEXTS)
    )
    assert preserves_colliding_columns(result) and has_no_python_udfs(result)


def test_removes_boilerplate_from_very_long_texts(spark):
    boilerplate = "\n".join(map(str, range(60_000)))
    docs = make_corpus(spark, [boilerplate, f"own\n{boilerplate}"], sources=["a", "b"])
    assert run_remove_boilerplate(docs, min_sites=2) == to_multiset(
        [(0, "", 60_000), (1, "own", 60_000)]
    )


def test_empty_table(spark):
    assert not run_remove_boilerplate(make_corpus(spark, []))
