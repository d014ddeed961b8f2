import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, explode, lit, rand, when

from tallylake.llm import quality, queries
from tallylake.llm.signals import COUNTS, compute_signals
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    preserves_colliding_columns,
    make_corpus,
    generate_text,
    sample,
    with_colliding_columns,
    split_words,
)
from tests.support import to_multiset

BASE_COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def generate_synthetic_counts(spark, size, seed):
    """Generate labelled signal counts for good and bad documents.

    The two classes have overlapping symbol counts, which are ten times higher for 'code'.
    """
    doc_id = col("id")
    lang = (
        when(doc_id % 1000 == 3, "rare")
        .when(doc_id % 2 == 0, "code")
        .otherwise("prose")
    )
    is_good = doc_id % 5 > 1
    symbol_count = (rand(seed) * 100 + when(is_good, 0).otherwise(80)) * (
        10 - 9 * (doc_id % 2)
    )
    counts = dict.fromkeys(COUNTS, lit(0)) | {
        "n_words": lit(1000),
        "n_symbols": symbol_count.cast("long"),
    }
    columns = {"doc_id": doc_id, "lang": lang, "quality": is_good.cast("int")}
    return spark.range(size).withColumns(columns | counts)


def test_counts_match_python_reference(spark):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(["a ", "b ", "é|", "\n", " \n", "\r"], k=40))
        for _ in range(300)
    ]
    texts += EDGE_CASE_TEXTS
    signals_df = compute_signals(
        with_colliding_columns(make_corpus(spark, texts)).withColumn(
            "n_words", lit("?")
        )
    )
    assert to_multiset(signals_df.select(BASE_COUNT_COLUMNS)) == to_multiset(
        (doc_id, *compute_base_counts(text)) for doc_id, text in enumerate(texts)
    )
    assert preserves_colliding_columns(signals_df)


def test_binomial_bounds_are_exact():
    expected = sum(
        math.comb(40, count) * 0.1**count * 0.9 ** (40 - count) for count in range(4)
    )
    assert quality.binomial_tail(3, 40, 0.1) == pytest.approx(expected)
    assert quality.upper_bound(0, 59, 0.05) == pytest.approx(1 - 0.05 ** (1 / 59))
    assert quality.binomial_tail(49_000, 1_000_000, 0.05) == pytest.approx(
        2.1e-6, rel=0.05
    )


def test_false_rejection_bound_holds_per_stratum_on_unseen_documents(spark):
    labelled_df = generate_synthetic_counts(spark, 8000, seed=1)
    thresholds = quality.calibrate(labelled_df, labelled_df, false_rejection=0.03)
    assert set(thresholds.own) == {"code", "prose"} and not thresholds.pooled.cutoffs
    assert (
        thresholds.own["code"].cutoffs["symbols"]
        > 5 * thresholds.own["prose"].cutoffs["symbols"]
    )
    assert all(stratum.bound <= 0.03 for stratum in thresholds.own.values())

    unseen_df = quality.apply_thresholds(
        generate_synthetic_counts(spark, 40_000, seed=200), thresholds
    )
    rates_df = unseen_df.groupBy("lang", "quality").agg(avg((~col("kept")).cast("int")))
    rejection_rates = {(lang, label): rate for lang, label, rate in rates_df.collect()}
    assert max(rejection_rates[lang, 1] for lang in ("code", "prose", "rare")) <= 0.03
    assert min(rejection_rates[lang, 0] for lang in ("code", "prose")) > 0.7


def test_holdout_rejects_cutoffs_exceeding_false_rejection_limit(spark):
    labelled_df = generate_synthetic_counts(spark, 8000, seed=1).filter(
        "quality = 0 OR doc_id < 2000"
    )
    strict, lenient = (
        quality.calibrate(labelled_df, labelled_df, false_rejection=rate)
        for rate in (0.03, 0.4)
    )
    assert (
        lenient.own["prose"].cutoffs["symbols"] < strict.own["prose"].cutoffs["symbols"]
    )
    assert strict.own["prose"].bound <= 0.03 < lenient.own["prose"].bound <= 0.4


def test_only_base_rules_apply_without_labels(spark, either_join):
    repeated_text = f"{generate_text(1, 25)} " * 2
    valid_texts = [
        generate_text(2, 50),
        "# " + "$$ ".join(generate_text(3, 60).split()),
        repeated_text + generate_text(4, 50),
    ]
    texts = [
        *valid_texts,
        valid_texts[0],
        generate_text(2, 49),
        repeated_text + generate_text(4, 49),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_corpus(
        spark, texts, ids=[None] * len(texts), langs=[None] * len(texts)
    )
    result_df = quality.drop_low_quality(
        with_colliding_columns(docs_df), create_labels_df(spark, [(None, 0), (1, None)])
    )
    assert to_multiset(result_df.select("text")) == to_multiset(
        (text,) for text in [*valid_texts, valid_texts[0]]
    )
    assert preserves_colliding_columns(result_df)


def test_duplicate_labels_and_rows_do_not_inflate_sample_size(spark):
    labelled_df = generate_synthetic_counts(spark, 40, seed=1).withColumn(
        "copy", explode(lit([0] * 50))
    )
    thresholds = quality.calibrate(labelled_df, labelled_df)
    assert (
        not thresholds.own
        and not thresholds.pooled.cutoffs
        and thresholds.pooled.held_out < 25
    )


def test_empty_table(spark):
    assert quality.assess(make_corpus(spark, []), create_labels_df(spark, [])).isEmpty()


def test_query_keeps_good_documents_and_rejects_bad_ones(spark, data_dir):
    rows = queries.assess_quality(spark, f"{data_dir}/sf0.01").collect()
    docs = sample(data_dir, "documents")
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        (doc["doc_id"], *compute_base_counts(doc["text"])) for doc in docs
    )
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    predictions = {row.doc_id: row.kept for row in rows if not row.base_failed}
    labels = [
        label for label in sample(data_dir, "labels") if label["doc_id"] in predictions
    ]
    correct_count = sum(
        predictions[label["doc_id"]] == label["quality"] for label in labels
    )
    assert correct_count > 0.98 * len(labels)
