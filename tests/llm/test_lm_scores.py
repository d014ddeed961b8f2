import math
import random
from collections import Counter
from statistics import mean

import pytest

from tallylake.llm import queries
from tallylake.llm.lm_scores import score_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    sample,
    with_colliding_columns,
    split_words,
)
from tests.support import get_physical_plan


def make_ids_df(spark, ids):
    return spark.createDataFrame([(doc_id,) for doc_id in ids], "doc_id long")


def brute_force_losses(texts, target_ids, prior, least_count=2):
    """Yield each text's token count and leave-one-out target and background losses."""
    doc_words = [split_words(text, lower_case=True) for text in texts]
    word_counts = Counter(word for doc in doc_words for word in doc)
    vocabulary = {word for word, count in word_counts.items() if count >= least_count}
    tokenized_docs = [
        [word if word in vocabulary else 1 for word in doc] + [0] * bool(doc)
        for doc in doc_words
    ]

    def compute_loss(tokens, training_docs, weight):
        unigrams = Counter(token for doc in training_docs for token in doc)
        bigrams = Counter(pair for doc in training_docs for pair in zip([0, *doc], doc))
        smoothed_total = weight * unigrams.total() + len(vocabulary) + 2
        return mean(
            math.log2(weight * unigrams[prev_token] + prior)
            - math.log2(
                weight * bigrams[prev_token, token]
                + prior * (weight * unigrams[token] + 1) / smoothed_total
            )
            for prev_token, token in zip([0, *tokens], tokens)
        )

    for doc_id, tokens in enumerate(tokenized_docs):
        background = [doc for i, doc in enumerate(tokenized_docs) if i != doc_id]
        target = [
            doc
            for i, doc in enumerate(tokenized_docs)
            if i != doc_id and i in target_ids
        ]
        target_ratio = sum(map(len, target)) / max(sum(map(len, background)), 1)
        losses = (
            (
                compute_loss(tokens, target, 1),
                compute_loss(tokens, background, target_ratio),
            )
            if tokens
            else (None, None)
        )
        yield len(tokens), *losses


def assert_scores(scores_df, expected):
    for row, values in zip(
        scores_df.orderBy("doc_id").collect(), expected, strict=True
    ):
        assert (row.n_tokens, row.target_loss, row.background_loss) == pytest.approx(
            values
        )
        assert row.score == (
            row.target_loss - row.background_loss if row.n_tokens else None
        )


@pytest.mark.parametrize(
    "sizes", [{}, {"chunk_bytes": 400, "tokens_per_bucket": 200, "broadcast_words": 10}]
)
def test_scores_match_brute_force_regardless_of_partitioning(spark, either_join, sizes):
    rng = random.Random(13)
    words = [f"W{i}" for i in range(300)]
    weights = [1 / rank for rank in range(1, 301)]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randint(1, 60))) for _ in range(50)
    ]
    texts += [texts[0], *EDGE_CASE_TEXTS]
    target_ids = range(0, len(texts), 3)
    docs = with_colliding_columns(make_corpus(spark, texts))
    scores_df = score_documents(
        docs, make_ids_df(spark, [*target_ids, 0, None, 999]), prior=5.0, **sizes
    )
    assert_scores(scores_df, brute_force_losses(texts, target_ids, 5.0))


@pytest.mark.parametrize("broadcast_words", [0, 1, 100])
def test_out_of_vocabulary_words_map_to_one_unknown_token(spark, broadcast_words):
    texts = ["a a a b c", "a b b c d", "a e"]
    docs = make_corpus(spark, texts)
    target_df = make_ids_df(spark, [0])
    scores_df = score_documents(
        docs, target_df, 3, prior=1.0, broadcast_words=broadcast_words
    )
    assert_scores(scores_df, brute_force_losses(texts, [0], 1.0, least_count=3))


def test_chunks_are_shuffled_once_for_counting_and_scoring(spark):
    scores_df = score_documents(
        make_corpus(spark, ["a b a", "b c"]), make_ids_df(spark, [0])
    )
    scores_df.collect()
    assert get_physical_plan(scores_df).count("ReusedExchange") == 2


def test_scores_are_zero_when_target_is_empty(spark):
    docs = make_corpus(spark, ["a b a", "a b a", "b"], ids=[1, 1, None])
    assert [
        row.score for row in score_documents(docs, make_ids_df(spark, [])).collect()
    ] == [0, 0, 0]


def test_empty_table(spark):
    assert score_documents(make_corpus(spark, []), make_ids_df(spark, [1])).isEmpty()


def test_held_out_documents_in_target_language_score_lowest(spark, data_dir):
    docs = queries.read(spark, f"{data_dir}/sf0.01", "documents")
    scores_df = score_documents(docs, docs.filter("lang = 'fr' AND doc_id % 2 = 0"))
    held_out = (
        scores_df.join(docs, "doc_id")
        .filter("doc_id % 2 = 1")
        .orderBy("score")
        .collect()
    )
    num_french = sum(row.lang == "fr" for row in held_out)
    assert sum(row.lang == "fr" for row in held_out[:num_french]) > 0.8 * num_french


def test_query_ranks_high_quality_documents_before_low_quality(spark, data_dir):
    rows = queries.score_cross_entropy_difference(spark, f"{data_dir}/sf0.1").collect()
    scores_by_doc = {row.doc_id: row.score for row in rows}
    labels = sample(data_dir, "labels", "sf0.1")
    positive_scores, negative_scores = (
        [
            scores_by_doc[label["doc_id"]]
            for label in labels
            if label["quality"] == quality
        ]
        for quality in (1, 0)
    )
    assert (
        mean(
            positive < negative
            for positive in positive_scores[::5]
            for negative in negative_scores
        )
        > 0.7
    )
