import corpus_pipeline
from tallylake.llm.queries import WORD_TOKENIZER
from tallylake.llm.shipping import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_colliding_columns,
)
from tests.llm.test_packing import expected_pieces
from tests.support import to_multiset

BANNER = "We use cookies."
# Fake credential for testing.
TOKEN = "token=made-up-for-the-test"


def export_corpus(spark, corpus_dir, docs, labels):
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_gives_expected_output_and_preserves_clean_documents(
    spark, tmp_path
):
    clean = {i: generate_text(i, 60) for i in range(160)}
    low_quality = {
        200 + i: generate_text(200 + i, 60).replace(" ", "### ") for i in range(20)
    }
    banner_doc_bodies = {300 + i: generate_text(300 + i, 60) for i in range(6)}
    syndicated = dict.fromkeys(range(400, 406), generate_text(400, 60))
    near_duplicates = {500: clean[0] + " indeed"}
    with_credentials = {600: f"{generate_text(600, 60)} {TOKEN}"}
    texts = (
        clean
        | low_quality
        | {n: f"{BANNER}\n{text}" for n, text in banner_doc_bodies.items()}
    )
    texts |= (
        syndicated
        | near_duplicates
        | with_credentials
        | dict(enumerate(EDGE_CASE_TEXTS, 700))
    )
    ids = [*texts, 1]
    docs = make_corpus(
        spark, [texts[n] for n in ids], ids, [f"site{n % 7}" for n in ids]
    )
    docs = with_colliding_columns(docs.selectExpr("*", "'mine' AS n_removed_lines"))
    corpus_dir = export_corpus(
        spark,
        tmp_path,
        docs,
        [(n, 1) for n in clean] + [(n, 0) for n in list(low_quality)[:10]],
    )

    def exclude_ids(texts_by_id, excluded_ids):
        return {n: text for n, text in texts_by_id.items() if n not in excluded_ids}

    filtered = exclude_ids(texts, [*low_quality, *range(700, 800)])
    stripped = exclude_ids(filtered | banner_doc_bodies, range(401, 406))
    deduplicated = exclude_ids(stripped, near_duplicates)
    redacted = deduplicated | {600: f"{generate_text(600, 60)} token=[SECRET]"}
    columns = docs.columns
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, [filtered, stripped, deduplicated, redacted]
    ):
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        assert docs.columns == columns
        assert {row.doc_id: row.text for row in docs.collect()} == expected
        assert all(row.n_chars == len(row.text) for row in docs.collect())

    packed = corpus_pipeline.pack_sequences(spark, docs, corpus_dir).collect()
    expected = expected_pieces(tokenizer_path(WORD_TOKENIZER), redacted.items(), 2048)
    assert to_multiset(row[:5] for row in packed) == to_multiset(expected)


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, export_corpus(spark, tmp_path, make_corpus(spark, []), [])
    ).isEmpty()
