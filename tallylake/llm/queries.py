"""Queries that run each operator over a full table from a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tallylake.llm import (
    bit_slices,
    boilerplate,
    credentials,
    jaccard,
    lm_scores,
    packing,
    page_archive,
    pieces,
    pseudonyms,
    quality,
)
from tallylake.llm.shipping import tokenizer_path
from tallylake.sources.workspace import keep, new_scratch_path

log = logging.getLogger(__name__)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
KEY_SETTING = "spark.tallylake.pseudonyms.secret"
TRIAL_KEY = "trial key, known to everyone"
QUERY_EVERY = 50


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    cleaned = boilerplate.remove_boilerplate(read(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_lines")


BOILERPLATE_REMOVAL_SQL = r"""
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM split)
), widespread AS (
    SELECT bare, true AS goes FROM (SELECT DISTINCT bare, source FROM lines WHERE bare <> '')
    GROUP BY bare HAVING count(*) >= 5
), cleaned AS (
    SELECT doc_id, count(goes) AS removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS text
    FROM lines LEFT JOIN widespread USING (bare) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(removed, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def scan_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the strong matches.

    A strong span covers the whole match: for an assignment, from its name to the end of its value.
    """
    docs = read(spark, folder, "documents")
    strong_kinds = [rule.name for rule in credentials.STRONG_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return credentials.find_credentials(docs, whole_matches=True).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(filter_spans(*strong_kinds)))
        .cast("long")
        .alias("n_linked"),
    )


def assess_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and whether it passes its language's thresholds."""
    assessed = quality.assess(
        read(spark, folder, "documents"), read(spark, folder, "labels")
    )
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assessed.select(
        "doc_id", *signal_cols, "base_failed", "kept", "failed_rules"
    )


def pseudonymize_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize personal numbers, dates and addresses in every document.

    The key is read from ``spark.tallylake.pseudonyms.secret``. If that is unset, a public trial key
    is used, so anyone could reverse the pseudonyms.
    """
    key = spark.conf.get(KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        log.warning("These pseudonyms protect nobody until %s is set", KEY_SETTING)
    return pseudonyms.pseudonymize(
        read(spark, folder, "documents").select("doc_id", "text"), key
    )


def encode_sentencepiece(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text as SentencePiece ids and report whether it round-trips."""
    docs = read(spark, folder, "documents")
    encoded = pieces.encode(docs, tokenizer_path(PIECE_MODEL), verify=True)
    return encoded.withColumn("n_tokens", array_size("ids").cast("long"))


def page_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, then read back an inventory."""
    archive_path = new_scratch_path(spark, "warc")
    page_archive.archive_pages(read(spark, folder, "pages"), archive_path)
    return page_archive.build_inventory(spark, archive_path)


PAGE_ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS first
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN first IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       first AS refers_to, true AS intact
FROM referring
"""


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five other vectors by inner product for every fiftieth vector."""
    vectors = keep(bit_slices.quantize(read(spark, folder, "embeddings")), "vectors")
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return bit_slices.search(bit_slices.build_index(vectors), queries, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(query.vector, other.vector)]), 0)
               AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scores QUALIFY rank <= 5
"""


def build_packing_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of every document chunk when packed into 2,048-token sequences."""
    docs = read(spark, folder, "documents")
    chunks = packing.tokenize_and_split(docs, tokenizer_path(WORD_TOKENIZER))
    chunks = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack(chunks, packing.estimate_num_shards(docs))


def score_cross_entropy_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by its in-domain cross-entropy minus its full-corpus cross-entropy.

    The in-domain model is trained on documents labelled high-quality and non-toxic.
    """
    good_labels = read(spark, folder, "labels").filter("quality = 1 AND toxic = 0")
    return lm_scores.score_documents(read(spark, folder, "documents"), good_labels)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's class and link count at 80% Jaccard similarity of 5-word shingles."""
    return jaccard.similarity_join(read(spark, folder, "documents"))
