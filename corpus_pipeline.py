"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. Its result
is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor only
requires recomputing the current stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallylake import build_session
from tallylake.llm import boilerplate, credentials, jaccard, packing, quality
from tallylake.llm.frames import unique_column_name
from tallylake.llm.queries import WORD_TOKENIZER, read
from tallylake.llm.shipping import tokenizer_path
from tallylake.sources.workspace import keep

# Packing runs last, when executor heaps have grown, so its workers get half the default cache.
WORD_CACHE_BYTES = packing.CACHE_BYTES // 2


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds calibrated on ``labels``.

    Null and empty texts are dropped, as is any text under 50 words.
    """
    return quality.drop_low_quality(docs, read(spark, sf_dir, "labels"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, and drop documents left empty as a result.

    A syndicated article is kept in its first document, since it would otherwise be lost entirely.
    Texts that were already null or blank pass through.
    """
    count_col = unique_column_name(docs, "n_removed_lines")
    cleaned_df = boilerplate.remove_boilerplate(
        docs, spare_originals=True, count_as=count_col
    )
    is_emptied = (col(count_col) > 0) & ~col("text").rlike(r"\S")
    return _recompute_n_chars(cleaned_df.filter(~is_emptied).drop(count_col))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder. No documents are dropped."""
    return _recompute_n_chars(credentials.redact_credentials(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence."""
    chunks_df = packing.tokenize_and_split(
        docs, tokenizer_path(WORD_TOKENIZER), cache_bytes=WORD_CACHE_BYTES
    )
    return packing.pack(chunks_df, packing.estimate_num_shards(docs))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_credentials),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.tables)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
