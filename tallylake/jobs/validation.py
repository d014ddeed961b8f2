"""Quarantine invalid rows with a rejection reason before they can fail a load."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, when

from tallylake.days import Day
from tallylake.lake import Lake
from tallylake.operators.constraints import get_rejected_rows, summary_rejection_reason
from tallylake.operators.drop_checks import validate_records
from tallylake.schemas import LINES, PURCHASE
from tallylake.sources.files import escape_glob

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The stored accepted and quarantined records. Their counts sum to ``records``."""

    accepted: DataFrame
    quarantined: DataFrame
    records: int
    accepted_records: int
    quarantined_records: int


def validate_csv_records(lines: DataFrame, output_path: str) -> ValidationResult:
    """Split ``lines`` into typed, accepted records and quarantined records.

    ``output_path`` must not exist. A single write creates the ``verdict=accepted`` and
    ``verdict=quarantined`` partitions, so each line is parsed once and lands in exactly one.
    """
    is_accepted = col("reason").isNull()
    counts = Observation()
    records = validate_records(lines).observe(
        counts,
        count("*").alias("records"),
        count_if(is_accepted).alias("accepted_records"),
        count("reason").alias("quarantined_records"),
    )
    labelled_df = records.withColumns(
        {
            "line": when(~is_accepted, col("line")),
            "verdict": when(is_accepted, "accepted").otherwise("quarantined"),
        }
    )
    labelled_df.write.partitionBy("verdict").parquet(output_path)
    log.info("Validated into %s: %s", output_path, counts.get)

    stored_df = lines.sparkSession.read.schema(labelled_df.schema).parquet(
        escape_glob(output_path)
    )
    accepted_df = stored_df.filter(col("verdict") == "accepted")
    quarantined_df = stored_df.filter(col("verdict") == "quarantined")
    return ValidationResult(
        accepted_df.select("object_key", "line_no", *PURCHASE.names, "ingestion_date"),
        quarantined_df.select(*LINES.names, "reason"),
        **counts.get,
    )


def check_gold(lake: Lake, gold_df: DataFrame, days: Collection[Day] = ()) -> DataFrame:
    """Store gold rows that violate the database constraints, by day, and return all stored rejects.

    Pass the validated ``days`` to clear their previous rejects when no violations remain.
    """
    reject_table = lake.rejects("constraints")
    reject_table.replace(get_rejected_rows(gold_df, summary_rejection_reason()), days)
    return reject_table.read()
