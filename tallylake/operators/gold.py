"""Silver to gold: daily totals and purchase date ranges per customer, name and email.

This is a single aggregation with map-side combining, so even a hot key with a third of all
purchases shuffles only one row per task and day.

A *subtotal* is a total that has not yet been rounded to cents. Subtotals sum exactly, which lets a
stream aggregate a day incrementally over any number of batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, try_sum, when

from tallylake.days import DAY_PARTITION_COLUMNS, to_partition_columns
from tallylake.functions.money import (
    as_money,
    is_finite,
    combine_amount_parts,
    split_amount,
)
from tallylake.operators.silver import with_full_name
from tallylake.schemas import COUNTED_GOLD, CUSTOMER, MONEY, OVERSIZED, TOTAL_LIMIT

GOLD_KEY = (*DAY_PARTITION_COLUMNS, *CUSTOMER.names)
# Amounts this large or larger have no exact 64-bit integer part and are only summed as doubles.
_OVERFLOW_THRESHOLD = 9e18


def to_subtotals(
    silver: DataFrame, group_cols: Sequence[str] = tuple(CUSTOMER.names)
) -> DataFrame:
    """Convert each purchase to a single-purchase subtotal."""
    amount = col("amount_aud")
    units, millionths = split_amount(amount, _OVERFLOW_THRESHOLD)
    amount_cols = {
        "units": units,
        "millionths": millionths,
        "rough": when(is_finite(amount), amount),
    }
    return silver.withColumns(amount_cols).selectExpr(
        "ingestion_date",
        *group_cols,
        *amount_cols,
        "purchase_date AS first_purchase_date",
        "purchase_date AS last_purchase_date",
        "1L AS purchase_count",
    )


def aggregate_subtotals(
    subtotals: DataFrame, group_cols: Sequence[str] = tuple(CUSTOMER.names)
) -> DataFrame:
    """Aggregate subtotals by ingestion date and ``group_cols``."""
    return subtotals.groupBy("ingestion_date", *group_cols).agg(
        try_sum("units").alias("units"),
        F.sum("millionths").alias("millionths"),
        F.sum("rough").alias("rough"),
        F.min("first_purchase_date").alias("first_purchase_date"),
        F.max("last_purchase_date").alias("last_purchase_date"),
        F.sum("purchase_count").alias("purchase_count"),
    )


def subtotal_amount() -> Column:
    """Return a subtotal's amount to six decimal places."""
    return combine_amount_parts(col("units"), col("millionths"))


def with_total(subtotals: DataFrame) -> DataFrame:
    """Add ``total_spent_aud`` rounded to cents, or ``oversized_total`` where it overflows."""
    rounded_total = when(
        F.abs("rough") < 2 * TOTAL_LIMIT, subtotal_amount().try_cast(MONEY)
    )
    oversized = when(isnull("total_spent_aud"), col("rough"))
    return subtotals.withColumn("total_spent_aud", rounded_total).withColumn(
        "oversized_total", oversized
    )


def subtotals_to_gold(daily_subtotals: DataFrame) -> DataFrame:
    """Convert complete daily subtotals to gold rows, rounded to cents, with year, month and day."""
    totals = with_total(daily_subtotals).select("*", *to_partition_columns())
    return totals.selectExpr(*COUNTED_GOLD.names, *OVERSIZED.names)


def to_gold(silver: DataFrame) -> DataFrame:
    """Aggregate silver to gold, with ``purchase_count``. Null ids and emails are grouped too."""
    return subtotals_to_gold(aggregate_subtotals(to_subtotals(with_full_name(silver))))


def total_in_cents(gold: DataFrame) -> Column:
    """Return the total rounded to cents, whatever its type in ``gold``, or null on overflow."""
    total = col("total_spent_aud")
    if gold.schema["total_spent_aud"].dataType == MONEY:
        return total
    return as_money(when(F.abs(total) < TOTAL_LIMIT, total))
