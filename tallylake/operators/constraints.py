"""Validate gold rows against the constraints of the relational tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, struct, when

from tallylake.operators.gold import total_in_cents
from tallylake.schemas import GOLD, MAX_TEXT_LENGTH, TOTAL_LIMIT, TOTALS

_OVERSIZED_CONDITION = (
    f"abs(total_spent_aud) >= {TOTAL_LIMIT} AND abs(total_spent_aud) < double('inf')"
)

# Rejection reasons mapped to their SQL conditions, in evaluation order.
_COLUMN_REJECTION_RULES = {
    "name_too_long": f"length(full_name) > {MAX_TEXT_LENGTH}",
    "email_too_long": f"length(email) > {MAX_TEXT_LENGTH}",
    "total_too_large": "oversized_total IS NOT NULL",
}
_SUMMARY_REJECTION_RULES = {
    "no_customer": "customer_id IS NULL",
    **_COLUMN_REJECTION_RULES,
}


def _first_violation(rules: Mapping[str, str]) -> Column:
    cases = [f"WHEN {condition} THEN '{reason}'" for reason, condition in rules.items()]
    return expr(f"CASE {' '.join(cases)} END")


def column_rejection_reason() -> Column:
    """Return the first column constraint that a row violates, or null if it is valid."""
    return _first_violation(_COLUMN_REJECTION_RULES)


def summary_rejection_reason() -> Column:
    """Return why the summary rejects a row, or null. Unlike staging, it requires a customer id."""
    return _first_violation(_SUMMARY_REJECTION_RULES)


def _with_oversized_total(gold: DataFrame) -> DataFrame:
    """Derive ``oversized_total`` from the total if missing. Gold built by this library has it."""
    if "oversized_total" in gold.columns:
        return gold
    return gold.selectExpr(
        "*",
        f"if({_OVERSIZED_CONDITION}, double(total_spent_aud), NULL) oversized_total",
    )


def get_rejected_rows(gold: DataFrame, fault: Column) -> DataFrame:
    """Return the rows where ``fault`` is not null, unchanged, with its value as ``reason``."""
    return (
        _with_oversized_total(gold)
        .withColumn("reason", fault)
        .filter("reason IS NOT NULL")
    )


def with_rejection_reason(gold: DataFrame) -> DataFrame:
    """Round totals to cents and add a ``reason`` to rows that violate the summary's constraints.

    A total that overflows the money type moves to ``oversized_total``.
    """
    validation_cols = {
        "reason": summary_rejection_reason(),
        "total_spent_aud": total_in_cents(gold),
    }
    return _with_oversized_total(gold).withColumns(validation_cols)


def get_accepted_rows(gold: DataFrame, fault: Column) -> DataFrame:
    """Return the rows where ``fault`` is null, with totals rounded to cents."""
    accepted = _with_oversized_total(gold).filter(fault.isNull())
    return accepted.withColumn("total_spent_aud", total_in_cents(gold)).selectExpr(
        *GOLD.names
    )


def diff_published_summary(stored: DataFrame, published: DataFrame) -> DataFrame:
    """Return the changes that sync the ``published`` summary with ``stored``, as ``stored`` rows.

    ``action`` is 'insert', 'update' or 'delete', or 'rejected' with a ``reason`` if the stored row
    violates a column constraint. Customers that differ only in ``updated_at`` are excluded.
    """
    values = struct(*TOTALS.names)
    validated = _with_oversized_total(stored).withColumns(
        {"reason": column_rejection_reason(), "new": values}
    )
    action = (
        when(isnotnull("reason"), "rejected")
        .when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .when(col("old") != col("new"), "update")
    )
    return (
        validated.join(
            published.select("customer_id", values.alias("old")), "customer_id", "full"
        )
        .select(*stored.columns, action.alias("action"), "reason")
        .dropna(subset="action")
    )
