"""Data quality checks for the gold, staging and summary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    equal_null,
    format_string,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from tallylake.days import DAY_PARTITION_COLUMNS
from tallylake.functions.money import cents_or_zero, round_to_cents
from tallylake.operators.constraints import (
    get_accepted_rows,
    summary_rejection_reason,
    with_rejection_reason,
)
from tallylake.operators.gold import GOLD_KEY
from tallylake.operators.skew import join_lookup_table, with_group_value
from tallylake.schemas import MONEY_SUM
from tallylake.sources.workspace import keep


def check_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row with a table's counts of key violations, null values and reversed dates."""
    first_date = col("first_purchase_date")
    last_date = col("last_purchase_date")
    has_id = col("customer_id").isNotNull()
    counts = {
        "row_count": F.count("*"),
        "null_ids": count_if(~has_id),
        "repeated_ids": (count_if(has_id) > 1).cast("long"),
        "null_totals": count_if(col("total_spent_aud").isNull()),
        "null_dates": count_if(first_date.isNull() | last_date.isNull()),
        "reversed_dates": count_if(first_date > last_date),
    }
    is_key_valid = (col("null_ids") == 0) & (col("repeated_ids") == 0)
    return (
        df.groupBy("customer_id")
        .agg(*[count.alias(label) for label, count in counts.items()])
        .agg(*[coalesce(F.sum(label), lit(0)).alias(label) for label in counts])
        .select(
            lit(table_name).alias("table_name"), *counts, is_key_valid.alias("key_ok")
        )
    )


def find_missing_days(gold: DataFrame) -> DataFrame:
    """Return the date ranges missing from gold between its first and last valid partition dates.

    The window runs over one row per calendar day.
    """
    date = format_string("%04d-%d-%d", *DAY_PARTITION_COLUMNS).try_cast("date")
    next_date = lead("date").over(Window.orderBy("date"))
    return (
        gold.select(*DAY_PARTITION_COLUMNS)
        .filter(col("year").between(1, 9999))
        .distinct()
        .select(date.alias("date"))
        .select(
            date_add("date", 1).alias("gap_start"),
            date_sub(next_date, 1).alias("gap_end"),
            (datediff(next_date, "date") - 1).alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )


def deduplicate_gold_rows(gold: DataFrame) -> DataFrame:
    """Return distinct gold rows with a ``copies`` count, materialized independently of ``gold``.

    ``conflicting`` flags rows that have the same day and customer as a different row.
    """
    distinct_df = keep(
        gold.groupBy(*gold.columns).agg(F.count("*").alias("copies")), "distinct-gold"
    )
    keyed_df = distinct_df.withColumn("key", struct(*GOLD_KEY))
    row_struct = struct(*gold.columns)
    version_counts = with_group_value(
        keyed_df, ["key"], "versions", F.sum, lit(1), spread=row_struct
    )
    return version_counts.select(
        *distinct_df.columns, (col("versions") > 1).alias("conflicting")
    )


def compute_overcounted_spend(gold: DataFrame) -> DataFrame:
    """Compute how much duplicate ``gold`` rows from reruns inflate each customer's merged total."""
    duplicate_count = col("count") - 1
    return (
        with_rejection_reason(gold.groupBy(*gold.columns).count())
        .filter(isnull("reason") & (duplicate_count > 0))
        .groupBy("customer_id")
        .agg(
            F.sum(duplicate_count).alias("extra_rows"),
            cents_or_zero(F.sum(col("total_spent_aud") * duplicate_count)).alias(
                "overcount_aud"
            ),
        )
    )


def find_null_totals(gold: DataFrame, summary: DataFrame) -> DataFrame:
    """Return customers whose total is null after merging accepted ``gold``, with known spend."""
    total = col("total_spent_aud")
    inputs = gold.select("customer_id", total, lit(False).alias("already_null")).union(
        summary.select("customer_id", total, total.isNull())
    )
    return (
        inputs.groupBy("customer_id")
        .agg(
            count_if(total.isNull()).alias("null_inputs"),
            round_to_cents(F.sum(total)).alias("known_total"),
            bool_or("already_null").alias("already_null"),
        )
        .filter(col("null_inputs") > 0)
    )


def find_summary_drift(gold: DataFrame, summary: DataFrame) -> DataFrame:
    """Return customers that are 'missing', 'extra' or 'changed' in ``summary`` relative to gold.

    Each is assigned a suspect day: the one among their days with the highest share of drifted
    customers, since a day that was modified or merged twice affects all its customers. Gold is
    pre-aggregated to one row per customer and day, so high-volume accounts don't skew the joins.
    """
    compared_cols = {
        "total": "total_spent_aud",
        "first_date": "first_purchase_date",
        "last_date": "last_purchase_date",
    }
    agg_exprs = [
        when(F.count(name) == F.count("*"), agg_func(name)).alias(name)
        for name, agg_func in zip(compared_cols.values(), (F.sum, F.min, F.max))
    ]
    customer_days = (
        get_accepted_rows(gold, summary_rejection_reason())
        .groupBy("customer_id", *DAY_PARTITION_COLUMNS)
        .agg(*agg_exprs)
    )
    customer_days = keep(customer_days, "customer-days")
    sides = {
        "stored": summary,
        "gold": customer_days.groupBy("customer_id").agg(*agg_exprs),
    }
    stored_df, expected_df = (
        df.withColumn("total_spent_aud", col("total_spent_aud").cast(MONEY_SUM)).select(
            "customer_id", struct(*compared_cols.values()).alias(side)
        )
        for side, df in sides.items()
    )
    drift_type = (
        when(isnull("stored"), "missing")
        .when(isnull("gold"), "extra")
        .otherwise("changed")
    )
    output_cols = [
        col(side)[compared_cols[name]].alias(f"{side}_{name}")
        for name in compared_cols
        for side in sides
    ]
    drifted_customers = keep(
        stored_df.join(expected_df, "customer_id", "full")
        .filter(~equal_null("stored", "gold"))
        .select("customer_id", drift_type.alias("kind"), *output_cols)
        .withColumn("stored_total", round_to_cents(col("stored_total"))),
        "drifting-customers",
    )

    customer_days = customer_days.join(
        drifted_customers.select("customer_id", "kind"), "customer_id", "left"
    )
    drift_rates = customer_days.groupBy(*DAY_PARTITION_COLUMNS).agg(
        (F.count("kind") / F.count("*")).alias("share")
    )
    max_drift_day = F.min(struct(-col("share"), *DAY_PARTITION_COLUMNS, "share"))
    suspect_days = (
        join_lookup_table(
            customer_days.dropna(subset="kind"),
            keep(drift_rates, "shares"),
            DAY_PARTITION_COLUMNS,
            col("customer_id"),
        )
        .groupBy("customer_id")
        .agg(
            *[
                max_drift_day[name].alias(f"suspect_{name}")
                for name in (*DAY_PARTITION_COLUMNS, "share")
            ]
        )
    )
    return drifted_customers.join(suspect_days, "customer_id", "left")
