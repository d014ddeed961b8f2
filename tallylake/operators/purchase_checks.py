"""Data quality checks for purchases, and reconciliation across the load's layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    dense_rank,
    expr,
    greatest,
    inline,
    lag,
    lead,
    length,
    lit,
    percentile,
    posexplode,
    sequence,
    struct,
    trim,
    trunc,
    weekday,
    when,
)
from pyspark.sql.types import StructField

from tallylake.functions.money import (
    to_exact_amount,
    sum_exact,
    is_finite,
    sum_money,
    cents_or_zero,
    round_to_cents,
)
from tallylake.functions.text import ascii_lower
from tallylake.functions.times import newest_first
from tallylake.operators.constraints import summary_rejection_reason
from tallylake.operators.gold import (
    aggregate_subtotals,
    to_subtotals,
    subtotal_amount,
    with_total,
)
from tallylake.operators.silver import (
    USD_TO_AUD,
    Conversion,
    with_amount_aud,
    with_full_name,
)
from tallylake.operators.skew import is_hot_key_candidate, with_group_median
from tallylake.schemas import CUSTOMER, PURCHASE


def _ingestion_month() -> Column:
    return trunc("ingestion_date", "month").alias("month")


def is_late() -> Column:
    """Return whether a row's file arrived after its ingestion partition date."""
    return col("arrived_at").cast("date") > col("ingestion_date")


def profile_columns(purchases: DataFrame) -> DataFrame:
    """Compute each purchase column's null count, distinct count and max string length per month.

    Values are unpivoted into one column per data type, so nothing is cast to string and SQL
    comparison semantics are preserved.
    """
    columns_by_type = {
        field.dataType: field.dataType.simpleString() for field in PURCHASE
    }

    def to_typed_struct(field: StructField) -> Column:
        values = {
            column: lit(None).cast(data_type)
            for data_type, column in columns_by_type.items()
        }
        values[columns_by_type[field.dataType]] = col(field.name)
        value_cols = [value.alias(column) for column, value in values.items()]
        return struct(lit(field.name).alias("column_name"), *value_cols)

    has_value = greatest(
        *[col(column).isNotNull() for column in columns_by_type.values()]
    )
    return (
        purchases.select(
            _ingestion_month(), inline(array(*map(to_typed_struct, PURCHASE)))
        )
        .groupBy("month", "column_name", *columns_by_type.values())
        .agg(count("*").alias("rows"))
        .groupBy("month", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(has_value, 0).otherwise(col("rows"))).alias("null_count"),
            count_if(has_value).alias("distinct_count"),
            F.max(length("string")).alias("max_length"),
        )
    )


def summarize_dropped_currencies(
    purchases: DataFrame, expected_currency: str = USD_TO_AUD.currency
) -> DataFrame:
    """Summarize dropped currencies by month, flagging misspellings of ``expected_currency``."""
    is_misspelled = ascii_lower(trim("currency")).eqNullSafe(expected_currency.lower())
    return (
        purchases.filter(
            col("currency").isNull() | (col("currency") != expected_currency)
        )
        .groupBy(_ingestion_month(), "currency")
        .agg(
            count("*").alias("dropped_rows"),
            count_distinct("customer_id").alias("customers"),
            sum_money(col("amount")).alias("total_amount"),
        )
        .withColumn(f"misspelt_{expected_currency.lower()}", is_misspelled)
    )


def bucket_arrival_delays(purchases: DataFrame) -> DataFrame:
    """Bucket each ingestion day's rows by the delay between purchase and arrival."""
    lag_days = datediff(col("arrived_at").cast("date"), "purchase_date")
    bucket = (
        when(lag_days.isNull(), "undated")
        .when(lag_days < 0, "future")
        .when(lag_days == 0, "same_day")
        .when(lag_days <= 7, "week")
        .when(lag_days <= 30, "month")
        .otherwise("older")
    )
    share = col("row_count") / F.sum("row_count").over(
        Window.partitionBy("ingestion_date")
    )
    return (
        purchases.groupBy("ingestion_date", bucket.alias("band"))
        .agg(count("*").alias("row_count"), F.max(lag_days).alias("max_lag"))
        .select("ingestion_date", "band", "row_count", share.alias("share"), "max_lag")
    )


def flag_volume_anomalies(
    purchases: DataFrame, lookback_weeks: int = 4, factor: float = 2
) -> DataFrame:
    """Compare each day's row count with that weekday's median over the prior ``lookback_weeks``.

    A day is 'missing' if it has no rows, and 'low' or 'high' if it deviates by more than ``factor``,
    e.g. after lost or duplicated files. The windows run over one row per calendar day.
    """
    date = col("ingestion_date")
    row_count = col("row_count")
    baseline = col("usual_rows")
    gap_end = coalesce(date_sub(lead(date).over(Window.orderBy(date)), 1), date)
    lookback_window = (
        Window.partitionBy(weekday(date)).orderBy(date).rowsBetween(-lookback_weeks, -1)
    )
    status = (
        when(row_count == 0, "missing")
        .when(coalesce(baseline, lit(0)) == 0, "unknown")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("ok")
    )
    return (
        purchases.groupBy(date)
        .count()
        .withColumn("until", gap_end)
        .select(
            "count", posexplode(sequence(date, "until")).alias("gap", "ingestion_date")
        )
        .selectExpr("ingestion_date", "if(gap = 0, count, 0) AS row_count")
        .withColumn("usual_rows", percentile(row_count, 0.5).over(lookback_window))
        .withColumn("status", status)
    )


def summarize_customer_refunds(silver: DataFrame) -> DataFrame:
    """Summarize sales, refunds and unmatched refunds for each customer who has refunds.

    A refund matches a sale of the same amount, and each sale is matched at most once. This needs
    only the sale and refund counts per amount, so rows are never paired.
    """
    amount = col("amount_aud")
    return (
        silver.filter(col("customer_id").isNotNull() & is_finite(amount))
        .groupBy("customer_id", F.abs(amount).alias("size"))
        .agg(count_if(amount > 0).alias("sales"), count_if(amount < 0).alias("refunds"))
        .groupBy("customer_id")
        .agg(
            F.sum("refunds").alias("refund_rows"),
            F.sum(expr("greatest(refunds - sales, 0)")).alias("unmatched_refunds"),
            round_to_cents(sum_exact(col("size"), times=col("sales"))).alias(
                "sales_aud"
            ),
            round_to_cents(sum_exact(col("size"), times=col("refunds"))).alias(
                "refunds_aud"
            ),
        )
        .filter("refund_rows > 0")
    )


def find_duplicate_purchase_ids(purchases: DataFrame) -> DataFrame:
    """Classify duplicate purchase ids as 'copy', 'changed' or 'clash' (multiple customers)."""
    purchases_with_id = purchases.filter(col("purchase_id").isNotNull())
    is_hot_key = is_hot_key_candidate(purchases_with_id, "purchase_id")
    duplicate_type = (
        when(col("customers") > 1, "clash")
        .when(col("versions") > 1, "changed")
        .otherwise("copy")
    )
    duplicates = _find_unskewed_duplicates(purchases_with_id.filter(~is_hot_key)).union(
        _find_hot_key_duplicates(purchases_with_id.filter(is_hot_key))
    )
    return duplicates.withColumn("kind", duplicate_type)


def _find_unskewed_duplicates(purchases: DataFrame) -> DataFrame:
    """Find duplicate ids in one shuffle and sort, making equal customers and versions adjacent."""
    customer_id = col("customer_id")
    detail_cols = [
        name for name in PURCHASE.names if name not in ("purchase_id", "customer_id")
    ]
    ordered_window = Window.partitionBy("purchase_id").orderBy(
        customer_id, *detail_cols
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_new_customer = customer_id.isNotNull() & ~customer_id.eqNullSafe(
        lag(customer_id).over(ordered_window)
    )
    return (
        purchases.withColumn("came_again", count("*").over(full_window) > 1)
        .filter("came_again")
        .withColumns(
            {
                "version": dense_rank().over(ordered_window),
                "is_new_customer": is_new_customer,
            }
        )
        .groupBy("purchase_id")
        .agg(
            count("*").alias("deliveries"),
            F.max("version").cast("long").alias("versions"),
            count_if("is_new_customer").alias("customers"),
            F.min("ingestion_date").alias("first_seen"),
            F.max("ingestion_date").alias("last_seen"),
        )
    )


def _find_hot_key_duplicates(purchases: DataFrame) -> DataFrame:
    """Find duplicate ids in three shuffles, so that no task receives all the rows of a hot key."""
    versions = purchases.groupBy(*PURCHASE.names).agg(
        count("*").alias("deliveries"),
        F.min("ingestion_date").alias("first_seen"),
        F.max("ingestion_date").alias("last_seen"),
    )
    return (
        versions.groupBy("purchase_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("versions"),
            count_distinct("customer_id").alias("customers"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .filter(col("deliveries") > 1)
    )


def compute_deduplicated_totals(silver: DataFrame) -> DataFrame:
    """Compute customer totals before and after deduplicating to each purchase's latest version.

    Ties on arrival time go to the smallest finite amount. Rows without a purchase id cannot be
    deduplicated and are all counted.
    """
    amount = when(is_finite(col("amount_aud")), col("amount_aud"))
    sort_key = struct(
        newest_first(col("arrived_at")).alias("age"),
        amount.isNull().alias("missing"),
        amount.alias("amount"),
    )
    purchases = (
        silver.filter(col("customer_id").isNotNull())
        .groupBy("customer_id", "purchase_id")
        .agg(
            count("*").alias("rows"),
            sum_exact(amount).alias("delivered"),
            to_exact_amount(F.min(sort_key)["amount"]).alias("latest"),
        )
    )
    has_id = col("purchase_id").isNotNull()
    deduplicated_amount = when(has_id, col("latest")).otherwise(col("delivered"))
    return purchases.groupBy("customer_id").agg(
        F.sum("rows").alias("delivered_rows"),
        F.sum(when(has_id, 1).otherwise(col("rows"))).alias("kept_rows"),
        round_to_cents(F.sum("delivered")).alias("delivered_total"),
        round_to_cents(F.sum(deduplicated_amount)).alias("kept_total"),
    )


def find_outlier_purchases(
    silver: DataFrame, factor: float = 20, min_purchases: int = 5
) -> DataFrame:
    """Return purchases above ``factor`` times the customer's median positive amount.

    Customers with fewer than ``min_purchases`` positive amounts have no baseline and are skipped.
    """
    amount = col("amount")
    output_cols = ["customer_id", "purchase_id", "ingestion_date", "amount"]
    sales = silver.filter(
        col("customer_id").isNotNull() & is_finite(amount) & (amount > 0)
    )
    return (
        with_group_median(sales.select(*output_cols), "customer_id", "amount")
        .filter(
            (col("group_rows") >= min_purchases) & (amount > factor * col("median"))
        )
        .select(*output_cols, col("median").alias("median_amount"))
    )


def reconcile_layers(
    purchases: DataFrame, conversion: Conversion = USD_TO_AUD
) -> DataFrame:
    """Reconcile daily row counts and totals across bronze, silver, gold and accepted summary input.

    Rows in other currencies are counted in the same scan, as one group per day with a null amount.
    """
    total = col("total_spent_aud")
    currency_matches = col("kept")
    purchase_count = col("purchase_count")
    is_rejected = currency_matches & summary_rejection_reason().isNotNull()
    flagged_purchases = (
        with_full_name(with_amount_aud(purchases, conversion.rate))
        .withColumn("kept", col("currency").eqNullSafe(conversion.currency))
        .withColumns(
            {
                name: when(currency_matches, col(name))
                for name in (*CUSTOMER.names, "amount_aud")
            }
        )
    )
    group_cols = ["kept", *CUSTOMER.names]
    return (
        with_total(
            aggregate_subtotals(to_subtotals(flagged_purchases, group_cols), group_cols)
        )
        .groupBy("ingestion_date")
        .agg(
            F.sum(purchase_count).alias("bronze_rows"),
            F.sum(purchase_count * currency_matches.cast("int")).alias("silver_rows"),
            count_if(currency_matches).alias("gold_rows"),
            count_if(is_rejected).alias("rejected_rows"),
            cents_or_zero(F.sum(when(total.isNotNull(), subtotal_amount()))).alias(
                "silver_total"
            ),
            cents_or_zero(F.sum(total)).alias("gold_total"),
            cents_or_zero(F.sum(when(~is_rejected, total))).alias("accepted_total"),
        )
    )
