"""Track changes to customer names and emails. The summary keeps only the first values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct, trim

from tallylake.functions.text import full_name, normalize_email
from tallylake.functions.times import newest_first


def build_contact_history(purchases: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's name and email, versioned by ingestion date.

    Each day uses the contact details of its last row to arrive. Rows are aggregated by day first,
    so a window partition holds at most one row per calendar day, even for a walk-in account.
    """
    contact = struct(full_name().alias("full_name"), "email").alias("contact")
    latest = F.min(struct(newest_first(col("arrived_at")).alias("age"), contact))
    customer_window = Window.partitionBy("customer_id").orderBy("ingestion_date")
    return (
        purchases.filter(col("customer_id").isNotNull())
        .groupBy("customer_id", "ingestion_date")
        .agg(latest["contact"].alias("contact"))
        .withColumn("previous", lag("contact").over(customer_window))
        .filter(~col("contact").eqNullSafe(col("previous")))
        .select(
            "customer_id",
            row_number().over(customer_window).alias("version"),
            "contact.*",
            col("ingestion_date").alias("valid_from"),
            lead("ingestion_date").over(customer_window).alias("valid_to"),
        )
    )


def find_outdated_emails(purchases: DataFrame, summary: DataFrame) -> DataFrame:
    """Return customers whose email in the summary differs from their most recently used one.

    Purchases are first hash-aggregated to each address's latest use, so only those rows are sorted.
    """
    email = normalize_email(col("email"))
    email_usage = struct(
        newest_first(col("arrived_at")).alias("age"),
        email.alias("latest_email"),
        col("arrived_at").alias("seen_at"),
    )
    latest_emails = (
        purchases.filter(trim("email") != "")
        .groupBy("customer_id", "email")
        .agg(F.max("arrived_at").alias("arrived_at"))
        .groupBy("customer_id")
        .agg(F.min(email_usage).alias("last"))
        .select("customer_id", "last.latest_email", "last.seen_at")
    )
    return (
        summary.join(latest_emails, "customer_id")
        .filter(~email.eqNullSafe(col("latest_email")))
        .select(
            "customer_id", col("email").alias("stored_email"), "latest_email", "seen_at"
        )
    )
