"""Queries for customer contact details and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators import contacts
from tallylake.operators.linking import link_by_email
from tallylake.operators.matching import find_duplicate_customers
from tallylake.operators.rankings import get_top_groups
from tallylake.operators.silver import to_silver
from tallylake.plans import sql_parts as sql
from tallylake.sources.tables import read_table


def contact_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each customer's name and email, with validity dates."""
    return contacts.build_contact_history(read_table(spark, sf_dir, "purchases"))


CONTACT_HISTORY_SQL = """
WITH daily AS (
    SELECT customer_id, ingestion_date, concat_ws(' ', first_name, last_name) AS full_name, email
    FROM purchases WHERE customer_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, ingestion_date
        ORDER BY arrived_at DESC, full_name, email NULLS FIRST)
), changes AS (
    FROM daily WINDOW in_order AS (PARTITION BY customer_id ORDER BY ingestion_date)
    QUALIFY full_name IS DISTINCT FROM lag(full_name) OVER in_order
         OR email IS DISTINCT FROM lag(email) OVER in_order
)
SELECT customer_id, (row_number() OVER in_order)::INT AS version, full_name, email,
       ingestion_date AS valid_from, lead(ingestion_date) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY customer_id ORDER BY ingestion_date)"""


def stale_contacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List customers whose email in the summary differs from their most recently used email."""
    summary = read_table(spark, sf_dir, "customer_summary")
    return contacts.find_outdated_emails(
        read_table(spark, sf_dir, "purchases"), summary
    )


STALE_CONTACTS_SQL = f"""
SELECT customer_id, email AS stored_email, latest_email, seen_at
FROM customer_summary JOIN (
    SELECT customer_id, {sql.NORMALIZED_EMAIL} AS latest_email, arrived_at AS seen_at
    FROM purchases WHERE latest_email <> ''
    QUALIFY 1 = row_number() OVER (PARTITION BY customer_id ORDER BY arrived_at DESC, latest_email)
) USING (customer_id)
WHERE {sql.NORMALIZED_EMAIL} IS DISTINCT FROM latest_email"""


def linked_customer_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group customer IDs into connected components by shared email, to report household spend."""
    return link_by_email(read_table(spark, sf_dir, "purchases"))


LINKED_CUSTOMER_IDS_SQL = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, {sql.NORMALIZED_EMAIL} AS address
    FROM purchases WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM uses a JOIN uses b USING (address) WHERE contains(address, '@')
), reached AS (
    SELECT DISTINCT customer_id, customer_id AS member FROM uses
    UNION
    SELECT reached.customer_id, other FROM reached JOIN links ON member = links.customer_id
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY 1"""


def top_five_households(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five households (customer IDs linked by shared emails) by spend."""
    purchases = read_table(spark, sf_dir, "purchases")
    return get_top_groups(to_silver(purchases), link_by_email(purchases))


TOP_FIVE_HOUSEHOLDS_SQL = f"""
SELECT group_id, group_size, {sql.total("amount_aud")} AS total_spent_aud
FROM ({sql.USD_PURCHASES}) JOIN ({LINKED_CUSTOMER_IDS_SQL}) USING (customer_id)
GROUP BY ALL ORDER BY total_spent_aud DESC NULLS LAST, group_id LIMIT 5"""


def similar_customer_matching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find likely duplicate customer records in the summary."""
    return find_duplicate_customers(read_table(spark, sf_dir, "customer_summary"))
