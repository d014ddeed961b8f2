"""DuckDB SQL fragments shared by the queries' ``..._SQL`` statements."""

from __future__ import annotations

PURCHASE_COLUMNS = "customer_id, first_name, last_name, email, purchase_id, purchase_date, amount, currency"
WITHIN_LENGTH_LIMITS = "length(full_name) <= 255 AND coalesce(length(email), 0) <= 255"
IS_ACCEPTED = f"customer_id IS NOT NULL AND {WITHIN_LENGTH_LIMITS}"
DAY_COLUMNS = (
    "year(ingestion_date)::INT AS year, month(ingestion_date)::INT AS month, "
    "day(ingestion_date)::INT AS day"
)
KEY_DATE = r"""TRY_CAST(replace(regexp_extract(
    object_key, '/([0-9]{4}/[0-9]{1,2}/[0-9]{1,2})/[^/]+\.csv$', 1), '/', '-') AS DATE)"""
NOTIFICATION_OBJECT_KEY = "url_decode(replace(records[1].s3.object.key, '+', ' '))"
IS_RECORD = "line_no > 1 AND trim(line, ' ') <> ''"


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases only the ASCII letters in ``text``."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


NORMALIZED_EMAIL = ascii_lower("trim(email, ' ')")


def to_exact_amount(amount: str) -> str:
    """Return SQL that casts ``amount`` to DECIMAL(28, 6), mapping non-finite values to null."""
    return f"CASE WHEN isfinite({amount}) THEN CAST({amount} AS DECIMAL(28, 6)) END"


def round_to_cents(value: str) -> str:
    """Return SQL that rounds ``value`` to two decimal places."""
    return f"CAST(round({value}, 2) AS DECIMAL(18, 2))"


def total(amount: str, condition: str = "true") -> str:
    """Return SQL that sums the finite amounts matching ``condition`` and rounds to cents."""
    return round_to_cents(f"sum({to_exact_amount(amount)}) FILTER ({condition})")


def coalesce_zero(value: str) -> str:
    """Return SQL that rounds ``value`` to cents, replacing null with 0.00."""
    return round_to_cents(f"coalesce({value}, 0)")


def null_propagating_agg(agg_func: str, column: str, over_clause: str = "") -> str:
    """Return SQL for an aggregate that is null if any input is null."""
    all_non_null = f"count({column}) {over_clause} = count(*) {over_clause}"
    return f"CASE WHEN {all_non_null} THEN {agg_func}({column}) {over_clause} END"


def _cast_field(position: int, pattern: str, sql_type: str) -> str:
    field = f"fields[{position}]"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN TRY_CAST({field} AS {sql_type}) END"


# Typed purchase columns parsed from a string list column named ``fields``.
TYPED_FIELDS = f"""
{_cast_field(1, "[+-]?[0-9]+", "BIGINT")} AS customer_id,
fields[2] AS first_name, fields[3] AS last_name, fields[4] AS email,
{_cast_field(5, "[+-]?[0-9]+", "BIGINT")} AS purchase_id,
{_cast_field(6, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")} AS purchase_date,
{_cast_field(7, "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)|NaN", "DOUBLE")} AS amount,
fields[8] AS currency"""
# Parsed lines from all objects. ``ingestion_date`` is null unless the object is a data file.
PARSED_LINES = f"""
SELECT *, {KEY_DATE} AS ingestion_date, {TYPED_FIELDS}
FROM (
    SELECT *, [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
               FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM bronze_lines
)"""
RECORDS = f"{PARSED_LINES} WHERE {IS_RECORD}"
DATA_RECORDS = f"SELECT * FROM ({RECORDS}) WHERE ingestion_date IS NOT NULL"
GOLD_IN_CENTS = f"""
SELECT * REPLACE ({round_to_cents(to_exact_amount("total_spent_aud"))} AS total_spent_aud) FROM gold_days"""
ACCEPTED_GOLD = f"SELECT * FROM ({GOLD_IN_CENTS}) WHERE {IS_ACCEPTED}"


def build_silver_sql(bronze_sql: str, currency: str = "USD", rate: float = 1.5) -> str:
    """Build a query that transforms bronze rows into silver."""
    return f"""
SELECT *, amount * {rate}::DOUBLE AS amount_aud, concat_ws(' ', first_name, last_name) AS full_name
FROM ({bronze_sql}) WHERE currency = '{currency}'"""


USD_PURCHASES = build_silver_sql("FROM purchases")


def build_gold_sql(silver_sql: str, *extra_aggs: str) -> str:
    """Build a query that aggregates silver rows into gold, including any ``extra_aggs``."""
    return f"""
SELECT customer_id, concat_ws(' ', first_name, last_name) AS full_name, email,
       {total("amount_aud")} AS total_spent_aud,
       min(purchase_date) AS first_purchase_date, max(purchase_date) AS last_purchase_date,
       {", ".join([DAY_COLUMNS, *extra_aggs])}
FROM ({silver_sql}) GROUP BY ALL"""


def build_summary_sql(gold_sql: str, opening: bool = False) -> str:
    """Build the summary query over gold rows, including ``customer_summary`` if ``opening``."""
    order_by = "ORDER BY year NULLS FIRST, month, day, full_name NULLS FIRST, email NULLS FIRST"
    return f"""
SELECT customer_id, first(full_name {order_by}) AS full_name, first(email {order_by}) AS email,
       {round_to_cents(null_propagating_agg("sum", "total_spent_aud"))} AS total_spent_aud,
       {null_propagating_agg("min", "first_purchase_date")} AS first_purchase_date,
       {null_propagating_agg("max", "last_purchase_date")} AS last_purchase_date
FROM (
    SELECT * FROM ({gold_sql}) WHERE ({IS_ACCEPTED}) IS NOT FALSE
    {"UNION ALL BY NAME FROM customer_summary" if opening else ""}
) GROUP BY customer_id"""


def build_top_five_sql(summary_sql: str) -> str:
    """Build a query that selects the top five customers by spend from summary rows."""
    return f"""
SELECT customer_id, full_name, email, total_spent_aud FROM ({summary_sql})
ORDER BY total_spent_aud DESC NULLS LAST, customer_id LIMIT 5"""
