"""The columns of every layer. Nothing is ever inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Money as it is reported, and as it is added up before the one rounding to cents.
MONEY = DecimalType(18, 2)
EXACT_AMOUNT = DecimalType(28, 6)
MONEY_SUM = DecimalType(28, 2)

# Limits of the relational tables: characters of a name or email, and the least total too large.
MAX_TEXT_LENGTH = 255
TOTAL_LIMIT = 10**16


def columns(*parts: StructType, **more: DataType) -> StructType:
    """The columns of ``parts`` followed by ``more``."""
    inherited = [field for part in parts for field in part.fields]
    return StructType(
        inherited + [StructField(name, kind) for name, kind in more.items()]
    )


def sql_name(column: str) -> str:
    """A column's name as it must be written in SQL."""
    return "`" + column.replace("`", "``") + "`"


def _customer_totals_schema(total: DataType) -> StructType:
    return columns(
        CUSTOMER,
        total_spent_aud=total,
        first_purchase_date=DateType(),
        last_purchase_date=DateType(),
    )


DAY = columns(year=IntegerType(), month=IntegerType(), day=IntegerType())
CUSTOMER = columns(customer_id=LongType(), full_name=StringType(), email=StringType())

# The fields of a dropped CSV record, in file order.
PURCHASE = columns(
    customer_id=LongType(),
    first_name=StringType(),
    last_name=StringType(),
    email=StringType(),
    purchase_id=LongType(),
    purchase_date=DateType(),
    amount=DoubleType(),
    currency=StringType(),
)
BRONZE = columns(PURCHASE, ingestion_date=DateType(), arrived_at=TimestampNTZType())
LINES = columns(object_key=StringType(), line_no=LongType(), line=StringType())
SILVER = columns(
    PURCHASE, amount_aud=DoubleType(), full_name=StringType(), ingestion_date=DateType()
)

TOTALS = _customer_totals_schema(MONEY)
GOLD = columns(TOTALS, DAY)
COUNTED_GOLD = columns(GOLD, purchase_count=LongType())
UNROUNDED_GOLD = columns(_customer_totals_schema(DoubleType()), DAY)
# A total beyond ``MONEY`` is null, and stands unrounded in this column instead.
OVERSIZED = columns(oversized_total=DoubleType())
STAGED = columns(GOLD, columns(reason=StringType()), OVERSIZED)
STAGING_TABLE = columns(TOTALS, load_date=TimestampNTZType())
SUMMARY = columns(TOTALS, updated_at=TimestampNTZType())

# What the stored summary keeps per customer; ``operators.balances`` explains it.
BALANCE = columns(
    contact=columns(DAY, full_name=StringType(), email=StringType()),
    known_total=MONEY_SUM,
    null_totals=LongType(),
    earliest_date=DateType(),
    null_first_dates=LongType(),
    latest_date=DateType(),
    null_last_dates=LongType(),
)
STORED_SUMMARY = columns(
    columns(customer_id=LongType()), BALANCE, updated_at=TimestampNTZType()
)
# What the merge with that number, run at ``updated_at``, adds to a customer's balance.
SUMMARY_DELTA = columns(STORED_SUMMARY, merge=LongType())

_S3_ENTITY = columns(
    bucket=columns(name=StringType()), object=columns(key=StringType(), size=LongType())
)
NOTIFICATION = columns(
    event_id=LongType(),
    event_time=TimestampNTZType(),
    records=ArrayType(columns(s3=_S3_ENTITY)),
)
RATES = columns(
    currency=StringType(), valid_from=DateType(), conversion_rate=DoubleType()
)

# The tables of a lake's export, by name.
TABLES = {
    "purchases": BRONZE,
    "bronze_lines": LINES,
    "arrival_events": NOTIFICATION,
    "silver_purchases": SILVER,
    "gold_days": UNROUNDED_GOLD,
    "summary_staging": STAGING_TABLE,
    "customer_summary": SUMMARY,
    "conversion_rates": RATES,
    "merged_gold": UNROUNDED_GOLD,
    "stored_summary": SUMMARY,
}
