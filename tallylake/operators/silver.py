"""Bronze to silver: filter to one currency, convert to AUD, and add full name and ingestion date.

Each step can be used with ``DataFrame.transform``, needs no shuffle, and supports streaming.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_date

from tallylake.days import Day
from tallylake.functions.text import full_name


@dataclass(frozen=True)
class Conversion:
    """The source currency to keep and its exchange rate, in AUD per unit."""

    currency: str
    rate: float


USD_TO_AUD = Conversion("USD", 1.5)


def filter_by_currency(
    purchases: DataFrame, currency: str = USD_TO_AUD.currency
) -> DataFrame:
    """Keep exact matches on ``currency``. Case or whitespace variants and nulls are dropped."""
    return purchases.filter(col("currency") == currency)


def with_amount_aud(purchases: DataFrame, rate: float = USD_TO_AUD.rate) -> DataFrame:
    """Add the unrounded amount in AUD."""
    return purchases.withColumn("amount_aud", col("amount") * rate)


def with_full_name(purchases: DataFrame) -> DataFrame:
    """Add or overwrite ``full_name``, derived from the first and last name."""
    return purchases.withColumn("full_name", full_name())


def with_ingestion_date(purchases: DataFrame, day: Day) -> DataFrame:
    """Set ``ingestion_date`` to ``day`` for all rows."""
    return purchases.withColumn("ingestion_date", make_date(*map(lit, Day.of(day))))


def to_silver(
    purchases: DataFrame, conversion: Conversion = USD_TO_AUD, day: Day | None = None
) -> DataFrame:
    """Apply all silver transformations. Without ``day``, ``ingestion_date`` is left unchanged."""
    converted_df = with_amount_aud(
        filter_by_currency(purchases, conversion.currency), conversion.rate
    )
    enriched_df = with_full_name(converted_df)
    return enriched_df if day is None else with_ingestion_date(enriched_df, day)


def sample_latest_day(silver: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows from the latest ingestion day to preview a load."""
    latest_date = silver.agg(F.max("ingestion_date")).scalar()
    return silver.filter(col("ingestion_date") == latest_date).limit(num_rows)
