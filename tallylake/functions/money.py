"""Deterministic money arithmetic, independent of row order and partitioning.

Amounts arrive as doubles. Summing doubles could change totals by a cent between runs, so each
amount is rounded to six decimal places and summed exactly, and only the sum is rounded to cents.
Ties round away from zero. NaN and infinite amounts are treated as null, as are amounts of 10^16 or
more, which overflow the money type. A total that overflows its column is null.

Spark casts a double to a decimal via its string representation and sums high-precision decimals as
objects; together these cost more than the rest of an aggregation. Amounts are therefore summed as
two integers, whole units and micros (millionths), and only the few with ambiguous rounding use the
slow decimal cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, rint, when

from tallylake.schemas import EXACT_AMOUNT, MONEY, TOTAL_LIMIT

# Below this amount, a double is within 1e-9 of the decimal it represents.
_PRECISION_LIMIT = 1e7


def is_finite(amount: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), null for null."""
    return F.abs(amount) < float("inf")


def split_amount(amount: Column, limit: float = TOTAL_LIMIT) -> tuple[Column, Column]:
    """Split an amount into whole units and micros. Both are null unless ``abs(amount) < limit``."""
    in_range = F.abs(amount) < float(limit)
    units = amount.cast("long")
    raw_micros = (amount - units) * 1e6
    rounded_micros = rint(raw_micros)
    is_unambiguous = (F.abs(amount) < _PRECISION_LIMIT) & (
        F.abs(raw_micros - rounded_micros) < 0.49
    )
    exact_micros = ((amount.cast(EXACT_AMOUNT) - units) * 1_000_000).cast("long")
    micros = when(is_unambiguous, rounded_micros.cast("long")).otherwise(exact_micros)
    return when(in_range, units), when(in_range, micros)


def combine_amount_parts(units: Column, micros: Column) -> Column:
    """Combine the parts from ``split_amount``, or their sums, into a decimal."""
    return units + micros * expr("0.000001BD")


def to_exact_amount(amount: Column) -> Column:
    """Convert an amount to six decimal places, or null if it is non-finite or out of range."""
    return combine_amount_parts(*split_amount(amount))


def sum_exact(amount: Column, times: Column | None = None) -> Column:
    """Sum amounts at six decimal places, returning null if there are no valid amounts.

    If given, ``times`` is the weight that each amount is multiplied by.
    """
    parts = split_amount(amount)
    return combine_amount_parts(
        *[F.sum(part if times is None else part * times) for part in parts]
    )


def round_to_cents(exact_amount: Column) -> Column:
    """Round a decimal to cents, returning null on overflow."""
    return exact_amount.try_cast(MONEY)


def as_money(amount: Column) -> Column:
    """Round an amount to cents. Rounding to six decimal places first makes 1.005 round to 1.01."""
    return round_to_cents(to_exact_amount(amount))


def sum_money(amount: Column) -> Column:
    """Sum amounts and round to cents, returning null if there are no valid amounts."""
    return round_to_cents(sum_exact(amount))


def cents_or_zero(total: Column) -> Column:
    """Round a total to cents, replacing a null input with 0.00.

    Pass the unrounded total so that an overflow yields null rather than zero.
    """
    return round_to_cents(coalesce(total, lit(0)))
