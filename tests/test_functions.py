"""Test column expressions against plain Python reference results."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import unquote_plus

from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StringType

from tallylake.functions import money as money_functions
from tallylake.functions.object_keys import parse_key_date, form_decode
from tallylake.functions.text import fold_case_and_accents, normalize_email
from tallylake.schemas import columns
from tests.support import date, create_df, money


def create_single_column_df(spark, data_type, values):
    return create_df(spark, columns(value=data_type), [(value,) for value in values])


def apply_column_function(spark, function, data_type, values):
    result_df = create_single_column_df(spark, data_type, values).select(
        function(col("value"))
    )
    return [row[0] for row in result_df.collect()]


def round_to_six_decimals(amount):
    return Decimal(repr(amount)).quantize(Decimal("0.000001"), ROUND_HALF_UP)


def generate_amounts_near_ties(count=4000):
    rng = random.Random(5)
    for _ in range(count):
        integer_part = rng.randrange(10 ** rng.randrange(13))
        tie = float(f"{rng.choice('+-')}{integer_part}.{rng.randrange(10**6):06d}5")
        yield from (tie, math.nextafter(tie, 0), math.nextafter(tie, 2 * tie))
        yield round(tie, 2) * 1.461


def test_amounts_round_to_six_places_from_their_decimal_representation(spark):
    amounts = [
        *generate_amounts_near_ties(),
        0.0,
        -0.0,
        5e-7,
        -5e-7,
        0.9999995,
        1e-300,
        9_999_999.9999995,
    ]
    rounded = apply_column_function(
        spark, money_functions.to_exact_amount, DoubleType(), amounts
    )
    assert rounded == list(map(round_to_six_decimals, amounts))


def test_sum_is_exact_regardless_of_partitioning(spark):
    amounts = list(generate_amounts_near_ties())
    df = create_single_column_df(
        spark, DoubleType(), [*amounts, None, math.nan, math.inf, -math.inf]
    )
    sum_expr = money_functions.sum_exact(col("value"))
    totals = {
        df.repartition(num_partitions).agg(sum_expr).first()[0]
        for num_partitions in (1, 7)
    }
    assert totals == {sum(map(round_to_six_decimals, amounts))}


def test_sum_supports_full_decimal_precision(spark):
    df = create_single_column_df(spark, DoubleType(), [9e12] * 1000 + [0.004, 0.001])
    total = df.agg(money_functions.sum_money(col("value"))).first()[0]
    assert total == Decimal("9000000000000000.01")


def test_cents_round_half_away_from_zero(spark):
    amounts = [1.005, -1.005, 1.0049994, 1.0049995, math.nan, -math.inf, None]
    expected = [*map(money, ("1.01", "-1.01", "1.00", "1.01")), None, None, None]
    assert (
        apply_column_function(spark, money_functions.as_money, DoubleType(), amounts)
        == expected
    )


def test_keys_are_decoded_once_and_malformed_escapes_are_preserved(spark):
    keys = ["a+b%2Bc", "k%C3%B6p", "100%", "%zz%4", "%2541"]
    keys += ["%%41", "%F0%9F%8C%BF", "ö+", "%FF", ""]
    assert apply_column_function(spark, form_decode, StringType(), keys) == list(
        map(unquote_plus, keys)
    )


def test_key_date_is_parsed_only_for_csv_files_in_valid_date_directories(spark):
    expected_dates = {
        "bronze/2024/03/01/a.csv": date(1),
        "x/y/2024/2/29/a b.csv": date(29, 2),
        "bronze/2023/2/29/a.csv": None,
        "bronze/2024/04/31/a.csv": None,
        "bronze/2024/003/01/a.csv": None,
        "bronze/2024/03/01/a.CSV": None,
        "bronze/2024/03/01/a.csv\n": None,
        "bronze/2024/03/01/b/a.csv": None,
    }
    assert apply_column_function(
        spark, parse_key_date, StringType(), expected_dates
    ) == list(expected_dates.values())


# The names and addresses below are fictional.
def test_normalize_email_only_trims_spaces_and_lowercases_ascii(spark):
    emails = [" Ada@Mail.TEST ", "ÉVA@mail.test", "\tA@b", None]
    expected = ["ada@mail.test", "Éva@mail.test", "\ta@b", None]
    assert (
        apply_column_function(spark, normalize_email, StringType(), emails) == expected
    )


def test_folding_ignores_case_accents_and_unicode_form(spark):
    assert set(
        apply_column_function(
            spark, fold_case_and_accents, StringType(), ["ZOE", "Zoë", "Zoë"]
        )
    ) == {"zoe"}
