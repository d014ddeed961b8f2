"""Synthetic shop data with learnable purchase patterns and some edge-case rows.

Repeat customers buy about once a week, mostly at weekends. All other customers buy only once.
"""

import datetime as dt
import random

from tests.support import date, purchase_row, summary_row

START_DATE = date(1, 1)
NUM_DAYS = 150
NUM_CUSTOMERS = 400
EDGE_CASE_OVERRIDES = [
    {},
    {"customer_id": None},
    {"amount": None},
    {"amount": float("nan")},
    {"amount": float("inf")},
    {"amount": 0.0},
    {"amount": -20.0},
    {"currency": "usd"},
    {"purchase_date": None},
]
# (total spend, days since last purchase, tenure in days) for five customer segments.
CUSTOMER_PROFILES = [
    (5, 400, 0),
    (5, 2, 0),
    (300, 30, 40),
    (9000, 2, 900),
    (9000, 400, 900),
]


def _generate_purchases(rng):
    for customer_id in range(NUM_CUSTOMERS):
        mean_amount = rng.uniform(10, 60)
        single_purchase_offset = rng.randrange(NUM_DAYS)
        for day_offset in range(NUM_DAYS):
            day = START_DATE + dt.timedelta(day_offset)
            probability = 0.4 if day.weekday() >= 5 else 0.05
            if (
                (rng.random() < probability)
                if customer_id % 2
                else (day_offset == single_purchase_offset)
            ):
                amount = round(mean_amount * rng.uniform(0.7, 1.3), 2)
                yield purchase_row(
                    customer_id, amount, purchase_date=day, ingestion_date=day
                )


def _generate_customer_summary(rng, customer_id):
    total, recency_days, tenure_days = (
        round(mean * rng.uniform(0.7, 1.3)) for mean in rng.choice(CUSTOMER_PROFILES)
    )
    last_date = START_DATE - dt.timedelta(recency_days)
    first_date = last_date - dt.timedelta(tenure_days)
    return summary_row(
        customer_id,
        str(total),
        first_purchase_date=first_date,
        last_purchase_date=last_date,
    )


def generate_shop_tables(seed=2):
    """Return input rows for the estimates and models, keyed by table name."""
    rng = random.Random(seed)
    purchases = list(_generate_purchases(rng))
    edge_case_rows = [
        rng.choice(purchases) | overrides for overrides in EDGE_CASE_OVERRIDES * 10
    ]
    outlier_row = purchases[5] | {"amount": purchases[5]["amount"] * 100}
    customers = [
        _generate_customer_summary(rng, customer_id)
        for customer_id in range(NUM_CUSTOMERS)
    ]
    incomplete_rows = [summary_row(-1, None), summary_row(-2, last_purchase_date=None)]
    reversed_dates_row = summary_row(
        -3, "-5", first_purchase_date=date(9), last_purchase_date=START_DATE
    )
    return {
        "purchases": [*purchases, *edge_case_rows, outlier_row],
        "customer_summary": [*customers, *incomplete_rows, reversed_dates_row],
    }
