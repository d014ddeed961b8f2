"""Test data builders and helpers for order-insensitive row comparison."""

import datetime as dt
import math
import uuid
from collections import Counter
from decimal import Decimal
from pathlib import Path
from urllib.parse import quote_plus

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallylake import Day
from tallylake.schemas import TABLES, UNROUNDED_GOLD
from tallylake.sources.day_table import DayTable


def date(day, month=3, year=2024):
    return dt.date(year, month, day)


def march_dates(*days):
    return [Day(2024, 3, day) for day in days]


def money(text):
    return Decimal(str(text)).quantize(Decimal("0.01"))


def create_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. Missing columns are set to null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


# All names and addresses in these builders, and in the tests that use them, are fictional.
def purchase_row(customer_id=1, amount=10.0, day=1, **changes):
    return {
        "customer_id": customer_id,
        "first_name": "Ada",
        "last_name": "Quill",
        "email": "ada@mail.test",
        "purchase_id": 1,
        "purchase_date": date(day),
        "amount": amount,
        "currency": "USD",
        "ingestion_date": date(day),
        "arrived_at": dt.datetime(2024, 3, day, 12),
    } | changes


def gold_row(customer_id=1, total=10.0, day=1, **changes):
    return {
        "customer_id": customer_id,
        "full_name": "Ada Quill",
        "email": "ada@mail.test",
        "total_spent_aud": total,
        "first_purchase_date": date(day),
        "last_purchase_date": date(day),
        "year": 2024,
        "month": 3,
        "day": day,
    } | changes


def summary_row(customer_id=1, total="10", **changes):
    summary_fields = {
        "total_spent_aud": total and money(total),
        "updated_at": dt.datetime(2024, 1, 1),
    }
    return gold_row(customer_id) | summary_fields | changes


def s3_event_row(event_id, key, bucket="drops.test", encode=True):
    s3_object = {"key": quote_plus(key, safe="/") if key and encode else key, "size": 1}
    return {
        "event_id": event_id,
        "event_time": dt.datetime(2024, 3, 1) + dt.timedelta(minutes=event_id),
        "records": [{"s3": {"bucket": {"name": bucket}, "object": s3_object}}],
    }


def csv_line(customer_id=1, amount="10", day=1, currency="USD"):
    return f"{customer_id},Ada,Quill,ada@mail.test,1,{date(day)},{amount},{currency}"


def make_line_rows(key, *lines):
    return [(key, line_number, line) for line_number, line in enumerate(lines, 1)]


def create_gold_df(spark, *rows):
    return create_df(spark, UNROUNDED_GOLD, rows)


def write_stream_input(source_dir, schema, *rows):
    """Write the rows to a new Parquet file in a streaming source directory."""
    Path(source_dir).mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(schema, rows),
        Path(source_dir, f"{uuid.uuid4().hex}.parquet"),
    )


def get_customer_totals(df):
    """Return total spend by customer ID, asserting that each customer has one row."""
    rows = df.select("customer_id", "total_spent_aud").collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def fail_once(monkeypatch, target, name, when=lambda *args: True, after=False):
    """Patch a function to raise ``OSError`` on the first call that matches ``when``.

    If ``after`` is true, the original function runs before the error is raised.
    """
    original = getattr(target, name)

    def inject_failure(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        monkeypatch.setattr(target, name, original)
        if after:
            original(*args, **kwargs)
        raise OSError("the storage went away")

    monkeypatch.setattr(target, name, inject_failure)


def fail_during_partition_swap(monkeypatch):
    """Fail the next partition overwrite after deleting old rows but before writing new ones."""
    original = DayTable._replace

    def delete_then_fail(table, df, days, grouped):
        monkeypatch.setattr(DayTable, "_replace", original)
        original(table, df.limit(0), days, grouped)
        raise OSError("the storage went away")

    monkeypatch.setattr(DayTable, "_replace", delete_then_fail)


def list_data_files(path):
    """Return the relative paths of all Parquet files under ``path``.

    Spark generates new file names on every write, so the paths can be used to detect rewrites.
    """
    root_dir = Path(str(path).removeprefix("file:"))
    data_files = {
        str(file.relative_to(root_dir)) for file in root_dir.rglob("*.parquet")
    }
    assert data_files
    return data_files


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.14g}")
    return value


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset in which NaNs compare equal."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def export_tables(output_dir, tables):
    """Write every table to ``output_dir`` as Parquet. Tables not in ``tables`` are left empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def connect_duckdb(tables_dir):
    """Return a DuckDB connection with a view for each table in ``tables_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'")
    return connection


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
