"""Parse object keys (file paths within a store) and decode them from event notifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    url_decode,
    when,
)

# Data files are in a /YYYY/M/D/ folder, optionally zero-padded, and end in lowercase ".csv".
# The pattern rejects as many invalid dates as possible, as a failed cast costs an exception per row.
_YEAR = "(?!0000)[0-9]{4}"
_INVALID_MONTH_DAY = "0?2/3[01]/|(?:0?[469]|11)/31/"
_MONTH = "(?:0?[1-9]|1[0-2])"
_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
DATED_CSV_PATTERN = rf"/({_YEAR}/(?!{_INVALID_MONTH_DAY}){_MONTH}/{_DAY})/[^/]+\.csv"


def is_csv(key: Column) -> Column:
    """Check whether the key has a ``.csv`` extension (case-sensitive)."""
    return key.endswith(".csv")


def parse_key_date(key: Column, tail: str = "") -> Column:
    """Parse the date from a data file's key. Return null for other objects and invalid dates.

    ``tail`` is a regex for any suffix allowed after the file name.
    """
    date_path = get(regexp_extract_all(key, lit(rf"{DATED_CSV_PATTERN}{tail}\z"), 1), 0)
    return replace(date_path, lit("/"), lit("-")).try_cast("date")


def percent_decode(text: Column) -> Column:
    """Decode well-formed percent escapes, preserving plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def form_decode(text: Column) -> Column:
    """Decode form-encoded text: ``+`` becomes a space, and malformed escapes are preserved."""
    decoded = url_decode(regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"))
    return when(text.contains("%"), decoded).otherwise(
        replace(text, lit("+"), lit(" "))
    )


def extract_notification_bucket() -> Column:
    """Return the bucket from a notification's first record, or null if absent."""
    return get("records", 0)["s3"]["bucket"]["name"]


def extract_notification_key() -> Column:
    """Return the decoded object key from a notification's first record, or null if absent."""
    return form_decode(get("records", 0)["s3"]["object"]["key"])
