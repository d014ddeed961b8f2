"""Queries on the files in the drop folder and their S3 event notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.csv_fields import HEADER
from tallylake.jobs.validation import validate_csv_records
from tallylake.operators import drop_checks, routing
from tallylake.plans import sql_parts as sql
from tallylake.sources.line_archive import restore_drops
from tallylake.sources.tables import read_table
from tallylake.sources.workspace import new_scratch_path


def arrival_routing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each S3 notification to a run request, or mark it as skipped or invalid."""
    return routing.route_notices(read_table(spark, sf_dir, "arrival_events"))


ARRIVAL_ROUTING_SQL = f"""
WITH named AS (
    SELECT DISTINCT event_id, records[1].s3.bucket.name AS bucket, {sql.NOTIFICATION_OBJECT_KEY} AS object_key
    FROM arrival_events
), labelled AS (
    SELECT *, CASE WHEN object_key IS NULL OR bucket IS NULL THEN 'invalid'
                   WHEN NOT ends_with(object_key, '.csv') THEN 'skipped'
                   WHEN {sql.KEY_DATE} IS NULL THEN 'invalid' ELSE 'start' END AS status,
           CASE WHEN status = 'start' THEN {sql.KEY_DATE} END AS ingestion_date
    FROM named
)
SELECT event_id, status, object_key, {sql.DAY_COLUMNS},
       CASE WHEN status = 'start' THEN 's3://' || bucket || '/' || object_key END AS s3_path
FROM labelled"""


def arrival_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag CSV files with missing or duplicate notifications, and notifications with no file."""
    notifications = read_table(spark, sf_dir, "arrival_events")
    return routing.reconcile_notices(
        notifications, read_table(spark, sf_dir, "bronze_lines")
    )


ARRIVAL_RECONCILIATION_SQL = f"""
SELECT object_key, count(DISTINCT event_id) AS notices, min(event_time) AS first_notice,
       count(line_no) AS line_count,
       CASE WHEN line_count = 0 THEN 'no_file' WHEN notices = 0 THEN 'missed'
            WHEN notices > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM (
    SELECT {sql.NOTIFICATION_OBJECT_KEY} AS object_key, event_id, event_time FROM arrival_events
    UNION ALL BY NAME FROM bronze_lines
)
WHERE ends_with(object_key, '.csv') GROUP BY object_key"""


def bronze_csv_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the records from all CSV files, in all currencies, with their source object key."""
    return (
        restore_drops(read_table(spark, sf_dir, "bronze_lines"))
        .read()
        .drop("ingestion_date")
    )


BRONZE_CSV_READ_SQL = (
    f"SELECT object_key, {sql.PURCHASE_COLUMNS} FROM ({sql.DATA_RECORDS})"
)


def bronze_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each file's records before and after the currency filter."""
    return drop_checks.count_rows(read_table(spark, sf_dir, "bronze_lines"))


BRONZE_ROW_COUNTS_SQL = f"""
SELECT object_key, files.ingestion_date, count(line_no) AS rows_read,
       count(*) FILTER (currency = 'USD') AS rows_kept, rows_read - rows_kept AS rows_dropped
FROM (SELECT DISTINCT object_key, {sql.KEY_DATE} AS ingestion_date FROM bronze_lines) files
LEFT JOIN ({sql.RECORDS}) USING (object_key)
WHERE files.ingestion_date IS NOT NULL GROUP BY 1, 2"""


def bronze_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the CSV records into accepted and quarantined sets, and return the quarantined set."""
    lines = read_table(spark, sf_dir, "bronze_lines")
    return validate_csv_records(
        lines, new_scratch_path(spark, "validation")
    ).quarantined


BRONZE_VALIDATION_SQL = f"""
SELECT object_key, line_no, line,
       CASE WHEN ingestion_date IS NULL THEN 'bad_path'
            WHEN len(fields) <> 8 THEN 'field_count'
            WHEN (fields[1] IS NOT NULL AND customer_id IS NULL)
              OR (fields[5] IS NOT NULL AND purchase_id IS NULL)
              OR (fields[6] IS NOT NULL AND purchase_date IS NULL)
              OR (fields[7] IS NOT NULL AND amount IS NULL) THEN 'bad_value'
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN length(email) > 255 OR length(concat_ws(' ', first_name, last_name)) > 255
                THEN 'too_long' END AS reason
FROM ({sql.RECORDS}) WHERE ends_with(object_key, '.csv') AND reason IS NOT NULL"""


def header_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each file's header for schema drift, which reading by position would not detect."""
    return drop_checks.classify_headers(read_table(spark, sf_dir, "bronze_lines"))


_HEADER_NAMES = sql.ascii_lower("replace(replace(line, ' ', ''), '\"', '')")
_FIRST_LINES = f"""
SELECT object_key, line AS header, string_split({_HEADER_NAMES}, ',') AS given,
       string_split('{HEADER}', ',') AS expected
FROM bronze_lines WHERE line_no = 1"""
_HEADERS = f"{_FIRST_LINES} AND ends_with(object_key, '.csv')"
HEADER_DRIFT_SQL = f"""
SELECT object_key, len(given)::INT AS field_count,
       CASE WHEN header = '{HEADER}' THEN 'ok'
            WHEN given = expected THEN 'restyled'
            WHEN len(given) = 8 AND list_has_all(given, expected) THEN 'reordered'
            WHEN given[1:8] = expected THEN 'extended'
            WHEN NOT list_has_any(given, expected) THEN 'absent' ELSE 'different' END AS status
FROM ({_HEADERS})"""


def resent_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file's records and would double-count its spend."""
    return drop_checks.find_duplicate_files(read_table(spark, sf_dir, "bronze_lines"))


RESENT_FILES_SQL = f"""
SELECT object_key,
       first(object_key) OVER (PARTITION BY content ORDER BY dropped, object_key) AS original_key,
       len(content) AS record_count
FROM (
    SELECT object_key, {sql.KEY_DATE} AS dropped, list(line ORDER BY line) AS content
    FROM bronze_lines WHERE {sql.IS_RECORD} GROUP BY object_key
)
WHERE dropped IS NOT NULL QUALIFY object_key <> original_key"""


def reordered_file_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read files with reordered columns, mapping fields by header name instead of position."""
    return drop_checks.read_reordered_files(read_table(spark, sf_dir, "bronze_lines"))


REORDERED_FILE_RECOVERY_SQL = f"""
SELECT object_key, line_no, {sql.TYPED_FIELDS}
FROM (
    SELECT object_key, line_no, [texts[list_position(given, name)] FOR name IN expected] AS fields
    FROM (SELECT object_key, line_no, fields AS texts FROM ({sql.DATA_RECORDS}))
    JOIN ({_HEADERS}) USING (object_key)
    WHERE given <> expected AND list_sort(given) = list_sort(expected)
)"""


def unloaded_spend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the USD spend that event-driven ingestion misses, by file and cause."""
    notified_files = routing.announced_files(
        read_table(spark, sf_dir, "arrival_events")
    )
    return drop_checks.find_unloaded_spend(
        read_table(spark, sf_dir, "bronze_lines"), notified_files
    )


_LINES_BY_HEADER = f"""
SELECT *, {sql.TYPED_FIELDS}
FROM (
    SELECT object_key, line_no, ingestion_date, texts,
           given <> expected AND list_sort(given) = list_sort(expected) AS is_reordered,
           CASE WHEN is_reordered THEN [texts[list_position(given, name)] FOR name IN expected]
                ELSE texts END AS fields
    FROM (SELECT object_key, line_no, ingestion_date, fields AS texts FROM ({sql.PARSED_LINES}))
    LEFT JOIN ({_FIRST_LINES}) USING (object_key)
)"""
STRANDED_SPEND_SQL = f"""
SELECT object_key, cause, count(*) AS records, {sql.total("amount_aud")} AS spend_aud
FROM (
    SELECT *, CASE WHEN NOT ends_with(object_key, '.csv') THEN 'not_csv'
                   WHEN ingestion_date IS NULL THEN 'bad_path'
                   WHEN (object_key IN (SELECT {sql.NOTIFICATION_OBJECT_KEY} FROM arrival_events)) IS NOT TRUE
                       THEN 'no_notice'
                   WHEN line_no = 1 THEN 'no_header'
                   WHEN list_select(texts, [1, 7, 8])
                       IS DISTINCT FROM list_select(fields, [1, 7, 8]) THEN 'reordered' END AS cause
    FROM ({sql.build_silver_sql(_LINES_BY_HEADER)})
)
WHERE cause IS NOT NULL GROUP BY ALL"""
