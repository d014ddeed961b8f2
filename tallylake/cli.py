"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallylake import schemas
from tallylake.days import Day, day_range
from tallylake.jobs import (
    compaction,
    daily,
    erasure,
    layers,
    repairs,
    serving,
    summary,
    validation,
    versions,
)
from tallylake.lake import Lake
from tallylake.operators.rankings import TOP_N, get_top_customers
from tallylake.operators.silver import USD_TO_AUD, Conversion, sample_latest_day
from tallylake.plans.catalog import QUERIES
from tallylake.session import batched_listing, build_session
from tallylake.sources.database import SETTINGS_PREFIX, Database
from tallylake.sources.drops import DropStore
from tallylake.streaming import distinct, files, totals
from tallylake.streaming.runner import read_inbox

log = logging.getLogger(__name__)

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], None]

DEFAULT_SHOW_ROWS = 20


def _day(text: str) -> Day:
    return Day.of(dt.date.fromisoformat(text))


_OPTIONS = {
    "--lake": {"required": True, "help": "the lake's root folder"},
    "--gold-table": {"help": "keep gold queryable by SQL under this name"},
    "--unrounded-gold": {
        "action": "store_true",
        "help": "gold stores its totals as doubles",
    },
    "--year": {"required": True, "type": int},
    "--month": {"required": True, "type": int},
    "--day": {"required": True, "type": int},
    "--first": {"required": True, "type": _day, "help": "the first day, as YYYY-MM-DD"},
    "--last": {"required": True, "type": _day, "help": "the last day, as YYYY-MM-DD"},
    "--input-path": {
        "required": True,
        "help": "the folder that holds the dated drop folders",
    },
    "--store": {
        "required": True,
        "help": "the bucket or folder that object keys start from",
    },
    "--source": {"required": True, "help": "the Parquet file or folder to read"},
    "--currency": {"default": USD_TO_AUD.currency, "help": "the currency to keep"},
    "--rate": {
        "default": USD_TO_AUD.rate,
        "type": float,
        "help": "AUD per unit of that currency",
    },
    "--schema": {"help": "the CSV fields as 'name TYPE, ...', if not the usual eight"},
    "--publish": {
        "action": "store_true",
        "help": "end by publishing the summary to the database",
    },
    "--file-mb": {
        "default": 128,
        "type": int,
        "help": "the size that files should have",
    },
    "--retention-days": {
        "required": True,
        "type": int,
        "help": "how long a buyer stays known",
    },
    "--table": {"help": "the database table, if not the usual one"},
    "--places": {"default": TOP_N, "type": int, "help": "the length of a top list"},
    "--since": {
        "required": True,
        "type": int,
        "help": "the number of an earlier version",
    },
    "--keep": {
        "default": versions.RETAINED_VERSIONS,
        "type": int,
        "help": "the versions to keep",
    },
    "--interval": {
        "help": "keep running, with a batch every so often, such as '5 minutes'"
    },
    "--output": {
        "help": "a new folder for the result as Parquet; without it, rows are shown"
    },
    "--into": {
        "required": True,
        "help": "a new folder for the accepted and quarantined records",
    },
    "--name": {"required": True, "choices": sorted(QUERIES), "metavar": "QUERY"},
    "--tables": {"required": True, "help": "the folder of exported tables"},
}
_LAKE_OPTIONS = ("--lake", "--gold-table", "--unrounded-gold")
_SINGLE_DAY_OPTIONS = (*_LAKE_OPTIONS, "--year", "--month", "--day")
_DAY_RANGE_OPTIONS = (*_LAKE_OPTIONS, "--first", "--last")
_STREAM_OPTIONS = (*_LAKE_OPTIONS, "--source", "--interval")
_CONVERSION_OPTIONS = ("--currency", "--rate")
_CSV_INPUT_OPTIONS = ("--input-path", "--schema", *_CONVERSION_OPTIONS)

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a function as the subcommand ``name``. Its docstring becomes the help text."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _lake_from_args(spark: SparkSession, args: Args) -> Lake:
    gold_schema = schemas.UNROUNDED_GOLD if args.unrounded_gold else schemas.GOLD
    return Lake(spark, args.lake, gold_schema, args.gold_table)


def _day_from_args(args: Args) -> Day:
    return Day.of(dt.date(args.year, args.month, args.day))


def _conversion_from_args(args: Args) -> Conversion:
    return Conversion(args.currency, args.rate)


def _database_from_conf(spark: SparkSession) -> Database:
    if database := Database.from_settings(spark):
        return database
    raise ValueError(
        f"Set {SETTINGS_PREFIX}url, and user and password under the same prefix"
    )


def _schema(args: Args) -> StructType:
    return StructType.fromDDL(args.schema) if args.schema else schemas.PURCHASE


def _run_pipeline(spark: SparkSession, args: Args, days: list[Day]) -> None:
    options = {
        "schema": _schema(args),
        "table": args.table or serving.SUMMARY_TABLE_NAME,
    }
    if args.publish:
        options["database"] = _database_from_conf(spark)
    print(
        daily.run_days(
            _lake_from_args(spark, args),
            days,
            args.input_path,
            _conversion_from_args(args),
            **options,
        )
    )


def _write_or_show(
    df: DataFrame, args: Args, num_rows: int = DEFAULT_SHOW_ROWS
) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(num_rows, truncate=60)


@_register_command(
    "run-day", *_SINGLE_DAY_OPTIONS, *_CSV_INPUT_OPTIONS, "--publish", "--table"
)
def _run_day(spark: SparkSession, args: Args) -> None:
    """Run the pipeline for one day, from CSV files to the summary."""
    _run_pipeline(spark, args, [_day_from_args(args)])


@_register_command(
    "run-days", *_DAY_RANGE_OPTIONS, *_CSV_INPUT_OPTIONS, "--publish", "--table"
)
def _run_days(spark: SparkSession, args: Args) -> None:
    """Run the pipeline for a date range in one pass, from CSV files to the summary."""
    _run_pipeline(spark, args, day_range(args.first, args.last))


@_register_command("resume", *_LAKE_OPTIONS)
def _resume(spark: SparkSession, args: Args) -> None:
    """Resume every unfinished run from where it stopped."""
    print(daily.resume(_lake_from_args(spark, args)) or "There is no run to resume")


@_register_command("load-silver", *_SINGLE_DAY_OPTIONS, *_CSV_INPUT_OPTIONS)
def _load_silver(spark: SparkSession, args: Args) -> None:
    """Overwrite one day's silver partition from its CSV files and show sample rows."""
    lake = _lake_from_args(spark, args)
    day = _day_from_args(args)
    counts = layers.load_silver_day(
        lake, *day, args.input_path, _conversion_from_args(args), _schema(args)
    )
    print(f"Read {counts.read} rows and kept {counts.kept}")
    sample_latest_day(lake.silver.read([day])).show()


@_register_command("add-files", *_SINGLE_DAY_OPTIONS, *_CSV_INPUT_OPTIONS)
def _add_files(spark: SparkSession, args: Args) -> None:
    """Append CSV files from any path to one day's silver partition, loading each only once."""
    lake = _lake_from_args(spark, args)
    day = _day_from_args(args)
    counts = layers.add_files(
        lake, *day, args.input_path, _conversion_from_args(args), _schema(args)
    )
    print(f"Read {counts.read} rows and kept {counts.kept}")


@_register_command("build-gold", *_SINGLE_DAY_OPTIONS)
def _build_gold(spark: SparkSession, args: Args) -> None:
    """Rebuild one day's gold partition from silver."""
    layers.build_gold_day(_lake_from_args(spark, args), *_day_from_args(args))


@_register_command("merge-day", *_SINGLE_DAY_OPTIONS)
def _merge_day(spark: SparkSession, args: Args) -> None:
    """Stage and merge one day of gold, replacing any earlier version of that day."""
    lake = _lake_from_args(spark, args)
    summary.merge_days(lake, [lake.gold.require(_day_from_args(args))])


@_register_command("backfill", *_DAY_RANGE_OPTIONS, "--source", *_CONVERSION_OPTIONS)
def _backfill(spark: SparkSession, args: Args) -> None:
    """Backfill silver and gold for a date range from a Parquet archive of purchases."""
    bronze_df = spark.read.schema(schemas.BRONZE).parquet(args.source)
    days = layers.backfill(
        _lake_from_args(spark, args),
        bronze_df,
        args.first,
        args.last,
        _conversion_from_args(args),
    )
    print(f"Built {len(days)} days")


@_register_command("open-summary", *_LAKE_OPTIONS, "--source")
def _bootstrap_summary(spark: SparkSession, args: Args) -> None:
    """Bootstrap the summary from an export of an existing one."""
    existing_df = spark.read.schema(schemas.SUMMARY).parquet(args.source)
    summary.open_summary(_lake_from_args(spark, args), existing_df)


@_register_command("catch-up", *_LAKE_OPTIONS)
def _catch_up(spark: SparkSession, args: Args) -> None:
    """Merge the gold partitions that are not yet in the summary."""
    print(f"Merged {len(summary.catch_up(_lake_from_args(spark, args)))} days")


@_register_command("rebuild", *_LAKE_OPTIONS)
def _rebuild(spark: SparkSession, args: Args) -> None:
    """Rebuild the summary from the full gold table."""
    summary.rebuild(_lake_from_args(spark, args))


@_register_command("withdraw-day", *_SINGLE_DAY_OPTIONS, "--output")
def _retract_day(spark: SparkSession, args: Args) -> None:
    """Retract a previously merged day from the summary."""
    _write_or_show(
        summary.withdraw_days(_lake_from_args(spark, args), [_day_from_args(args)]),
        args,
    )


@_register_command("drop-gold-copies", *_LAKE_OPTIONS)
def _deduplicate_gold(spark: SparkSession, args: Args) -> None:
    """Remove duplicate gold rows appended by reruns, and correct the summary."""
    lake = _lake_from_args(spark, args)
    repairs.deduplicate_gold(lake)
    print(f"Repaired {len(repairs.propagate_repairs(lake))} days")


@_register_command("restate-rates", *_LAKE_OPTIONS, "--source")
def _restate_rates(spark: SparkSession, args: Args) -> None:
    """Restate silver using a table of dated exchange rates, and correct gold and the summary."""
    lake = _lake_from_args(spark, args)
    repairs.restate_rates(lake, spark.read.schema(schemas.RATES).parquet(args.source))
    print(f"Restated {len(repairs.propagate_repairs(lake))} days")


@_register_command("compact", *_LAKE_OPTIONS, "--file-mb")
def _compact(spark: SparkSession, args: Args) -> None:
    """Compact small files in silver partitions, and compact the summary into one snapshot."""
    lake = _lake_from_args(spark, args)
    print(f"Compacted {len(compaction.compact(lake.silver, args.file_mb << 20))} days")
    summary.fold_additions(lake)


@_register_command("erase", *_LAKE_OPTIONS, "--retention-days")
def _erase(spark: SparkSession, args: Args) -> None:
    """Erase the names and emails of customers without a purchase in the retention period."""
    lake = _lake_from_args(spark, args)
    if not lake.bronze.days():
        raise ValueError(f"{lake.bronze.path} has no purchases that tell who is active")
    print(
        f"Rewrote {erasure.erase_inactive(lake, args.retention_days)} days, loads and snapshots"
    )


@_register_command("validate", "--store", "--into")
def _validate(spark: SparkSession, args: Args) -> None:
    """Validate a store's CSV files, splitting them into accepted and quarantined records."""
    result = validation.validate_csv_records(
        DropStore(spark, args.store).read_lines(), args.into
    )
    print(
        f"Accepted {result.accepted_records} and quarantined {result.quarantined_records} records"
    )


@_register_command("top", *_LAKE_OPTIONS, "--places", "--output")
def _show_top_customers(spark: SparkSession, args: Args) -> None:
    """Show the customers with the highest total spend."""
    customers_df = summary.read_summary(_lake_from_args(spark, args))
    _write_or_show(get_top_customers(customers_df, args.places), args, args.places)


@_register_command("rejects", *_LAKE_OPTIONS, "--output")
def _show_rejects(spark: SparkSession, args: Args) -> None:
    """Show the gold rows rejected from the summary, with the rejection reason."""
    _write_or_show(summary.read_rejected(_lake_from_args(spark, args)), args)


@_register_command("changes", *_LAKE_OPTIONS, "--since", "--output")
def _show_changes(spark: SparkSession, args: Args) -> None:
    """Show the customers that changed since an earlier version of the summary."""
    _write_or_show(
        versions.diff_versions(_lake_from_args(spark, args), args.since), args
    )


@_register_command("drift", *_LAKE_OPTIONS, "--output")
def _show_drift(spark: SparkSession, args: Args) -> None:
    """Show the customers whose summary row does not match the current gold data."""
    _write_or_show(versions.find_drift(_lake_from_args(spark, args)), args)


@_register_command("superseded", *_LAKE_OPTIONS, "--keep")
def _list_superseded(spark: SparkSession, args: Args) -> None:
    """List the folders referenced only by old summary versions. Nothing is deleted."""
    for folder in versions.find_superseded_folders(
        _lake_from_args(spark, args), args.keep
    ):
        print(folder)


@_register_command("create-tables")
def _create_tables(spark: SparkSession, args: Args) -> None:
    """Create the staging and serving tables in the database."""
    database = _database_from_conf(spark)
    serving.create_staging_table(database)
    serving.create_summary_table(database)


@_register_command("load-staging-table", *_SINGLE_DAY_OPTIONS, "--table")
def _load_staging_table(spark: SparkSession, args: Args) -> None:
    """Overwrite the database staging table with one day of gold."""
    table = args.table or serving.STAGING_TABLE_NAME
    serving.load_staging_table(
        _lake_from_args(spark, args),
        *_day_from_args(args),
        _database_from_conf(spark),
        table,
    )


@_register_command("merge-staging-table", *_SINGLE_DAY_OPTIONS, "--table")
def _merge_staging_table(spark: SparkSession, args: Args) -> None:
    """Merge the database staging table into the summary as the given day's data."""
    table = args.table or serving.STAGING_TABLE_NAME
    serving.merge_staging_table(
        _lake_from_args(spark, args),
        *_day_from_args(args),
        _database_from_conf(spark),
        table,
    )


@_register_command("publish", *_LAKE_OPTIONS, "--table")
def _publish(spark: SparkSession, args: Args) -> None:
    """Publish the current summary to the database serving table."""
    table = args.table or serving.SUMMARY_TABLE_NAME
    serving.publish_summary(
        _lake_from_args(spark, args), _database_from_conf(spark), table
    )


@_register_command(
    "watch-drops", *_LAKE_OPTIONS, "--store", "--interval", *_CONVERSION_OPTIONS
)
def _stream_csv_files(spark: SparkSession, args: Args) -> None:
    """Append each new CSV file in a store to silver."""
    lake = _lake_from_args(spark, args)
    store = DropStore(spark, args.store)
    with batched_listing(spark):
        files.watch_drops(
            lake, store, _conversion_from_args(args), args.interval
        ).awaitTermination()


@_register_command("follow-notices", *_STREAM_OPTIONS, "--store", *_CONVERSION_OPTIONS)
def _stream_notifications(spark: SparkSession, args: Args) -> None:
    """Stream event notifications from a folder and load the referenced files into the summary."""
    lake = _lake_from_args(spark, args)
    store = DropStore(spark, args.store)
    notifications_df = read_inbox(spark, args.source, schemas.NOTIFICATION)
    files.follow_notices(
        lake, notifications_df, store, _conversion_from_args(args), args.interval
    ).awaitTermination()


@_register_command("stream-gold", *_STREAM_OPTIONS, *_CONVERSION_OPTIONS)
def _stream_gold(spark: SparkSession, args: Args) -> None:
    """Stream purchases from a folder and keep gold up to date."""
    lake = _lake_from_args(spark, args)
    purchases_df = read_inbox(spark, args.source, schemas.BRONZE)
    totals.start_gold_stream(
        lake, purchases_df, _conversion_from_args(args), args.interval
    ).awaitTermination()


@_register_command("stream-top", *_STREAM_OPTIONS, "--places", *_CONVERSION_OPTIONS)
def _stream_top(spark: SparkSession, args: Args) -> None:
    """Stream purchases from a folder and keep each day's top-N ranking up to date."""
    lake = _lake_from_args(spark, args)
    purchases_df = read_inbox(spark, args.source, schemas.BRONZE)
    totals.start_top_lists_stream(
        lake, purchases_df, _conversion_from_args(args), args.interval, args.places
    ).awaitTermination()


@_register_command("stream-summary", *_STREAM_OPTIONS)
def _stream_summary(spark: SparkSession, args: Args) -> None:
    """Stream gold rows from a folder and merge them into the summary."""
    lake = _lake_from_args(spark, args)
    gold_df = read_inbox(spark, args.source, lake.gold_schema)
    totals.start_summary_stream(lake, gold_df, args.interval).awaitTermination()


@_register_command("stream-distinct", *_STREAM_OPTIONS)
def _stream_deduplicated(spark: SparkSession, args: Args) -> None:
    """Stream purchases from a folder, dropping redelivered duplicates."""
    purchases_df = read_inbox(spark, args.source, schemas.BRONZE)
    distinct.start_deduplication_stream(
        _lake_from_args(spark, args), purchases_df, args.interval
    ).awaitTermination()


@_register_command("query", "--name", "--tables", "--output")
def _query(spark: SparkSession, args: Args) -> None:
    """Run a predefined query over a folder of exported tables."""
    _write_or_show(QUERIES[args.name](spark, args.tables), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallylake", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run in this process, on so many threads"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success, or log the error and return 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    try:
        args.run(build_session(args.local_cores), args)
    except (daily.StageError, OSError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
