"""The daily pipeline: silver, gold, staging, merge and an optional publish stage, in that order.

Run state is saved to the lake before the run starts and after each stage, so ``resume`` can
complete any unfinished run from stored state alone. Rerunning a day from the start is also safe,
and is how late-arriving files are ingested.
"""

from __future__ import annotations

import datetime as dt
import enum
import logging
from collections.abc import Collection, Sequence
from dataclasses import astuple, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallylake.days import Day
from tallylake.jobs import layers, serving, summary
from tallylake.lake import Lake
from tallylake.operators.silver import USD_TO_AUD, Conversion
from tallylake.schemas import PURCHASE
from tallylake.sources.database import Database
from tallylake.sources.drops import as_paths
from tallylake.sources.files import Folder, generate_unique_name
from tallylake.sources.loads import Load

log = logging.getLogger(__name__)


class Stage(enum.IntEnum):
    """Pipeline stages, in execution order."""

    START = 0
    SILVER = 1
    GOLD = 2
    STAGING = 3
    MERGE = 4
    PUBLISH = 5


class StageError(RuntimeError):
    """Raised when a stage fails. Later stages are not run, and the cause is chained."""

    def __init__(self, stage: Stage, days: Sequence[Day], cause: Exception) -> None:
        super().__init__(
            f"Stage {stage.name} failed for {_format_day_range(days)}: {cause}"
        )
        self.stage = stage
        self.days = days


@dataclass(frozen=True)
class RunReport:
    """A run's last completed stage and the resulting summary version."""

    days: tuple[Day, ...]
    reached: Stage
    summary_version: int
    finished: bool

    def __str__(self) -> str:
        outcome = "succeeded" if self.finished else f"stopped after {self.reached.name}"
        return f"Run for {_format_day_range(self.days)} {outcome}; summary at version {self.summary_version}"


def run_day(
    lake: Lake,
    year: int,
    month: int,
    day: int,
    input_path: str | Sequence[str],
    conversion: Conversion = USD_TO_AUD,
    **options: object,
) -> RunReport:
    """Run the pipeline on one day's CSV files. ``options`` are forwarded to ``run_days``."""
    return run_days(lake, [Day(year, month, day)], input_path, conversion, **options)


def run_days(
    lake: Lake,
    days: Collection[Day],
    bronze: str | Sequence[str] | DataFrame,
    conversion: Conversion = USD_TO_AUD,
    stop_after: Stage = Stage.PUBLISH,
    run_time: dt.datetime | None = None,
    schema: StructType = PURCHASE,
    database: Database | None = None,
    table: str = serving.SUMMARY_TABLE_NAME,
) -> RunReport:
    """Run the pipeline for one or more days in a single pass, from CSV files or a DataFrame.

    Days without input keep their existing data. If ``database`` is given, the last stage publishes
    the summary to ``table``. Raises ``StageError`` if a stage fails.
    """
    if not days:
        raise ValueError("Name at least one day to run")
    bronze_df = bronze if isinstance(bronze, DataFrame) else None
    paths = (
        [Folder(lake.spark, path).path for path in as_paths(bronze)]
        if bronze_df is None
        else None
    )
    run = _RunState(
        tuple(sorted(set(days))), paths, conversion, schema, database and table
    )
    _save_run_state(lake, run)
    try:
        return _run_remaining_stages(
            lake, run, stop_after, run_time, database, bronze_df
        )
    except StageError as error:
        if isinstance(error.__cause__, layers.MissingInput):
            _save_run_state(lake, run, abandoned=True)
        raise


def resume(
    lake: Lake, run_time: dt.datetime | None = None, database: Database | None = None
) -> RunReport | None:
    """Resume unfinished runs, oldest first. Return the last report, or None if no run is recorded.

    A failed run does not block the others; the first ``StageError`` is raised at the end. Runs that
    publish use ``database``, falling back to the one in the session config.
    """
    _, saved_state = lake.runs.latest()
    records = saved_state.get("open") or filter(None, [saved_state.get("finished")])
    database = database or Database.from_settings(lake.spark)
    report, errors = None, []
    for run in map(_RunState.from_json, records):
        try:
            report = _run_remaining_stages(lake, run, Stage.PUBLISH, run_time, database)
        except StageError as error:
            log.error("%s", error)
            errors.append(error)
    if errors:
        raise errors[0]
    return report


@dataclass(frozen=True)
class _RunState:
    """Persisted state of a pipeline run.

    ``paths`` is None for DataFrame input, which cannot be serialized. ``table`` is the table to
    publish to.
    """

    days: tuple[Day, ...]
    paths: list[str] | None
    conversion: Conversion
    schema: StructType
    table: str | None
    name: str = field(default_factory=generate_unique_name)
    reached: Stage = Stage.START
    load: Load | None = None

    @property
    def goal(self) -> Stage:
        return Stage.PUBLISH if self.table else Stage.MERGE

    def takes_over(self, other: _RunState) -> bool:
        """Check whether this run supersedes ``other`` by covering all of its remaining work."""
        has_input = other.reached >= Stage.SILVER or other.paths == self.paths
        covers_days = (
            other.days == self.days or has_input and set(other.days) <= set(self.days)
        )
        return (
            self.reached == Stage.SILVER
            and covers_days
            and other.table in (None, self.table)
        )

    def to_json(self) -> dict:
        return vars(self) | {
            "conversion": astuple(self.conversion),
            "schema": self.schema.jsonValue(),
            "reached": self.reached.name,
            "load": self.load and self.load.to_json(),
        }

    @classmethod
    def from_json(cls, record: dict) -> _RunState:
        parsed_fields = {
            "days": tuple(Day(*parts) for parts in record["days"]),
            "conversion": Conversion(*record["conversion"]),
            "schema": StructType.fromJson(record["schema"]),
            "reached": Stage[record["reached"]],
            "load": record["load"] and Load.from_json(record["load"]),
        }
        return cls(**record | parsed_fields)


def _save_run_state(lake: Lake, run: _RunState, abandoned: bool = False) -> None:
    """Save the run's progress and update the list of open runs."""
    version, saved_state = lake.runs.latest()
    previous_runs = map(_RunState.from_json, saved_state.get("open", ()))
    open_runs = {
        other.name: other for other in previous_runs if not run.takes_over(other)
    } | {run.name: run}
    if abandoned or run.reached == run.goal:
        del open_runs[run.name]
    last_finished = (
        run.to_json() if run.reached == run.goal else saved_state.get("finished")
    )
    record = {
        "open": [open_run.to_json() for open_run in open_runs.values()],
        "finished": last_finished,
    }
    lake.runs.append(record, after=version)


def _run_remaining_stages(
    lake: Lake,
    run: _RunState,
    stop_after: Stage,
    run_time: dt.datetime | None,
    database: Database | None,
    bronze_df: DataFrame | None = None,
) -> RunReport:
    if run.reached == Stage.STAGING and run.load != lake.staging.current():
        # Restage: another job has since replaced staging, possibly with newer data for these days.
        run = replace(run, reached=Stage.GOLD)
    for stage in list(Stage)[run.reached + 1 : min(stop_after, run.goal) + 1]:
        try:
            match stage:
                case Stage.SILVER:
                    _load_silver(lake, run, bronze_df)
                case Stage.GOLD:
                    layers.build_gold_days(lake, run.days)
                case Stage.STAGING:
                    loaded_days = lake.silver.days(among=run.days)
                    run = replace(run, load=summary.stage_days(lake, loaded_days))
                case Stage.MERGE:
                    summary.merge_staging(lake, run.load, run_time)
                case Stage.PUBLISH if database:
                    serving.publish_summary(lake, database, run.table)
                case Stage.PUBLISH:
                    raise ValueError(f"There is no database to publish {run.table} to")
        except Exception as cause:
            raise StageError(stage, run.days, cause) from cause
        run = replace(run, reached=stage)
        _save_run_state(lake, run)
    version = lake.summary.version().number
    report = RunReport(run.days, run.reached, version, run.reached == run.goal)
    log.info("%s", report)
    return report


def _load_silver(lake: Lake, run: _RunState, bronze_df: DataFrame | None) -> None:
    if bronze_df is not None:
        layers.load_silver_rows(lake, bronze_df, run.days, run.conversion)
    elif run.paths is not None:
        layers.load_silver_days(lake, run.days, run.paths, run.conversion, run.schema)
    else:
        raise ValueError(
            "Its rows were not read from CSV drops, so run these days again"
        )


def _format_day_range(days: Sequence[Day]) -> str:
    return (
        str(days[0])
        if len(days) == 1
        else f"{len(days)} days from {days[0]} to {days[-1]}"
    )
