"""Maintain summary versions: diff them, detect drift and find superseded data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null, struct

from tallylake.functions.times import utc_literal
from tallylake.jobs.summary import read_summary
from tallylake.lake import Lake
from tallylake.operators import balances
from tallylake.operators.constraints import get_accepted_rows, summary_rejection_reason

RETAINED_VERSIONS = 7


def diff_versions(
    lake: Lake, old_version: int, new_version: int | None = None
) -> DataFrame:
    """Return the customers that differ between two versions, with their ``old`` and ``new`` rows.

    ``old`` is null for an inserted customer and ``new`` is null for a deleted one. ``new_version``
    defaults to the current version.
    """
    return _diff_summaries(
        old=read_summary(lake, old_version), new=read_summary(lake, new_version)
    )


def find_drift(lake: Lake) -> DataFrame:
    """Return the customers whose ``stored`` row differs from the one ``expected`` from current gold.

    The result is empty unless a merged gold partition was modified and not merged again.
    """
    current = lake.summary.version()
    totals = balances.tally(
        get_accepted_rows(lake.gold.read(current.days), summary_rejection_reason())
    )
    expected = balances.upsert(
        lake.summary.read(current.opening), totals, utc_literal()
    )
    return _diff_summaries(
        stored=read_summary(lake, current.number).drop("updated_at"),
        expected=balances.as_summary(expected).drop("updated_at"),
    )


def find_superseded_folders(
    lake: Lake, retained_versions: int = RETAINED_VERSIONS
) -> list[str]:
    """Return the folders referenced only by versions older than the latest ``retained_versions``.

    The library never deletes them itself. Retain the version last published to a database, since
    the next publication is diffed against it.
    """
    if retained_versions < 1:
        raise ValueError("Keep at least the current version")

    def get_referenced_folders(version_numbers: range) -> set[str]:
        folders = set()
        for version in map(lake.summary.version, version_numbers):
            parts = filter(None, [version.rows, version.opening, *version.additions])
            folders.update(map(lake.summary.path_of, parts))
            folders.update(map(lake.staging.path_of, version.loads))
        return folders

    version_numbers = range(1, lake.summary.version().number + 1)
    retained_folders = get_referenced_folders(version_numbers[-retained_versions:])
    if staged := lake.staging.current():
        retained_folders.add(lake.staging.path_of(staged))
    return sorted(
        get_referenced_folders(version_numbers[:-retained_versions]) - retained_folders
    )


def _diff_summaries(**summaries: DataFrame) -> DataFrame:
    """Return the customers that differ between two summaries, with a struct named after each."""
    left, right = (
        df.select("customer_id", struct(*df.drop("customer_id").columns).alias(name))
        for name, df in summaries.items()
    )
    return left.join(right, "customer_id", "full").filter(~equal_null(*summaries))
