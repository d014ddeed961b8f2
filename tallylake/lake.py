"""The layout of a lake under its root folder."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructType

from tallylake.schemas import BRONZE, GOLD, MONEY, OVERSIZED, SILVER, columns
from tallylake.sources.day_table import DayTable
from tallylake.sources.files import CommitLog
from tallylake.sources.journal import Journal
from tallylake.sources.loads import Staging
from tallylake.sources.summary_store import SummaryStore
from tallylake.sources.workspace import new_scratch_path


@dataclass(frozen=True)
class Lake:
    """A stateless handle to all data stored by the jobs. It can be recreated at any time.

    Set ``gold_schema`` if gold uses a different schema, such as ``schemas.UNROUNDED_GOLD``.
    Set ``gold_table`` to keep gold queryable from SQL under that name.
    """

    spark: SparkSession
    root: str
    gold_schema: StructType = GOLD
    gold_table: str | None = None

    @classmethod
    def in_workspace(
        cls,
        spark: SparkSession,
        gold_schema: StructType = GOLD,
        gold_table: str | None = None,
    ) -> Lake:
        """Create an empty lake in the session's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "lake"), gold_schema, gold_table)

    def path(self, *parts: str) -> str:
        """Return a path under the lake root."""
        return "/".join([self.root.rstrip("/"), *parts])

    @cached_property
    def bronze(self) -> DayTable:
        """Optional archive of typed purchases in all currencies, partitioned by ``ingestion_date``."""
        return DayTable(self.spark, self.path("purchases"), BRONZE)

    @cached_property
    def silver(self) -> DayTable:
        """Currency-converted purchases, partitioned by ``ingestion_date``."""
        return DayTable(self.spark, self.path("silver"), SILVER)

    @cached_property
    def gold(self) -> DayTable:
        """Daily totals per customer, partitioned by year, month and day."""
        is_money_type = self.gold_schema["total_spent_aud"].dataType == MONEY
        schema = (
            columns(self.gold_schema, OVERSIZED) if is_money_type else self.gold_schema
        )
        return DayTable(self.spark, self.path("gold"), schema, self.gold_table)

    @cached_property
    def staging(self) -> Staging:
        """The load pending merge and all previous loads."""
        return Staging(self.spark, self.path("staging"))

    @cached_property
    def summary(self) -> SummaryStore:
        """Versioned summary table with one row per customer."""
        return SummaryStore(self.spark, self.path("summary"))

    @cached_property
    def runs(self) -> CommitLog:
        """Commit log tracking the progress of daily runs."""
        return CommitLog(self.spark, self.path("runs"))

    @cached_property
    def repairs(self) -> CommitLog:
        """Commit log of repaired days not yet propagated to gold or the summary."""
        return CommitLog(self.spark, self.path("repairs"))

    @cached_property
    def erasures(self) -> Journal:
        """Journal for the load or snapshot that an erasure is rewriting."""
        return Journal(self.spark, self.path("erasures"))

    def rejects(self, job: str) -> DayTable:
        """Return the table of gold rows rejected by ``job``, with reasons, partitioned by day."""
        schema = columns(self.gold.schema, reason=StringType())
        return DayTable(self.spark, self.path("rejects", job), schema)
