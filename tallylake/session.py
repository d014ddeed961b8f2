"""SparkSession setup for the CLI, and temporary configuration for individual steps."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every day and batch reuses the same plans, which generate more than the default 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Jobs use a dedicated session and add no JARs, so codegen needs no remote class lookups.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with ``local_cores`` threads, or use the ``spark-submit`` master if None."""
    options = dict(SETTINGS)
    if local_cores:
        options |= {
            "spark.master": f"local[{local_cores}]",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": str(local_cores),
            # Listing local files on the driver is faster than scheduling a listing job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        }
    options |= settings or {}
    return SparkSession.builder.appName("tallylake").config(map=options).getOrCreate()


@contextmanager
def temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping keys that are already set on the session.

    Use only for performance settings that cannot affect results.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit parallel file listing to one task per core instead of one per path."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return temporary_conf_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )
