"""Tests for landing zones, restoring their files from raw lines, and partition layout."""

from pathlib import Path

import pytest
from tallylake.jobs.validation import validate_csv_records
from tallylake.session import temporary_conf_defaults
from tallylake.sources import partitions, workspace
from tests.support import list_data_files

OBJECT_KEY = "bronze/2024/03/01/a 100%.csv"


@pytest.mark.parametrize("day, grouped", [("id div 100", True), ("id % 40", False)])
def test_rows_are_shuffled_only_to_prevent_small_files(spark, tmp_path, day, grouped):
    df = spark.range(4000, numPartitions=8).selectExpr("id", f"{day} AS day")
    assert partitions.is_clustered(df, ["day"]) == grouped
    with partitions.repartition_for_write(df, ["day"], grouped) as output_df:
        partitions.overwrite_partitions(output_df, str(tmp_path), ["day"])
    assert len(list_data_files(tmp_path)) == 40


def test_large_partition_is_written_by_several_tasks(spark, tmp_path, settings):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    day_expr = "if(id % 3 = 0, 0, id % 40)"
    df = spark.range(90_000, numPartitions=8).selectExpr("id", f"{day_expr} AS day")
    with partitions.repartition_for_write(df, ["day"], grouped=False) as output_df:
        partitions.overwrite_partitions(output_df, str(tmp_path), ["day"])
    assert len(list_data_files(tmp_path / "day=0")) > 1


def test_checkpoints_are_written_to_configured_directory(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    checkpoint_files = workspace.keep(spark.range(3), "numbers").inputFiles()
    assert checkpoint_files and all(
        file.startswith(Path(checkpoint_dir).as_uri()) for file in checkpoint_files
    )


def test_temporary_conf_defaults_preserve_explicit_settings_and_reset_on_exit(
    spark, settings
):
    explicit_key = "spark.sql.files.maxPartitionBytes"
    unset_key = "spark.sql.files.openCostInBytes"
    settings(explicit_key, "1000")
    with temporary_conf_defaults(spark, {explicit_key: "2000", unset_key: "3000"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == (
            "1000",
            "3000",
        )
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key, None)) == (
        "1000",
        None,
    )
