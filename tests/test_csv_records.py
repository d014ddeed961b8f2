"""Tests that all CSV read paths identify records consistently. Malformed lines are synthetic."""

from pathlib import Path

import pytest
from tallylake.schemas import NOTIFICATION
from tallylake.sources.drops import PART_FOLDERS_SETTING, DropStore
from tests.support import csv_line

DAY_PREFIX = "bronze/2024/03/01"
HIDDEN_FILES = {"_b.csv": 6, ".c.csv": 7, "till 10:30.csv": 8}
FILE_CONTENTS = {
    "a.csv": [
        "header",
        "\t",
        "  ",
        "",
        csv_line(1) + "," * 21_000,
        '2,"open,quote',
        "header",
    ],
    "blank first line.csv": ["", csv_line(3)],
    "tab first line.csv": [
        "\t",
        csv_line(4).replace("Ada", '"A,""da"""') + ',"x"' * 21_000,
    ],
    "x.csv/part-0.csv": ["header", csv_line(5)],
    **{
        name: ["header", csv_line(customer_id)]
        for name, customer_id in HIDDEN_FILES.items()
    },
}
EXPECTED_CUSTOMER_IDS = [1, 3, 4, 6, 7, 8]


@pytest.fixture
def drops(spark, bronze):
    root_dir = Path(bronze).parent
    for name, lines in FILE_CONTENTS.items():
        (root_dir / DAY_PREFIX / name).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / DAY_PREFIX / name).write_text("\n".join(lines))
    return DropStore(spark, str(root_dir))


def collect_customer_ids(df):
    return sorted(row.customer_id for row in df.collect())


def test_part_file_directory_is_read_as_one_object_when_enabled(drops, settings):
    settings(PART_FOLDERS_SETTING, "true")
    assert (
        drops.read().filter("customer_id = 5").first().object_key
        == f"{DAY_PREFIX}/x.csv"
    )
