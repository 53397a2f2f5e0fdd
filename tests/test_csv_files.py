"""Tests for CSV exports, snapshots and landed extracts. The malformed lines are synthetic."""

import os
from datetime import datetime
from itertools import product

import pytest

from tests.support import inject_read_failure, create_df, collect_sorted_rows
from tillworks.schemas import SALE
from tillworks.sources import csv_files, landing

LINE = (
    'S1,2025-01-06 08:02:00,C1,P1,"Cap, 12""", Sports,,Online,Cash,1.50,-2,0.0,SP1,ST1'
)
TEXTS = [
    "".join(chars)
    for length in range(4)
    for chars in product(' \t\r\n",\\#é', repeat=length)
]


@pytest.mark.parametrize(
    ("options", "empty_text"), [({}, None), (csv_files.QUOTE_EMPTY_STRING_OPTIONS, "")]
)
def test_export_round_trips_special_characters(spark, tmp_path, options, empty_text):
    schema = {
        "first": "string",
        "number": "int",
        "time": "timestamp_ntz",
        "last": "string",
    }
    timestamp = datetime(2025, 1, 1, 0, 0, 0, 1)
    rows = [(text, i, timestamp, text) for i, text in enumerate([*TEXTS, None])]
    path = csv_files.export_csv(
        create_df(spark, schema, rows), tmp_path, "texts", options
    )
    rows[0] = (empty_text, 0, timestamp, empty_text)
    assert csv_files.read_csv(spark, path, schema).orderBy("number").collect() == rows


def test_export_overwrites_only_previous_export_and_only_on_success(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    for num_rows in (5, 2):
        path = csv_files.export_csv(spark.range(num_rows), tmp_path, "numbers")
    with pytest.raises(Exception, match="stopped on purpose"):
        csv_files.export_csv(inject_read_failure(spark.range(9)), tmp_path, "numbers")
    assert collect_sorted_rows(csv_files.read_csv(spark, path, {"id": "bigint"})) == [
        (0,),
        (1,),
    ]
    assert (tmp_path / "notes.txt").exists()
    with pytest.raises(Exception, match="header"):
        csv_files.read_csv(spark, path, {"other": "bigint"}).collect()


def test_latest_snapshot_is_selected_by_name_and_skips_incomplete_writes(
    spark, tmp_path
):
    for mtime, name in enumerate(
        ["sales_2.csv", "sales_1.csv", "sales_3.csv.tmp", "Sales_4.csv", "till_5.csv"]
    ):
        (tmp_path / name).touch()
        os.utime(tmp_path / name, (mtime, mtime))
    (tmp_path / "sales_6.csv" / "_temporary").mkdir(parents=True)
    assert csv_files.get_latest_snapshot(spark, tmp_path, "sales").name == "sales_2.csv"


def test_missing_extract_raises_only_when_required(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        landing.scan_latest_extract(spark, tmp_path / "absent")
    assert (
        landing.scan_latest_extract(
            spark, tmp_path / "absent", required=False
        ).collect()
        == []
    )


def test_parses_landed_files_and_quarantines_malformed_lines(spark, tmp_path):
    malformed_lines = [
        'S2,"never closed',
        LINE + ",extra",
        LINE.replace("-2", "two"),
        LINE.replace("01-06", "13-06"),
        " ",
    ]
    (tmp_path / "sales_raw_1.csv").write_text(
        "\r\n".join([",".join(SALE), *malformed_lines, "", LINE, ",".join(SALE)])
    )
    (tmp_path / "sales_raw_2 [é+%41].csv").write_text(f"{LINE}\n{LINE}\n")
    sales_df = landing.scan_extracts(spark, tmp_path, tmp_path / "quarantine")
    fields = (
        "S1",
        datetime(2025, 1, 6, 8, 2),
        "C1",
        "P1",
        'Cap, 12"',
        " Sports",
        None,
        "Online",
        "Cash",
    )
    fields += (1.5, -2, 0.0, "SP1", "ST1")
    latest_rows = [("sales_raw_2 [é+%41].csv", *fields)] * 2
    assert collect_sorted_rows(sales_df) == [("sales_raw_1.csv", *fields), *latest_rows]
    assert (
        collect_sorted_rows(landing.scan_latest_extract(spark, tmp_path)) == latest_rows
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/malformed_lines")
    assert collect_sorted_rows(quarantined_df) == sorted(
        ("sales_raw_1.csv", line) for line in malformed_lines
    )
