"""Tests for uploads and CSV exports. All malformed input is synthetic."""

import csv
from collections import Counter

import pytest

from tests.shop import create_df, order
from tillworks.schemas import SOCIAL, TRANSACTIONS
from tillworks.sources.exports import merge_export, read_export, write_export
from tillworks.sources.tables import write_parquet

EDGE_CASE_STRINGS = [
    *[
        None,
        "",
        " ",
        " padded ",
        "\ttab",
        "a,b",
        '"',
        '""',
        'say "hi"',
        '",',
        "\\",
        '\\"',
        "\\N",
    ],
    *["NULL", "#note", "\n", "\r", "a\r\nb", "\x00", "﻿mark", " ", "नमस्ते 😀", "left"],
]


def filled(df):
    return [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in df.drop("file_name").collect()
    ]


@pytest.mark.parametrize("files", [1, 3])
def test_merge_export_preserves_all_values(spark, tmp_path, files):
    columns = {"left": "string", "right": "string"}
    pairs = [
        (left, right)
        for left in EDGE_CASE_STRINGS
        for right in [*EDGE_CASE_STRINGS, "right"]
    ]
    df = create_df(spark, columns, [dict(zip(columns, pair)) for pair in pairs])
    write_export(df, f"{tmp_path}/parts", rows_per_file=50)
    merge_export(spark, f"{tmp_path}/parts", f"{tmp_path}/merged", 5)
    assert merge_export(spark, f"{tmp_path}/parts", f"{tmp_path}/merged", files) == len(
        pairs
    )
    merged_df = read_export(spark, f"{tmp_path}/merged", columns)
    assert len(merged_df.inputFiles()) == files
    assert Counter(map(tuple, merged_df.collect())) == Counter(pairs)


def test_export_is_readable_by_standard_csv_parser(spark, tmp_path):
    row = {"a": 'x "y", z\n', "b": "", "c": None}
    write_export(
        create_df(spark, dict.fromkeys(row, "string"), [row]).coalesce(1),
        f"{tmp_path}/out",
    )
    (path,) = (tmp_path / "out").glob("*.csv")
    assert path.read_text() == 'a,b,c\n"x ""y"", z\n","",\n'
    with path.open(newline="") as csv_file:
        assert list(csv.reader(csv_file))[1][0] == row["a"]


def test_merge_export_refuses_to_overwrite_source(spark, tmp_path):
    with pytest.raises(ValueError, match="being merged"):
        merge_export(spark, f"{tmp_path}/exports/parts", f"{tmp_path}/exports")


@pytest.mark.parametrize("write", [write_export, write_parquet])
def test_writers_overwrite_only_previous_job_output(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("not a job's output")
    assert [write(spark.range(size), f"{tmp_path}/output") for size in (3, 2)] == [3, 2]
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()
