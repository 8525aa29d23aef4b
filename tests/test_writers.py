"""Writers and readers: formats, save modes, file counts, sorted layouts.

The text values are made up to stress the CSV writer.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerline.sources import files
from ledgerline.sources.writers import (
    OutputError, data_files, read_result, write_result,
)

SCHEMA = "id bigint, ts timestamp_ntz, s string, n int"
ROWS = [
    (1, dt.datetime(2021, 1, 1, 0, 0, 0, 123456), "", 5),
    (2, None, None, None),
    (3, dt.datetime(2021, 1, 1, 9, 30), ' a "q", b\t ', 7),
    (4, dt.datetime(2021, 1, 1), "line1\nline2", 8),
    (5, dt.datetime(2022, 12, 31, 23, 59, 59), "ﬁnished ＣＯＭＰＬＥＴＥ", 0),
]


@pytest.fixture
def frame(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.mark.parametrize("fmt", ["csv", "orc", "parquet", "json"])
def test_round_trip_keeps_every_value(spark, frame, tmp_path, fmt):
    path = str(tmp_path / fmt)
    write_result(frame, path, fmt)
    back = read_result(spark, path, fmt, frame.schema)
    assert sorted(map(tuple, back.collect())) == sorted(ROWS, key=lambda r: r[0])


def test_header_csv_round_trip_and_header_line(spark, frame, tmp_path):
    path = str(tmp_path / "h")
    write_result(frame, path, "csv", header=True)
    first = next(p for p in sorted(os.listdir(path)) if p.startswith("part-"))
    assert open(os.path.join(path, first)).readline().strip() == "id,ts,s,n"
    back = read_result(spark, path, "csv", frame.schema, header=True)
    assert sorted(map(tuple, back.collect())) == ROWS
    raw = files.scan_csv_header(spark, path)
    assert {r.s for r in raw.collect()} >= {"", None}


def test_create_refuses_existing_folder_and_keeps_files(spark, frame, tmp_path):
    path = str(tmp_path / "once")
    write_result(frame, path, "csv")
    before = data_files(spark, path)
    with pytest.raises(Exception):
        write_result(frame, path, "csv")
    assert data_files(spark, path) == before


def test_overwrite_replaces_old_contents(spark, frame, tmp_path):
    path = str(tmp_path / "over")
    write_result(spark.range(100).selectExpr("id", "'old' AS s"), path, "orc")
    write_result(frame, path, "orc", mode="overwrite")
    assert read_result(spark, path, "orc").count() == len(ROWS)


def test_unknown_format_and_overlap_are_rejected(frame, tmp_path):
    with pytest.raises(OutputError):
        write_result(frame, str(tmp_path / "x"), "xlsx")
    with pytest.raises(OutputError):
        write_result(frame, str(tmp_path / "in" / "out"), "csv", inputs=[str(tmp_path / "in")])


def test_file_counts(spark, tmp_path):
    df = spark.range(0, 1000, numPartitions=7)
    write_result(df, str(tmp_path / "c"), "parquet", max_files=2)
    assert len(data_files(spark, str(tmp_path / "c"))) <= 2
    write_result(df, str(tmp_path / "r"), "parquet", files=3)
    assert len(data_files(spark, str(tmp_path / "r"))) == 3


def test_sorted_output_keeps_order_across_files(spark, tmp_path):
    df = spark.range(0, 5000, numPartitions=5).selectExpr("(id * 7919) % 5000 AS k")
    path = str(tmp_path / "s")
    write_result(df, path, "csv", files=2, sort_by=["k"])
    names = data_files(spark, path)
    assert len(names) == 2
    values = []
    for n in names:
        values += [int(line) for line in open(os.path.join(path, n))]
    assert values == sorted(values) and len(values) == 5000


def test_load_by_layout_gives_one_schema(spark, odd_dir, tmp_path):
    from ledgerline.sources import tables

    items = tables.items(spark, odd_dir)
    expected = sorted(map(tuple, items.collect()), key=repr)
    for layout in ("csv_header", "csv", "orc"):
        path = str(tmp_path / layout)
        if layout == "orc":
            write_result(items, path, "orc")
        else:
            write_result(items, path, "csv", header=layout == "csv_header")
        got = files.load_by_layout(spark, path, layout)
        assert got.schema == items.schema
        assert sorted(map(tuple, got.collect()), key=repr) == expected
