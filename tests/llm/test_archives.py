"""Web archives: round trips, revisits, the ZIP64 form, and reading a choice of records."""

from __future__ import annotations

import hashlib
import os
import zipfile

import pyarrow as pa
import pytest

from ledgerline.llm import archives


@pytest.fixture
def rows():
    """Made-up pages: copies above and below the least length, odd and missing values."""
    long = "<p>é and more</p>\r\n\r\n" * 80
    return [(1, "http://a/1", long), (7, "http://a/7", long), (4, None, long), (None, "http://a/none", long), (2, "http://a/2", "short"),
            (3, "http://a/3", "short"), (5, "http://a/\r\nX-Made-Up: 5", None), (6, "http://ü/6 ?q=%20", ""), (8, "http://a/8", "x" * 3_000_000),
            (9, "http://a/9", long + "!"), (9, "http://a/9", long + "!")]


def test_archived_pages_come_back(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "PACKAGE_RECORDS", 2)
    pages = spark.createDataFrame([(*r, "more") for r in rows], "page_id long, url string, html string, digest string").repartition(3)
    archives.write_packages(pages, f"{tmp_path}/web")
    got = archives.read_packages(spark, f"{tmp_path}/web").collect()
    expected = []
    for page_id, url, html in rows:
        body = (html or "").encode()
        again = len(body) >= 1000 and html == rows[0][2] and page_id != 7
        url = url and url.replace("\r", "%0D").replace("\n", "%0A")
        expected.append((f"urn:page:{'' if page_id is None else page_id}", "revisit" if again else "response", "urn:page:7" if again else None,
                         url, len(body), hashlib.sha1(body).hexdigest(), None if again else body))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    archives.write_packages(pages.where("false"), f"{tmp_path}/none")
    assert archives.read_packages(spark, f"{tmp_path}/none").count() == 0


def test_a_choice_of_records_is_read_by_its_place(spark, rows, tmp_path):
    archives.write_packages(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/web")
    found = archives.entries(spark, spark.read.parquet(f"{tmp_path}/web/packages"))
    assert [r.payload for r in archives.read_records(found.where("url = 'http://a/2'")).collect()] == [b"short"]


def _record(page_id: int, body: bytes) -> bytes:
    return archives.warc_record(page_id, "http://a/", body, len(body), hashlib.sha1(body).hexdigest(), None, "2024-01-01T00:00:00Z")


@pytest.mark.parametrize("large", [False, True])
def test_directories_of_other_packages_are_parsed(spark, tmp_path, monkeypatch, large):
    """A package of another writer: two archives without an index, a compressed member, a comment."""
    if large:  # the ZIP64 form, which is otherwise used beyond 4 GB
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    bodies = [os.urandom(2_000_000), b"", b"two"]
    with zipfile.ZipFile(tmp_path / "other.zip", "w") as package:
        package.writestr("notes.txt", "made up " * 99, zipfile.ZIP_DEFLATED)
        package.writestr("archive/a.warc.gz", _record(0, bodies[0]) + _record(1, bodies[1]))
        package.writestr("archive/b.warc.gz", _record(2, bodies[2]))
        package.comment = b"PK\5\6 is how an end record begins"
    with pa.OSFile(str(tmp_path / "other.zip")) as file:
        assert [(m.name, m.stored) for m in archives.members(file)] == [("notes.txt", False), ("archive/a.warc.gz", True), ("archive/b.warc.gz", True)]
    packages = spark.createDataFrame([(f"{tmp_path}/other.zip",)], "package string")
    got = archives.read_records(archives.entries(spark, packages)).collect()
    assert {r.record_id: bytes(r.payload) for r in got} == {f"urn:page:{i}": b for i, b in enumerate(bodies)}


def test_damage_is_an_error():
    record = _record(1, b"content")
    assert archives.parsed_record(record)["payload"] == b"content"
    other = archives.warc_record(1, None, b"changed", 7, hashlib.sha1(b"content").hexdigest(), None, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="damaged"):
        archives.parsed_record(other)
    with pytest.raises(ValueError, match="not a ZIP"):
        archives.members(pa.BufferReader(b"no package at all, whatever its name says"))
