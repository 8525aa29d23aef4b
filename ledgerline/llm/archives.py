"""Web archives in ZIP packages: written by many tasks, read by byte ranges.

A package is a ZIP file that holds two members as they are, without another
compression: ``archive/data.warc.gz``, WARC records each compressed on its own,
and ``indexes/index.jsonl``, the place of every record in it.  A reader parses
the package's directory, also in the ZIP64 form of large packages, finds the
members in it and reads single records from where they lie.  Nothing is
unpacked, and the records of one package can be read by many tasks.

A page whose content was archived before becomes a short revisit record that
refers to the full one.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import json
import posixpath
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.groups import dealt, joined_back, totals
from ledgerline.session import scratch_dir

#: A package is closed once it has this many bytes or records, which bounds its index.
PACKAGE_BYTES = 1 << 30
PACKAGE_RECORDS = 200_000
#: Neighbouring records are read together up to so many bytes.
SPAN_BYTES = 8 << 20
#: Equal contents shorter than this are archived again rather than referred to.
LEAST_REVISITED = 1000

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"
ENTRIES = "package string, start long, length long, record_id string, record_type string, url string"
RECORDS = ("record_id string, record_type string, refers_to string, url string, payload_bytes long, "
           "payload_digest string, payload binary")


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    local = re.match(r"(?:file:/*)?(/.*|[^:]*$)", path)
    if local:
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", path)
    return fs.FileSystem.from_uri(path)


# ------------------------------------------------------------- ZIP packages

class Member(NamedTuple):
    """A file in a package: its name, whether it is stored as it is, and where its bytes lie."""

    name: str
    stored: bool
    start: int
    size: int


def _at(file: pa.NativeFile, start: int, size: int) -> bytes:
    file.seek(start)
    found = file.read(size)
    if len(found) != size:
        raise ValueError("the package ends too early")
    return found


def _directory(file: pa.NativeFile, size: int) -> tuple[int, int, int]:
    """Number of entries, bytes and start of the central directory."""
    tail = _at(file, max(0, size - 65_557), min(size, 65_557))  # its end record and the longest comment
    place = tail.rfind(b"PK\5\6")
    while place >= 0 and place + 22 + int.from_bytes(tail[place + 20 : place + 22], "little") != len(tail):
        place = tail.rfind(b"PK\5\6", 0, place)
    if place < 0:
        raise ValueError("not a ZIP package")
    entries, length, start = struct.unpack("<HLL", tail[place + 10 : place + 20])
    if entries == 0xFFFF or 0xFFFFFFFF in (length, start):
        locator = _at(file, size - len(tail) + place - 20, 20)
        if locator[:4] == b"PK\6\7":
            large = _at(file, int.from_bytes(locator[8:16], "little"), 56)
            if large[:4] != b"PK\6\6":
                raise ValueError("the package's directory is damaged")
            entries, length, start = struct.unpack("<QQQ", large[32:56])
    return entries, length, start


def _large_sizes(extra: bytes, size: int, start: int, packed: int) -> tuple[int, int]:
    """Size and start of an entry, from its ZIP64 field where the short ones are full."""
    while len(extra) >= 4:
        kind, length = struct.unpack("<HH", extra[:4])
        if kind == 1:
            numbers = iter(struct.unpack(f"<{length // 8}Q", extra[4 : 4 + length // 8 * 8]))
            size = next(numbers) if size == 0xFFFFFFFF else size
            packed = next(numbers) if packed == 0xFFFFFFFF else packed
            start = next(numbers) if start == 0xFFFFFFFF else start
        extra = extra[4 + length :]
    return packed, start


def members(file: pa.NativeFile) -> list[Member]:
    """The files in a package, from its central directory."""
    count, length, start = _directory(file, file.size())
    directory, found, at = _at(file, start, length), [], 0
    for _ in range(count):
        if directory[at : at + 4] != b"PK\1\2":
            raise ValueError("the package's directory is damaged")
        method, = struct.unpack("<H", directory[at + 10 : at + 12])
        packed, size, n, m, k = struct.unpack("<LLHHH", directory[at + 20 : at + 34])
        header, = struct.unpack("<L", directory[at + 42 : at + 46])
        name = directory[at + 46 : at + 46 + n].decode()
        packed, header = _large_sizes(directory[at + 46 + n : at + 46 + n + m], size, header, packed)
        local = _at(file, header, 30)
        data = header + 30 + sum(struct.unpack("<HH", local[26:30]))
        found.append(Member(name, method == 0, data, packed))
        at += 46 + n + m + k
    return found


# ------------------------------------------------------------- WARC records

def _line(value: str) -> str:
    """A header value on one line: control characters as in URLs, ``%0A`` for a line break."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", value)


def warc_record(page_id: int | None, url: str | None, payload: bytes | None, n_bytes: int, digest: str,
                refers_to: int | None, date: str) -> bytes:
    """One compressed record: the page's response, or a revisit if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    block = http + (payload or b"" if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else _line(url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Profile": None if refers_to is None else _IDENTICAL,
        "WARC-Refers-To": None if refers_to is None else f"<{_PAGE}{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _headers(text: bytes) -> dict[str, str]:
    lines = text.decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parsed_record(packed: bytes) -> dict:
    """A record's fields, by the names of ``RECORDS``; content that doesn't match its digest is an error."""
    head, _, rest = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
    full = warc["warc-type"] == "response"
    if full and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the content of {warc['warc-record-id']} is damaged")
    return {
        "record_id": warc["warc-record-id"].strip("<>"), "record_type": warc["warc-type"],
        "refers_to": warc["warc-refers-to"].strip("<>") if "warc-refers-to" in warc else None,
        "url": warc.get("warc-target-uri"), "payload_digest": digest, "payload": payload if full else None,
        "payload_bytes": len(payload) if full else int(_headers(http)["content-length"])}


# ------------------------------------------------------------------ writing

def with_revisits(pages: DataFrame) -> DataFrame:
    """What to archive of each page: ``page_id, url, payload, n_bytes, digest, refers_to``.

    Of pages with equal content of at least ``LEAST_REVISITED`` bytes the one with
    the largest ``page_id`` is archived; ``refers_to`` names it for all others.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("n_bytes"), F.sha1("payload").alias("digest"),
        F.xxhash64("payload").alias("other"))  # guards against contents made to share a digest
    rows = dealt(rows, F.col("page_id"), F.col("url"))
    key = ["digest", "n_bytes", "other"]
    full = totals(rows, key, full=(F.max, F.col("page_id")))
    earlier = (F.col("n_bytes") >= LEAST_REVISITED) & ~F.col("page_id").eqNullSafe(F.col("full"))
    return joined_back(rows, full, key).select(
        "page_id", "url", "payload", "n_bytes", "digest", F.when(earlier, F.col("full")).alias("refers_to"))


class _Package:
    """A package being written, record by record, to a stream that can't go back."""

    def __init__(self, folder: str) -> None:
        system, path = located(folder)
        system.create_dir(path, recursive=True)
        self.path = posixpath.join(folder, f"{uuid.uuid4().hex}.zip")
        self.stream = system.open_output_stream(located(self.path)[1])
        self.package = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.archive = self.package.open(ARCHIVE, "w", force_zip64=True)
        self.index, self.size = [], 0

    def add(self, record: bytes, **entry) -> None:
        self.archive.write(record)
        self.index.append(json.dumps({"start": self.size, "length": len(record), **entry}))
        self.size += len(record)

    def close(self) -> dict:
        self.archive.close()
        self.package.writestr(INDEX, "\n".join(self.index))
        self.package.close()
        self.stream.close()
        return {"package": [self.path], "n_records": [len(self.index)], "n_bytes": [self.size]}


def write_packages(pages: DataFrame, folder: str, date: dt.datetime | None = None) -> None:
    """Archive ``page_id``, ``url`` and ``html`` of all pages in packages in the new folder ``folder``.

    A null ``html`` is an empty page; a null url is left out of the record, and
    control characters in one are written as in URLs.  Repeated rows each give a
    record; rows that share the largest ``page_id`` of their content are all
    archived in full.  Other columns are ignored.

    Tasks write packages under names of their own; the table ``packages``, which
    Spark commits last, lists those that count.  What a lost task leaves behind
    is never read.
    """
    moment = f"{date or dt.datetime.now(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package = None
        for batch in batches:
            for page_id, url, payload, n_bytes, digest, refers_to in zip(*batch.columns, strict=True):
                package = package or _Package(f"{folder}/files")
                refers = refers_to.as_py()
                record = warc_record(page_id.as_py(), url.as_py(), payload.as_py(), n_bytes.as_py(), digest.as_py(), refers, moment)
                package.add(record, record_id=f"{_PAGE}{'' if page_id.as_py() is None else page_id.as_py()}",
                            record_type="response" if refers is None else "revisit", url=url.as_py())
                if package.size >= PACKAGE_BYTES or len(package.index) >= PACKAGE_RECORDS:
                    yield pa.RecordBatch.from_pydict(package.close())
                    package = None
        if package:
            yield pa.RecordBatch.from_pydict(package.close())

    listed = with_revisits(pages).mapInArrow(write, "package string, n_records long, n_bytes long")
    listed.write.parquet(f"{folder}/packages")


# ------------------------------------------------------------------ reading

def _walked(file: pa.NativeFile, member: Member) -> Iterator[dict]:
    """The places of all records of an archive that has no index, found by unpacking it in passing."""
    at, start, unpacker = member.start, member.start, zlib.decompressobj(31)
    while at < member.start + member.size:
        chunk = _at(file, at, min(1 << 20, member.start + member.size - at))
        at += len(chunk)
        while chunk:
            unpacker.decompress(chunk)
            chunk = unpacker.unused_data
            if unpacker.eof:
                end = at - len(chunk)
                yield {"start": start - member.start, "length": end - start}
                start, unpacker = end, zlib.decompressobj(31)


def package_entries(file: pa.NativeFile) -> Iterator[dict]:
    """Place in the package, and what its index says, of each record of a package."""
    files = {m.name: m for m in members(file) if m.stored}
    for name, archive in files.items():
        if not name.startswith("archive/"):
            continue
        index = files.get(INDEX) if name == ARCHIVE else None
        lines = map(json.loads, io.BytesIO(_at(file, index.start, index.size))) if index else _walked(file, archive)
        for entry in lines:
            yield entry | {"start": archive.start + entry["start"]}


def entries(spark: SparkSession, packages: DataFrame) -> DataFrame:
    """The records of all packages named in column ``package``, without reading them: see ``ENTRIES``.

    Archives without an index are walked through; then only places are known.
    """
    names = ENTRIES.replace(",", "").split()[::2]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for package in batch.column("package").to_pylist():
                system, path = located(package)
                with system.open_input_file(path) as file:
                    rows = [{"package": package, **entry} for entry in package_entries(file)]
                for i in range(0, len(rows), 10_000):
                    some = rows[i : i + 10_000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([r.get(n) for r in some], pa.int64() if n in ("start", "length") else pa.string())
                        for n in names], names=names)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return packages.select("package").repartition(tasks, "package").mapInArrow(find, ENTRIES)


def read_records(found: DataFrame) -> DataFrame:
    """The records at the places that ``entries`` gave, all of them or a choice: see ``RECORDS``.

    Neighbouring records are read in one go; ``payload`` is null for revisits,
    whose size and digest are those of the full content.
    """
    names = RECORDS.replace(",", "").split()[::2]
    types = {"payload_bytes": pa.int64(), "payload": pa.binary()}

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, file = None, None
        for batch in batches:
            places = list(zip(*map(pa.Array.to_pylist, batch.columns), strict=True))
            at = 0
            while at < len(places):
                package, start, length = places[at]
                end, upto = start + length, at + 1
                while upto < len(places) and places[upto][:2] == (package, end) and end - start < SPAN_BYTES:
                    end, upto = end + places[upto][2], upto + 1
                if package != open_:
                    system, path = located(package)
                    open_, file = package, system.open_input_file(path)
                span = memoryview(_at(file, start, end - start))
                records = [parsed_record(span[s - start : s - start + n]) for _, s, n in places[at:upto]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[n] for r in records], types.get(n, pa.string())) for n in names], names=names)
                at = upto

    near = F.floor(F.col("start") / SPAN_BYTES)
    ordered = found.select("package", "start", "length").repartition("package", near).sortWithinPartitions("package", "start")
    return ordered.mapInArrow(read, RECORDS)


def read_packages(spark: SparkSession, folder: str) -> DataFrame:
    """All records that ``write_packages`` put in ``folder``."""
    return read_records(entries(spark, spark.read.parquet(f"{folder}/packages")))


def run_archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then digest what the packages give back."""
    folder = scratch_dir(spark, "web-archive")
    write_packages(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)

    def page(record_id: str):
        return F.nullif(F.substring(record_id, len(_PAGE) + 1, 30), F.lit("")).cast("long")

    return read_packages(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "url")
