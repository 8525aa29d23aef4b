"""One writer for every output: format, save mode, header, file count, order.

Layout choices and what they cost:

* ``max_files=n`` uses ``coalesce(n)``: no shuffle, the last stage runs in at
  most n tasks.  Fine for small results; for large ones prefer ``files``.
* ``files=n`` uses a round-robin ``repartition(n)``: one shuffle, rows spread
  evenly regardless of value, order lost.
* ``sort_by=[...]`` writes rows in that order across the files: with ``files``
  it range-partitions into n ordered slices and sorts each slice, so file k
  holds only keys below those of file k+1.  A sort followed by a plain
  ``repartition`` would shuffle the order away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("csv", "orc", "parquet", "json")
MODES = ("errorifexists", "overwrite", "append", "ignore")

# Marker read in place of an unquoted empty CSV field, so that a null and an
# empty string written by ``write_result`` come back as null and "" again.
CSV_NULL_MARK = "\u0000"
_JSON_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


class OutputError(ValueError):
    """An output request that is rejected before anything is written."""


def check_format(fmt: str) -> str:
    fmt = (fmt or "").lower()
    if fmt not in FORMATS:
        raise OutputError(f"unknown output format {fmt!r}; expected one of {FORMATS}")
    return fmt


def _same_or_nested(a: str, b: str) -> bool:
    a, b = a.rstrip("/") + "/", b.rstrip("/") + "/"
    return a.startswith(b) or b.startswith(a)


def check_not_overlapping(target: str, inputs: Sequence[str]) -> None:
    """Refuse a destination that is, contains or lies inside an input path.

    Overwriting a folder that the same job reads deletes the input before it
    has been read.
    """
    for src in inputs:
        if src and _same_or_nested(target, src):
            raise OutputError(f"destination {target!r} overlaps input {src!r}")


def _csv_ready(df: DataFrame) -> DataFrame:
    """Timestamps as Spark's own text: microseconds kept, no zone suffix."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def escaped(df: DataFrame) -> DataFrame:
    r"""Text with ``\n``, ``\r`` and ``\\`` for line breaks and backslashes.

    A CSV record then takes one line, so that Spark can read a large file in
    parts, and a carriage return survives.
    """
    def one_line(name: str):
        text = F.replace(F.col(name), F.lit("\\"), F.lit("\\\\"))
        text = F.replace(text, F.lit("\n"), F.lit("\\n"))
        return F.replace(text, F.lit("\r"), F.lit("\\r")).alias(name)

    return df.select(*[one_line(f.name) if isinstance(f.dataType, T.StringType) else f.name for f in df.schema.fields])


def unescaped(df: DataFrame) -> DataFrame:
    """What ``escaped`` was given."""
    def breaks(part):
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    def whole(name: str):
        parts = F.split(F.col(name), r"\\\\", -1)  # at escaped backslashes
        return F.when(F.col(name).isNotNull(), F.array_join(F.transform(parts, breaks), "\\")).alias(name)

    return df.select(*[whole(f.name) if isinstance(f.dataType, T.StringType) else f.name for f in df.schema.fields])


def laid_out(df: DataFrame, *, files: int | None = None, max_files: int | None = None,
             sort_by: Sequence[str] | None = None) -> DataFrame:
    """Arrange a result's partitions for writing (see the module notes)."""
    if files is not None and files < 1 or max_files is not None and max_files < 1:
        raise OutputError("file counts must be positive")
    if sort_by:
        keys = list(sort_by)
        if files is not None or max_files is not None:
            n = files if files is not None else max_files
            return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
        return df.orderBy(*keys)
    if files is not None:
        return df.repartition(files)
    if max_files is not None:
        return df.coalesce(max_files)
    return df


def write_result(df: DataFrame, path: str, fmt: str = "csv", *, mode: str = "errorifexists",
                 header: bool = False, files: int | None = None,
                 max_files: int | None = None, sort_by: Sequence[str] | None = None,
                 inputs: Sequence[str] = (), folders_by: Sequence[str] = (),
                 compression: str | None = None) -> None:
    """Write ``df`` to ``path``, in one folder for each value of the columns ``folders_by``.

    ``mode='errorifexists'`` fails, writing nothing, when the folder exists;
    ``'overwrite'`` replaces the folder's whole contents.  CSV keeps every
    character of text (no trimming), quotes with ``"`` and doubles inner
    quotes, writes timestamps to the microsecond, and writes a null as an
    empty field and an empty string as ``""``.  One limit of reading CSV
    back with Spark: a carriage return inside a value comes back as a
    newline; ORC, Parquet and JSON keep every character.  ``compression``
    names a codec of the format, instead of the format's own choice.
    """
    fmt = check_format(fmt)
    if mode not in MODES:
        raise OutputError(f"unknown save mode {mode!r}; expected one of {MODES}")
    check_not_overlapping(path, inputs)
    out = laid_out(df, files=files, max_files=max_files, sort_by=sort_by)
    writer = None
    if fmt == "csv":
        writer = _csv_ready(out).write.options(
            header=str(bool(header)).lower(), escape='"', quoteAll="false",
            ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
        )
    elif fmt == "json":
        writer = out.write.options(timestampNTZFormat=_JSON_TIME, ignoreNullFields="false")
    else:
        writer = out.write
    if compression:
        writer = writer.option("compression", compression)
    writer.mode(mode).format(fmt).partitionBy(*folders_by).save(path)


def read_result(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None,
                *, header: bool = False) -> DataFrame:
    """Read back what ``write_result`` wrote, with the types that were written."""
    fmt = check_format(fmt)
    if fmt == "csv":
        reader = spark.read.options(
            header=str(bool(header)).lower(), escape='"', multiLine="true",
            nullValue=CSV_NULL_MARK, mode="FAILFAST",
        )
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(path)
    if fmt == "json":
        reader = spark.read.options(timestampNTZFormat=_JSON_TIME, mode="FAILFAST")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.json(path)
    df = spark.read.format(fmt).load(path)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in an output folder (no markers or checksums)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(hadoop_path)]
    return sorted(n for n in names if not n.startswith(("_", ".")))
