"""Scans of CSV and ORC files, and one loader for every stored layout.

CSV is never type-inferred: inference reads the data twice and guesses.
Files are either read as text and typed afterwards with checked conversions,
or read by position against a declared schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions import expressions as X
from ledgerline.sources.writers import CSV_NULL_MARK, unescaped

LAYOUTS = ("csv_header", "csv", "orc", "parquet")


class LayoutError(ValueError):
    """An unknown stored layout."""


def scan_csv_raw(spark: SparkSession, path: str, n_columns: int) -> DataFrame:
    """Headerless CSV as text columns ``_c0 .. _c{n-1}``; a header line is data.

    Missing or empty fields are null, fields past the n-th are dropped and blank
    lines are skipped.  A line ends at its line feed, without a carriage return
    before that; other carriage returns belong to their fields.  Text is kept as
    stored, not trimmed; a quoted field may hold commas.
    """
    names = [f"_c{i}" for i in range(n_columns)]
    lines = spark.read.text(path, lineSep="\n").select(X.drop_one_trailing_cr("value").alias("line"))
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}
    schema = ", ".join(f"{name} string" for name in names)
    return lines.where(F.trim("line") != "").select(F.from_csv("line", schema, options).alias("f")).select("f.*")


def scan_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV whose first line names the columns; every column is text.

    An unquoted empty field is null and a quoted empty field (``""``) is
    empty text.  Quoted values may hold line breaks, so records may span
    lines.
    """
    return spark.read.options(
        header="true", escape='"', multiLine="true", inferSchema="false",
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
        nullValue=CSV_NULL_MARK,
    ).csv(path)


def scan_orc(spark: SparkSession, path: str) -> DataFrame:
    """ORC files with the names and types stored in them."""
    return spark.read.orc(path)


def typed_orders_from_text(df: DataFrame) -> DataFrame:
    """Orders text columns (by position) to the orders schema.

    A field converts when it is digits with an optional minus sign within 64
    bits, or a real ``yyyy-MM-dd HH:mm:ss`` date-time (no zone shift);
    otherwise it is null and the row's other fields keep their values.
    """
    c = df.columns
    return df.select(
        X.strict_long(c[0]).alias("order_id"),
        X.strict_datetime(c[1]).alias("order_date"),
        X.strict_long(c[2]).alias("order_product_id"),
        F.col(c[3]).alias("order_status"),
    )


def scan_csv_typed(spark: SparkSession, path: str) -> DataFrame:
    """Headerless orders CSV read by position against the orders schema.

    Header and broken lines stay as rows; a field that does not fit its type
    becomes null.
    """
    return typed_orders_from_text(scan_csv_raw(spark, path, len(schemas.ORDER_COLUMNS)))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns by position, renamed and converted to ``schema``.

    A value that does not convert becomes null instead of failing the job.
    """
    out = []
    for src, field in zip(df.columns, schema.fields):
        out.append(F.col(src).try_cast(field.dataType).alias(field.name))
    return df.select(*out)


def load_by_layout(spark: SparkSession, path: str, layout: str,
                   schema: T.StructType = schemas.ITEMS, escaped: bool = False) -> DataFrame:
    """One logical table from whichever stored layout is named.

    ``csv_header``: CSV with a header line, read as text; ``csv``: headerless
    CSV read by position; ``orc`` and ``parquet``: self-describing files.
    Every layout returns ``schema``'s names and types.  ``escaped`` says that CSV
    text has no line breaks but those of ``writers.escaped``; other CSV tables
    with text are read a whole file at a time.
    """
    if layout in ("csv", "csv_header"):
        # An empty field is null and "" an empty text.  Only text can hold line
        # breaks; tables of numbers stay splittable.
        has_text = not escaped and any(isinstance(f.dataType, T.StringType) for f in schema.fields)
        reader = spark.read.options(escape='"', nullValue=CSV_NULL_MARK, multiLine=str(has_text).lower())
        if layout == "csv":
            reader = reader.schema(schemas.text_schema([f"_c{i}" for i in range(len(schema.fields))]))
        raw = reader.option("header", str(layout == "csv_header").lower()).csv(path)
        raw = unescaped(raw) if escaped else raw
    elif layout == "orc":
        raw = spark.read.orc(path)
    elif layout == "parquet":
        raw = spark.read.parquet(path)
    else:
        raise LayoutError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")
    return conform(raw, schema)


def project_case_insensitive(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """Keep the named columns in the given order, matching names in any case.

    Output columns carry the table's own spelling.  ``None`` or ``["*"]``
    keeps every column.
    """
    if not columns or list(columns) == ["*"]:
        return df.select("*")
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in columns if c.lower() not in by_lower]
    if missing:
        raise KeyError(f"no such columns: {missing}")
    return df.select(*[F.col(by_lower[c.lower()]) for c in columns])
