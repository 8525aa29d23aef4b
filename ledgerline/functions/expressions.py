"""Column expressions shared by the jobs.

Everything here is built from Spark's own functions, so it is evaluated in
the JVM inside whole-stage generated code; nothing calls back into Python.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- statuses

def status_is(c: ColumnOrName, values: Iterable[str]) -> Column:
    """Exact membership: case, spaces and every character count; null fails.

    A plain ``IN`` on the stored column, so Spark pushes it into the scan.
    """
    return _col(c).isin(list(values))


def status_is_any_case(c: ColumnOrName, values: Iterable[str]) -> Column:
    """Membership after upper-casing both sides (Unicode rules, any locale).

    Only letter case is ignored: padding, tabs, zero-width or full-width
    characters still make a value differ.
    """
    return F.upper(_col(c)).isin([v.upper() for v in values])


def title_case(c: ColumnOrName) -> Column:
    """Each space-separated word gets an upper-case first letter, the rest lower.

    Only the space character separates words, so ``PENDING_PAYMENT`` becomes
    ``Pending_payment``.
    """
    return F.initcap(_col(c))


def status_title_is(c: ColumnOrName, values: Iterable[str]) -> Column:
    """Membership of the title-cased status in title-cased values."""
    return title_case(c).isin([v[:1].upper() + v[1:].lower() for v in values])


# -------------------------------------------------------------------- time

DAY_TEXT = "yyyy-MM-dd"
DATETIME_TEXT = "yyyy-MM-dd HH:mm:ss"


def day_text(c: ColumnOrName) -> Column:
    """Calendar day of a timestamp as ``yyyy-MM-dd`` text; null stays null."""
    return F.date_format(_col(c), DAY_TEXT)


def _ts(value: dt.date | dt.datetime) -> Column:
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def in_half_open(c: ColumnOrName, low: dt.date | dt.datetime,
                 high: dt.date | dt.datetime) -> Column:
    """``low <= c < high`` on a timestamp column; a range Parquet can push down."""
    col = _col(c)
    return (col >= _ts(low)) & (col < _ts(high))


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """First day of a ``yyyy-MM`` month and first day of the next."""
    year, mon = (int(p) for p in month.split("-"))
    start = dt.date(year, mon, 1)
    end = dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return start, end


def in_month(c: ColumnOrName, month: str) -> Column:
    """Rows of one calendar month, times of day included."""
    start, end = month_bounds(month)
    return in_half_open(c, start, end)


_YEAR = re.compile(r"^\d{4}$")
_MONTH = re.compile(r"^\d{4}-\d{2}$")
_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def starts_with_text(c: ColumnOrName, prefix: str) -> Column:
    """Timestamps whose ``yyyy-MM-dd HH:mm:ss`` text starts with ``prefix``.

    A year, month or day prefix becomes a half-open timestamp range, which
    reaches the Parquet scan as a pushed filter; any other prefix is matched
    on the formatted text.
    """
    if _YEAR.match(prefix):
        y = int(prefix)
        return in_half_open(c, dt.date(y, 1, 1), dt.date(y + 1, 1, 1))
    if _MONTH.match(prefix):
        return in_month(c, prefix)
    if _DAY.match(prefix):
        day = dt.date.fromisoformat(prefix)
        return in_half_open(c, day, day + dt.timedelta(days=1))
    return F.date_format(_col(c), DATETIME_TEXT).startswith(prefix)


def in_recent_days(c: ColumnOrName, as_of: dt.date, days_back: int) -> Column:
    """``as_of - days_back <= c < as_of + 1 day``: whole calendar days."""
    return in_half_open(c, as_of - dt.timedelta(days=days_back),
                        as_of + dt.timedelta(days=1))


def is_before_today(c: ColumnOrName) -> Column:
    """True when a timestamp is before today's midnight in the session time zone.

    ``current_date`` is fixed once per query, so every row sees the same day.
    """
    return _col(c) < F.current_date().cast("timestamp_ntz")


def day_before(c: ColumnOrName, days: int = 1) -> Column:
    """Calendar day of a timestamp minus whole days, as a date."""
    return F.date_sub(F.to_date(_col(c)), days)


# ------------------------------------------------------------------- money

def line_amount(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Exact quantity x unit price: int x decimal(17,4) gives decimal(28,4)."""
    return _col(quantity) * _col(price)


def to_cents(c: ColumnOrName, scale: int = 2) -> Column:
    """Round a decimal half away from zero (``round``, not banker's ``bround``)."""
    return F.round(_col(c), scale)


# ------------------------------------------------------- strict text parsing

_INTEGER = r"^-?[0-9]+\z"
_DECIMAL_17_4 = r"^-?[0-9]{1,13}(\.[0-9]{1,4})?\z"
_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strict_long(text: ColumnOrName) -> Column:
    """Digits with an optional minus sign, within 64 bits; otherwise null."""
    t = _col(text)
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def strict_int(text: ColumnOrName) -> Column:
    """Digits with an optional minus sign, within 32 bits; otherwise null."""
    t = _col(text)
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def strict_money(text: ColumnOrName) -> Column:
    """At most 13 integer digits and 4 decimals, as decimal(17,4); else null."""
    t = _col(text)
    return F.when(t.rlike(_DECIMAL_17_4), t.try_cast("decimal(17,4)"))


def strict_datetime(text: ColumnOrName) -> Column:
    """A real ``yyyy-MM-dd HH:mm:ss`` date-time as timestamp_ntz; else null.

    The pattern check fixes the layout; the cast rejects impossible dates
    such as February 30 or hour 24.  No time zone is involved.
    """
    t = _col(text)
    return F.when(t.rlike(_DATETIME), t.try_cast("timestamp_ntz"))


def lenient_long(text: ColumnOrName) -> Column:
    """Text to bigint ignoring surrounding white space; null when not a whole number."""
    return _col(text).try_cast("bigint")


# ------------------------------------------------------------ CSV splitting

# One CSV field: a double-quoted field (quotes doubled inside), or an unquoted
# field that does not start with a quote and holds no comma.
# Possessive repeats never go back, so a long field or line needs no deep stack.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?:[^,"][^,]*+)?+)'
_WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+\z"
# For a line with a comma put in front, so that an empty first field counts too.
_EACH_FIELD = rf",({_FIELD})"


def drop_one_trailing_cr(line: ColumnOrName) -> Column:
    """Remove a single carriage return at the very end of a line."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def csv_well_formed(line: ColumnOrName) -> Column:
    """True when a line splits cleanly into CSV fields (quotes balanced)."""
    return _col(line).rlike(_WELL_FORMED)


def csv_fields(line: ColumnOrName) -> Column:
    """The fields of one CSV line as an array of text, null when malformed.

    Quoted fields lose their enclosing quotes and doubled inner quotes become
    one; empty fields become null.  A line without any quote is split on
    commas directly; only lines with quotes go through the field pattern.
    """
    text = _col(line)
    quoted = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_EACH_FIELD), 1)
    unquoted = F.transform(
        quoted,
        lambda f: F.when(
            f.startswith('"'),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
    fields = (
        F.when(~text.contains('"'), F.split(text, ",", -1))
        .when(text.rlike(_WELL_FORMED), unquoted)
    )
    return F.transform(fields, lambda f: F.nullif(f, F.lit("")))
