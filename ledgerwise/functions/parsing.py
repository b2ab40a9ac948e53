"""Strict parsers for the text that the raw layer lands.

Every parser returns NULL for text it does not accept instead of failing the job, so
one bad row cannot stop a rebuild; the quarantine report lists what was nulled. The
accepted shapes are checked with a pattern first and only then converted, because
Spark's casts accept more (a bare year as a date, for example) than the warehouse does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO instant: date, 'T' or one space, hh:mm:ss, optional fraction, then 'Z',
# a +hh:mm / -hh:mm offset, or nothing (read as UTC).
ISO_INSTANT_MICROS = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
)
ISO_INSTANT_ANY_FRACTION = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
)
# Event envelopes always carry a zone: 'Z' or an offset.
ISO_INSTANT_ZONED = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
# Plain decimal text: optional minus, digits, optional point with up to nine digits.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]{0,9})?\z"
YMD_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DMY_DATE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"


def parse_instant(col: Column, pattern: str = ISO_INSTANT_MICROS) -> Column:
    """Instant of ISO text; text without a zone is UTC; other text gives NULL."""
    zoned = F.when(col.rlike(r"(Z|[+-]\d{2}:\d{2})\z"), col).otherwise(F.concat(col, F.lit("Z")))
    # A fraction beyond microseconds is cut to microseconds before the cast.
    trimmed = F.regexp_replace(zoned, r"(\.\d{6})\d+", "$1")
    return F.when(col.rlike(pattern), F.try_to_timestamp(trimmed)).cast("timestamp")


def parse_decimal(col: Column) -> Column:
    """Exact decimal(38,9) of plain decimal text; anything else gives NULL."""
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast("decimal(38,9)"))


def parse_ymd(col: Column) -> Column:
    """Date of 'yyyy-M-d' text (one- or two-digit month and day); else NULL."""
    return F.when(col.rlike(YMD_DATE), F.try_to_date(col, "yyyy-M-d"))


def parse_dmy(col: Column) -> Column:
    """Date of 'dd.MM.yyyy' text; else NULL."""
    return F.when(col.rlike(DMY_DATE), F.try_to_date(col, "dd.MM.yyyy"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC (the session time zone is pinned to UTC)."""
    return F.to_date(ts)


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")
