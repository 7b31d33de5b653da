"""Calendar keys derived from dates and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(ts: Column | str) -> Column:
    """Calendar month as ``'YYYY-MM'`` text."""
    return F.date_format(_col(ts), "yyyy-MM")


def iso_weekday(ts: Column | str) -> Column:
    """ISO day of week: 1 for Monday to 7 for Sunday."""
    return (F.weekday(_col(ts)) + 1).cast("int")


def year_number(d: Column | str) -> Column:
    return F.year(_col(d)).cast("int")


def year_month_number(d: Column | str) -> Column:
    """``year * 100 + month``, e.g. 202102."""
    d = _col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end`` (timestamps with or without zone)."""
    gap = _col(end) - _col(start)  # zone-free stamps differ by the clock, whatever the session's zone
    part = lambda unit: F.extract(F.lit(unit), gap).cast("double")
    return part("DAY") * 24 + part("HOUR") + part("MINUTE") / 60 + part("SECOND") / 3600


def parse_iso_date(text: Column | str) -> Column:
    """A ``YYYY-MM-DD`` text as a date; NULL when the text is not a valid day."""
    text = _col(text)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def utc_instant(column: str) -> Column:
    """A time without a zone as the instant that it is in UTC, whatever the session's zone is;
    watermarks need instants."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(column)))
