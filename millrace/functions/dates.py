"""Date and time expressions for dirty feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats tried, in order, for free-form join dates in the customer feed.
# Each carries the shape its text must have, so that only a whole-text match
# is parsed: month/day/year with slashes, ISO year-month-day, day-month-year
# with hyphens, and eight digits day-month-year.
MIXED_DATE_FORMATS = [
    ("M/d/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$"),
    ("yyyy-M-d", r"^\d{4}-\d{1,2}-\d{1,2}$"),
    ("d-M-yyyy", r"^\d{1,2}-\d{1,2}-\d{4}$"),
    ("ddMMyyyy", r"^\d{8}$"),
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_strict(c, fmt: str, shape: str | None = None) -> Column:
    """Date from text in ``fmt``, NULL when the text does not have the
    format's shape or is not a real calendar date."""
    col = _col(c)
    parsed = F.try_to_date(col, fmt)
    if shape is None:
        return parsed
    return F.when(col.rlike(shape), parsed)


def parse_mixed_dates(c, formats=MIXED_DATE_FORMATS) -> Column:
    """The first format that reads the whole text as a real date wins."""
    col = _col(c)
    return F.coalesce(*[parse_date_strict(col, fmt, shape) for fmt, shape in formats])


def format_dd_mon_yyyy(c) -> Column:
    """``02-JAN-2025`` style text."""
    return F.upper(F.date_format(_col(c), "dd-MMM-yyyy"))


def parse_timestamp_strict(c, fmt: str = "yyyy-MM-dd HH:mm:ss",
                           shape: str | None = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$") -> Column:
    """Zone-less timestamp from text in ``fmt``; NULL when the text does not
    have ``shape`` or is not a real time.

    ``try_to_timestamp`` validates; the value itself comes from
    ``to_timestamp_ntz`` so that no session time zone shifts it.
    """
    col = _col(c)
    valid = F.try_to_timestamp(col, F.lit(fmt)).isNotNull()
    if shape is not None:
        valid = col.rlike(shape) & valid
    return F.to_timestamp_ntz(F.when(valid, col), F.lit(fmt))


def minutes_between(start, end) -> Column:
    """Whole minutes from ``start`` to ``end`` with both ends truncated to
    the minute first, so 09:00:59 to 09:01:00 counts as one minute."""
    s = F.date_trunc("minute", _col(start))
    e = F.date_trunc("minute", _col(end))
    return F.timestamp_diff("MINUTE", s, e)


def month_start(c) -> Column:
    """First day of the value's month, as a date."""
    return F.trunc(_col(c), "month")
