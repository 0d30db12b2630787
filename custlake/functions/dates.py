"""Parsing of dates that source systems deliver as text.

Source systems hand over dates in many shapes. Only one shape is accepted:
after trimming spaces, a 4-digit year, a 1-2 digit month and a 1-2 digit day
separated by hyphens that form a real calendar date, optionally followed by a
space or ``T`` and a time of day (which is dropped). Everything else gives
NULL. The rule never raises and never depends on ANSI mode or the session
time zone, so a job gives the same answer on any cluster configuration.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text: year-month-day, then optionally a space or T and a time of day.
# The end is written as "no further character", since "$" also matches before a final line break.
DATE_TEXT_PATTERN = (
    r"(?s)^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    r"([ T]([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]{1,9})?)?)?(?!.)"
)
# The calendar part of an accepted text.
DAY_PART_PATTERN = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})"

ISO_DATE_PATTERN = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(?!.)"

_YYYYMM = re.compile(r"[0-9]{4}(0[1-9]|1[0-2])")


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date_text(col: Column | str) -> Column:
    """Date parsed from text by the accepted shape; NULL for anything else."""
    text = F.trim(_as_column(col))
    day_part = F.regexp_extract(text, DAY_PART_PATTERN, 1)
    # The cast rejects impossible dates such as 2024-02-30 and, unlike parsing by a
    # format, never passes through the session's time zone.
    return F.when(text.rlike(DATE_TEXT_PATTERN), day_part.try_cast("date"))


def parse_date_sql(column_name: str) -> str:
    """The same rule as :func:`parse_date_text`, as Spark SQL text."""
    text = f"trim({column_name})"
    return (
        f"CASE WHEN {text} RLIKE '{DATE_TEXT_PATTERN}' "
        f"THEN try_cast(regexp_extract({text}, '{DAY_PART_PATTERN}', 1) AS DATE) END"
    )


def year_of_date_text(col: Column | str) -> Column:
    """Calendar year of a date text, NULL when the text does not parse."""
    return F.year(parse_date_text(col))


def month_key(date_col: Column | str) -> Column:
    """Six-digit ``yyyymm`` text of a date; NULL with the date."""
    return F.date_format(_as_column(date_col), "yyyyMM")


def iso_date_text(col: Column | str) -> Column:
    """Date from strict ``YYYY-MM-DD`` text (campaign calendars)."""
    text = F.trim(_as_column(col))
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def check_month(yyyymm: str | None) -> str:
    """Validate a ``yyyymm`` parameter; raise ``ValueError`` when malformed."""
    if yyyymm is None:
        raise ValueError("month parameter yyyymm is required")
    text = str(yyyymm)
    if not _YYYYMM.fullmatch(text):
        raise ValueError(f"month parameter must be six digits yyyymm, got {yyyymm!r}")
    return text


def month_bounds(yyyymm: str) -> tuple[date, date]:
    """First day of the month and first day of the next month."""
    text = check_month(yyyymm)
    year, month = int(text[:4]), int(text[4:])
    start = date(year, month, 1)
    end = date(year + (month == 12), month % 12 + 1, 1)
    return start, end
