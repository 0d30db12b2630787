"""Column expressions shared by every job."""

from custlake.functions.dates import (
    check_month,
    iso_date_text,
    month_bounds,
    month_key,
    parse_date_sql,
    parse_date_text,
    year_of_date_text,
)
from custlake.functions.text import (
    clean_text,
    clean_text_columns,
    normalise_email,
    normalise_phone,
    normalise_status,
)

__all__ = [
    "check_month",
    "clean_text",
    "clean_text_columns",
    "iso_date_text",
    "month_bounds",
    "month_key",
    "normalise_email",
    "normalise_phone",
    "normalise_status",
    "parse_date_sql",
    "parse_date_text",
    "year_of_date_text",
]
