"""Clean-up of free text, e-mail addresses and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_text(col: Column | str) -> Column:
    """Trim spaces at both ends and turn empty text into NULL; case is kept."""
    trimmed = F.trim(_as_column(col))
    return F.when(trimmed != F.lit(""), trimmed)


def normalise_email(col: Column | str) -> Column:
    """Trimmed, lower-cased e-mail; NULL when empty."""
    return F.lower(clean_text(col))


def normalise_phone(col: Column | str) -> Column:
    """Digits of a phone number; a leading 1 is dropped from 12 digits.

    Numbers with fewer than 7 digits carry no identity and give NULL.
    """
    digits = F.regexp_replace(_as_column(col), "[^0-9]", "")
    national = F.when(
        (F.length(digits) == 12) & digits.startswith("1"), F.substring(digits, 2, 11)
    ).otherwise(digits)
    return F.when(F.length(national) >= 7, national)


def normalise_status(col: Column | str) -> Column:
    """Order status trimmed and lower-cased."""
    return F.lower(F.trim(_as_column(col)))


def clean_text_columns(df: DataFrame, lower: tuple[str, ...] = ()) -> DataFrame:
    """Apply :func:`clean_text` to every string column, lower-casing ``lower``."""
    exprs = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType):
            cleaned = clean_text(field.name)
            if field.name in lower:
                cleaned = F.lower(cleaned)
            exprs.append(cleaned.alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)
