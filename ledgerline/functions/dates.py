"""Strict calendar dates from untyped text.

A purchase date is trusted only when it is exactly ten characters
``yyyy-MM-dd`` naming a real day; anything else (other separators, a time
suffix, surrounding spaces, February 31) is treated as unknown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` anchors at the true end of input; ``$`` would accept a trailing newline.
_DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def has_day_shape(text: Column) -> Column:
    """True when the text looks like yyyy-MM-dd with digits only."""
    return text.rlike(_DAY_SHAPE)


def strict_day(text: Column) -> Column:
    """The DATE a text names, or null unless it is exactly a valid yyyy-MM-dd."""
    return F.when(has_day_shape(text), F.try_to_date(text, "yyyy-MM-dd"))


def month_start(day: Column) -> Column:
    """First day of the month of a date (null stays null)."""
    return F.trunc(day, "month")


def date_problem(text: Column) -> Column:
    """Why a purchase date is not good, or null when it is.

    'missing'     null, empty or only white space
    'impossible'  yyyy-MM-dd digits that name no real day (2023-02-31, month 13)
    'bad_format'  anything else
    """
    return (
        F.when(strict_day(text).isNotNull(), F.lit(None).cast("string"))
        .when(text.isNull() | (F.regexp_replace(text, r"\s", "") == F.lit("")), F.lit("missing"))
        .when(has_day_shape(text), F.lit("impossible"))
        .otherwise(F.lit("bad_format"))
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
