"""Typing of text fields as they arrive in the landing feeds.

All functions return Spark ``Column`` expressions, so they stay inside whole-stage codegen.
Casts are ``try_cast``: text that does not parse becomes NULL and the row is later rejected
by its rule instead of failing the job. Time text is read in the session zone, which the
jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates begin with year, month and day; a time alone or a year alone is not one.
_DATED = r"^\s*[0-9]{4,}-[0-9]{1,2}-[0-9]{1,2}"

# Money is stored with two decimals; a value that does not fit becomes NULL.
MONEY_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(c: Column | str) -> Column:
    """Enum normalization: spaces trimmed (tabs kept), then upper case."""
    return F.upper(F.trim(_col(c)))


def trim_lower(c: Column | str) -> Column:
    """Email normalization: spaces trimmed, then lower case."""
    return F.lower(F.trim(_col(c)))


def utc_timestamp(c: Column | str) -> Column:
    """ISO-8601 date or date-time text to TIMESTAMP; anything else NULL."""
    return F.when(_col(c).rlike(_DATED), _col(c).try_cast("timestamp"))


def utc_date_text(c: Column | str) -> Column:
    """Text that begins with a year-month-day date (optionally followed by a space or T
    and anything) to DATE; anything else NULL."""
    return F.when(_col(c).rlike(_DATED), _col(c).try_cast("date"))


def money(c: Column | str) -> Column:
    """A double amount to DECIMAL(18,2), rounded half up; NULL when it does not fit."""
    return _col(c).try_cast(MONEY_TYPE)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp."""
    return F.to_date(_col(ts))


def utc_month(ts_or_date: Column | str) -> Column:
    """First day of the UTC month of a timestamp or date."""
    return F.trunc(F.to_date(_col(ts_or_date)), "month")
