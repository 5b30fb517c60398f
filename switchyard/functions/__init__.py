"""Column expressions shared by the operators: typing, normalizing and JSON rescue."""

from switchyard.functions.json_rescue import parse_with_rescue
from switchyard.functions.typing import (
    money,
    normalize,
    trim_lower,
    utc_date,
    utc_month,
    utc_timestamp,
)

__all__ = [
    "money",
    "normalize",
    "parse_with_rescue",
    "trim_lower",
    "utc_date",
    "utc_month",
    "utc_timestamp",
]
