"""Typed attributes of semi-structured (VARIANT) values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_at(variant: Column, path: str) -> Column:
    """The string at ``path``; NULL when missing, when a step is not an object, or when
    the value is not a string (a number is not turned into text)."""
    value = F.try_variant_get(variant, path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
