"""Text rules shared by the operators, and how Python code gets whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

T = TypeVar("T")

# Runs of these characters separate words; everything else belongs to a word.
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# Texts handed to one Python call, so that a batch of very long texts stays small.
TEXTS_PER_CALL = 512


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it in a lambda."""
    return F.element_at(F.transform(F.array(value), use), 1)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 when the text is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def in_parts(texts: pd.Series, compute: Callable[[list[str | None]], T]) -> Iterator[T]:
    """``compute`` applied to whole texts, TEXTS_PER_CALL at a time."""
    for start in range(0, len(texts), TEXTS_PER_CALL):
        yield compute(texts.iloc[start : start + TEXTS_PER_CALL].tolist())
