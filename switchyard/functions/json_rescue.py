"""Parse a JSON line under a declared schema and keep what does not fit.

The line is parsed twice: once to the declared struct and once to ``map<string,string>``
(every value as its text: string content unquoted, other values as compact JSON). A map
entry is *rescued* when its key is not declared (case-sensitive) or when its value is
non-null while the typed field came out NULL (a string where a number is declared, a
fraction where an integer is declared). The rescued entries become a JSON object text;
NULL when nothing is rescued, so rules can test ``_rescued_data IS NULL``. A line that is
not a JSON object yields all fields NULL and ``{"_malformed": <the line>}``.

Both parses are built-in expressions evaluated once per row, produced by a generator so
that rules on the typed fields are not pushed below the parse (which would re-parse the
line for every field a rule reads); the fields and the rescue are derived from the parsed
columns, where a cheap precheck skips the map functions for rows with nothing to rescue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MALFORMED_KEY = "_malformed"
_TEXT_MAP = T.MapType(T.StringType(), T.StringType())
# Standard JSON only: no single quotes, and "NaN" is a text, not a number.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PARSED, _AS_TEXT, _ALONE = "_parsed", "_as_text", "_alone"


def parse_columns(alone: Column, schema: T.StructType) -> list[Column]:
    """The two parses of a line that passed ``only_object``, as columns to add in one projection."""
    return [
        F.from_json(alone, schema, JSON_OPTIONS).alias(_PARSED),
        F.from_json(alone, _TEXT_MAP, JSON_OPTIONS).alias(_AS_TEXT),
    ]


def only_object(line: Column) -> Column:
    """The line, or NULL if more text follows its JSON value: the parser stops reading there."""
    return F.when(F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1, line)


def _parsed_once(alone: Column, schema: T.StructType) -> Column:
    """Both parses produced by a generator. Filters on parsed fields cannot be pushed
    below a generator's output, so a rule written against the typed fields is evaluated
    on the parsed columns instead of re-parsing the line for each field it reads."""
    return F.inline(F.array(F.struct(*parse_columns(alone, schema))))


def rescue_columns(line: Column, schema: T.StructType) -> tuple[list[Column], Column]:
    """(typed fields in schema order, ``_rescued_data``) from the parsed columns."""
    parsed, as_text = F.col(_PARSED), F.col(_AS_TEXT)
    names = [f.name for f in schema.fields]
    malformed = as_text.isNull()

    def keep(k: Column, v: Column) -> Column:
        # Undeclared, or declared with a value whose typed field came out NULL.
        typed_null = F.lit(False)
        for n in reversed(names):
            typed_null = F.when(k == n, parsed.getField(n).isNull()).otherwise(typed_null)
        return ~k.isin(names) | (v.isNotNull() & typed_null)

    # A JSON null under an undeclared key is kept as the text "null".
    rescued = F.transform_values(
        F.map_filter(as_text, keep), lambda k, v: F.coalesce(v, F.lit("null"))
    )
    declared_present = sum(F.map_contains_key(as_text, n).cast("int") for n in names)
    any_lost = F.lit(False)
    for n in names:
        any_lost = any_lost | (as_text[n].isNotNull() & parsed.getField(n).isNull())
    needs_rescue = (F.size(as_text) > declared_present) | any_lost
    rescued_text = (
        F.when(malformed, F.to_json(F.create_map(F.lit(MALFORMED_KEY), line)))
        .when(~needs_rescue | (F.size(rescued) == 0), F.lit(None).cast("string"))
        .otherwise(F.to_json(rescued))
    )
    fields = [
        F.when(malformed, F.lit(None).cast(f.dataType))
        .otherwise(parsed.getField(f.name))
        .alias(f.name)
        for f in schema.fields
    ]
    return fields, rescued_text.alias("_rescued_data")


def parse_with_rescue(df: DataFrame, line: str, schema: T.StructType, keep: list[Column | str]) -> DataFrame:
    """``df`` with ``line`` parsed under ``schema``: the declared fields,
    ``_rescued_data``, then the ``keep`` columns."""
    # Checked in a projection of its own: a generator would check the line again for each parse.
    checked = df.select(F.col(line), *keep, only_object(F.col(line)).alias(_ALONE))
    parsed = checked.select("*", _parsed_once(F.col(_ALONE), schema))
    fields, rescued = rescue_columns(F.col(line), schema)
    kept = [c if isinstance(c, str) else c for c in keep]
    names = [k if isinstance(k, str) else None for k in kept]
    return parsed.select(*fields, rescued, *[n for n in names if n is not None])
