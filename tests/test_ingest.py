"""Bronze landing: declared schema, rescued data, malformed lines, reference tables."""

from __future__ import annotations

import json

from pyspark.sql import types as T

from switchyard.functions import parse_with_rescue

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])


def _rescue(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    out = parse_with_rescue(df, "line", SCHEMA, ["i"]).orderBy("i")
    return [
        (r["id"], r["n"], None if r["_rescued_data"] is None else json.loads(r["_rescued_data"]))
        for r in out.collect()
    ]


def test_rescue_cases(spark):
    got = _rescue(
        spark,
        [
            '{"id":"a","n":1}',
            '{"id":"e","n":null}',
            '{"id":"b","n":"x"}',
            '{"id":"c","n":1,"extra":{"z":2}}',
            '{"ID":"d","n":1}',
            "{broken",
            '{"id":"f","n":1.5}',
            '{"id":"t","n":5,"q":',
            '{"id":"u","n":2,"note":null}',
        ],
    )
    assert got == [
        ("a", 1, None),
        ("e", None, None),
        ("b", None, {"n": "x"}),
        ("c", 1, {"extra": '{"z":2}'}),
        (None, 1, {"ID": "d"}),
        (None, None, {"_malformed": "{broken"}),
        ("f", None, {"n": "1.5"}),
        (None, None, {"_malformed": '{"id":"t","n":5,"q":'}),
        ("u", 2, {"note": "null"}),
    ]


def test_text_that_only_resembles_json_is_malformed(spark):
    from pyspark.sql import types as T

    from switchyard.functions.json_rescue import parse_with_rescue

    # Lines deliberately damaged for this test.
    lines = {
        '{"id":"a","amount":1.5}': ("a", 1.5, None),
        '{"id":"a"} trailing': (None, None, '{"_malformed":"{\\"id\\":\\"a\\"} trailing"}'),
        '{"id":"a"} {"id":"b"}': (None, None, '{"_malformed":"{\\"id\\":\\"a\\"} {\\"id\\":\\"b\\"}"}'),
        "{'id':'a'}": (None, None, """{"_malformed":"{'id':'a'}"}"""),
        '{"id":"a","amount":"NaN"}': ("a", None, '{"amount":"NaN"}'),
        '{"id":"a","id":"b"}': ("b", None, None),
    }
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("amount", T.DoubleType())])
    df = spark.createDataFrame([(x, x) for x in lines], "line string, raw string")
    found = {r.raw: (r.id, r.amount, r._rescued_data) for r in parse_with_rescue(df, "line", schema, ["raw"]).collect()}
    assert found == lines


def test_dates_need_year_month_and_day(spark):
    from switchyard.functions.typing import utc_date_text, utc_timestamp

    texts = ["10:30", "2026", "2026-03", "2026-03-04", "2026-03-04T10:11:12.345Z", "2026-02-30", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = df.select(utc_timestamp("t").isNotNull(), utc_date_text("t").isNotNull()).collect()
    assert [tuple(r) for r in found] == [(False, False)] * 3 + [(True, True)] * 2 + [(False, False)] * 2
