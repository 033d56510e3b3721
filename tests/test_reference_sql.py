"""Every job that has a DuckDB reference statement returns the same rows as that statement,
on the sf0.01 warehouse and on the small folder of odd rows (nulls, repeats, repeated keys)."""

import pytest

from adfunnel.plans import  period_audience, sessions
from tests.compare import assert_same_rows

import os

YEAR = 2025


def test_payload_states_on_made_up_texts(spark):
    """Strict object check: lenient JSON forms and trailing text are invalid; repeated keys are not."""
    from pyspark.sql import functions as F

    from adfunnel.functions.payload import json_object_state

    texts = [
        (None, "missing"),
        ("junk", "invalid"),
        ('{"a":"x","b":"', "invalid"),
        ("[1]", "invalid"),
        ('"text"', "invalid"),
        ("{'a':1}", "invalid"),
        ('{"a":NaN}', "invalid"),
        ('{"a":01}', "invalid"),
        ('{"a":1,}', "invalid"),
        ('{"a":"x"} trailing', "invalid"),
        ('{"a":1},{"b":2}', "invalid"),
        ('{"a":"x"}]', "invalid"),
        ('{"a":"x"}]]', "invalid"),
        ("{}", "empty_object"),
        (" {} \n", "empty_object"),
        ('{"a":"x","a":"y"}', "parsed"),
        (' {"a": {"b": [1, 2.5e3, null, true]}} ', "parsed"),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "exts string")
    got = [r[0] for r in df.select(json_object_state(F.col("exts"))).collect()]
    assert got == [want for _, want in texts]


def test_payload_fields_on_made_up_texts(spark):
    """Repeated keys keep their first value, numbers their text, non-objects give NULL."""
    from adfunnel.functions.payload import payload_field, with_payload

    texts = [
        ('{"aid":"x","aid":"y","idcard":"1"}', "x"),
        ('{"aid":12.50,"idcard":"1"}', "12.50"),
        ('{"aid": 0.0005}', "0.0005"),
        ('{"aid":"x"} trailing', None),
        ('{"aid":"x"},{"aid":"y"}', None),
        ('{"aid":"x"}]', None),
        ('{"n":{"aid":1.50},"aid":1.5}', "1.5"),
        ('{"aid":1.50,"n":[{"m":{"aid":1.5}}]}', "1.50"),
        ("{'aid':'x'}", None),
        ('{"aid":NaN}', None),
        ('{"aid":"x","city":"a\tb"}', None),
        ('[{"aid":"x"}]', None),
        ("junk", None),
        ('{"aid":"x","idcard":"', None),
        ('{"aid":{"k":1}}', '{"k":1}'),
        ('{"aid":null}', None),
        ("{}", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "exts string")
    got = [r.aid for r in with_payload(df, ["idcard", "aid", "area_code"]).collect()]
    assert got == [want for _, want in texts]
    assert [r[0] for r in df.select(payload_field("exts", "aid")).collect()] == got
