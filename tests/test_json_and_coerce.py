"""Strict JSON attributes and lenient casts on boundary values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotwatch.functions.coerce import lenient_bool, lenient_date, lenient_number
from lotwatch.functions.json_fields import is_malformed_object, json_integer_field, json_text_field


@pytest.mark.parametrize(
    "text,expected",
    [
        ('{"name": "Nafta", "id": 2}', "Nafta"),
        ('  {"name": "Benzín"}  ', "Benzín"),
        ("{broken", None),
        ('{"name": "Hy', None),
        ("[]", None),
        ("{}", None),
        ("null", None),
        ('{"name": null}', None),
        ("{'name': 'a'}", None),
        (None, None),
    ],
)
def test_json_text_field(spark, text, expected):
    df = spark.createDataFrame([(text,)], "j string")
    assert df.select(json_text_field("j", "name")).first()[0] == expected


def test_json_integer_and_malformed(spark):
    df = spark.createDataFrame([('{"id": 12}',), ('{"id": "12"}',), ("[1]",), (None,), (" {} ",)], "j string")
    rows = df.select(json_integer_field("j", "id").alias("i"), is_malformed_object("j").alias("m")).collect()
    assert [r["i"] for r in rows] == [12, None, None, None, None]
    assert [r["m"] for r in rows] == [False, False, True, False, False]


def test_lenient_casts(spark):
    df = spark.createDataFrame(
        [("459000", "True", "2018"), ("459000.0", "False", "2018-05"), ("NaN", "yes", "2018-05-03T10:00:00"),
         ("", None, "0000-00-00"), ("12d", "true", "junk"), (" 7 ", "False", "2019-02-30")],
        "p string, b string, d string",
    )
    rows = df.select(lenient_number("p").alias("p"), lenient_bool("b").alias("b"), lenient_date("d").alias("d")).collect()
    assert [r["p"] for r in rows] == [459000.0, 459000.0, None, None, None, 7.0]
    assert [r["b"] for r in rows] == [True, False, None, None, None, False]
    assert [r["d"] for r in rows] == [
        dt.date(2018, 1, 1), dt.date(2018, 5, 1), dt.date(2018, 5, 3), None, None, None
    ]
