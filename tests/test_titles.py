"""Title parsers on hand-worked titles (made up for the test)."""

import pytest
from pyspark.sql import functions as F

from lotwatch.functions.titles import engine_size, equipment, power

CASES = [
    ("Octavia 2.0 TDI 110kW, ČR, 1.maj, navi", "2.0", 110, "navi"),
    ("Golf 1,6 TDI 77 kW", "1.6", 77, "6 TDI 77 kW"),
    ("BMW 320d 190 PS, automat", None, 190, None),
    ("Punto 8V 60hp 44kW", "8", 44, None),
    ("Astra 16V, koupeno v ČR, tažné", None, None, "koupeno v tažné"),
    ("Superb 110,5 kW 2.0", "2.0", None, "5 kW 2.0"),
    ("Fabia 55kv, čr, serv.kniha, ACC", None, 55, "ACC"),
    ("Kodiaq, klimatizace, klima", None, None, "klimatizace"),
    ("Golf, 1,6 TDI", "1.6", None, "1 6 TDI"),
    ("  A6 3.0 TDI 200 KW ,  1. maj , servis ", "3.0", 200, "1. maj servis"),
    (None, None, None, None),
]


@pytest.mark.parametrize("title,motor,pw,equip", CASES)
def test_title_attributes(spark, title, motor, pw, equip):
    df = spark.createDataFrame([(title,)], "name string")
    row = df.select(
        engine_size("name").alias("m"), power("name").alias("p"), equipment("name").alias("e")
    ).first()
    assert (row["m"], row["p"], row["e"]) == (motor, pw, equip)


def test_equipment_terms_are_whole_words(spark):
    df = spark.createDataFrame([("X, klimatizace, ACC, AC, majitelka, čR",)], "name string")
    assert df.select(equipment(F.col("name"))).first()[0] == "klimatizace ACC majitelka"
