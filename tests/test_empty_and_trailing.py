import os

from pyspark.sql import functions as F

from lotwatch.functions.json_fields import is_malformed_object, json_text_field
from lotwatch.plans import queries as q


def test_text_after_a_json_object_is_rejected(spark):
    texts = ['{"name":"a"}', ' {"name":"a"} ', '{"name":"a"} junk }', '{"name":"a"} {"name":"b"}', '{"name":"a"},{"name":"b"}', "{}", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows.select(json_text_field("t", "name").alias("name"), is_malformed_object("t").alias("bad")).collect()
    assert [tuple(r) for r in got] == [("a", False), ("a", False), (None, True), (None, True), (None, True), (None, False), (None, False)]


def test_jobs_on_an_empty_price_log(spark, data_root, tmp_path):
    for name in os.listdir(f"{data_root}/sf0.001"):
        if name != "price_log.parquet":
            os.symlink(f"{data_root}/sf0.001/{name}", tmp_path / name)
    log = spark.read.parquet(f"{data_root}/sf0.001/price_log.parquet")
    log.where(F.lit(False)).write.parquet(f"{tmp_path}/price_log.parquet")
    assert q.price_log_cleanup(spark, str(tmp_path)).count() == 0
    events = q.price_history_all_pairs(spark, str(tmp_path)).count()
    assert q.append_sink(spark, str(tmp_path)).count() == events > 0
    q.track_price_history(spark, str(tmp_path)).count()
