"""Layouts the jobs rely on: keyed logs by bucket, and replays in arrival order."""

import os

from pyspark.sql import functions as F
from keyflow.sources.sinks import write_keyed_log


def test_keyed_log_keeps_each_key_in_one_bucket_and_spreads_a_hot_key(spark, tmp_path):
    # Made-up choices: one user holds two thirds of the rows.
    rows = [(i, "hot" if i % 3 else f"u{i}", "red") for i in range(600)]
    df = spark.createDataFrame(rows, "seq long, user string, colour string")
    log = write_keyed_log(df, str(tmp_path / "log"), "user", buckets=4)
    assert log.count() == 600
    assert log.groupBy("user").agg(F.countDistinct("bucket").alias("b")).where("b > 1").count() == 0
    hot = log.where("user = 'hot'").select("bucket").first()[0]
    files = [f for f in os.listdir(tmp_path / "log" / f"bucket={hot}") if f.endswith(".parquet")]
    assert len(files) > 1
