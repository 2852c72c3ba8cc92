"""Loads whose rows spread over very many partitions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedlake.sources.logs import HOUR_FOLDER
from feedlake.streaming import landed


def test_hourly_stream_takes_a_batch_of_very_many_hours(spark, scratch_dir):
    hour = F.timestamp_add("HOUR", F.col("id").cast("int"), F.lit("2026-01-01").cast("timestamp"))
    lines = spark.range(1100).select(
        F.concat(F.lit("/landing/WEB/SG/"), F.date_format(hour, "yyyy-MM-dd-HH"), F.lit("/a.log")).alias("file_path"),
        F.lit("WEB").alias("feed_cd"), F.lit(1).cast("long").alias("line_no"), F.lit("10.0.0.1 GET").alias("line"),
        F.lit("2026-06-01").cast("timestamp").alias("landed_ts"))
    lines.write.parquet(os.path.join(scratch_dir, "feed_lines.parquet"))
    stream = landed.lines_stream(spark, scratch_dir, ["WEB"]).where(F.col("file_path").rlike(HOUR_FOLDER))
    staged, typed, checkpoint = (os.path.join(scratch_dir, name) for name in ("staged", "typed", "checkpoint"))
    landed.land_hourly_logs(spark, stream, [("CLIENT_IP", r"^(\S+)")], staged, typed, checkpoint)
    found = landed.hourly_summary(spark.read.parquet(typed)).agg(
        F.count("*"), F.sum("files"), F.sum("lines"), F.sum("parsed")).first()
    assert tuple(found) == (1100, 1100, 1100, 1100)
