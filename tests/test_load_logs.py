"""Hourly access-log loads and application logs: what reruns replace, and what they read."""

from __future__ import annotations

import datetime as dt
import os

from feedlake.plans import load_logs
from feedlake.sources.logs import access_log_lines, ingest_access_logs, ingest_multiline_logs, multiline_records
from feedlake.tables import Lake


def root_of(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_an_hour_reads_its_own_folder_only(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    lines = access_log_lines(Lake(spark, root_of(data_dir)), "WEB_ACCESS_H01", dt.date(2026, 2, 2), 5, "MY")
    plan = lines._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.split("\n") if "PushedFilters" in line]
    assert len(scans) == 2 and all("StringContains(file_path,/2026-02-02-05/)" in scan for scan in scans)
    assert {row.file_path.split("/")[4] for row in lines.select("file_path").distinct().collect()} == {"2026-02-02-05"}


def test_long_records_are_joined_in_order(spark):
    texts = ["lost", "START a", *[f"line {number}" for number in range(50)], "START b", "end"]
    lines = spark.createDataFrame([("f", number, text, "X") for number, text in enumerate(texts, 1)],
                                  "file_path string, line_no long, line string, feed_cd string").repartition(4)
    rows = multiline_records(lines, "^START", part_lines=7).orderBy("start_line_no").collect()
    assert [(row.start_line_no, row.n_lines, row.record) for row in rows] == [
        (2, 51, " ".join(texts[1:52])), (53, 2, "START b end")]


def test_event_logs_are_stored(spark, data_dir, scratch_dir):
    root = root_of(data_dir)
    rows = load_logs.load_event_rows(spark, root, scratch_dir)
    wanted = {(row.file_path, row.start_line_no): row for row in ingest_multiline_logs(spark, root).collect()}
    found = rows.collect()
    assert len(found) == len(wanted) > 0
    assert all(row.log_level == wanted[row.file_path, row.line_no].log_level for row in found)
    assert load_logs.load_event_rows(spark, root, scratch_dir).count() == len(wanted)
