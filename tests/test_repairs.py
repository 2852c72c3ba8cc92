"""Edges of parsing, streams over folders of part files, and maintenance of catalog tables."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from feedlake.functions.numbers import is_number_ok
from feedlake.operators.parsing import csv_cells
from feedlake.plans.compaction import compact_table
from feedlake.plans.maintenance import purge_partitions
from feedlake.plans.publish import transfer_report
from feedlake.spec import unquote
from feedlake.streaming import landed


def one(spark, value, expression):
    return spark.createDataFrame([(value,)], "v string").select(expression(F.col("v"))).first()[0]


def test_csv_cells(spark):
    assert one(spark, ",b,c", csv_cells) == ["", "b", "c"]
    assert one(spark, "", csv_cells) == [""]
    assert one(spark, 'a,"b,""x""",', csv_cells) == ["a", 'b,"x"', ""]


def test_unquote_and_numbers_with_line_end_characters(spark):
    assert one(spark, '"a\r"', unquote) == "a\r"
    assert one(spark, '"a\u0085b"', unquote) == "a\u0085b"
    assert one(spark, "123\u0085", is_number_ok) is False
    assert one(spark, "123", is_number_ok) is True


def test_stream_reads_a_folder_of_part_files(spark, scratch_dir):
    table = os.path.join(scratch_dir, "feed_lines.parquet")

    def deliver(path):
        rows = [(path, "A", number, f"line {number}", dt.datetime(2026, 1, 1)) for number in (1, 2)]
        (spark.createDataFrame(rows, "file_path string, feed_cd string, line_no long, line string, landed_ts timestamp")
         .repartition(2).write.mode("append").parquet(table))

    deliver("/landing/a.txt")
    state = os.path.join(scratch_dir, "state")
    assert [row.lines for row in landed.stream_landed_files(spark, scratch_dir, state=state).collect()] == [2]
    deliver("/landing/b.txt")
    assert [row.lines for row in landed.stream_landed_files(spark, scratch_dir, state=state).collect()] == [2, 2]


def test_compaction_keeps_other_partitions_and_purge_other_tables(spark, scratch_dir):
    day, name = dt.date(2026, 1, 1), f"accounts_{uuid.uuid4().hex[:8]}"
    rows = [("1", "SG", day, "i1"), ("2", "SG", day, "i2"), ("3", "MY", day, "i1")]
    source = (spark.createDataFrame(rows, "acct_no string, site_id string, biz_dt date, proc_instance_id string")
              .withColumn("proc_ts", F.lit(dt.datetime(2026, 1, 2))))
    folder = os.path.join(scratch_dir, "table")
    keys = ["site_id", "biz_dt", "proc_instance_id"]
    source.write.partitionBy(*keys).parquet(folder)
    spark.sql(f"CREATE TABLE {name} (acct_no STRING, proc_ts TIMESTAMP, site_id STRING, biz_dt DATE, "
              f"proc_instance_id STRING) USING parquet PARTITIONED BY ({', '.join(keys)}) LOCATION '{folder}'")
    spark.sql(f"MSCK REPAIR TABLE {name}")
    new = compact_table(spark, name)
    found = {(row.acct_no, row.site_id, row.proc_instance_id) for row in spark.table(name).collect()}
    assert found == {("1", "SG", new), ("2", "SG", new), ("3", "MY", "i1")}

    plan = spark.createDataFrame([("T11", name, "MY", day, "DROP"), ("T1", name, "SG", day, "DROP"),
                                  ("T11", "other", "SG", day, "DROP")],
                                 "tier_cd string, tbl_nm string, site_id string, biz_dt date, action string")
    purge_partitions(spark, name, plan, dry_run=False, tier="T11")
    assert {row.site_id for row in spark.table(name).collect()} == {"SG"}
    spark.sql(f"DROP TABLE {name}")


def test_a_slice_that_lost_a_row_fails_its_count(spark):
    source = spark.createDataFrame([(1, 5), (2, 7)], "k long, amount long")
    report = transfer_report(source, {"part": source.where("k = 1")}, keys=("k",), hash_col="amount").first()
    assert (report.count_verdict, report.hash_verdict, report.error_rows) == ("FAIL", "FAIL", 1)
