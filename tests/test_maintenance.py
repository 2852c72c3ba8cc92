"""Partition writes, dump tables, exports and catalog purges."""

from __future__ import annotations

import os

import pytest

from feedlake.plans.publish import export_filtered_extract
from feedlake.plans.maintenance import purge_partitions, refresh_statistics, write_dump, write_partition


def test_write_partition_replaces_named_partitions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    a = spark.createDataFrame([("SG", "2026-01-01", 1), ("MY", "2026-01-01", 2)], "site_id string, biz_dt string, v int")
    write_partition(a, path, ["site_id", "biz_dt"], codec="gzip")
    b = spark.createDataFrame([("SG", "2026-01-01", 9)], "site_id string, biz_dt string, v int")
    write_partition(b, path, ["site_id", "biz_dt"])
    rows = {(r.site_id, r.v) for r in spark.read.parquet(path).collect()}
    assert rows == {("SG", 9), ("MY", 2)}
    with pytest.raises(ValueError):
        write_partition(b, path, ["site_id"], fmt="text", codec="snappy")


def test_write_dump(spark, scratch_dir):
    path = os.path.join(scratch_dir, "dump")
    lines = spark.createDataFrame([("broken|line",), ("x",)], "line string")
    write_dump(lines, path)
    assert spark.read.parquet(path).columns == ["dump_record"]
    assert spark.read.parquet(path).count() == 2


def test_purge(spark, scratch_dir):
    hist = spark.createDataFrame([("1", "SG"), ("2", "SG"), ("4", None)], "acct_no string, site_id string")
    table_dir = os.path.join(scratch_dir, "parts")
    hist.write.partitionBy("site_id").parquet(table_dir)
    spark.sql(f"CREATE TABLE purge_test USING parquet LOCATION '{table_dir}'")
    spark.sql("MSCK REPAIR TABLE purge_test")
    refresh_statistics(spark, "purge_test")
    plan = spark.createDataFrame([("SG", "DROP"), ("XX", "KEEP")], "site_id string, action string")
    assert purge_partitions(spark, "purge_test", plan, keys=("site_id",)).count() == 1
    assert spark.sql("SHOW PARTITIONS purge_test").count() == 2
    purge_partitions(spark, "purge_test", plan, keys=("site_id",), dry_run=False)
    assert [r[0] for r in spark.sql("SHOW PARTITIONS purge_test").collect()] == ["site_id=__HIVE_DEFAULT_PARTITION__"]
    spark.sql("DROP TABLE purge_test")


def test_exports_archive_their_own_filter_only(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.01")

    def export(**chosen):
        return export_filtered_extract(spark, root, out_root=scratch_dir, **chosen)

    rows = export(site="SG")
    export(site="MY")
    export(site="SG")
    written = spark.read.option("header", "true").option("escape", '"').csv(f"{scratch_dir}/current/site=SG,date=all")
    assert written.count() == rows.count() > 0
    assert {row.site_id for row in written.select("site_id").distinct().collect()} == {"SG"}
    assert sorted(os.listdir(f"{scratch_dir}/current")) == ["site=MY,date=all", "site=SG,date=all"]
    assert os.listdir(f"{scratch_dir}/archive") == ["site=SG,date=all"]
    assert len(os.listdir(f"{scratch_dir}/archive/site=SG,date=all")) == 1
