"""Master tables kept up to date from the snapshots of a history table.

The master is stored in buckets of its keys below each site. A run takes the snapshots that no
earlier run has applied and rewrites only the buckets they touch, as new instances. One log
file then names the new instances and the applied snapshots together, so a run counts as a
whole or not at all, and a run without new snapshots writes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlake.operators.history import replay_merges, snapshots
from feedlake.plans.load import Load, append, table_of
from feedlake.streaming.landed import state_root
from feedlake.tables import Lake

BUCKETS = 16
PLACE = ("site_id", "bucket")
# A row names the valid instance of a bucket, or else a snapshot that was applied.
LOG = "site_id string, bucket int, biz_dt date, snapshot string, proc_instance_id string"


def _schema(rows: DataFrame) -> str:
    """Columns of the stored master; those of the rows, with the load that each row came from as ``source_id``."""
    kinds = {name: kind for name, kind in rows.dtypes if name not in (*PLACE, "proc_instance_id")}
    # Spaces inside a type would end a column's name and type early.
    return ", ".join([*(f"{name} {kind}" for name, kind in kinds.items()), "site_id string", "bucket int",
                      "proc_instance_id string"])


def master_rows(spark: SparkSession, lake_root: str, name: str, schema: str) -> DataFrame:
    """The master as it stands: each bucket at its valid instance."""
    log = table_of(spark, lake_root, f"{name}_log", LOG)
    valid = (log.where("bucket IS NOT NULL").groupBy(*PLACE)
             .agg(F.max("proc_instance_id").alias("proc_instance_id")))
    return table_of(spark, lake_root, name, schema).join(F.broadcast(valid), [*PLACE, "proc_instance_id"], "left_semi")


def merge_snapshots(spark: SparkSession, history: DataFrame, lake_root: str, name: str = "account_master",
                    key: str = "acct_no", buckets: int = BUCKETS, proc_ts: _dt.datetime | None = None) -> DataFrame:
    """Apply the snapshots of ``history`` that the stored master lacks, and return the master.

    The result is that of applying all snapshots in date order: each key has the row of the
    latest snapshot that holds it, whenever that snapshot arrived. If a date that was applied
    has another snapshot by now, or none, its site is built anew. ``buckets`` must not change
    once a master exists.
    """
    snaps = snapshots(history).withColumn("source_id", F.col("proc_instance_id")).withColumn(
        "bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    schema = _schema(snaps)
    dates = snaps.select("site_id", "biz_dt", F.col("source_id").alias("snapshot")).distinct()
    with Load(spark, lake_root, proc_ts) as load:
        log = table_of(spark, lake_root, f"{name}_log", LOG)
        # A site that was built anew has a later log; only what that run applied counts.
        applied = log.where("bucket IS NULL").groupBy("site_id", "biz_dt").agg(
            F.max_by("snapshot", "proc_instance_id").alias("snapshot")).where("snapshot IS NOT NULL")
        dates, applied = load.keep("dates", dates), load.keep("applied", applied)
        fresh = dates.join(applied, ["site_id", "biz_dt", "snapshot"], "left_anti")
        gone = applied.join(dates, ["site_id", "biz_dt", "snapshot"], "left_anti")
        anew = [row["site_id"] for row in gone.select("site_id").distinct().collect()]
        if not anew and fresh.isEmpty():
            return master_rows(spark, lake_root, name, schema)

        wanted = dates.where(F.col("site_id").isin(anew)).unionByName(fresh.where(~F.col("site_id").isin(anew)))
        changes = replay_merges(snaps.drop("proc_instance_id").join(
            F.broadcast(wanted.select("site_id", "biz_dt")), ["site_id", "biz_dt"], "left_semi"), keys=("site_id", key))
        changes = load.keep("changes", changes)
        stored = master_rows(spark, lake_root, name, schema).drop("proc_instance_id")
        touched = changes.select(*PLACE).unionByName(stored.where(F.col("site_id").isin(anew)).select(*PLACE)).distinct()
        touched = load.keep("touched", touched)
        numbers = [row["bucket"] for row in touched.select("bucket").distinct().collect()]
        kept = (stored.where(F.col("bucket").isin(numbers) & ~F.col("site_id").isin(anew))
                .join(F.broadcast(touched), list(PLACE), "left_semi"))
        merged = replay_merges(kept.unionByName(changes), keys=("site_id", key))
        rows = merged.withColumn("proc_instance_id", F.lit(load.id)).select(*table_of(spark, lake_root, name, schema).columns)
        rows.hint("rebalance", *PLACE).write.mode("append").partitionBy(*PLACE, "proc_instance_id").parquet(
            f"{lake_root}/{name}")
        entries = touched.unionByName(wanted, allowMissingColumns=True).unionByName(
            gone.join(dates, ["site_id", "biz_dt"], "left_anti").withColumn("snapshot", F.lit(None).cast("string")),
            allowMissingColumns=True)
        # One file, so that all entries become visible together.
        append(entries.withColumn("proc_instance_id", F.lit(load.id)).coalesce(1), f"{lake_root}/{name}_log", LOG)
    return master_rows(spark, lake_root, name, schema)


def upsert_master_table(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Bring the stored account master up to date with the account history; return it."""
    lake_root = lake_root or state_root(spark, "master", root)
    master = merge_snapshots(spark, Lake(spark, root).account_history, lake_root)
    return master.select("site_id", "acct_no", F.col("biz_dt").alias("last_biz_dt"),
                         F.col("source_id").alias("proc_instance_id"), "bal_amt", "acct_stat_cd", "cust_nm")


# What the master holds, in SQL (DuckDB).
UPSERT_MASTER_TABLE_SQL = """
WITH top AS (SELECT site_id, biz_dt, max(proc_instance_id) AS pid FROM account_history
             WHERE site_id IS NOT NULL GROUP BY site_id, biz_dt),
snap AS (SELECT DISTINCT h.* FROM account_history h JOIN top t
         ON h.site_id = t.site_id AND h.biz_dt = t.biz_dt AND h.proc_instance_id = t.pid)
SELECT site_id, acct_no, biz_dt AS last_biz_dt, proc_instance_id, bal_amt, acct_stat_cd, cust_nm
FROM (SELECT *, row_number() OVER (PARTITION BY site_id, acct_no ORDER BY biz_dt DESC) AS rn FROM snap)
WHERE rn = 1
"""
