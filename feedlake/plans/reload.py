"""Warehouse slices that failed reconciliation are loaded again from their source.

A slice is what one load instance sent for a site and business date. The warehouse table and
its table of refused rows are partitioned by these three keys, so a slice can be emptied and
loaded without touching others.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlake.functions.dates import wall_clock
from feedlake.plans.compaction import group_keys
from feedlake.plans.partitions import list_partitions, partition_sql

SLICE = ("site_id", "biz_dt", "proc_instance_id")
AT_ONCE = 100


def slice_verdicts(source: DataFrame, target: DataFrame, refused: DataFrame, amount: str = "bal_amt") -> DataFrame:
    """Rows and amounts of each slice in source and warehouse, its refused rows, and whether it ``failed``.

    A slice fails if the counts or the totals differ or if the warehouse refused any row. Rows
    without a site belong to no slice.
    """
    def tallies(rows: DataFrame, name: str) -> DataFrame:
        total = F.coalesce(F.sum(amount), F.lit(0)) if amount in rows.columns else F.lit(0)
        return rows.where("site_id IS NOT NULL").groupBy(*SLICE).agg(
            F.count("*").alias(f"{name}_rows"), total.alias(f"{name}_total"))

    joined = tallies(source, "source").join(tallies(target, "target"), list(SLICE), "full").join(
        tallies(refused.select(*SLICE), "refused").drop("refused_total"), list(SLICE), "full")
    joined = joined.fillna(0, [name for name in joined.columns if name not in SLICE])
    failed = ((F.col("source_rows") != F.col("target_rows")) | (F.col("source_total") != F.col("target_total"))
              | (F.col("refused_rows") > 0))
    return joined.withColumn("failed", failed)


def _empty(spark: SparkSession, table: str, slices: set[tuple]) -> None:
    """Drop the slices' partitions."""
    places = [place for place in list_partitions(spark, table) if tuple(group_keys(place).values()) in slices]
    for at in range(0, len(places), AT_ONCE):
        dropped = ", ".join(f"PARTITION ({partition_sql(place)})" for place in places[at: at + AT_ONCE])
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {dropped}")


def reload_failed_slices(spark: SparkSession, source: DataFrame, table: str, refused_table: str,
                         proc_ts: _dt.datetime | None = None) -> list[tuple]:
    """Empty the warehouse slices that fail and load them again; return their keys as text.

    A failed slice that the source no longer has stays empty. Refused rows of reloaded slices
    are cleared. A run that stops halfway leaves slices that fail again, so the next run
    completes it. Raises an error if a slice still fails after its reload.
    """
    def failing() -> DataFrame:
        return slice_verdicts(source, spark.table(table), spark.table(refused_table)).where("failed").select(
            *[F.col(name).cast("string") for name in SLICE])

    slices = {tuple(row) for row in failing().collect()}
    if not slices:
        return []
    _empty(spark, table, slices)
    wanted = spark.createDataFrame(sorted(slices), ", ".join(f"{name} string" for name in SLICE))
    rows = source.join(F.broadcast(wanted.withColumn("biz_dt", F.col("biz_dt").cast("date"))), list(SLICE), "left_semi")
    moment = proc_ts or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = rows.withColumn("proc_ts_2", wall_clock(moment)).select(*spark.table(table).columns)
    rows.hint("rebalance", *SLICE).write.insertInto(table)
    _empty(spark, refused_table, slices)
    if left := failing().collect():
        raise RuntimeError(f"{len(left)} slices still fail after their reload, such as {tuple(left[0])}")
    return sorted(slices)
