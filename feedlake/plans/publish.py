"""Publishing curated history to a warehouse: wide-table slices, parallel JDBC loads,
filtered exports with archiving, and reconciliation of what arrived."""

from __future__ import annotations

import datetime as _dt
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlake.operators.history import (DEFAULT_PUBLISH_CLOCK, HASH_COLUMN, REPEATED_KEYS, filtered_extract,
                                        split_wide, warehouse_extract)
from feedlake.operators.reports import threshold_verdict
from feedlake.streaming.landed import state_root
from feedlake.tables import Lake


def publish_slices(extract: DataFrame, target: str, max_cols: int = 1900) -> dict[str, str]:
    """Write each column slice of an extract as its own table under ``target``, replacing
    (emptying) what was there before. Returns slice name to location."""
    out = {}
    for name, part in split_wide(extract, max_cols=max_cols).items():
        location = f"{target.rstrip('/')}/{name}"
        part.write.mode("overwrite").parquet(location)
        out[name] = location
    return out


def publish_jdbc(df: DataFrame, url: str, table: str, num_partitions: int = 8, properties: dict | None = None) -> None:
    """Empty a warehouse table over JDBC and load ``df`` into it with parallel connections.

    ``truncate`` keeps the table definition while emptying it; the frame is
    first cut into ``num_partitions`` so that many connections write at once.
    """
    props = {"truncate": "true", "numPartitions": str(num_partitions), **(properties or {})}
    df.repartition(num_partitions).write.jdbc(url, table, mode="overwrite", properties=props)


def transfer_report(source: DataFrame, targets: dict[str, DataFrame], keys=REPEATED_KEYS,
                    hash_col: str = HASH_COLUMN, error_limit: float | None = 0.0) -> DataFrame:
    """Per published slice: source and target rows, rows that did not arrive, hash totals and
    the count, hash and threshold verdicts."""
    # Each side reduces to one row keyed by a constant, so the joins pair single rows.
    src = source.agg(F.count("*").alias("source_rows"),
                     F.coalesce(F.sum(hash_col), F.lit(0)).cast("decimal(38,2)").alias("source_total")) \
        .withColumn("_k", F.lit(1))
    parts = []
    for name, tgt in targets.items():
        missing = (source.select(*keys).join(tgt.select(*keys), list(keys), "left_anti")
                   .agg(F.count("*").alias("error_rows")).withColumn("_k", F.lit(1)))
        t = tgt.agg(F.count("*").alias("target_rows"),
                    F.coalesce(F.sum(hash_col), F.lit(0)).cast("decimal(38,2)").alias("target_total")) \
            .withColumn("_k", F.lit(1))
        parts.append(src.join(t, "_k").join(missing, "_k").drop("_k").withColumn("slice_nm", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    limit = F.lit(error_limit).cast("decimal(18,4)") if error_limit is not None else F.lit(None).cast("decimal(18,4)")
    return out.select(
        "slice_nm", "source_rows", "target_rows", "error_rows", "source_total", "target_total",
        F.when(F.col("source_rows") == F.col("target_rows"), "PASS").otherwise("FAIL")
        .alias("count_verdict"),
        F.when(F.col("source_total") == F.col("target_total"), "PASS").otherwise("FAIL").alias("hash_verdict"),
        threshold_verdict(F.col("error_rows"), F.col("source_rows"), limit).alias("threshold_verdict"))


def reconcile_transfer(spark: SparkSession, root: str, target: str | None = None,
                       proc_ts: _dt.datetime = DEFAULT_PUBLISH_CLOCK) -> DataFrame:
    """Publish the curated history extract as column slices and reconcile each slice that
    arrived against the source extract."""
    lake = Lake(spark, root)
    extract = warehouse_extract(lake.account_history, lake.run_log, proc_ts, "1")
    target = target or state_root(spark, "warehouse", root)
    locations = publish_slices(extract, target)
    # Each slice holds only its own columns plus the repeated keys, hash column and lineage.
    targets = {name: spark.read.parquet(loc) for name, loc in locations.items()}
    return transfer_report(extract, targets)


def export_extract(spark: SparkSession, hist: DataFrame, out_root: str, site: str | None = None,
                   biz_dt: _dt.date | None = None) -> DataFrame:
    """Write the history rows of one site and business date, or of all, as CSV; return these rows.

    Each filter has a folder of its own below ``out_root``, with a folder per site and date and
    a header in every file. Its previous export moves to ``archive/<filter>/<time>`` first;
    exports of other filters stay where they are.
    """
    rows = filtered_extract(hist, site, biz_dt)
    name = f"site={quote(site, safe='') if site else 'all'},date={biz_dt or 'all'}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = path(f"{out_root}/current/{name}")
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target):
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        files.mkdirs(path(f"{out_root}/archive/{name}"))
        if not files.rename(target, path(f"{out_root}/archive/{name}/{stamp}")):
            raise OSError(f"the previous export could not be moved from {target}")
    (rows.hint("rebalance", "site_id", "biz_dt").write.option("header", "true").option("escape", '"')
     .partitionBy("site_id", "biz_dt").csv(str(target.toString())))
    return rows


def export_filtered_extract(spark: SparkSession, root: str, site: str | None = None, biz_dt: _dt.date | None = None,
                            out_root: str | None = None) -> DataFrame:
    """Export the curated history rows under a site and business-date filter; return them."""
    out_root = out_root or state_root(spark, "exports", root)
    return export_extract(spark, Lake(spark, root).account_history, out_root, site, biz_dt)


# What an export without a filter writes, in SQL (DuckDB).
EXPORT_FILTERED_EXTRACT_SQL = """
SELECT acct_no, site_id, biz_dt, proc_instance_id, proc_ts, cust_nm, id_no, product_cd, open_dt, bal_amt, int_rate,
       acct_stat_cd, remarks, doc_ref
FROM account_history WHERE site_id IS NOT NULL
"""
