"""Table maintenance: partition writes in chosen formats, dump tables, statistics refresh,
and retention applied through the catalog.

Purging drops partitions from the catalog, which deletes the files of managed tables only;
those of other tables are left for the operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from feedlake.plans.partitions import folder_value, list_partitions, partition_sql

FORMATS = {"parquet": ("snappy", "gzip", "lz4", "zstd", "none"), "orc": ("snappy", "zlib", "lz4", "zstd", "none"),
           "text": ("gzip", "bzip2", "lz4", "none")}


def write_partition(df: DataFrame, path: str, partitions: list[str], fmt: str = "parquet",
                    codec: str = "snappy") -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite)."""
    if codec not in FORMATS.get(fmt, ()):
        raise ValueError(f"{fmt} cannot be written with {codec}")
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .option("compression", codec).partitionBy(*partitions))
    if fmt == "text":
        writer.text(path)
    else:
        writer.format(fmt).save(path)


def write_dump(lines: DataFrame, path: str, partitions: list[str] | None = None) -> None:
    """Lines kept whole in the one-column dump table ``dump_record`` (plus partition keys)."""
    cols = [F.col("line").alias("dump_record")] + [F.col(c) for c in partitions or []]
    dump = lines.select(*cols)
    if partitions:
        write_partition(dump, path, partitions)
    else:
        dump.write.mode("append").parquet(path)


def refresh_statistics(spark: SparkSession, table: str, partition: dict | None = None) -> None:
    """Compute table (or partition) statistics and refresh cached readers."""
    spec = ""
    if partition:
        spec = " PARTITION (" + ", ".join(f"{k} = '{v}'" for k, v in partition.items()) + ")"
    spark.sql(f"ANALYZE TABLE {table}{spec} COMPUTE STATISTICS")
    spark.catalog.refreshTable(table)


def purge_partitions(spark: SparkSession, table: str, plan: DataFrame, keys=("site_id", "biz_dt"),
                     dry_run: bool = True, tier: str | None = None) -> DataFrame:
    """Drop the plan's DROP partitions of ``table`` from the catalog (unless ``dry_run``).

    A plan for several tables or tiers (columns ``tbl_nm`` and ``tier_cd``) applies only where
    it names this table and ``tier``.
    Returns the dropped partitions; their files stay for the operator to delete
    once the catalog no longer lists them.
    """
    if "tbl_nm" in plan.columns:
        plan = plan.where(F.lower("tbl_nm") == table.split(".")[-1].lower())
    if "tier_cd" in plan.columns:
        if tier is None:
            raise ValueError("the plan covers several tiers; name the one that holds the table")
        plan = plan.where(F.col("tier_cd") == tier)
    drops = plan.where(F.col("action") == "DROP").select(*keys).distinct()
    if not dry_run:
        gone = {tuple(None if row[k] is None else str(row[k]) for k in keys) for row in drops.collect()}
        for place in list_partitions(spark, table):
            values = {key: folder_value(name) for key, name in (part.split("=", 1) for part in place.split("/"))}
            if tuple(values[k] for k in keys) in gone:
                spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition_sql(place)})")
    return drops


def purge_history(spark: SparkSession, table: str, keep: int = 7, dry_run: bool = True) -> DataFrame:
    """Keep each site's newest ``keep`` business dates of a history table, with all their instances.

    Returns the plan, one row per site and date, and applies it unless ``dry_run``. The
    catalog drops the partitions; of a managed table it then deletes their files as well.
    """
    listed = [dict(part.split("=", 1) for part in place.split("/")) for place in list_partitions(spark, table)]
    dates = spark.createDataFrame([(folder_value(part["site_id"]), part["biz_dt"]) for part in listed],
                                  "site_id string, biz_dt string").distinct()
    newest = F.dense_rank().over(Window.partitionBy("site_id").orderBy(F.col("biz_dt").desc()))
    plan = dates.withColumn("action", F.when(newest <= keep, "KEEP").otherwise("DROP"))
    purge_partitions(spark, table, plan, dry_run=dry_run)
    return plan
