"""Retention planning over written partitions: newest generations, month-end thinning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from feedlake.tables import Lake

GROUP = ["tier_cd", "tbl_nm", "site_id"]
# Generations (distinct business dates) kept per tier: raw 7, curated 1,830.
KEEP_GENERATIONS = {"T1": 7, "T11": 1830}


def _dates(partitions: DataFrame) -> DataFrame:
    """Distinct business dates per group, numbered newest first (a small frame)."""
    dates = partitions.select(*GROUP, "biz_dt").distinct()
    w = Window.partitionBy(*GROUP).orderBy(F.col("biz_dt").desc())
    return dates.withColumn("generation", F.row_number().over(w).cast("int"))


def _join_group(left: DataFrame, right: DataFrame) -> DataFrame:
    cond = [left[k].eqNullSafe(right[f"_{k}"]) for k in GROUP] + [left["biz_dt"] == right["_biz_dt"]]
    return left.join(right, cond, "left")


def retain_latest(partitions: DataFrame, keep=KEEP_GENERATIONS) -> DataFrame:
    """KEEP a partition when its date is among the group's newest ``keep[tier]`` dates."""
    parts = partitions.dropDuplicates()
    gens = _dates(parts)
    gens = gens.select(*[F.col(k).alias(f"_{k}") for k in GROUP], F.col("biz_dt").alias("_biz_dt"), "generation")
    limit = None
    for tier, n in keep.items():
        limit = F.when(F.col("tier_cd") == tier, F.lit(n)) if limit is None else limit.when(F.col("tier_cd") == tier, n)
    action = F.when(limit.isNull() | (F.col("generation") <= limit), "KEEP").otherwise("DROP")
    return _join_group(parts, gens).withColumn("action", action)


def purge_expired_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Retention plan: keep the newest business-date generations per table and site."""
    plan = retain_latest(Lake(spark, root).table_partitions)
    return plan.select(*GROUP, "biz_dt", "proc_instance_id", "generation", "action")


def retain_month_ends(partitions: DataFrame, recent: int = 7, months: int = 12) -> DataFrame:
    """Master-data retention: newest ``recent`` dates, then the last date of each of the
    next ``months`` calendar months before the newest remaining month."""
    gens = _dates(partitions)
    w = Window.partitionBy(*GROUP)
    remaining = F.count(F.when(F.col("generation") > recent, 1)).over(w)
    newest_rest = F.max(F.when(F.col("generation") > recent, F.col("biz_dt"))).over(w)
    month = F.trunc("biz_dt", "month")
    back = F.months_between(F.trunc(F.col("_newest_rest"), "month"), month).cast("int")
    month_last = F.max("biz_dt").over(Window.partitionBy(*GROUP, month))
    df = gens.withColumn("_remaining", remaining).withColumn("_newest_rest", newest_rest)
    keep = (F.col("generation") <= recent) | (F.col("_remaining") <= months) \
        | ((back >= 1) & (back <= months) & (F.col("biz_dt") == month_last))
    return df.select(*GROUP, "biz_dt", F.when(keep, "KEEP").otherwise("DROP").alias("action"))


def retain_month_end_partitions(spark: SparkSession, root: str, recent: int = 7, months: int = 12) -> DataFrame:
    """Month-end retention plan of every table and site."""
    return retain_month_ends(Lake(spark, root).table_partitions, recent, months)


# Reference SQL (DuckDB, tables registered as views under their names); the tests
# compare the retention plan above with it.
PURGE_EXPIRED_PARTITIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM table_partitions),
g AS (SELECT tier_cd, tbl_nm, site_id, biz_dt,
             CAST(row_number() OVER (PARTITION BY tier_cd, tbl_nm, site_id ORDER BY biz_dt DESC) AS INTEGER) AS generation
      FROM (SELECT DISTINCT tier_cd, tbl_nm, site_id, biz_dt FROM p))
SELECT p.tier_cd, p.tbl_nm, p.site_id, p.biz_dt, p.proc_instance_id, g.generation,
       CASE WHEN g.generation <= CASE p.tier_cd WHEN 'T1' THEN 7 WHEN 'T11' THEN 1830 END
              OR p.tier_cd NOT IN ('T1', 'T11') THEN 'KEEP' ELSE 'DROP' END AS action
FROM p JOIN g ON p.tier_cd = g.tier_cd AND p.tbl_nm = g.tbl_nm AND p.site_id IS NOT DISTINCT FROM g.site_id
           AND p.biz_dt = g.biz_dt
"""
