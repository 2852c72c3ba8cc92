"""Versioned (history) tables: snapshots, keyed merges, change audit, as-of selection
of what to publish, load-instance choice, counts and compaction planning."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from feedlake.functions.dates import wall_clock
from feedlake.functions.text import replace_unsupported
from feedlake.operators.views import newest_instance
from feedlake.tables import Lake

EMPTY_POLICIES = ("NORMAL", "SKIP", "FAIL", "PREVIOUS", "PREVIOUS_THEN_FAIL")
AUDITED_COLUMNS = ("cust_nm", "id_no", "product_cd", "open_dt", "bal_amt", "int_rate", "acct_stat_cd", "remarks",
                   "doc_ref")


def snapshots(hist: DataFrame) -> DataFrame:
    """For each non-null site and business date, the rows of its greatest load instance."""
    return newest_instance(hist.where(F.col("site_id").isNotNull())).dropDuplicates(["acct_no", "proc_instance_id"])


def replay_merges(snaps: DataFrame, keys=("site_id", "acct_no"), order: str = "biz_dt",
                  mode: str = "UPSERT") -> DataFrame:
    """The master table after applying every snapshot in ``order`` with a keyed merge.

    UPSERT keeps, per key, the row of the latest snapshot holding it;
    INSERT_IF_ABSENT the earliest; REMOVE_ORPHANS keeps only keys of the last
    snapshot of each site. Computed in closed form as one aggregate per key,
    so no snapshot is applied in a driver-side loop.
    """
    cols = [c for c in snaps.columns if c not in keys]
    row = F.struct(*cols)
    if mode == "UPSERT":
        merged = snaps.groupBy(*keys).agg(F.max_by(row, F.col(order)).alias("_r"))
    elif mode == "INSERT_IF_ABSENT":
        merged = snaps.groupBy(*keys).agg(F.min_by(row, F.col(order)).alias("_r"))
    elif mode == "REMOVE_ORPHANS":
        last = snaps.groupBy("site_id").agg(F.max(order).alias("_last"))
        merged = (snaps.join(last, "site_id").where(F.col(order) == F.col("_last")).drop("_last")
                  .groupBy(*keys).agg(F.max_by(row, F.col(order)).alias("_r")))
    else:
        raise ValueError(f"unknown merge mode {mode}")
    return merged.select(*keys, "_r.*")


def merge_table(target: DataFrame, source: DataFrame, keys: list[str], mode: str = "UPSERT") -> DataFrame:
    """Apply one keyed merge of ``source`` into ``target``.

    UPSERT replaces present keys and inserts absent ones; INSERT_IF_ABSENT only
    inserts absent keys; REMOVE_ORPHANS drops target keys missing from source.
    """
    if mode == "UPSERT":
        return target.join(source.select(*keys), keys, "left_anti").unionByName(source)
    if mode == "INSERT_IF_ABSENT":
        return target.unionByName(source.join(target.select(*keys), keys, "left_anti"))
    if mode == "REMOVE_ORPHANS":
        return target.join(source.select(*keys), keys, "left_semi")
    raise ValueError(f"unknown merge mode {mode}")


def status_periods(snaps: DataFrame, key: str = "acct_no", status: str = "acct_stat_cd") -> DataFrame:
    """Longest runs of successive snapshots of a site in which a key keeps its status.

    Snapshots are numbered per site, so a date without one doesn't end a period, while a
    snapshot that lacks the key does. A null status is a status of its own.
    """
    dates = snaps.select("site_id", "biz_dt").distinct()
    number = F.row_number().over(Window.partitionBy("site_id").orderBy("biz_dt"))
    last = F.max("biz_dt").over(Window.partitionBy("site_id"))
    numbered = snaps.select("site_id", "biz_dt", key, status).join(
        dates.withColumns({"_no": number, "_last": last}), ["site_id", "biz_dt"])
    before = Window.partitionBy("site_id", key).orderBy("_no")
    same = F.lag(F.struct("_no", status)).over(before).eqNullSafe(F.struct(F.col("_no") - 1, F.col(status)))
    period = F.count_if(~F.col("_same")).over(before)
    return (numbered.withColumn("_same", same).withColumn("_period", period)
            .groupBy("site_id", key, "_period")
            .agg(F.min("biz_dt").alias("from_biz_dt"), F.max("biz_dt").alias("to_biz_dt"), F.first(status).alias(status),
                 F.count("*").cast("int").alias("snapshots"), (F.max("biz_dt") == F.max("_last")).alias("is_current"))
            .drop("_period"))


def account_status_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which each account kept its status."""
    return status_periods(snapshots(Lake(spark, root).account_history)).select(
        "site_id", "acct_no", "from_biz_dt", "to_biz_dt", "acct_stat_cd", "snapshots", "is_current")


def audit_changes(snaps: DataFrame, keys=("acct_no",), compared=AUDITED_COLUMNS) -> DataFrame:
    """Old images of rows updated (U) or deleted (D) between consecutive snapshots per site."""
    dates = snaps.select("site_id", "biz_dt").distinct()
    pairs = (dates.withColumn("after_biz_dt", F.lead("biz_dt").over(Window.partitionBy("site_id").orderBy("biz_dt")))
             .where(F.col("after_biz_dt").isNotNull()))
    audit_ts = snaps.groupBy("site_id", F.col("biz_dt").alias("after_biz_dt")).agg(F.min("proc_ts").alias("audit_ts"))
    before = snaps.join(pairs, ["site_id", "biz_dt"])
    after = snaps.select("site_id", F.col("biz_dt").alias("after_biz_dt"), *keys,
                         F.struct(*compared).alias("_after"))
    joined = before.join(after, ["site_id", "after_biz_dt", *keys], "left")
    changed = ~F.struct(*compared).eqNullSafe(F.col("_after"))
    change = F.when(F.col("_after").isNull(), "D").when(changed, "U")
    return (joined.withColumn("change_cd", change).where(F.col("change_cd").isNotNull())
            .join(audit_ts, ["site_id", "after_biz_dt"], "left"))


def audit_row_changes(spark: SparkSession, root: str) -> DataFrame:
    """Old image of every account row updated or deleted between consecutive snapshots."""
    snaps = snapshots(Lake(spark, root).account_history)
    return audit_changes(snaps).select("site_id", "after_biz_dt", "acct_no", "change_cd",
                                       F.col("bal_amt").alias("old_bal_amt"),
                                       F.col("acct_stat_cd").alias("old_acct_stat_cd"),
                                       F.col("cust_nm").alias("old_cust_nm"), "audit_ts")


def date_requests(site_dates: DataFrame, per_site: bool) -> DataFrame:
    """Every (site, date) from the smallest to the largest date, per site or overall."""
    if per_site:
        span = site_dates.groupBy("site_id").agg(F.min("biz_dt").alias("_lo"), F.max("biz_dt").alias("_hi"))
    else:
        lo_hi = site_dates.agg(F.min("biz_dt").alias("_lo"), F.max("biz_dt").alias("_hi"))
        span = site_dates.select("site_id").distinct().join(F.broadcast(lo_hi), how="inner")
    return span.select("site_id", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("biz_dt"))


def as_of_sources(requests: DataFrame, site_dates: DataFrame) -> DataFrame:
    """For each requested (site, date): whether it has rows and the latest earlier date with rows.

    A backward as-of lookup as a running maximum over the per-site calendar of
    requested dates, which has one row per site and day however large the table.
    """
    has = site_dates.withColumn("_has", F.lit(True))
    cal = requests.join(has, ["site_id", "biz_dt"], "left").withColumn("_has", F.coalesce("_has", F.lit(False)))
    w = Window.partitionBy("site_id").orderBy("biz_dt").rowsBetween(Window.unboundedPreceding, -1)
    return cal.withColumn("_prev", F.max(F.when(F.col("_has"), F.col("biz_dt"))).over(w))


def empty_date_decision(policy: str, has_rows, prev) -> tuple:
    """``(action, source_biz_dt)`` columns of one empty-date policy."""
    publish = F.lit("PUBLISH")
    if policy == "NORMAL":
        missing = F.lit("EMPTY")
    elif policy == "SKIP":
        missing = F.lit("SKIP")
    elif policy == "FAIL":
        missing = F.lit("FAIL")
    elif policy == "PREVIOUS":
        missing = F.when(prev.isNotNull(), publish).otherwise("SKIP")
    else:
        missing = F.when(prev.isNotNull(), publish).otherwise("FAIL")
    action = F.when(has_rows, publish).otherwise(missing)
    source = (F.when(has_rows, F.col("biz_dt"))
              .when(F.lit(policy.startswith("PREVIOUS")) & prev.isNotNull(), prev))
    return action, source


def snapshot_as_of(spark: SparkSession, root: str) -> DataFrame:
    """What an extract publishes for each site and date under each empty-date policy."""
    hist = Lake(spark, root).account_history.where(F.col("site_id").isNotNull())
    site_dates = hist.select("site_id", "biz_dt").distinct()
    cal = as_of_sources(date_requests(site_dates, per_site=False), site_dates)
    parts = []
    for policy in EMPTY_POLICIES:
        action, source = empty_date_decision(policy, F.col("_has"), F.col("_prev"))
        parts.append(cal.select(F.lit(policy).alias("policy"), "site_id", "biz_dt", action.alias("action"),
                                source.alias("source_biz_dt")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def choose_instances(candidates: DataFrame, successful: DataFrame, bypass: bool = True) -> DataFrame:
    """Per site and date: the greatest successful instance, else (with bypass) the greatest."""
    ok = successful.select("proc_instance_id").distinct().withColumn("_ok", F.lit(True))
    c = candidates.join(ok, "proc_instance_id", "left")
    agg = (c.groupBy("site_id", "biz_dt")
           .agg(F.max(F.when(F.col("_ok"), F.col("proc_instance_id"))).alias("_succ"),
                F.max("proc_instance_id").alias("_any")))
    chosen = F.coalesce("_succ", F.when(F.lit(bypass), F.col("_any")))
    basis = F.when(F.col("_succ").isNotNull(), "SUCCESS").when(F.lit(bypass), "BYPASS")
    return agg.select("site_id", "biz_dt", chosen.alias("chosen_instance_id"), basis.alias("basis"))


def select_successful_load(spark: SparkSession, root: str) -> DataFrame:
    """The load instance readers should use for each site and business date."""
    lake = Lake(spark, root)
    cands = lake.account_history.select("site_id", "biz_dt", "proc_instance_id").distinct()
    succ = lake.stage_log.where((F.col("stage_id") == 214) & (F.col("stage_status_cd") == "S"))
    return choose_instances(cands, succ)


DEFAULT_CUTOFF = _dt.datetime(2000, 1, 1)


def count_loads(df: DataFrame, keys, date_col: str, cutoff: _dt.datetime) -> DataFrame:
    """Rows per key group and rows whose ``date_col`` is set and before ``cutoff``."""
    early = F.col(date_col).isNotNull() & (F.col(date_col) < wall_clock(cutoff))
    return df.groupBy(*keys).agg(F.count("*").alias("rows"), F.count_if(early).alias("rows_before_cutoff"))


def count_loaded_rows(spark: SparkSession, root: str, cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Loaded rows per partition and load instance, and rows opened before a cutoff."""
    hist = Lake(spark, root).account_history
    return count_loads(hist, ["site_id", "biz_dt", "proc_instance_id"], "open_dt", cutoff)


def compaction_plan(df: DataFrame, keys=("site_id", "biz_dt")) -> DataFrame:
    """Site-dates holding two or more load instances, with their instance and row counts."""
    per_instance = df.groupBy(*keys, "proc_instance_id").agg(F.count("*").alias("_n"))
    return (per_instance.groupBy(*keys)
            .agg(F.count("*").cast("int").alias("instances_before"), F.sum("_n").alias("rows"))
            .where(F.col("instances_before") >= 2))


def compact_instance_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Site-dates of the curated history to rewrite as one new load instance."""
    return compaction_plan(Lake(spark, root).account_history)


REPEATED_KEYS = ("acct_no", "site_id", "biz_dt")
HASH_COLUMN = "bal_amt"


def wide_slices(columns, keys=REPEATED_KEYS, hash_col: str = HASH_COLUMN,
                lineage=("proc_instance_id", "proc_ts"), max_cols: int = 1900) -> list[tuple[str, list[str]]]:
    """Column slices ``S1, S2, ...`` of a wide table; each repeats keys, hash column and lineage."""
    repeated = list(keys) + [hash_col] + list(lineage)
    rest = [c for c in columns if c not in repeated]
    width = max_cols - len(repeated)
    if width <= 0:
        raise ValueError("max_cols leaves no room beside the repeated columns")
    chunks = [rest[i:i + width] for i in range(0, len(rest), width)] or [[]]
    return [(f"S{i + 1}", repeated + chunk) for i, chunk in enumerate(chunks)]


def split_wide(df: DataFrame, max_cols: int = 1900, **kw) -> dict[str, DataFrame]:
    """The slices as projections of one frame."""
    return {name: df.select(*cols) for name, cols in wide_slices(df.columns, max_cols=max_cols, **kw)}


def split_wide_table(spark: SparkSession, root: str, max_cols: int = 1900) -> DataFrame:
    """Slice layout of the curated history table: one row per slice and column."""
    hist = Lake(spark, root).account_history
    rows = [(name, c, i + 1) for name, cols in wide_slices(hist.columns, max_cols=max_cols)
            for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "slice_nm string, col_nm string, position int")


def replace_chars(df: DataFrame, columns, replacement: str = " ") -> DataFrame:
    """Replace characters the warehouse cannot store in the chosen columns."""
    return df.withColumns({c: replace_unsupported(F.col(c), replacement) for c in columns})


def replace_unsupported_chars(spark: SparkSession, root: str) -> DataFrame:
    """Customer names and remarks of the curated history, cleaned for the warehouse."""
    hist = Lake(spark, root).account_history
    return replace_chars(hist, ["cust_nm", "remarks"]).select("acct_no", "proc_instance_id", "cust_nm", "remarks")


def filtered_extract(hist: DataFrame, site: str | None = None, biz_dt: _dt.date | None = None) -> DataFrame:
    """Rows of one site and business date (all instances); without a filter every site and date.
    Null sites are never exported."""
    cond = F.col("site_id").isNotNull()
    if site is not None:
        cond = cond & (F.col("site_id") == site)
    if biz_dt is not None:
        cond = cond & (F.col("biz_dt") == F.lit(biz_dt))
    return hist.where(cond)


DEFAULT_PUBLISH_CLOCK = _dt.datetime(2026, 5, 1, 7, 0, 0)


def warehouse_extract(hist: DataFrame, runs: DataFrame, proc_ts: _dt.datetime, suffix: str) -> DataFrame:
    """Each site and date from its chosen load, empty dates from the latest earlier date.

    The chosen instance is the greatest successful one (run status S), else the
    greatest; cust_nm and remarks are cleaned of unsupported characters and the
    publishing run's own lineage is added.
    """
    from feedlake.operators.rules import instance_id

    hist = hist.where(F.col("site_id").isNotNull()).dropDuplicates(["acct_no", "proc_instance_id"])
    cands = hist.select("site_id", "biz_dt", "proc_instance_id").distinct()
    succ = runs.where(F.col("proc_status_cd") == "S").select("proc_instance_id")
    chosen = choose_instances(cands, succ).select("site_id", F.col("biz_dt").alias("source_biz_dt"),
                                                  "chosen_instance_id")
    site_dates = cands.select("site_id", "biz_dt").distinct()
    cal = as_of_sources(date_requests(site_dates, per_site=True), site_dates)
    req = cal.select("site_id", F.col("biz_dt").alias("req_dt"),
                     F.when(F.col("_has"), F.col("biz_dt")).otherwise(F.col("_prev")).alias("source_biz_dt"))
    req = (req.where(F.col("source_biz_dt").isNotNull()).join(chosen, ["site_id", "source_biz_dt"])
           .select(F.col("site_id").alias("_site"), "req_dt", "source_biz_dt",
                   F.col("chosen_instance_id").alias("_inst")))
    rows = hist.join(req, (F.col("site_id") == F.col("_site")) & (F.col("biz_dt") == F.col("source_biz_dt"))
                     & (F.col("proc_instance_id") == F.col("_inst")))
    cols = [c for c in hist.columns if c != "biz_dt"]
    out = rows.select(*cols, F.col("req_dt").alias("biz_dt"), "source_biz_dt")
    out = replace_chars(out, ["cust_nm", "remarks"])
    return out.withColumns({"proc_instance_id_2": F.lit(instance_id(proc_ts, suffix)),
                            "proc_ts_2": wall_clock(proc_ts)})


def publish_warehouse_extract(spark: SparkSession, root: str, proc_ts: _dt.datetime = DEFAULT_PUBLISH_CLOCK,
                              suffix: str = "1") -> DataFrame:
    """The rows published to the warehouse for every site and date of the curated history."""
    lake = Lake(spark, root)
    out = warehouse_extract(lake.account_history, lake.run_log, proc_ts, suffix)
    return out.select("acct_no", "site_id", "biz_dt", "source_biz_dt", "proc_instance_id", "proc_ts", "cust_nm",
                      "id_no", "product_cd", "open_dt", "bal_amt", "int_rate", "acct_stat_cd", "remarks", "doc_ref",
                      "proc_instance_id_2", "proc_ts_2")


# Reference SQL (DuckDB, tables registered as views under their names) stating what
# the history queries above return; the tests compare each query with it.
COUNT_LOADED_ROWS_SQL = """
SELECT site_id, biz_dt, proc_instance_id, count(*) AS rows,
       count(*) FILTER (WHERE open_dt IS NOT NULL AND open_dt < TIMESTAMP '2000-01-01 00:00:00')
         AS rows_before_cutoff
FROM account_history GROUP BY site_id, biz_dt, proc_instance_id
"""

COMPACT_INSTANCE_PARTITIONS_SQL = """
SELECT site_id, biz_dt, CAST(count(DISTINCT proc_instance_id) AS INTEGER) AS instances_before, count(*) AS rows
FROM account_history GROUP BY site_id, biz_dt HAVING count(DISTINCT proc_instance_id) >= 2
"""

SELECT_SUCCESSFUL_LOAD_SQL = """
WITH c AS (SELECT DISTINCT site_id, biz_dt, proc_instance_id FROM account_history),
ok AS (SELECT DISTINCT proc_instance_id FROM stage_log WHERE stage_id = 214 AND stage_status_cd = 'S')
SELECT site_id, biz_dt,
       coalesce(max(c.proc_instance_id) FILTER (WHERE ok.proc_instance_id IS NOT NULL), max(c.proc_instance_id))
         AS chosen_instance_id,
       CASE WHEN count(ok.proc_instance_id) > 0 THEN 'SUCCESS' ELSE 'BYPASS' END AS basis
FROM c LEFT JOIN ok USING (proc_instance_id) GROUP BY site_id, biz_dt
"""

ACCOUNT_STATUS_PERIODS_SQL = """
WITH top AS (SELECT site_id, biz_dt, max(proc_instance_id) AS pid FROM account_history
             WHERE site_id IS NOT NULL GROUP BY site_id, biz_dt),
no AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY biz_dt) AS n FROM top),
snap AS (SELECT DISTINCT h.site_id, h.acct_no, h.biz_dt, h.acct_stat_cd, no.n FROM account_history h JOIN no
         ON h.site_id = no.site_id AND h.biz_dt = no.biz_dt AND h.proc_instance_id = no.pid),
run AS (SELECT *, n - row_number() OVER (PARTITION BY site_id, acct_no, acct_stat_cd ORDER BY n) AS r FROM snap)
SELECT site_id, acct_no, min(biz_dt) AS from_biz_dt, max(biz_dt) AS to_biz_dt, acct_stat_cd,
       CAST(count(*) AS INTEGER) AS snapshots,
       max(biz_dt) = (SELECT max(t.biz_dt) FROM top t WHERE t.site_id = run.site_id) AS is_current
FROM run GROUP BY site_id, acct_no, acct_stat_cd, r
"""

AUDIT_ROW_CHANGES_SQL = """
WITH top AS (SELECT site_id, biz_dt, max(proc_instance_id) AS pid FROM account_history
             WHERE site_id IS NOT NULL GROUP BY site_id, biz_dt),
snap AS (SELECT DISTINCT h.* FROM account_history h JOIN top t
         ON h.site_id = t.site_id AND h.biz_dt = t.biz_dt AND h.proc_instance_id = t.pid),
d AS (SELECT site_id, biz_dt, lead(biz_dt) OVER (PARTITION BY site_id ORDER BY biz_dt) AS after_biz_dt
      FROM (SELECT DISTINCT site_id, biz_dt FROM snap)),
ts AS (SELECT site_id, biz_dt AS after_biz_dt, min(proc_ts) AS audit_ts FROM snap GROUP BY site_id, biz_dt)
SELECT b.site_id, d.after_biz_dt, b.acct_no,
       CASE WHEN a.acct_no IS NULL THEN 'D' ELSE 'U' END AS change_cd,
       b.bal_amt AS old_bal_amt, b.acct_stat_cd AS old_acct_stat_cd, b.cust_nm AS old_cust_nm, ts.audit_ts
FROM snap b JOIN d ON b.site_id = d.site_id AND b.biz_dt = d.biz_dt AND d.after_biz_dt IS NOT NULL
LEFT JOIN snap a ON a.site_id = b.site_id AND a.biz_dt = d.after_biz_dt AND a.acct_no = b.acct_no
LEFT JOIN ts ON ts.site_id = b.site_id AND ts.after_biz_dt = d.after_biz_dt
WHERE a.acct_no IS NULL
   OR a.cust_nm IS DISTINCT FROM b.cust_nm OR a.id_no IS DISTINCT FROM b.id_no
   OR a.product_cd IS DISTINCT FROM b.product_cd OR a.open_dt IS DISTINCT FROM b.open_dt
   OR a.bal_amt IS DISTINCT FROM b.bal_amt OR a.int_rate IS DISTINCT FROM b.int_rate
   OR a.acct_stat_cd IS DISTINCT FROM b.acct_stat_cd OR a.remarks IS DISTINCT FROM b.remarks
   OR a.doc_ref IS DISTINCT FROM b.doc_ref
"""

SNAPSHOT_AS_OF_SQL = """
WITH h AS (SELECT DISTINCT site_id, biz_dt FROM account_history WHERE site_id IS NOT NULL),
span AS (SELECT min(biz_dt) AS lo, max(biz_dt) AS hi FROM h),
req AS (SELECT s.site_id, CAST(d.dt AS DATE) AS biz_dt
        FROM (SELECT DISTINCT site_id FROM h) s, span,
             LATERAL (SELECT unnest(generate_series(span.lo, span.hi, INTERVAL 1 DAY)) AS dt) d),
cal AS (SELECT r.site_id, r.biz_dt, (h.biz_dt IS NOT NULL) AS has_rows,
               (SELECT max(h2.biz_dt) FROM h h2 WHERE h2.site_id = r.site_id AND h2.biz_dt < r.biz_dt) AS prev
        FROM req r LEFT JOIN h ON h.site_id = r.site_id AND h.biz_dt = r.biz_dt),
pol AS (SELECT unnest(['NORMAL', 'SKIP', 'FAIL', 'PREVIOUS', 'PREVIOUS_THEN_FAIL']) AS policy)
SELECT policy, site_id, biz_dt,
       CASE WHEN has_rows THEN 'PUBLISH'
            WHEN policy = 'NORMAL' THEN 'EMPTY' WHEN policy = 'SKIP' THEN 'SKIP' WHEN policy = 'FAIL' THEN 'FAIL'
            WHEN prev IS NOT NULL THEN 'PUBLISH'
            WHEN policy = 'PREVIOUS' THEN 'SKIP' ELSE 'FAIL' END AS action,
       CASE WHEN has_rows THEN biz_dt WHEN policy LIKE 'PREVIOUS%' THEN prev END AS source_biz_dt
FROM cal, pol
"""

PUBLISH_WAREHOUSE_EXTRACT_SQL = """
WITH h AS (SELECT DISTINCT * FROM account_history WHERE site_id IS NOT NULL),
c AS (SELECT DISTINCT site_id, biz_dt, proc_instance_id FROM h),
ok AS (SELECT DISTINCT proc_instance_id FROM run_log WHERE proc_status_cd = 'S'),
ch AS (SELECT site_id, biz_dt,
              coalesce(max(c.proc_instance_id) FILTER (WHERE ok.proc_instance_id IS NOT NULL),
                       max(c.proc_instance_id)) AS pid
       FROM c LEFT JOIN ok USING (proc_instance_id) GROUP BY site_id, biz_dt),
span AS (SELECT site_id, min(biz_dt) AS lo, max(biz_dt) AS hi FROM ch GROUP BY site_id),
req AS (SELECT site_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS req_dt FROM span),
src AS (SELECT r.site_id, r.req_dt,
               (SELECT max(ch.biz_dt) FROM ch WHERE ch.site_id = r.site_id AND ch.biz_dt <= r.req_dt) AS source_biz_dt
        FROM req r)
SELECT h.acct_no, h.site_id, s.req_dt AS biz_dt, s.source_biz_dt, h.proc_instance_id, h.proc_ts,
       regexp_replace(h.cust_nm, '[\\x{1A}\\x{D800}-\\x{DFFF}\\x{FFFD}-\\x{FFFF}\\x{10000}-\\x{10FFFF}]', ' ', 'g')
         AS cust_nm,
       h.id_no, h.product_cd, h.open_dt, h.bal_amt, h.int_rate, h.acct_stat_cd,
       regexp_replace(h.remarks, '[\\x{1A}\\x{D800}-\\x{DFFF}\\x{FFFD}-\\x{FFFF}\\x{10000}-\\x{10FFFF}]', ' ', 'g')
         AS remarks,
       h.doc_ref, '20260501070000000.1' AS proc_instance_id_2, TIMESTAMP '2026-05-01 07:00:00' AS proc_ts_2
FROM src s JOIN ch ON ch.site_id = s.site_id AND ch.biz_dt = s.source_biz_dt
JOIN h ON h.site_id = s.site_id AND h.biz_dt = s.source_biz_dt AND h.proc_instance_id = ch.pid
"""
