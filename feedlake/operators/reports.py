"""Run and stage log reports for operators, restart planning and log-based checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedlake.tables import Lake

RUN_KEY = ["proc_id", "src_sys_cd", "ctry_cd", "biz_dt", "hour_run"]
RESTART_KEY = ["proc_id", "ctry_cd", "biz_dt", "hour_run"]


def newest_first(start: str = "proc_start_dt", instance: str = "proc_instance_id") -> Column:
    """Ordering key of runs: greatest start time (nulls lowest), then greatest instance id."""
    return F.struct(F.col(start).isNotNull().alias("_has"), F.col(start).alias("_start"), F.col(instance).alias("_id"))


def latest_per(runs: DataFrame, keys: list[str]) -> DataFrame:
    """The newest run of each key group (null keys group together), as one aggregate."""
    cols = [c for c in runs.columns if c not in keys]
    best = F.max_by(F.struct(*cols), newest_first()).alias("_r")
    return runs.groupBy(*keys).agg(best).select(*keys, "_r.*")


def latest_runs(spark: SparkSession, root: str) -> DataFrame:
    """Newest run of every feed, source, country, business date and hour."""
    runs = Lake(spark, root).run_log
    return latest_per(runs, RUN_KEY).select(*RUN_KEY, "proc_instance_id", "proc_status_cd", "proc_start_dt",
                                            "proc_end_dt")


def daily_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Runs per business date by outcome: succeeded, running, failed and total."""
    runs = Lake(spark, root).registered_runs().dropDuplicates(["proc_instance_id"])
    status = F.col("proc_status_cd")
    return (runs.groupBy("biz_dt")
            .agg(F.count_if(status == "S").alias("succeeded"), F.count_if(status == "I").alias("running"),
                 F.count_if(status == "F").alias("failed"), F.count("*").alias("total"))
            .orderBy("biz_dt"))


def failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Failed runs of registered feeds with file, times and reason."""
    runs = Lake(spark, root).registered_runs()
    return (runs.where(F.col("proc_status_cd") == "F")
            .select("proc_instance_id", "biz_dt", "file_nm", "proc_id", "proc_start_dt", "proc_end_dt",
                    "proc_error_txt")
            .orderBy("biz_dt", "file_nm"))


def highest_stage(stage_log: DataFrame) -> DataFrame:
    """Per run, its highest logged stage row."""
    cols = [c for c in stage_log.columns if c != "proc_instance_id"]
    return (stage_log.groupBy("proc_instance_id")
            .agg(F.max_by(F.struct(*cols), F.col("stage_id")).alias("_s")).select("proc_instance_id", "_s.*"))


def _latest_feed_runs(lake: Lake) -> DataFrame:
    runs = lake.registered_runs()
    return latest_per(runs, ["feed_cd"])


def file_reception_report(spark: SparkSession, root: str) -> DataFrame:
    """Each feed's latest run at its highest logged stage, with rows received and loaded."""
    lake = Lake(spark, root)
    runs = _latest_feed_runs(lake)
    return (runs.join(highest_stage(lake.stage_log), "proc_instance_id", "left")
            .select("feed_cd", "proc_instance_id", "biz_dt", "file_nm", "stage_id", "stage_status_cd",
                    "rows_input", "rows_inserted"))


def load_progress_report(spark: SparkSession, root: str) -> DataFrame:
    """Each feed's latest run with its current stage and target table."""
    lake = Lake(spark, root)
    runs = _latest_feed_runs(lake)
    targets = lake.feed_specs.select("feed_cd", "target_tbl_nm")
    return (runs.join(highest_stage(lake.stage_log), "proc_instance_id", "left")
            .join(F.broadcast(targets), "feed_cd", "left")
            .select("feed_cd", "proc_instance_id", "biz_dt", "proc_status_cd",
                    F.col("stage_id").alias("current_stage_id"),
                    F.col("stage_status_cd").alias("current_stage_status"), "target_tbl_nm"))


def load_completion_report(spark: SparkSession, root: str) -> DataFrame:
    """Every run with its final-stage completion time and counts; others show '-' and zeros."""
    lake = Lake(spark, root)
    runs = lake.registered_runs()
    done = F.col("proc_status_cd") == "S"
    return (runs.join(highest_stage(lake.stage_log), "proc_instance_id", "left")
            .select("proc_instance_id", "proc_id", "biz_dt", "proc_status_cd",
                    F.when(done, F.date_format("stage_end_dt", "yyyy-MM-dd HH:mm:ss")).otherwise("-")
                    .alias("completed_at"),
                    F.when(done, F.coalesce("rows_input", F.lit(0))).otherwise(0).cast("bigint").alias("rows_input"),
                    F.when(done, F.coalesce("rows_inserted", F.lit(0))).otherwise(0).cast("bigint")
                    .alias("rows_inserted")))


def plan_load_restarts(spark: SparkSession, root: str) -> DataFrame:
    """Per run key: BLOCK a new load while one runs, RESUME a failed one, REDO a finished one."""
    lake = Lake(spark, root)
    latest = latest_per(lake.run_log, RESTART_KEY)
    good = (lake.stage_log.where(F.col("stage_status_cd") == "S").groupBy("proc_instance_id")
            .agg(F.max("stage_id").alias("_last_good")))
    status = F.col("proc_status_cd")
    return (latest.join(good, "proc_instance_id", "left")
            .select(*RESTART_KEY, F.col("proc_instance_id").alias("latest_instance_id"),
                    F.when(status == "I", "BLOCK").when(status == "F", "RESUME").when(status == "S", "REDO")
                    .alias("action"),
                    F.when(status == "F", F.coalesce(F.col("_last_good") + 1, F.lit(211))).cast("int")
                    .alias("resume_stage_id")))


def _loads(lake: Lake, stage_id: int) -> DataFrame:
    """Stage rows of one stage with their feed (``LD_<feed_cd>``) and its limit and waivers."""
    feeds = lake.feed_specs.select("feed_cd", "error_limit", "waivers")
    runs = lake.run_log.select("proc_instance_id", F.regexp_extract("proc_id", "^LD_(.*)$", 1).alias("feed_cd"))
    return (lake.stage_log.where(F.col("stage_id") == stage_id)
            .join(runs, "proc_instance_id", "left")
            .join(F.broadcast(feeds), "feed_cd", "left"))


def waive(verdict: Column, waivers: Column, name: str) -> Column:
    """A FAIL on a feed that waives ``name`` becomes WAIVED."""
    waived = F.coalesce(F.array_contains(waivers, name), F.lit(False))
    return F.when((verdict == "FAIL") & waived, "WAIVED").otherwise(verdict)


def threshold_verdict(rejected: Column, declared: Column, limit: Column) -> Column:
    """No rejects passes; a limit below 1 is a share of the declared count, else a row count."""
    return (F.when(rejected == 0, "PASS")
            .when(limit.isNull(), "FAIL")
            .when(limit < 1, F.when(rejected <= limit * declared, "PASS").otherwise("FAIL"))
            .when(rejected <= limit, "PASS").otherwise("FAIL"))


def count_verdict(declared: Column, loaded: Column, rejected: Column) -> Column:
    """Declared equals loaded plus rejected, or exceeds it by exactly 2."""
    total = loaded + rejected
    return F.when((declared == total) | (declared == total + 2), "PASS").otherwise("FAIL")


def check_error_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows of each load against its feed's error limit."""
    loads = _loads(Lake(spark, root), 213).where(F.col("rows_rejected").isNotNull())
    verdict = threshold_verdict(F.col("rows_rejected"), F.col("rows_input"), F.col("error_limit"))
    return loads.select("proc_instance_id", "feed_cd", F.col("rows_input").alias("declared"),
                        F.col("rows_rejected").alias("rejected"), "error_limit",
                        waive(F.coalesce(verdict, F.lit("FAIL")), F.col("waivers"), "THRESHOLD").alias("verdict"))


def reconcile_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Declared rows of each load against loaded plus rejected."""
    loads = _loads(Lake(spark, root), 213).where(F.col("rows_inserted").isNotNull())
    rejected = F.coalesce("rows_rejected", F.lit(0))
    verdict = F.coalesce(count_verdict(F.col("rows_input"), F.col("rows_inserted"), rejected), F.lit("FAIL"))
    return loads.select("proc_instance_id", F.col("rows_input").alias("declared"),
                        F.col("rows_inserted").alias("loaded"), rejected.cast("bigint").alias("rejected"),
                        waive(verdict, F.col("waivers"), "COUNT").alias("verdict"))


def reconcile_hash_totals(spark: SparkSession, root: str) -> DataFrame:
    """Source against target hash totals of each load, skipped when rows were rejected."""
    lake = Lake(spark, root)
    loads = _loads(lake, 214).where(F.col("hashsum_fld").isNotNull())
    rejects = (lake.stage_log.where(F.col("stage_id") == 213)
               .select("proc_instance_id", F.col("rows_rejected").alias("_rej")))
    src = F.coalesce("src_hashsum_amt", F.lit(0)).cast("decimal(38,4)")
    tgt = F.coalesce("tgt_hashsum_amt", F.lit(0)).cast("decimal(38,4)")
    verdict = (F.when(F.col("_rej") > 0, "SKIPPED").when(src == tgt, "PASS").otherwise("FAIL"))
    return (loads.join(rejects, "proc_instance_id", "left")
            .select("proc_instance_id", "hashsum_fld", F.col("src_hashsum_amt").alias("src_total"),
                    F.col("tgt_hashsum_amt").alias("tgt_total"), (src - tgt).cast("decimal(38,4)").alias("difference"),
                    waive(verdict, F.col("waivers"), "HASH").alias("verdict")))


# Reference SQL (DuckDB, tables registered as views under their names) stating what
# the reports above return; the tests compare each report with it.
LATEST_RUNS_SQL = """
SELECT proc_id, src_sys_cd, ctry_cd, biz_dt, hour_run, proc_instance_id, proc_status_cd, proc_start_dt, proc_end_dt
FROM (SELECT *, row_number() OVER (PARTITION BY proc_id, src_sys_cd, ctry_cd, biz_dt, hour_run
                                   ORDER BY proc_start_dt DESC NULLS LAST, proc_instance_id DESC) AS rn
      FROM run_log)
WHERE rn = 1
"""

DAILY_STATUS_REPORT_SQL = """
SELECT biz_dt,
       count(*) FILTER (WHERE proc_status_cd = 'S') AS succeeded,
       count(*) FILTER (WHERE proc_status_cd = 'I') AS running,
       count(*) FILTER (WHERE proc_status_cd = 'F') AS failed,
       count(*) AS total
FROM (SELECT DISTINCT r.* FROM run_log r JOIN feed_specs f ON r.proc_id = 'LD_' || f.feed_cd)
GROUP BY biz_dt ORDER BY biz_dt
"""

FAILURE_REPORT_SQL = """
SELECT r.proc_instance_id, r.biz_dt, r.file_nm, r.proc_id, r.proc_start_dt, r.proc_end_dt, r.proc_error_txt
FROM run_log r JOIN feed_specs f ON r.proc_id = 'LD_' || f.feed_cd
WHERE r.proc_status_cd = 'F'
ORDER BY r.biz_dt, r.file_nm
"""

PLAN_LOAD_RESTARTS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY proc_id, ctry_cd, biz_dt, hour_run
                                              ORDER BY proc_start_dt DESC NULLS LAST, proc_instance_id DESC) AS rn
                 FROM run_log) WHERE rn = 1),
good AS (SELECT proc_instance_id, max(stage_id) AS last_good FROM (SELECT DISTINCT * FROM stage_log)
         WHERE stage_status_cd = 'S' GROUP BY proc_instance_id)
SELECT l.proc_id, l.ctry_cd, l.biz_dt, l.hour_run, l.proc_instance_id AS latest_instance_id,
       CASE l.proc_status_cd WHEN 'I' THEN 'BLOCK' WHEN 'F' THEN 'RESUME' WHEN 'S' THEN 'REDO' END AS action,
       CASE WHEN l.proc_status_cd = 'F' THEN CAST(coalesce(g.last_good + 1, 211) AS INTEGER) END AS resume_stage_id
FROM latest l LEFT JOIN good g USING (proc_instance_id)
"""

RECONCILE_ROW_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM stage_log WHERE stage_id = 213 AND rows_inserted IS NOT NULL),
f AS (SELECT r.proc_instance_id, sp.waivers FROM run_log r LEFT JOIN feed_specs sp ON r.proc_id = 'LD_' || sp.feed_cd)
SELECT s.proc_instance_id, s.rows_input AS declared, s.rows_inserted AS loaded,
       coalesce(s.rows_rejected, 0) AS rejected,
       CASE WHEN s.rows_input = s.rows_inserted + coalesce(s.rows_rejected, 0)
              OR s.rows_input = s.rows_inserted + coalesce(s.rows_rejected, 0) + 2 THEN 'PASS'
            WHEN list_contains(f.waivers, 'COUNT') THEN 'WAIVED' ELSE 'FAIL' END AS verdict
FROM s LEFT JOIN f USING (proc_instance_id)
"""

CHECK_ERROR_THRESHOLD_SQL = """
WITH s AS (SELECT DISTINCT * FROM stage_log WHERE stage_id = 213 AND rows_rejected IS NOT NULL),
f AS (SELECT r.proc_instance_id, sp.feed_cd, sp.error_limit, sp.waivers
      FROM run_log r LEFT JOIN feed_specs sp ON r.proc_id = 'LD_' || sp.feed_cd),
v AS (SELECT s.proc_instance_id, f.feed_cd, s.rows_input AS declared, s.rows_rejected AS rejected, f.error_limit,
             f.waivers,
             CASE WHEN s.rows_rejected = 0 THEN 'PASS'
                  WHEN f.error_limit IS NULL THEN 'FAIL'
                  WHEN f.error_limit < 1 THEN
                       CASE WHEN s.rows_rejected <= f.error_limit * s.rows_input THEN 'PASS' ELSE 'FAIL' END
                  WHEN s.rows_rejected <= f.error_limit THEN 'PASS' ELSE 'FAIL' END AS v
      FROM s LEFT JOIN f USING (proc_instance_id))
SELECT proc_instance_id, feed_cd, declared, rejected, error_limit,
       CASE WHEN coalesce(v, 'FAIL') = 'FAIL' AND list_contains(waivers, 'THRESHOLD') THEN 'WAIVED'
            ELSE coalesce(v, 'FAIL') END AS verdict
FROM v
"""

LOAD_COMPLETION_REPORT_SQL = """
WITH runs AS (SELECT r.* FROM run_log r JOIN feed_specs f ON r.proc_id = 'LD_' || f.feed_cd),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY proc_instance_id ORDER BY stage_id DESC) AS rn
                       FROM (SELECT DISTINCT * FROM stage_log)) WHERE rn = 1)
SELECT r.proc_instance_id, r.proc_id, r.biz_dt, r.proc_status_cd,
       CASE WHEN r.proc_status_cd = 'S' THEN strftime(t.stage_end_dt, '%Y-%m-%d %H:%M:%S') ELSE '-' END
         AS completed_at,
       CASE WHEN r.proc_status_cd = 'S' THEN coalesce(t.rows_input, 0) ELSE 0 END AS rows_input,
       CASE WHEN r.proc_status_cd = 'S' THEN coalesce(t.rows_inserted, 0) ELSE 0 END AS rows_inserted
FROM runs r LEFT JOIN top t USING (proc_instance_id)
"""

FILE_RECEPTION_REPORT_SQL = """
WITH runs AS (SELECT f.feed_cd, r.* FROM run_log r JOIN feed_specs f ON r.proc_id = 'LD_' || f.feed_cd),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_cd
                                 ORDER BY proc_start_dt DESC NULLS LAST, proc_instance_id DESC) AS rn FROM runs)
           WHERE rn = 1),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY proc_instance_id ORDER BY stage_id DESC) AS rn
                       FROM (SELECT DISTINCT * FROM stage_log)) WHERE rn = 1)
SELECT l.feed_cd, l.proc_instance_id, l.biz_dt, l.file_nm, t.stage_id, t.stage_status_cd, t.rows_input,
       t.rows_inserted
FROM latest l LEFT JOIN top t USING (proc_instance_id)
"""

LOAD_PROGRESS_REPORT_SQL = """
WITH runs AS (SELECT f.feed_cd, f.target_tbl_nm, r.* FROM run_log r JOIN feed_specs f ON r.proc_id = 'LD_' || f.feed_cd),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_cd
                                 ORDER BY proc_start_dt DESC NULLS LAST, proc_instance_id DESC) AS rn FROM runs)
           WHERE rn = 1),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY proc_instance_id ORDER BY stage_id DESC) AS rn
                       FROM (SELECT DISTINCT * FROM stage_log)) WHERE rn = 1)
SELECT l.feed_cd, l.proc_instance_id, l.biz_dt, l.proc_status_cd, t.stage_id AS current_stage_id,
       t.stage_status_cd AS current_stage_status, l.target_tbl_nm
FROM latest l LEFT JOIN top t USING (proc_instance_id)
"""

RECONCILE_HASH_TOTALS_SQL = """
WITH s AS (SELECT DISTINCT * FROM stage_log),
l AS (SELECT * FROM s WHERE stage_id = 214 AND hashsum_fld IS NOT NULL),
rej AS (SELECT proc_instance_id, rows_rejected FROM s WHERE stage_id = 213),
f AS (SELECT r.proc_instance_id, sp.waivers FROM run_log r LEFT JOIN feed_specs sp ON r.proc_id = 'LD_' || sp.feed_cd)
SELECT l.proc_instance_id, l.hashsum_fld, l.src_hashsum_amt AS src_total, l.tgt_hashsum_amt AS tgt_total,
       CAST(coalesce(l.src_hashsum_amt, 0) - coalesce(l.tgt_hashsum_amt, 0) AS DECIMAL(38,4)) AS difference,
       CASE WHEN rej.rows_rejected > 0 THEN 'SKIPPED'
            WHEN coalesce(l.src_hashsum_amt, 0) = coalesce(l.tgt_hashsum_amt, 0) THEN 'PASS'
            WHEN list_contains(f.waivers, 'HASH') THEN 'WAIVED' ELSE 'FAIL' END AS verdict
FROM l LEFT JOIN rej USING (proc_instance_id) LEFT JOIN f USING (proc_instance_id)
"""
