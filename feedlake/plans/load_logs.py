"""Loads of web access logs, hour by hour, and of multi-line application logs.

Access logs arrive in one folder for each country, date and hour. Each hour is a partition of
the typed table with a load instance below it, and the newest successful run of an hour names
the instance that counts. A rerun therefore replaces its hour and touches no other.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlake.operators.rules import feed_rules
from feedlake.plans.load import (CLEANSE, CURATE, PLACE, Load, append, stages_of, table_of, typed_fields,
                                 typed_rows, typed_schema)
from feedlake.sources.logs import (_field_regexes, access_log_lines, event_log_records, hour_folder,
                                   last_group_value)
from feedlake.streaming.landed import state_root
from feedlake.tables import Lake, feed_codes

HOUR = ("site_id", "biz_dt", "hour")
NO_FILES = "NO FILES"


def _hours_table(lake: Lake, feed_cd: str) -> tuple[str, dict, str]:
    """Path below the lake's folder, typed columns and schema of a log feed's table."""
    spec = F.col("feed_cd") == feed_cd
    columns = typed_fields(feed_rules(lake, spec), feed_cd)
    return (f"typed/{lake.feed_specs.where(spec).first()['target_tbl_nm']}", columns,
            typed_schema(columns).replace(PLACE, "site_id string, biz_dt date, hour int, proc_instance_id string"))


def load_hours(spark: SparkSession, root: str, lake_root: str, feed_cd: str = "WEB_ACCESS_H01",
               country: str | None = None, biz_dt: _dt.date | None = None, hour: int | None = None,
               proc_ts: _dt.datetime | None = None) -> str:
    """Load the log folders of one country, date and hour, or of all where they are left out.

    Only those folders are read. Every hour found becomes a new instance and gets a run and
    stage rows. A single hour without files ends as a successful run that changes nothing.
    Returns the load's instance id.
    """
    lake = Lake(spark, root)
    path, columns, schema = _hours_table(lake, feed_cd)
    folder = hour_folder(F.col("file_path"))
    lines = access_log_lines(lake, feed_cd, biz_dt, hour, country)
    rows = lines.select("file_path", "line_no", folder["biz_dt"].alias("biz_dt"), folder["hour"].alias("hour"),
                        folder["ctry_cd"].alias("site_id"),
                        F.array(*[last_group_value(F.col("line"), regex) for _, regex in _field_regexes(lake, feed_cd)])
                        .alias("fields"))
    with Load(spark, lake_root, proc_ts) as load:
        append(load.place(rows).withColumns({name: value for name, (_, value) in columns.items()}),
               f"{lake_root}/{path}", schema, *HOUR, "proc_instance_id")
        hours = (table_of(spark, lake_root, path, schema).where(F.col("proc_instance_id") == load.id)
                 .groupBy(*HOUR).agg(F.count("*").alias("loaded_rows"),
                                     F.regexp_replace(F.min("file_path"), r"[^/]*$", "").alias("file_path"))
                 .withColumn("message", F.lit(None).cast("string")))
        if None not in (country, biz_dt, hour) and hours.isEmpty():
            hours = spark.createDataFrame([(country, biz_dt, hour, 0, None, NO_FILES)],
                                          "site_id string, biz_dt date, hour int, loaded_rows long, file_path string, "
                                          "message string")
        done = F.lit("S")
        load.log(lake.feed_specs, load.keep("hours", hours.withColumns({
            "feed_cd": F.lit(feed_cd), "hour_run": F.format_string("%02d", "hour"), "status": done,
            "rejected_rows": F.lit(0).cast("long"), "stages": stages_of((CLEANSE, done), (CURATE, done))})))
    return load.id


def hour_rows(spark: SparkSession, root: str, lake_root: str, feed_cd: str = "WEB_ACCESS_H01") -> DataFrame:
    """The typed log table: of each country, date and hour the instance of its newest run."""
    path, _, schema = _hours_table(Lake(spark, root), feed_cd)
    runs = table_of(spark, lake_root, "run_log").where(
        (F.col("feed_cd") == feed_cd) & (F.col("proc_status_cd") == "S") & F.col("proc_error_txt").isNull())
    valid = runs.groupBy("site_id", "biz_dt", F.col("hour_run").cast("int").alias("hour")).agg(
        F.max("proc_instance_id").alias("proc_instance_id"))
    return table_of(spark, lake_root, path, schema).join(valid, [*HOUR, "proc_instance_id"], "left_semi")


def load_log_hours(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Load the web access logs of every country, date and hour; return their typed table."""
    lake_root = lake_root or state_root(spark, "log_hours", root)
    load_hours(spark, root, lake_root)
    rows = hour_rows(spark, root, lake_root).drop("proc_instance_id")
    first = ["file_path", "line_no", *HOUR]
    return rows.select(*first, *[name for name in rows.columns if name not in first])


def load_event_logs(spark: SparkSession, root: str, lake_root: str) -> str:
    """Load multi-line application logs: one typed row per record, and a run for each file."""
    lake = Lake(spark, root)
    kind = F.col("layout_cd") == "MLOG"
    rules = feed_rules(lake, kind)
    with Load(spark, lake_root) as load:
        for feed_cd in feed_codes(lake.feed_specs, kind):
            names = [decl["fld_nm"].lower() for decl in rules.decls[feed_cd]]
            records = load.keep(feed_cd, event_log_records(lake, feed_cd).select(
                "file_path", F.col("start_line_no").alias("line_no"), F.lit(feed_cd).alias("feed_cd"),
                F.array(*names).alias("fields"), F.array().cast("array<struct<field:string,rule:int>>").alias("errors")))
            files = load.keep(f"{feed_cd}_files", records.groupBy("file_path", "feed_cd").agg(
                F.count("*").alias("loaded_rows")).withColumns({"broken": F.lit(False), "published": F.lit(True)}))
            load.write_rows(rules, lake.feed_specs.where(F.col("feed_cd") == feed_cd), records, files)
            done = F.lit("S")
            load.log(lake.feed_specs, files.withColumns({
                "status": done, "message": F.lit(None).cast("string"), "rejected_rows": F.lit(0).cast("long"),
                "stages": stages_of((CLEANSE, done), (CURATE, done))}))
    return load.id


def load_event_rows(spark: SparkSession, root: str, lake_root: str | None = None,
                    feed_cd: str = "APP_EVTLOG_D01") -> DataFrame:
    """Load the application logs; return their typed table, one row per record."""
    lake_root = lake_root or state_root(spark, "event_logs", root)
    load_event_logs(spark, root, lake_root)
    rows = typed_rows(spark, root, lake_root, feed_cd).drop("proc_instance_id")
    first = ["file_path", "line_no", "site_id", "biz_dt"]
    return rows.select(*first, *[name for name in rows.columns if name not in first])
