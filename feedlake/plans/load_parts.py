"""Loads of deliveries in several parts, and of XLSX workbooks, into their typed tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedlake import spec as S
from feedlake.operators.deliveries import _decls, budget_sheets, campaign_sheets, clean_cell, landed_of
from feedlake.operators.rules import feed_rules
from feedlake.plans.ingest import VERDICT_COLS, delivery_path, load_parted
from feedlake.plans.load import CLEANSE, CURATE, RAW, RECONCILE, Load, stages_of, typed_rows
from feedlake.sources.binary import workbook_cells
from feedlake.streaming.landed import state_root
from feedlake.tables import Lake

GOOD, BAD = "S", "F"
FIRST = ("file_path", "line_no", "site_id", "biz_dt")


def load_parts(spark: SparkSession, root: str, lake_root: str, feed_cd: str = "PAY_GIRO_D01",
               proc_ts: _dt.datetime | None = None) -> str:
    """Load deliveries that arrive in numbered parts; return the load's instance id.

    The parts of a delivery share one verdict over its summed counts and totals, so either all
    of them are published or none. Each part has a run row and stage rows, with its own counts.
    """
    lake, condition = Lake(spark, root), F.col("feed_cd") == feed_cd
    with Load(spark, lake_root, proc_ts) as load:
        columns = ["file_path", "feed_cd", F.col("first_line_no").alias("line_no"), "errors", "passed", "overflow",
                   "hash_amount", F.when(F.col("shape_ok"), F.col("fields")).otherwise(F.array("record")).alias("fields")]
        checked, parts, verdicts = load_parted(lake, condition, keep=lambda rows: load.keep("records", rows.select(*columns)))
        own = checked.groupBy("file_path").agg(
            F.count_if("passed").alias("loaded_rows"), F.count_if(~F.col("passed")).alias("rejected_rows"),
            F.sum(F.when(F.col("passed"), F.col("hash_amount"))).alias("loaded_total"))
        shared = verdicts.select("delivery_path", "published", F.coalesce("_failed", F.lit(False)).alias("broken"),
                                 F.concat_ws(", ", *[F.when(F.col(name) == "FAIL", name.split("_")[0].upper() + " FAIL")
                                                     for name in VERDICT_COLS]).alias("message"))
        files = load.keep("files", parts.select("file_path", "feed_cd", "delivery_path", "declared_rows", "declared_total")
                          .join(own, "file_path", "left").join(shared, "delivery_path"))
        load.write_rows(feed_rules(lake, condition), lake.feed_specs.where(condition), checked, files)
        status = F.when(F.col("published"), GOOD).otherwise(BAD)
        load.log(lake.feed_specs, files.withColumns({
            "status": status, "message": F.nullif("message", F.lit("")),
            "stages": F.when(F.col("broken"), stages_of((CLEANSE, F.lit(BAD)))).otherwise(
                stages_of((CLEANSE, F.lit(GOOD)), (RAW, F.lit(GOOD)), (CURATE, F.lit(GOOD)), (RECONCILE, status)))}))
    return load.id


def load_payment_rows(spark: SparkSession, root: str, lake_root: str | None = None,
                      feed_cd: str = "PAY_GIRO_D01") -> DataFrame:
    """Load the payment deliveries, each whole or not at all; return their typed table."""
    lake_root = lake_root or state_root(spark, "payments", root)
    load_parts(spark, root, lake_root, feed_cd)
    rows = typed_rows(spark, root, lake_root, feed_cd).drop("proc_instance_id")
    return rows.select("file_path", "line_no", delivery_path(F.col("file_path")).alias("delivery_path"), "site_id",
                       "biz_dt", *[name for name in rows.columns if name not in FIRST])


def _sheet_records(rows: DataFrame, decls: list[dict], feed_cd: str, errors: Column) -> DataFrame:
    """Sheet rows as records: one text per declared field, and the number rules they fail."""
    numbers = [d["fld_nm"] for d in decls if d["data_type_cd"] in S.NUMERIC_TYPES]
    fields = F.array(*[F.col(d["fld_nm"].lower()) for d in decls])
    return (rows.select("file_path", F.col("row_no").cast("long").alias("line_no"), F.lit(feed_cd).alias("feed_cd"),
                        fields.alias("fields"))
            .withColumn("errors", F.filter(errors, lambda error: error["field"].isin(numbers))))


def load_sheets(spark: SparkSession, root: str, lake_root: str, campaign_feed: str = "MKT_CAMPRPT_M01",
                budget_feed: str = "FIN_BUDGET_Y01", start_year: int = 2026,
                proc_ts: _dt.datetime | None = None) -> str:
    """Load campaign and budget workbooks into their tables; return the load's instance id.

    Budget workbooks give one row per data row and year. Rows with an unusable number are
    rejected. A workbook without a usable header ends as a failed run and writes nothing.
    """
    lake = Lake(spark, root)
    with Load(spark, lake_root, proc_ts) as load:
        for feed_cd in (campaign_feed, budget_feed):
            condition = F.col("feed_cd") == feed_cd
            rules, decls = feed_rules(lake, condition), _decls(lake, feed_cd)
            cells = load.keep(f"{feed_cd}_cells", workbook_cells(landed_of(lake, feed_cd, ".xlsx")))
            if feed_cd == campaign_feed:
                rows, header = campaign_sheets(lake, cells, feed_cd)
            else:
                rows, header = budget_sheets(lake, cells, feed_cd, start_year)
                rows = rows.withColumns({name: clean_cell(F.col(name), d["data_type_cd"], False) for d in decls
                                         if (name := d["fld_nm"].lower())})
            records = load.keep(f"{feed_cd}_rows", _sheet_records(rows, decls, feed_cd, rules.errors("fields", overflow=True)))
            usable = F.col("status") == "OK"
            tallies = records.groupBy("file_path").agg(F.count_if(F.size("errors") == 0).alias("loaded_rows"),
                                                       F.count_if(F.size("errors") > 0).alias("rejected_rows"))
            files = load.keep(f"{feed_cd}_files", header.join(tallies, "file_path", "left").select(
                "file_path", F.lit(feed_cd).alias("feed_cd"), "loaded_rows", "rejected_rows",
                usable.alias("published"), (~usable).alias("broken"), F.when(~usable, F.col("status")).alias("message")))
            load.write_rows(rules, lake.feed_specs.where(condition), records, files)
            status = F.when(F.col("published"), GOOD).otherwise(BAD)
            load.log(lake.feed_specs, files.withColumns({
                "status": status, "stages": stages_of((CLEANSE, status), (CURATE, status))}))
    return load.id


def load_campaign_rows(spark: SparkSession, root: str, lake_root: str | None = None,
                       feed_cd: str = "MKT_CAMPRPT_M01") -> DataFrame:
    """Load the workbooks; return the typed table of campaigns."""
    lake_root = lake_root or state_root(spark, "workbooks", root)
    load_sheets(spark, root, lake_root, feed_cd)
    rows = typed_rows(spark, root, lake_root, feed_cd).drop("proc_instance_id")
    return rows.select("file_path", F.col("line_no").cast("int").alias("row_no"), "site_id", "biz_dt",
                       *[name for name in rows.columns if name not in FIRST])
