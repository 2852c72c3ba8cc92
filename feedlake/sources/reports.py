"""Report-style CSV deliveries: a preamble, then a header row whose cells name each field
by one of its aliases, in any order and case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedlake import spec as S
from feedlake.operators.parsing import csv_cells, field_meta
from feedlake.operators.rules import feed_rules
from feedlake.tables import Lake, feed_codes


def alias_position(cells: Column, aliases: Column) -> Column:
    """1-based position of the first cell equal to one of the aliases (0 when none)."""
    hits = F.transform(F.coalesce(aliases, F.array().cast("array<string>")),
                       lambda a: F.array_position(cells, F.lower(F.trim(a))))
    positive = F.filter(hits, lambda p: p > 0)
    return F.coalesce(F.array_min(positive), F.lit(0)).cast("int")


def header_rows(lines: DataFrame) -> DataFrame:
    """Per file: the first line whose cells name every data field, and each field's column.

    ``lines`` carry ``decls``. Returns file_path, header_line_no and the
    0-based positions ``col_idx`` (in field order) and the header width.
    """
    cells = F.transform(csv_cells(F.col("line")), lambda c: F.lower(F.trim(c)))
    cand = lines.withColumn("_cells", cells).withColumn(
        "_pos", F.transform(F.col("decls"), lambda d: alias_position(F.col("_cells"), d["header_aliases"])))
    cand = cand.where(F.forall("_pos", lambda p: p > 0))
    return (cand.groupBy("file_path")
            .agg(F.min_by(F.struct("line_no", "_pos", F.size("_cells").alias("_width")), F.col("line_no")).alias("h"))
            .select("file_path", F.col("h.line_no").alias("header_line_no"),
                    F.transform("h._pos", lambda p: p - 1).alias("col_idx"), F.col("h._width").alias("header_width")))


def report_lines(lake: Lake) -> DataFrame:
    feeds = feed_codes(lake.feed_specs, F.col("layout_cd") == "CSVR")
    meta = field_meta(lake.feed_specs, lake.feed_fields).where(F.col("feed_cd").isin(feeds)).select(
        "feed_cd", "decls", "n_fields", "implied_dec_flg")
    return lake.prepared_lines(feeds).join(F.broadcast(meta), "feed_cd")


def locate_report_headers(spark: SparkSession, root: str) -> DataFrame:
    """Header row of each report CSV file and each data field's column in it."""
    lines = report_lines(Lake(spark, root))
    files = lines.select("file_path", "decls").dropDuplicates(["file_path"])
    found = header_rows(lines)
    joined = files.join(found, "file_path", "left")
    exploded = joined.select("file_path", "header_line_no", F.posexplode("decls").alias("k", "d"), "col_idx")
    return exploded.select("file_path", F.col("d.fld_nm").alias("fld_nm"), "header_line_no",
                           F.when(F.col("header_line_no").isNotNull(), F.get(F.col("col_idx"), F.col("k")))
                           .cast("int").alias("col_idx"))


def report_records(lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Rows below the header of each report with ``fields``, ``errors`` and ``dropped`` (fewer cells
    than the header), and each report's ``header_line_no`` (null without a header).

    Fields stand in declared order, whatever the order of the columns; numbers have no commas.
    """
    rules = feed_rules(lake, F.col("layout_cd") == "CSVR")
    lines = report_lines(lake)
    found = header_rows(lines)
    body = (lines.join(found, "file_path").where(F.col("line_no") > F.col("header_line_no"))
            .withColumn("_cells", csv_cells(F.col("line"))))
    values = F.transform(F.arrays_zip(F.col("decls").alias("d"), F.col("col_idx").alias("i")),
                         lambda z: F.when(z["d"]["data_type_cd"].isin(*S.NUMERIC_TYPES),
                                          F.replace(F.get(F.col("_cells"), z["i"]), F.lit(","), F.lit("")))
                         .otherwise(F.get(F.col("_cells"), z["i"])))
    rows = (body.withColumn("dropped", F.size("_cells") < F.col("header_width")).withColumn("fields", values)
            .withColumn("errors", F.when(~F.col("dropped"), rules.errors("fields", overflow=True)))
            .select("file_path", "feed_cd", "line_no", "fields", "errors", "dropped"))
    files = lines.groupBy("file_path").agg(F.first("feed_cd").alias("feed_cd"))
    return rows, files.join(found.select("file_path", "header_line_no"), "file_path", "left")


def report_tallies(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Loaded, rejected and dropped rows of each report."""
    tallies = (rows.groupBy("file_path")
               .agg(F.count_if(F.size("errors") == 0).alias("loaded_rows"),
                    F.count_if(F.size("errors") > 0).alias("rejected_rows"),
                    F.count_if("dropped").alias("dropped_rows")))
    return files.join(tallies, "file_path", "left").fillna(0, ["loaded_rows", "rejected_rows", "dropped_rows"])


def ingest_report_csv_feed(spark: SparkSession, root: str) -> DataFrame:
    """Report CSV files loaded past their preamble, fields taken by aliased header columns."""
    return report_tallies(*report_records(Lake(spark, root))).select(
        "file_path", "header_line_no", "loaded_rows", "rejected_rows", "dropped_rows")
