"""Parsing landed lines into fields: delimited, fixed width and quoted CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedlake import spec as S
from feedlake.functions.paths import is_control_file
from feedlake.sources.lines import data_lines, latest_lines, with_roles
from feedlake.tables import Lake, feed_codes, lines_of

# One CSV cell after its comma: a double-quoted run (doubled quotes inside, any text after
# the closing quote up to the next comma), a quoted run left open to the end of the line,
# or plain text up to the next comma.
CSV_CELL = r',("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*\z|[^,]*)'
QUOTED_CELL = r'(?s)\A"((?:[^"]|"")*)"?(.*)\z'


def csv_unquote(cell: Column) -> Column:
    """A quoted cell's text: enclosing quotes removed, doubled quotes undoubled, and any
    text after the closing quote kept."""
    inner = F.replace(F.regexp_extract(cell, QUOTED_CELL, 1), F.lit('""'), F.lit('"'))
    return F.when(cell.startswith('"'), F.concat(inner, F.regexp_extract(cell, QUOTED_CELL, 2))).otherwise(cell)


def csv_cells(line: Column) -> Column:
    """Cells of one CSV record: comma separator, double-quote quoting, no trimming."""
    # A comma in front gives the first cell, which may be empty, the same shape as the others.
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_CELL), 1), csv_unquote)


def field_meta(specs: DataFrame, fields: DataFrame) -> DataFrame:
    """Per feed, its data-field declarations as one array ordered by field number."""
    decl = F.struct(
        "fld_no", "fld_nm", "data_type_cd", "fld_len", "fld_scale", "start_pos", "end_pos", "date_fmt",
        "default_val", "rule_ids", "header_aliases", "is_hash_sum", "optionality", "fld_regex")
    per_feed = (fields.where(F.col("record_role") == "D").groupBy("file_id")
                .agg(F.array_sort(F.collect_list(decl)).alias("decls"),
                     F.count("*").alias("n_fields"), F.max("end_pos").alias("rec_len")))
    return specs.join(per_feed, "file_id", "left")


def delimited_lines(lake: Lake, layouts=S.DELIMITED_LAYOUTS, roles: bool = False) -> DataFrame:
    """Latest lines of delimited feeds (no control files), with their feed's layout."""
    feeds = feed_codes(lake.feed_specs, F.col("layout_cd").isin(*layouts))
    lines = latest_lines(lines_of(lake, feeds), deliveries=lake.feed_lines).where(~is_control_file(F.col("file_path")))
    if roles:
        lines = with_roles(lines)
    layout = lake.feed_specs.where(F.col("feed_cd").isin(feeds)).select("feed_cd", "layout_cd", "ctl_mode_cd")
    return lines.join(F.broadcast(layout), "feed_cd")


def parse_delimited(lines: DataFrame) -> DataFrame:
    """Split lines by their layout's separator, keeping trailing empty fields."""
    fields = S.split_fields(F.col("line"), F.col("layout_cd"))
    return lines.select("file_path", "line_no", F.size(fields).cast("int").alias("n_fields"), fields.alias("fields"))


def parse_delimited_records(spark: SparkSession, root: str) -> DataFrame:
    """Every line of delimited deliveries split into fields."""
    return parse_delimited(delimited_lines(Lake(spark, root)))


def fixed_data_lines(lake: Lake, layouts=S.FIXED_LAYOUTS) -> DataFrame:
    """Data lines of fixed-width feeds: every U+001A line dropped, first and last excluded."""
    meta = field_meta(lake.feed_specs, lake.feed_fields)
    feeds = feed_codes(lake.feed_specs, F.col("layout_cd").isin(*layouts))
    lines = with_roles(latest_lines(lines_of(lake, feeds), deliveries=lake.feed_lines), drop_all_eof_marks=True)
    lines = data_lines(lines, True)
    return lines.join(F.broadcast(meta.where(F.col("feed_cd").isin(feeds))), "feed_cd")


def slice_fields(line: Column, decls: Column) -> Column:
    """Characters ``start_pos`` to ``end_pos`` (0-based, end exclusive) of each field."""
    return F.transform(decls, lambda d: line.substr(d["start_pos"] + 1, d["end_pos"] - d["start_pos"]))


def parse_fixed_width_records(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-width data lines sliced into fields by declared character positions."""
    lines = fixed_data_lines(Lake(spark, root))
    return lines.select("file_path", "line_no", slice_fields(F.col("line"), F.col("decls")).alias("fields"),
                        (F.length("line") == F.col("rec_len")).alias("ok"))


def fixed_to_delimited(line: Column, decls: Column, sep: str = "\u0007", quote: str | None = None) -> Column:
    """Trimmed slices joined by ``sep`` (no trailing separator), optionally quoted."""
    parts = F.transform(slice_fields(line, decls), lambda v: F.trim(v))
    if quote:
        parts = F.transform(parts, lambda v: F.concat(F.lit(quote), v, F.lit(quote)))
    return F.array_join(parts, sep)


def convert_fixed_to_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-width data lines of converted feeds as U+0007-delimited text."""
    lines = fixed_data_lines(Lake(spark, root), layouts=("FB",))
    return lines.select("file_path", "line_no", fixed_to_delimited(F.col("line"), F.col("decls")).alias("line_out"))


def parse_quoted_csv_records(spark: SparkSession, root: str) -> DataFrame:
    """Comma CSV deliveries whose double-quoted fields may hold the separator."""
    lines = delimited_lines(Lake(spark, root), layouts=("CQ",))
    return lines.select("file_path", "line_no", csv_cells(F.col("line")).alias("fields"))
