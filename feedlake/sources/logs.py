"""Web access logs (one regex per field) and multi-line application logs."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlake.operators.ordering import running_sum_before
from feedlake.sources.lines import latest_lines
from feedlake.tables import Lake, feed_codes, lines_of

# Hourly log folders: /<src>/<ctry>/<yyyy-MM-dd>-<HH>/
HOUR_FOLDER = r"/([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2})-(\d{2})/[^/]*$"


def _field_regexes(lake: Lake, feed_cd: str) -> list[tuple[str, str]]:
    rows = (lake.feed_fields.join(lake.feed_specs.where(F.col("feed_cd") == feed_cd).select("file_id"), "file_id")
            .where(F.col("record_role") == "D").orderBy("fld_no").select("fld_nm", "fld_regex").collect())
    return [(r.fld_nm, r.fld_regex or "") for r in rows]


def last_group_value(line, pattern: str, case_insensitive: bool = True):
    """The last capture group of the first match (whole match without groups), else ''."""
    groups = re.compile(pattern).groups
    flag = "(?i)" if case_insensitive else ""
    return F.regexp_extract(line, flag + pattern, groups)


def hour_folder(path) -> dict:
    """Business date, hour and country of an hourly log path."""
    return {
        "biz_dt": F.try_to_timestamp(F.regexp_extract(path, HOUR_FOLDER, 3), F.lit("yyyy-MM-dd")).cast("date"),
        "hour": F.regexp_extract(path, HOUR_FOLDER, 4).try_cast("int"),
        "ctry_cd": F.regexp_extract(path, HOUR_FOLDER, 2),
    }


def parse_access_logs(lines: DataFrame, regexes: list[tuple[str, str]]) -> DataFrame:
    """Typed access-log rows: each field the last group of its case-insensitive regex."""
    cols = [last_group_value(F.col("line"), rx).alias(name.lower()) for name, rx in regexes]
    folder = hour_folder(F.col("file_path"))
    return lines.select("file_path", "line_no", folder["biz_dt"].alias("biz_dt"), folder["hour"].alias("hour"), *cols)


def access_log_lines(lake: Lake, feed_cd: str, biz_dt: _dt.date | None = None, hour: int | None = None,
                     country: str | None = None) -> DataFrame:
    """Latest lines of a log feed, restricted to the folders of a day, an hour or a country.

    The conditions on the path also hold for the search of each file's latest delivery, and
    plain texts of the path are checked in the scan.
    """
    path, landed = F.col("file_path"), lake.feed_lines
    if country is not None:
        landed = landed.where(path.contains(f"/{country}/"))
    if biz_dt is not None:
        folder = f"/{biz_dt:%Y-%m-%d}-" + (f"{hour:02d}/" if hour is not None else "")
        landed = landed.where(path.contains(folder))
    wanted = landed.where(F.col("feed_cd") == feed_cd)
    if country is not None or biz_dt is not None:
        parts = (country and re.escape(country) or "[^/]+", biz_dt and f"{biz_dt:%Y-%m-%d}" or r"\d{4}-\d{2}-\d{2}",
                 r"\d{2}" if hour is None else f"{hour:02d}")
        wanted = wanted.where(path.rlike("/{}/{}-{}/[^/]*$".format(*parts)))
    return latest_lines(wanted, deliveries=landed)


def ingest_access_logs(spark: SparkSession, root: str, feed_cd: str = "WEB_ACCESS_H01",
                       biz_dt: _dt.date | None = None, hour: int | None = None) -> DataFrame:
    """Typed rows of the hourly access-log folders (all runs when no date is given)."""
    lake = Lake(spark, root)
    return parse_access_logs(access_log_lines(lake, feed_cd, biz_dt, hour), _field_regexes(lake, feed_cd))


def log_window(paths: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Per requested date (hour null: the whole day) and date-hour: files selected, NOOP or READ."""
    spark = paths.sparkSession
    folder = hour_folder(F.col("file_path"))
    per_hour = (paths.select("file_path", folder["biz_dt"].alias("biz_dt"), folder["hour"].alias("hour"))
                .where(F.col("biz_dt").isNotNull()).distinct())
    hourly = per_hour.groupBy("biz_dt", "hour").agg(F.count("*").alias("files"))
    daily = per_hour.groupBy("biz_dt").agg(F.countDistinct("file_path").alias("files")) \
        .withColumn("hour", F.lit(None).cast("int"))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))
                                 .alias("biz_dt"))
    hours = F.array(F.lit(None).cast("int"), *[F.lit(h) for h in range(24)])
    requests = days.select("biz_dt", F.explode(hours).alias("hour"))
    counts = hourly.unionByName(daily)
    joined = requests.join(counts, [requests["biz_dt"] == counts["biz_dt"], requests["hour"].eqNullSafe(counts["hour"])],
                           "left")
    files = F.coalesce(counts["files"], F.lit(0)).cast("bigint")
    return joined.select(requests["biz_dt"], requests["hour"], files.alias("files"),
                         F.when(files == 0, "NOOP").otherwise("READ").alias("status"))


def select_log_window(spark: SparkSession, root: str, feed_cd: str = "WEB_ACCESS_H01",
                      start: _dt.date = _dt.date(2026, 1, 1), end: _dt.date = _dt.date(2026, 4, 30)) -> DataFrame:
    """Log folders each daily or hourly run would read."""
    paths = lines_of(Lake(spark, root), [feed_cd]).select("file_path")
    return log_window(paths, start, end)


def multiline_records(lines: DataFrame, start_regex: str, part_lines: int = 1024) -> DataFrame:
    """Group lines into records: a line matching ``start_regex`` opens one; others append.

    Record numbers are running counts of opening lines, computed block-wise so
    a large file is not one task; lines before the first opening line drop.
    The lines of a record are joined in parts of ``part_lines`` first, so that
    even a very long record is never sorted line by line in one place.
    """
    opens = F.col("line").rlike(start_regex).cast("int")
    df = running_sum_before(lines.withColumn("_open", opens), "_open", "_before", ties="line")
    df = df.withColumn("_rec", F.col("_before") + F.col("_open")).where(F.col("_rec") > 0)

    def joined(order: str, text: str):
        rows = F.array_sort(F.collect_list(F.struct(order, text)))
        return F.array_join(F.transform(rows, lambda row: row[text]), " ").alias("record")

    parts = df.groupBy("file_path", "_rec", F.floor(F.col("line_no") / part_lines).alias("_part")).agg(
        F.min("line_no").alias("start_line_no"), F.count("*").alias("n_lines"), joined("line_no", "line"),
        F.first("feed_cd").alias("feed_cd"))
    return (parts.groupBy("file_path", "_rec")
            .agg(F.min("start_line_no").alias("start_line_no"), F.sum("n_lines").cast("int").alias("n_lines"),
                 joined("_part", "record"), F.first("feed_cd").alias("feed_cd")).drop("_rec"))


def event_log_records(lake: Lake, feed_cd: str) -> DataFrame:
    """Records of a feed of multi-line logs with its fields, each the whole match of its regex, by name."""
    start = lake.feed_specs.where(F.col("feed_cd") == feed_cd).first()["record_start_regex"]
    recs = multiline_records(latest_lines(lines_of(lake, [feed_cd]), deliveries=lake.feed_lines), start)
    return recs.select("file_path", "start_line_no", "n_lines",
                       *[F.regexp_extract(F.col("record"), regex, 0).alias(name.lower())
                         for name, regex in _field_regexes(lake, feed_cd)])


def ingest_multiline_logs(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per multi-line application log record."""
    lake = Lake(spark, root)
    out = None
    for feed_cd in feed_codes(lake.feed_specs, F.col("layout_cd") == "MLOG"):
        part = event_log_records(lake, feed_cd)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out
