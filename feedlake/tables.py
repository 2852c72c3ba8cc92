"""Access to the landing-zone and operations tables under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlake.sources.lines import latest_lines

TABLE_NAMES = (
    "feed_specs", "feed_fields", "feed_lines", "landed_files", "run_log", "stage_log",
    "table_partitions", "account_history", "biz_calendar", "holiday_dates", "column_policy",
    "doc_routes", "char_rules",
)


class Lake:
    """Reads the named Parquet tables of one landing zone (``<root>/<name>.parquet``).

    ``lines`` are prepared text lines (see :func:`feedlake.sources.lines.latest_lines`) that
    the text loads take in place of the table ``feed_lines``; ``bounds`` are the envelope bounds
    of their files (see :func:`feedlake.sources.lines.envelope_bounds`), where these are stored.
    """

    def __init__(self, spark: SparkSession, root: str, lines: DataFrame | None = None,
                 bounds: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lines = lines
        self.bounds = bounds

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    @property
    def feed_specs(self) -> DataFrame:
        return self.table("feed_specs")

    @property
    def feed_fields(self) -> DataFrame:
        # Rows equal in (file_id, fld_no, record_role) are copies of one declaration.
        return self.table("feed_fields").dropDuplicates(["file_id", "fld_no", "record_role"])

    @property
    def feed_lines(self) -> DataFrame:
        return self.table("feed_lines")

    @property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @property
    def run_log(self) -> DataFrame:
        return self.table("run_log")

    @property
    def stage_log(self) -> DataFrame:
        # Rows equal in (proc_instance_id, stage_id) are copies.
        return self.table("stage_log").dropDuplicates(["proc_instance_id", "stage_id"])

    @property
    def table_partitions(self) -> DataFrame:
        return self.table("table_partitions")

    @property
    def account_history(self) -> DataFrame:
        return self.table("account_history")

    @property
    def biz_calendar(self) -> DataFrame:
        return self.table("biz_calendar")

    @property
    def holiday_dates(self) -> DataFrame:
        return self.table("holiday_dates")

    @property
    def column_policy(self) -> DataFrame:
        return self.table("column_policy")

    @property
    def doc_routes(self) -> DataFrame:
        return self.table("doc_routes")

    @property
    def char_rules(self) -> DataFrame:
        # Rows equal in (feed_cd, ctry_cd, rule_no) are copies of one rule.
        return self.table("char_rules").dropDuplicates(["feed_cd", "ctry_cd", "rule_no"])

    def prepared_lines(self, feeds: list[str]) -> DataFrame:
        """The given feeds' files at their latest delivery, one trailing CR removed."""
        wanted = F.col("feed_cd").isin(feeds) if feeds else F.lit(False)
        if self.lines is not None:
            return self.lines.where(wanted)
        return latest_lines(self.feed_lines.where(wanted), deliveries=self.feed_lines)

    def registered_runs(self) -> DataFrame:
        """run_log rows whose proc_id is ``LD_<feed_cd>`` of a registered feed."""
        feeds = self.feed_specs.select(F.concat(F.lit("LD_"), "feed_cd").alias("proc_id"), "feed_cd")
        return self.run_log.join(F.broadcast(feeds), "proc_id")


def feed_codes(specs: DataFrame, condition=None) -> list[str]:
    """Codes of the registered feeds meeting ``condition`` (the registry is small)."""
    rows = (specs.where(condition) if condition is not None else specs).select("feed_cd").collect()
    return sorted(r.feed_cd for r in rows)


def lines_of(lake: Lake, feeds: list[str]) -> DataFrame:
    """Raw ``feed_lines`` rows of the given feeds; the filter reaches the Parquet scan."""
    return lake.feed_lines.where(F.col("feed_cd").isin(feeds) if feeds else F.lit(False))
