"""Continuous ingestion of landed text lines and hourly access logs.

The stream's file-source checkpoint records which input files were processed,
so a restart neither repeats nor loses one. Each micro-batch writes to a folder
named by its batch id with overwrite, so a retried batch replaces its own
output instead of duplicating it. Summaries are then read back from the
written tables, where later deliveries of a path supersede earlier ones.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlake.session import checkpoint_dir
from feedlake.sources.lines import distinct_lines, latest_lines
from feedlake.sources.logs import HOUR_FOLDER, _field_regexes, hour_folder, parse_access_logs
from feedlake.tables import Lake


def state_root(spark: SparkSession, name: str, source: str) -> str:
    """A stable folder for one stream over one source: under the cluster's checkpoint
    folder, else under the warehouse folder."""
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    if base.startswith("file:"):
        base = base[len("file:"):]
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    return os.path.join(base, "feedlake_streams", name, key)


def lines_stream(spark: SparkSession, root: str, feeds: list[str] | None = None) -> DataFrame:
    """``feed_lines`` of a landing root, one file or a folder of part files, read as a file stream."""
    schema = Lake(spark, root).feed_lines.schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1000)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/feed_lines.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # A stream watches folders, so a table in one file is read through the folder that holds it.
    if files.getFileStatus(path).isDirectory():
        stream = reader.parquet(f"{root}/feed_lines.parquet")
    else:
        stream = reader.option("pathGlobFilter", "feed_lines.parquet").parquet(root)
    if feeds:
        stream = stream.where(F.col("feed_cd").isin(feeds))
    return stream


def run_once(stream: DataFrame, batch_fn, checkpoint: str) -> None:
    """Process what is available now through ``batch_fn`` and stop (a catch-up run)."""
    query = (stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def land_deliveries(stream: DataFrame, out: str, counts: str, checkpoint: str) -> None:
    """Write every streamed line once, and each batch's lines per delivery.

    A retried batch overwrites its own folders. No batch reads what earlier ones wrote.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = f"{out}/batch_id={batch_id}"
        distinct_lines(batch).write.mode("overwrite").parquet(lines)
        # Counted by feed first: the greatest text of a group is found by sorting, here of a few rows.
        (batch.sparkSession.read.schema(batch.schema).parquet(lines).groupBy("file_path", "landed_ts", "feed_cd")
         .count().groupBy("file_path", "landed_ts")
         .agg(F.max("feed_cd").alias("feed_cd"), F.sum("count").alias("lines"))
         .write.mode("overwrite").parquet(f"{counts}/batch_id={batch_id}"))
    run_once(stream, write, checkpoint)


def delivery_summary(counts: DataFrame, landed: DataFrame) -> DataFrame:
    """Per path: deliveries, the latest landing time and the lines of the latest delivery.

    The counts of the batches tell all but one thing: a delivery that came in several batches
    may have a line in two of them. Only the lines of such deliveries are read again.
    """
    delivery = ["file_path", "landed_ts"]
    per_path = counts.groupBy("file_path").agg(F.countDistinct("landed_ts").cast("int").alias("deliveries"),
                                               F.max("landed_ts").alias("landed_ts"), F.max("feed_cd").alias("feed_cd"))
    latest = counts.join(per_path.select(*delivery), delivery, "left_semi")
    sizes = latest.groupBy(*delivery).agg(F.sum("lines").alias("lines"), F.count("*").alias("batches"))
    split = sizes.where("batches > 1").select(*delivery)
    sizes = sizes.where("batches = 1").drop("batches")
    if not split.isEmpty():
        parts = latest.join(split, delivery, "left_semi").select("batch_id", *delivery)
        again = landed.join(parts, ["batch_id", *delivery], "left_semi").drop("batch_id")
        sizes = sizes.unionByName(distinct_lines(again).groupBy(*delivery).agg(F.count("*").alias("lines")))
    return (per_path.join(sizes, delivery, "left").fillna(0, ["lines"])
            .select("file_path", "feed_cd", "deliveries", F.col("landed_ts").alias("latest_landed_ts"), "lines"))


def stream_landed_files(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Ingest each newly landed text file once; summarise deliveries per path."""
    state = state or state_root(spark, "landed_files", root)
    out, counts = f"{state}/lines", f"{state}/counts"
    land_deliveries(lines_stream(spark, root), out, counts, f"{state}/checkpoint")
    return delivery_summary(spark.read.parquet(counts), spark.read.parquet(out))


def land_hourly_logs(spark: SparkSession, stream: DataFrame, regexes, staged: str, typed: str,
                     checkpoint: str) -> None:
    """Stage streamed log lines by hour folder, then rebuild the typed rows of every hour the
    batch touched as that hour's one instance (dynamic partition overwrite)."""
    hour = ("biz_dt", "hour")

    def write(batch: DataFrame, batch_id: int) -> None:
        folder, lines = hour_folder(F.col("file_path")), f"{staged}/batch_id={batch_id}"
        tagged = distinct_lines(batch).withColumns({name: folder[name] for name in hour})
        # Laid out by hour, so that rebuilding an hour reads the lines of that hour only.
        tagged.hint("rebalance", *hour).write.mode("overwrite").partitionBy(*hour).parquet(lines)
        touched = spark.read.schema(tagged.schema).parquet(lines).select(*hour).distinct()
        dates = [row.biz_dt for row in touched.where("biz_dt IS NOT NULL").select("biz_dt").distinct().collect()]
        if not dates:
            return
        # The dates reach the scan; a batch may touch too many hours to name each in a condition.
        again = (spark.read.parquet(staged).where(F.col("biz_dt").isin(dates))
                 .join(F.broadcast(touched), list(hour), "left_semi"))
        rows = parse_access_logs(latest_lines(again.drop("batch_id", *hour)), regexes).withColumn(
            "ctry_cd", hour_folder(F.col("file_path"))["ctry_cd"])
        (rows.hint("rebalance", *hour).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*hour).parquet(typed))
    run_once(stream, write, checkpoint)


def hourly_summary(typed: DataFrame) -> DataFrame:
    """Per business date, hour and country: files, lines and lines with a client address."""
    return (typed.groupBy("biz_dt", "hour", "ctry_cd")
            .agg(F.countDistinct("file_path").alias("files"), F.count("*").alias("lines"),
                 F.count_if(F.coalesce(F.col("client_ip"), F.lit("")) != "").alias("parsed")))


def stream_hourly_logs(spark: SparkSession, root: str, feed_cd: str = "WEB_ACCESS_H01",
                       state: str | None = None) -> DataFrame:
    """Stream hourly access-log folders into the typed log table, one instance per hour."""
    state = state or state_root(spark, "hourly_logs", root)
    regexes = _field_regexes(Lake(spark, root), feed_cd)
    stream = lines_stream(spark, root, [feed_cd]).where(F.col("file_path").rlike(HOUR_FOLDER))
    land_hourly_logs(spark, stream, regexes, f"{state}/staged", f"{state}/typed", f"{state}/checkpoint")
    return hourly_summary(spark.read.parquet(f"{state}/typed")).select(
        "biz_dt", "hour", "ctry_cd", "files", "lines", "parsed")
