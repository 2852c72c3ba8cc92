"""Reading landed text files from storage into ordered lines.

``read.text`` with ``lineSep='\\n'`` splits only at LF, so a lone CR stays data
and the CR of a CRLF end is removed afterwards. Files are read in splits by
many tasks; each line's number is its position inside its split plus the lines
of earlier splits of the same file, computed from a small per-split count.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from feedlake.functions.paths import base_name
from feedlake.functions.text import strip_line_end


def read_landed_text(spark: SparkSession, paths: list[str] | str, feed_cd: str | None = None) -> DataFrame:
    """``(file_path, feed_cd, line_no, line, landed_ts)`` of text files, in file order.

    Row ids are consecutive within a task, and the rows of one split are read
    by one task in order, so (id - first id of the split) is the position of a
    line within its split.
    """
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)
           .select(F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_block_start").alias("_blk"),
                   F.col("_metadata.file_modification_time").alias("landed_ts"),
                   F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")))
    splits = raw.groupBy("file_path", "_blk").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("file_path").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    lines = raw.join(splits, ["file_path", "_blk"])
    return lines.select(
        F.regexp_replace("file_path", "^file:", "").alias("file_path"),
        F.lit(feed_cd).cast("string").alias("feed_cd"),
        (F.col("_off") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        strip_line_end(F.col("line")).alias("line"),
        F.col("landed_ts").cast("timestamp_ntz").alias("landed_ts"))


def read_text_folder(spark: SparkSession, folder: str, feeds: list[str]) -> DataFrame:
    """Lines of all files below ``folder``, with paths that begin below it.

    A file belongs to the feed of ``feeds`` whose code begins its name. The lines are
    prepared: the text loads (:func:`feedlake.plans.load.load_feeds`) take them as they are.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    base = files.makeQualified(path).toUri().getPath()
    # Spark gives file paths in their encoded form, in which a plus sign stands for itself.
    decoded = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    below = F.get(F.split(decoded, "\\Q" + base.rstrip("/") + "\\E(?=/)", 2), 1)
    names = "|".join(re.escape(feed) for feed in sorted(feeds, key=len, reverse=True))
    return (read_landed_text(spark, folder).withColumn("file_path", below)
            .withColumn("feed_cd", F.nullif(F.regexp_extract(base_name(F.col("file_path")), f"^({names})_", 1),
                                            F.lit(""))))
