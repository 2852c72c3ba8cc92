"""Running sums over the lines of a file without putting a whole file in one task.

A window partitioned by file would send one huge file to one task. Instead the
lines are cut into blocks of consecutive line numbers: block totals are summed
per file (a small frame, one row per block), turned into block offsets, and
joined back; the running sum inside a block is then a window over the block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

BLOCK_LINES = 1 << 16


def running_sum_before(df: DataFrame, value: str, out: str, key: str = "file_path",
                       order: str = "line_no", block_lines: int = BLOCK_LINES, ties: str | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows (by ``order``, then ``ties``) of
    the same ``key``."""
    blocked = df.withColumn("_blk", F.floor((F.col(order) - 1) / block_lines))
    totals = blocked.groupBy(key, "_blk").agg(F.sum(value).alias("_blk_sum"))
    offsets = totals.withColumn(
        "_blk_off",
        F.coalesce(F.sum("_blk_sum").over(
            Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_blk_sum")
    sort = [order] + ([ties] if ties else [])
    inner = Window.partitionBy(key, "_blk").orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)
    return (blocked.join(offsets, [key, "_blk"])
            .withColumn(out, F.col("_blk_off") + F.coalesce(F.sum(value).over(inner), F.lit(0)))
            .drop("_blk", "_blk_off"))
