"""Intermediate results kept in the folder that driver and executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from feedlake.session import checkpoint_dir, ensure_checkpoint_dir


def shared_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; a new temporary one only for a local session without it."""
    if checkpoint_dir(spark) is None and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return ensure_checkpoint_dir(spark, checkpoint_dir(spark) or tempfile.mkdtemp(prefix="feedlake-"))


def saved(table: DataFrame) -> DataFrame:
    """Compute a table once and read it back from the shared folder, so that lost executors cost nothing."""
    shared_dir(table.sparkSession)
    return table.checkpoint()
