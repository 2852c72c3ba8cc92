"""Loads of text deliveries that come as binary files in their country's character set."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlake.functions.paths import country_folder
from feedlake.operators.deliveries import encoded_rows, landed_of
from feedlake.plans.load import load_feeds, published_rows
from feedlake.sources.binary import charset_for, decoded_lines
from feedlake.sources.lines import latest_lines
from feedlake.streaming.landed import state_root
from feedlake.tables import Lake


def load_encoded(spark: SparkSession, root: str, lake_root: str, feed_cd: str = "CBS_LOCNAME_D01",
                 country: str | None = None, biz_dt: _dt.date | None = None) -> str:
    """Decode a feed's files and load them like any text delivery; return the load's instance id.

    Header, trailer count and field rules decide as they do for other feeds, so a file whose
    count is wrong publishes no typed rows. Of a path delivered again the newest file counts.
    """
    files = landed_of(Lake(spark, root), feed_cd).withColumnRenamed("modification_ts", "landed_ts")
    lines = decoded_lines(files, charset_for(country_folder(F.col("file_path"))), "feed_cd", "landed_ts")
    return load_feeds(spark, root, lake_root, F.col("feed_cd") == feed_cd, country, biz_dt,
                      lines=latest_lines(lines, strip_cr=False))


def load_local_names(spark: SparkSession, root: str, lake_root: str | None = None,
                     feed_cd: str = "CBS_LOCNAME_D01") -> DataFrame:
    """Load the names and addresses in local script; return their typed table."""
    lake_root = lake_root or state_root(spark, "encoded", root)
    load_encoded(spark, root, lake_root, feed_cd)
    return published_rows(spark, root, lake_root, feed_cd)


def ingest_encoded_feed(spark: SparkSession, root: str, lake_root: str | None = None,
                        feed_cd: str = "CBS_LOCNAME_D01") -> DataFrame:
    """Load a local-charset feed into its typed table; return every decoded record, published or not."""
    load_encoded(spark, root, lake_root or state_root(spark, "encoded", root), feed_cd)
    return encoded_rows(spark, root, feed_cd)
