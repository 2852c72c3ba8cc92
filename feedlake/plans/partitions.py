"""Partitions of catalog tables by name, such as ``site_id=SG/biz_dt=2026-01-05``."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Folder name of a missing partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def list_partitions(spark: SparkSession, table: str) -> list[str]:
    """Names of all partitions that the catalog lists; special characters are escaped as in folder names."""
    return [row[0] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]


def folder_value(name: str) -> str | None:
    """Partition value behind its folder name."""
    return None if name == NO_VALUE else unquote(name)


def text_sql(value: str) -> str:
    """A text as an SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_sql(place: str) -> str:
    """A partition's name as the SQL between the brackets of ``PARTITION (...)``."""
    parts = []
    for part in place.split("/"):
        key, name = part.split("=", 1)
        value = folder_value(name)
        parts.append(f"`{key}` = " + ("NULL" if value is None else text_sql(value)))
    return ", ".join(parts)


def table_detail(spark: SparkSession, table: str) -> dict[str, str]:
    """What the catalog says about a table, such as its ``Location`` and ``Provider``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return {row["col_name"]: row["data_type"] for row in rows}


def analyze(spark: SparkSession, table: str, place: str) -> None:
    """Compute the statistics of one partition."""
    spark.sql(f"ANALYZE TABLE {table} PARTITION ({partition_sql(place)}) COMPUTE STATISTICS")


def run_for_each(action: Callable[[str], None], places: Iterable[str], at_once: int = 8) -> None:
    """Run small jobs on several partitions side by side."""
    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(action, places))
