"""Compaction of history tables: all load instances of a group become one, and no row is lost.

A table is partitioned by its group keys (such as site and business date) and, last, by load
instance. Compaction works on the table that the catalog lists:

1. The rows of every group with several instances are written as one new instance to a folder
   that no partition points to yet.
2. Once all files are there, a list of what replaces what is stored beside them and the table
   gets a property that names it.
3. The catalog switches each group to its new partition and drops the old ones.

A job that stops before the second step has changed nothing. One that stops later left the
property, and the next compaction, or :func:`finish_compaction`, first completes the switch.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import reduce
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedlake.operators.rules import instance_id
from feedlake.plans.partitions import (analyze, folder_value, list_partitions, partition_sql, run_for_each,
                                       table_detail, text_sql)

UNFINISHED = "feedlake.unfinished_compaction"
# Groups switched by one catalog statement.
SWITCHED_AT_ONCE = 100
REPLACED = "old array<string>, new string"


def crowded_groups(places: list[str]) -> dict[str, list[str]]:
    """Groups with two or more instances: the group's part of the partition name and its partitions."""
    groups: dict[str, list[str]] = {}
    for place in places:
        groups.setdefault(place.rpartition("/")[0], []).append(place)
    return {group: members for group, members in groups.items() if len(members) > 1}


def group_keys(group: str) -> dict[str, str | None]:
    """Keys and values of a group, such as ``{"site_id": "SG", "biz_dt": "2026-01-05"}``."""
    return {key: folder_value(name) for key, name in (part.split("=", 1) for part in group.split("/"))}


def rows_of_groups(table: DataFrame, groups: list[str]) -> DataFrame:
    """Rows of the named groups. Conditions on single keys prune partitions, the join picks the groups."""
    keys = list(group_keys(groups[0]))
    values = [tuple(group_keys(group).values()) for group in groups]
    wanted = table.sparkSession.createDataFrame(values, ", ".join(f"`{key}` string" for key in keys))

    def among(key: str, held: set[str | None]) -> Column:
        column = F.col(key).cast("string")
        return column.isin(sorted(held - {None})) | (column.isNull() if None in held else F.lit(False))

    pruned = table.where(reduce(Column.__and__, [among(key, set(held)) for key, held in zip(keys, zip(*values))]))
    alike = [pruned[key].cast("string").eqNullSafe(wanted[key]) for key in keys]
    return pruned.join(F.broadcast(wanted), alike, "left_semi")


def compact_table(spark: SparkSession, table: str, only: Callable[[dict[str, str | None]], bool] | None = None,
                  into: str | None = None, now: _dt.datetime | None = None) -> str | None:
    """Give every group of a partitioned catalog table a single load instance.

    ``only`` chooses groups by their keys' values as text. With ``into``, a table with the same
    columns and partitions, the compacted groups are added there and ``table`` stays as it is.
    Returns the new instance's id, or None where each group had one already. Values stay as
    they are, but for the instance id. Statistics of the new partitions are computed.
    """
    for name in {table, into} - {None}:
        finish_compaction(spark, name)
    groups = {group: members for group, members in crowded_groups(list_partitions(spark, table)).items()
              if only is None or only(group_keys(group))}
    if not groups:
        return None
    instance = next(iter(groups.values()))[0].rpartition("/")[2].split("=", 1)[0]
    new = instance_id(now or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), token_hex(4))
    keys = list(group_keys(next(iter(groups))))
    rows = rows_of_groups(spark.table(table), list(groups)).withColumn(instance, F.lit(new)).hint("rebalance", *keys)
    target = into or table
    detail = table_detail(spark, target)
    # Folders whose name starts with an underscore are skipped by readers of the table's folder.
    folder = f"{detail['Location']}/_compacted/{new}"
    rows.write.partitionBy(*keys, instance).format(detail["Provider"]).save(f"{folder}/rows")
    replaced = [([] if into else members, f"{group}/{instance}={new}") for group, members in groups.items()]
    spark.createDataFrame(replaced, REPLACED).coalesce(1).write.json(f"{folder}/replaced")
    spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES ('{UNFINISHED}' = {text_sql(folder)})")
    finish_compaction(spark, target)
    return new


def finish_compaction(spark: SparkSession, table: str) -> None:
    """Switch the groups that a compaction rewrote and didn't get to; without such a compaction do nothing."""
    properties = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    folder = properties.get(UNFINISHED)
    if not folder:
        return
    listed = set(list_partitions(spark, table))
    replaced = spark.read.schema(REPLACED).json(f"{folder}/replaced").collect()
    # A group none of whose old instances is left was switched already, or dropped from the table since.
    waiting = [row for row in replaced if not row["old"] or listed & set(row["old"])]
    for at in range(0, len(waiting), SWITCHED_AT_ONCE):
        part = waiting[at: at + SWITCHED_AT_ONCE]
        added = " ".join(f"PARTITION ({partition_sql(row['new'])}) LOCATION {text_sql(folder + '/rows/' + row['new'])}"
                         for row in part)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {added}")
        dropped = ", ".join(f"PARTITION ({partition_sql(old)})" for row in part for old in row["old"] if old in listed)
        if dropped:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {dropped}")
    there = set(list_partitions(spark, table))
    run_for_each(lambda place: analyze(spark, table, place), [row["new"] for row in replaced if row["new"] in there])
    spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ('{UNFINISHED}')")
    spark.catalog.refreshTable(table)
