"""Compaction of catalog tables: every row stays, also if a run stops halfway."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from feedlake.plans import compaction
from feedlake.plans.compaction import compact_table
from feedlake.plans.partitions import list_partitions

DAY = dt.date(2026, 1, 5)
ROWS = [("1", "SG", DAY, "i1"), ("1", "SG", DAY, "i2"), ("2", "SG", DAY, "i2"), ("3", "SG", dt.date(2026, 1, 6), "i1"),
        ("4", None, DAY, "i1"), ("4", None, DAY, "i1"), ("5", None, DAY, "i3"), ("6", "O'Neil/ä", DAY, "i1"),
        ("7", "O'Neil/ä", DAY, "i=2"), ("8", "MY", DAY, "i1"), (None, "MY", None, "i1"), ("9", "MY", None, "i2")]


@pytest.fixture()
def table(spark):
    """A managed table that holds the rows above."""
    name = f"history_{uuid.uuid4().hex}"
    (spark.createDataFrame(ROWS, "acct_no string, site_id string, biz_dt date, proc_instance_id string")
     .write.partitionBy("site_id", "biz_dt", "proc_instance_id").format("parquet").saveAsTable(name))
    yield name
    spark.sql(f"DROP TABLE {name}")


def rows_of(spark, name):
    rows = spark.table(name).select("acct_no", "site_id", "biz_dt", "proc_instance_id").collect()
    return sorted(map(tuple, rows), key=repr)


def expected(new):
    crowded = [("SG", DAY), (None, DAY), ("O'Neil/ä", DAY), ("MY", None)]
    return sorted(((number, site, day, new if (site, day) in crowded else old) for number, site, day, old in ROWS), key=repr)


def test_every_group_ends_with_one_instance(spark, table):
    new = compact_table(spark, table)
    assert rows_of(spark, table) == expected(new)
    assert len(list_partitions(spark, table)) == 6
    told = spark.sql(f"DESCRIBE TABLE EXTENDED {table} PARTITION (site_id='SG', biz_dt='2026-01-05', "
                     f"proc_instance_id='{new}')").collect()
    assert any("3 rows" in (row.data_type or "") for row in told)
    assert compact_table(spark, table) is None
    assert rows_of(spark, table) == expected(new)


@pytest.mark.parametrize("step", range(1, 9))
def test_a_run_that_stops_loses_nothing_and_the_next_one_completes_it(spark, table, step, monkeypatch):
    monkeypatch.setattr(compaction, "SWITCHED_AT_ONCE", 2)
    statements, real = [], type(spark).sql

    def stopping(self, text, *args, **kwargs):
        if text.startswith("ALTER"):
            statements.append(text)
            if len(statements) == step:
                raise RuntimeError("stopped for the test")
        return real(self, text, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "sql", stopping)
        if step < 7:
            with pytest.raises(RuntimeError):
                compact_table(spark, table)
        else:
            compact_table(spark, table)
    assert {row[:3] for row in rows_of(spark, table)} == {row[:3] for row in ROWS}
    compact_table(spark, table)
    ids = {row[3] for row in rows_of(spark, table)} - {"i1"}
    assert len(ids) == 1 and rows_of(spark, table) == expected(ids.pop())


def test_chosen_groups_and_another_table(spark, table):
    new = compact_table(spark, table, only=lambda keys: keys["site_id"] == "SG")
    assert rows_of(spark, table) == sorted(
        ((*row[:3], new) if row[1:3] == ("SG", DAY) else row for row in ROWS), key=repr)
    other = f"{table}_other"
    spark.table(table).limit(0).write.partitionBy("site_id", "biz_dt", "proc_instance_id").format("parquet").saveAsTable(other)
    before = rows_of(spark, table)
    new = compact_table(spark, table, into=other)
    assert rows_of(spark, table) == before
    assert rows_of(spark, other) == [row for row in expected(new) if row[3] == new and row[1] != "SG"]
    spark.sql(f"DROP TABLE {other}")
