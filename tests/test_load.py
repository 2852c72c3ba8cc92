"""Loads: what they write, what reruns replace, and what they leave alone."""

from __future__ import annotations

import datetime as dt
import os

from feedlake.operators import framing
from feedlake.plans.maintenance import purge_history
from feedlake.sources.files import read_text_folder

STAFF = "HR_STAFFDIR_D01"
BALANCES = "CBS_ACCTBAL_D01"


def root_of(data_dir):
    return os.path.join(data_dir, "sf0.01")


def delivery(spark, feed, country, day, records, landed=1, count=None):
    """Lines of a made-up delivery with header and trailer."""
    path = f"/landing/{feed[:3]}/{country}/{feed}_{country}_{day}_0000001.txt"
    total = sum(int(record.split("|")[2]) for record in records if record.split("|")[2].isdigit())
    lines = [f"H|{day}|{country}|{feed[:3]}||", *records, f"T|{len(records) if count is None else count}|{total}"]
    return spark.createDataFrame(
        [(path, feed, number, line, dt.datetime(2026, 5, landed)) for number, line in enumerate(lines, 1)],
        "file_path string, feed_cd string, line_no long, line string, landed_ts timestamp_ntz")


def balance(account, amount):
    return f"{account}|SGD|{amount}|5|20260101|B001|A"


def test_character_rules_of_a_feed_and_country(spark):
    lines = spark.createDataFrame([("/landing/S/SG/f", "A", 1, "a.b$\U0001f600"), ("/landing/S/MY/f", "A", 1, "a.b")],
                                  "file_path string, feed_cd string, line_no long, line string")
    rules = spark.createDataFrame([("A", "SG", 2, "$", "\\"), ("A", "SG", 1, ".\U0001f600", "$1")],
                                  "feed_cd string, ctry_cd string, rule_no int, chars string, replacement string")
    assert {(row.line, row.changed) for row in framing.scrub_by_rules(lines, rules).collect()} == {
        ("a\\1b\\\\1", True), ("a.b", False)}


def test_purge_keeps_the_newest_dates_of_each_site(spark):
    name = f"history_{os.urandom(4).hex()}"
    rows = [(site, dt.date(2026, 1, day), f"i{day}") for site in ("SG", None) for day in range(1, 5)]
    (spark.createDataFrame(rows, "site_id string, biz_dt date, proc_instance_id string")
     .write.partitionBy("site_id", "biz_dt").format("parquet").saveAsTable(name))
    plan = purge_history(spark, name, keep=3)
    assert plan.where("action = 'DROP'").count() == 2 and spark.table(name).count() == 8
    for _ in range(2):
        purge_history(spark, name, keep=3, dry_run=False)
        assert {(row.site_id, row.biz_dt.day) for row in spark.table(name).collect()} == {
            (site, day) for site in ("SG", None) for day in (2, 3, 4)}
    spark.sql(f"DROP TABLE {name}")
