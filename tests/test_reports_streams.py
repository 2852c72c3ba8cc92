"""Profiles, log windows, report CSV loads, workbook cleaning and the streams."""

from __future__ import annotations

import csv
import datetime as _dt
import os
import re

import pytest

from feedlake.operators import rules
from feedlake.sources import logs
from feedlake.streaming import landed
from tests import brute
from tests.compare import assert_same, rows_of, spark_rows
from tests.test_lines import _values


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    return root, brute.load(root)


def check(spark_df, expected, label):
    cols, got = spark_rows(spark_df)
    assert_same(got, rows_of([dict(zip(cols, e)) for e in expected], cols), label)


def test_profile_feed_columns(spark, case):
    root, (files, feed_of, specs, fields) = case
    stats: dict[tuple, list] = {}
    for fp, no, d, v in _values(files, feed_of, specs, fields):
        s = stats.setdefault((feed_of[fp], d["fld_nm"]), [0, 0, 0, set()])
        s[0] += 1
        s[1] += v.strip(" ") == ""
        s[2] = max(s[2], len(v))
        s[3].add(v)
    got = {(r["feed_cd"], r["fld_nm"]): r for r in rules.profile_feed_columns(spark, root).collect()}
    assert set(got) == set(stats)
    for k, (n, blanks, longest, distinct) in stats.items():
        r = got[k]
        assert (r["values"], r["blanks"], r["max_len"]) == (n, blanks, longest), k
        true = len(distinct)
        assert abs(r["approx_distinct"] - true) <= (1 if true < 20 else 0.05 * true), k


def test_select_log_window(spark, case):
    root, (files, feed_of, _, _) = case
    folders: dict[tuple, set] = {}
    for fp in files:
        if feed_of[fp] != "WEB_ACCESS_H01":
            continue
        m = re.search(r"/([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2})-(\d{2})/[^/]*$", fp)
        if m:
            folders.setdefault((_dt.date.fromisoformat(m.group(3)), int(m.group(4))), set()).add(fp)
    exp = []
    day = _dt.date(2026, 1, 1)
    while day <= _dt.date(2026, 4, 30):
        for hour in [None] + list(range(24)):
            n = len({fp for (d, h), fps in folders.items() if d == day and (hour is None or h == hour) for fp in fps})
            exp.append((day, hour, n, "NOOP" if n == 0 else "READ"))
        day += _dt.timedelta(days=1)
    check(logs.select_log_window(spark, root), exp, "select_log_window")


def test_stream_landed_files(spark, case, scratch_dir):
    root, _ = case
    import duckdb
    con = duckdb.connect()
    exp = con.execute(f"""
        WITH l AS (SELECT DISTINCT * FROM read_parquet('{root}/feed_lines.parquet')),
        p AS (SELECT file_path, max(feed_cd) AS feed_cd, CAST(count(DISTINCT landed_ts) AS INTEGER) AS deliveries,
                     max(landed_ts) AS latest FROM l GROUP BY 1)
        SELECT p.file_path, p.feed_cd, p.deliveries, p.latest,
               (SELECT count(*) FROM l WHERE l.file_path = p.file_path AND l.landed_ts = p.latest) AS lines
        FROM p""").fetchall()
    state = os.path.join(scratch_dir, "stream")
    first = landed.stream_landed_files(spark, root, state=state)
    check(first, exp, "stream_landed_files")
    # A restart over the same input processes nothing new and gives the same result.
    check(landed.stream_landed_files(spark, root, state=state), exp, "stream_landed_files restart")


def test_stream_hourly_logs(spark, case, scratch_dir):
    root, _ = case
    batch = logs.ingest_access_logs(spark, root).toPandas()
    batch["ctry_cd"] = batch.file_path.str.extract(r"/([^/]+)/\d{4}-\d{2}-\d{2}-\d{2}/[^/]*$")[0]
    exp = []
    for (d, h, c), g in batch.groupby(["biz_dt", "hour", "ctry_cd"]):
        exp.append((d, int(h), c, g.file_path.nunique(), len(g), int((g.client_ip != "").sum())))
    check(landed.stream_hourly_logs(spark, root, state=os.path.join(scratch_dir, "hourly")), exp,
          "stream_hourly_logs")
