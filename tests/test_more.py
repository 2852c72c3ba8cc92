"""More jobs against plain-Python versions: logs, merged parts, calendars, retention,
report headers, control files, binary deliveries and file discovery."""

from __future__ import annotations

import codecs
import csv
import datetime as _dt
import hashlib
import io
import os
import re
import zipfile

import duckdb
import pytest

from feedlake.operators import  history, reconcile, retention
from feedlake.sources import logs, reports
from tests import brute
from tests.compare import assert_same, rows_of, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    return root, brute.load(root)


def check(spark_df, expected, label):
    cols, got = spark_rows(spark_df)
    assert_same(got, rows_of([dict(zip(cols, e)) for e in expected], cols), label)


def table(root, name):
    con = duckdb.connect()
    res = con.execute(f"SELECT * FROM read_parquet('{root}/{name}.parquet')")
    names = [d[0] for d in res.description]
    return [dict(zip(names, r)) for r in res.fetchall()]


def test_ingest_multiline_logs(spark, case):
    root, (files, feed_of, specs, fields) = case
    exp = []
    for fp, lines in files.items():
        s = specs[feed_of[fp]]
        if s["layout_cd"] != "MLOG":
            continue
        start = re.compile(s["record_start_regex"])
        recs = []
        for no, t in lines:
            if start.search(t):
                recs.append([no, [t]])
            elif recs:
                recs[-1][1].append(t)
        for no, parts in recs:
            text = " ".join(parts)
            vals = []
            for d in fields[s["feed_cd"]]["D"]:
                m = re.search(d["fld_regex"], text)
                vals.append(m.group(0) if m else "")
            exp.append((fp, no, len(parts), *vals))
    check(logs.ingest_multiline_logs(spark, root), exp, "ingest_multiline_logs")


def test_ingest_access_logs(spark, case):
    root, (files, feed_of, specs, fields) = case
    exp = []
    for fp, lines in files.items():
        if feed_of[fp] != "WEB_ACCESS_H01":
            continue
        m = re.search(r"/([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2})-(\d{2})/[^/]*$", fp)
        biz = _dt.date.fromisoformat(m.group(3)) if m else None
        hour = int(m.group(4)) if m else None
        for no, t in lines:
            vals = []
            for d in fields["WEB_ACCESS_H01"]["D"]:
                rx = re.compile(d["fld_regex"], re.IGNORECASE)
                hit = rx.search(t)
                vals.append((hit.group(rx.groups) or "") if hit else "")
            exp.append((fp, no, biz, hour, *vals))
    check(logs.ingest_access_logs(spark, root), exp, "ingest_access_logs")


def test_merge_file_parts(spark, case):
    root, (files, _, _, _) = case
    part = re.compile(r"^(.*)_(\d{2})(\.[^./]*)$")
    deliveries_: dict[str, list] = {}
    for fp, lines in files.items():
        m = part.match(fp)
        if m:
            deliveries_.setdefault(m.group(1) + m.group(3), []).append((int(m.group(2)), lines))
    exp = []
    for dp, parts in deliveries_.items():
        parts.sort()
        tagged = [brute.roles(lines) for _, lines in parts]
        header = next((t for _, t, r in tagged[-1] if r == "H"), None)
        body = [t for tg in tagged for _, t, r in tg if r == "D"]
        cnt = tot = None
        for tg in tagged:
            trl = next((t for _, t, r in tg if r == "T"), None)
            if trl is None:
                continue
            f = trl.split("\u0007") + [None, None]
            for k, v in ((1, f[1]), (2, f[2])):
                d = brute.dec(v.strip(" ")) if v is not None else None
                if d is not None and d == d.to_integral_value() and d.is_finite():
                    if k == 1:
                        cnt = (cnt or 0) + int(d)
                    else:
                        tot = (tot or 0) + int(d)
        merged = [header] + body + ["\u0007".join(x for x in ["T", None if cnt is None else str(cnt),
                                                                None if tot is None else str(tot)] if x is not None)]
        exp += [(dp, i + 1, t) for i, t in enumerate(merged)]
    check(reconcile.merge_file_parts(spark, root), exp, "merge_file_parts")


def _holidays(root):
    return {(h["src_sys_cd"], h["ctry_cd"], h["holiday_dt"]) for h in table(root, "holiday_dates") if h["holiday_dt"]}


def test_retain_month_end_partitions(spark, case):
    root, _ = case
    groups: dict[tuple, set] = {}
    for p in table(root, "table_partitions"):
        groups.setdefault((p["tier_cd"], p["tbl_nm"], p["site_id"]), set()).add(p["biz_dt"])
    exp = []
    for g, dates in groups.items():
        ordered = sorted(dates, reverse=True)
        keep = set(ordered[:7])
        rest = ordered[7:]
        if len(rest) > 12:
            m0 = (rest[0].year, rest[0].month)
            for k in range(1, 13):
                y, m = m0[0], m0[1] - k
                while m <= 0:
                    y, m = y - 1, m + 12
                in_month = [d for d in rest if (d.year, d.month) == (y, m)]
                if in_month:
                    keep.add(max(in_month))
        else:
            keep |= set(rest)
        exp += [(*g, d, "KEEP" if d in keep else "DROP") for d in ordered]
    check(retention.retain_month_end_partitions(spark, root), exp, "retain_month_end_partitions")


def test_locate_report_headers(spark, case):
    root, (files, feed_of, specs, fields) = case
    exp = []
    for fp, lines in files.items():
        s = specs[feed_of[fp]]
        if s["layout_cd"] != "CSVR":
            continue
        decls = fields[s["feed_cd"]]["D"]
        header, cols = None, None
        for no, t in lines:
            cells = [c.strip(" ").lower() for c in (next(csv.reader([t])) if t else [""])]
            pos = []
            for d in decls:
                hits = [cells.index(a.strip(" ").lower()) for a in (d["header_aliases"] or [])
                        if a.strip(" ").lower() in cells]
                pos.append(min(hits) if hits else None)
            if all(p is not None for p in pos):
                header, cols = no, pos
                break
        exp += [(fp, d["fld_nm"], header, cols[i] if cols else None) for i, d in enumerate(decls)]
    check(reports.locate_report_headers(spark, root), exp, "locate_report_headers")


def test_match_control_file_lines(spark, case):
    root, (files, feed_of, specs, _) = case

    def key(fp):
        m = re.match(r"^/[^/]+/[^/]+/([^/]+)/", fp)
        d = re.search(r"(\d{8})", fp.rsplit("/", 1)[-1])
        return feed_of[fp], m.group(1) if m else "", d.group(1) if d else ""
    exp = []
    cf = [fp for fp in files if specs[feed_of[fp]]["ctl_mode_cd"] == "CF"]
    for fp in cf:
        if fp.lower().endswith(".ctl"):
            continue
        name = fp.rsplit("/", 1)[-1].lower()
        cands = []
        for cp in cf:
            if cp.lower().endswith(".ctl") and key(cp) == key(fp):
                for no, t in files[cp]:
                    parts = t.split("|")
                    if parts[0].strip(" ").lower() == name:
                        cands.append((cp, no, parts))
        if not cands:
            exp.append((fp, False, None, None, None, None))
            continue
        cp, no, parts = min(cands, key=lambda c: (c[0], c[1]))
        parts = parts + [None] * 5
        cnt = parts[3].strip(" ") if parts[3] is not None else None
        tot = brute.dec(parts[4].strip(" ")) if parts[4] is not None else None
        exp.append((fp, True, cp, no, int(cnt) if cnt and cnt.isdigit() else None,
                    round(tot, 2) if tot is not None and tot.is_finite() else None))
    check(reconcile.match_control_file_lines(spark, root), exp, "match_control_file_lines")


def _landed(root, feed=None, suffix=None):
    rows = table(root, "landed_files")
    return [r for r in rows if (feed is None or r["feed_cd"] == feed)
            and (suffix is None or r["file_path"].lower().endswith(suffix))]


def test_replace_unsupported_chars(spark, case):
    root, _ = case

    def clean(v):
        if v is None:
            return None
        return "".join(" " if (c == "\u001a" or 0xFFFD <= ord(c) <= 0xFFFF or ord(c) > 0xFFFF
                                or 0xD800 <= ord(c) <= 0xDFFF) else c for c in v)
    exp = [(r["acct_no"], r["proc_instance_id"], clean(r["cust_nm"]), clean(r["remarks"]))
           for r in table(root, "account_history")]
    check(history.replace_unsupported_chars(spark, root), exp, "replace_unsupported_chars")


def test_split_wide_table(spark, case):
    root, _ = case
    cols = [c for c in table(root, "account_history")[0]]
    rep = ["acct_no", "site_id", "biz_dt", "bal_amt", "proc_instance_id", "proc_ts"]
    exp = [("S1", c, i + 1) for i, c in enumerate(rep + [c for c in cols if c not in rep])]
    check(history.split_wide_table(spark, root), exp, "split_wide_table")
    narrow = history.wide_slices(cols, max_cols=8)
    rest = len(cols) - 6
    assert [len(c) for _, c in narrow] == [6 + min(2, rest - 2 * i) for i in range((rest + 1) // 2)]
    assert sorted({c for _, cs in narrow for c in cs}) == sorted(cols)
