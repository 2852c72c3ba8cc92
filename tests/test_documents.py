"""Attachments, document routing, identity checks, guards, lineage, scorecard, encoded
text, manifests and workbook headers against plain-Python versions."""

from __future__ import annotations

import datetime as _dt
import hashlib
import io
import os
import re
import zipfile

import pytest

from feedlake.operators import  reconcile, rules
from tests import brute
from tests.compare import assert_same, rows_of, spark_rows
from tests.test_more import table

DOC_FEED = "DOC_LOANIMG_D01"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    return root, brute.load(root)


def check(spark_df, expected, label):
    cols, got = spark_rows(spark_df)
    assert_same(got, rows_of([dict(zip(cols, e)) for e in expected], cols), label)


def doc_records(files, feed_of):
    for fp, lines in files.items():
        if feed_of[fp] != DOC_FEED:
            continue
        for no, t, r in brute.roles(lines):
            if r == "D":
                yield fp, no, t.split("|")


def delivered_names(root):
    names = set()
    for r in table(root, "landed_files"):
        p = r["file_path"]
        if re.match(r"^/landing/DOC/[^/]+/[^/]+$", p) or re.match(r"^/archive/DOC/[^/]+/[^/]+/[^/]+$", p):
            names.add(p.rsplit("/", 1)[-1])
    return names


def _tally(root, files, feed_of, per_file):
    names = delivered_names(root)
    out: dict[tuple, list] = {}
    for fp, _, parts in doc_records(files, feed_of):
        for pos, fld in ((3, "DOC_FILE_1"), (4, "DOC_FILE_2")):
            ref = parts[pos].strip(" ") if len(parts) > pos else None
            key = (fp, fld) if per_file else (fld,)
            c = out.setdefault(key, [0, 0, 0, 0])
            if not ref:
                c[3] += 1
            else:
                c[0] += 1
                c[1 if ref in names else 2] += 1
    return out


def test_check_control_identity(spark, case):
    root, _ = case
    controls = {r["file_path"]: r for r in reconcile.extract_control_totals(spark, root).collect()}
    specs = {r["feed_cd"]: r for r in table(root, "feed_specs")}
    feed_of = {}
    for r in table(root, "feed_lines"):
        feed_of.setdefault(r["file_path"], set()).add(r["feed_cd"])
    exp = []
    for fp, c in controls.items():
        feed = min(f for f in feed_of[fp] if specs[f]["ctl_mode_cd"] == "HT")
        ctry = (c["ctry_cd"] or "").strip(" ")
        m = re.search(r"_[A-Za-z]{2}_(\d{8})", fp.rsplit("/", 1)[-1])
        try:
            expected_dt = _dt.datetime.strptime(m.group(1), "%Y%m%d").date() if m else None
        except ValueError:
            expected_dt = None
        date_v = "PASS" if c["biz_dt"] is not None and c["biz_dt"] == expected_dt else "FAIL"
        if date_v == "FAIL" and "BIZDT" in (specs[feed]["waivers"] or []):
            date_v = "WAIVED"
        exp.append((fp, "PASS" if ctry in ("", fp.split("/")[3]) else "FAIL", date_v))
    check(reconcile.check_control_identity(spark, root), exp, "check_control_identity")


def test_stamp_lineage(spark, case):
    root, (files, feed_of, specs, _) = case
    exp = []
    for fp, lines in files.items():
        if fp.lower().endswith(".ctl"):
            continue
        ht = specs[feed_of[fp]]["ctl_mode_cd"] == "HT"
        m = re.search(r"_[A-Za-z]{2}_(\d{8})", fp.rsplit("/", 1)[-1])
        try:
            biz = _dt.datetime.strptime(m.group(1), "%Y%m%d").date() if m else None
        except ValueError:
            biz = None
        for no, _, r in brute.roles(lines):
            if (r == "D") if ht else (r != "Z"):
                exp.append((fp, no, fp.split("/")[3], biz, "20260501060000000.1", _dt.datetime(2026, 5, 1, 6)))
    check(rules.stamp_lineage(spark, root), exp, "stamp_lineage")
