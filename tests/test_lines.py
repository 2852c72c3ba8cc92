"""Line-level jobs against plain-Python versions written from their definitions."""

from __future__ import annotations

import csv
import os
import re
from decimal import Decimal

import pytest

from feedlake.operators import framing, parsing, reconcile, rules
from tests import brute
from tests.compare import assert_same, rows_of, spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    return root, brute.load(root)


def check(spark_df, expected, label):
    cols, got = spark_rows(spark_df)
    assert_same(got, rows_of([dict(zip(cols, e)) for e in expected], cols), label)


def test_tag_envelope_lines(spark, case):
    root, (files, feed_of, specs, _) = case
    exp = [(fp, n, role) for fp, lines in files.items() if specs[feed_of[fp]]["ctl_mode_cd"] == "HT"
           for n, _, role in brute.roles(lines)]
    check(framing.tag_envelope_lines(spark, root), exp, "tag_envelope_lines")


def test_scrub_control_chars(spark, case):
    root, (files, _, _, _) = case
    exp = []
    for fp, lines in files.items():
        for n, t in lines:
            out = t
            for ch in ("\u0000", "\r", "\u000e", "\u000f", " ", "\u0085"):
                out = out.replace(ch, " ")
            exp.append((fp, n, out, out != t))
    check(framing.scrub_control_chars(spark, root), exp, "scrub_control_chars")


def _data_lines(lines, enveloped, drop_all=False):
    return [(n, t) for n, t, r in brute.roles(lines, drop_all) if (r == "D" if enveloped else r != "Z")]


def test_stitch_broken_delimited(spark, case):
    root, (files, feed_of, specs, fields) = case
    exp = []
    for fp, lines in files.items():
        s = specs[feed_of[fp]]
        if s["layout_cd"] not in brute.DELIMITED or s["skip_malformed_flg"]:
            continue
        n, sep = len(fields[s["feed_cd"]]["D"]), brute.SEPARATORS[s["layout_cd"]]
        recs = brute.stitch(_data_lines(lines, s["ctl_mode_cd"] == "HT"), lambda r: r.count(sep) + 1 >= n)
        if all(r.count(sep) + 1 <= n for _, _, r in recs):
            exp += [(fp, *r) for r in recs]
    check(framing.stitch_broken_delimited(spark, root), exp, "stitch_broken_delimited")


def test_stitch_broken_fixed_width(spark, case):
    root, (files, feed_of, specs, fields) = case
    exp = []
    for fp, lines in files.items():
        s = specs[feed_of[fp]]
        if s["layout_cd"] not in ("F", "FB"):
            continue
        w = max(d["end_pos"] for d in fields[s["feed_cd"]]["D"])
        recs = brute.stitch(_data_lines(lines, True, drop_all=True), lambda r: len(r) >= w)
        if all(len(r) <= w for _, _, r in recs):
            exp += [(fp, *r) for r in recs]
    check(framing.stitch_broken_fixed_width(spark, root), exp, "stitch_broken_fixed_width")


def test_quarantine_malformed_lines(spark, case):
    root, (files, feed_of, specs, fields) = case
    exp = []
    for fp, lines in files.items():
        s = specs[feed_of[fp]]
        if not s["skip_malformed_flg"]:
            continue
        n = len(fields[s["feed_cd"]]["D"])
        for no, t in _data_lines(lines, True):
            k = len(brute.split(t, s["layout_cd"]))
            if k != n:
                exp.append((fp, no, t, "SHORT" if k < n else "LONG"))
    check(framing.quarantine_malformed_lines(spark, root), exp, "quarantine_malformed_lines")


def test_parse_fixed_width_and_convert(spark, case):
    root, (files, feed_of, specs, fields) = case
    parsed, converted = [], []
    for fp, lines in files.items():
        s = specs[feed_of[fp]]
        if s["layout_cd"] not in ("F", "FB"):
            continue
        decls = fields[s["feed_cd"]]["D"]
        w = max(d["end_pos"] for d in decls)
        for no, t in _data_lines(lines, True, drop_all=True):
            parts = [t[d["start_pos"]:d["end_pos"]] for d in decls]
            parsed.append((fp, no, tuple(parts), len(t) == w))
            if s["layout_cd"] == "FB":
                converted.append((fp, no, "\u0007".join(p.strip(" ") for p in parts)))
    check(parsing.parse_fixed_width_records(spark, root), parsed, "parse_fixed_width_records")
    check(parsing.convert_fixed_to_delimited(spark, root), converted, "convert_fixed_to_delimited")


def test_parse_quoted_csv_records(spark, case):
    root, (files, feed_of, specs, _) = case
    exp = []
    for fp, lines in files.items():
        if specs[feed_of[fp]]["layout_cd"] != "CQ" or fp.lower().endswith(".ctl"):
            continue
        for no, t in lines:
            exp.append((fp, no, tuple(next(csv.reader([t], delimiter=",", quotechar='"'))) if t else ("",)))
    check(parsing.parse_quoted_csv_records(spark, root), exp, "parse_quoted_csv_records")


def _values(files, feed_of, specs, fields):
    for fp, lines in files.items():
        s = specs[feed_of[fp]]
        if s["layout_cd"] not in brute.DELIMITED or fp.lower().endswith(".ctl"):
            continue
        decls = fields[s["feed_cd"]]["D"]
        for no, t in _data_lines(lines, s["ctl_mode_cd"] == "HT"):
            parts = brute.split(t, s["layout_cd"])
            if len(parts) == len(decls):
                for d, v in zip(decls, parts):
                    yield fp, no, d, v


def test_standardize_field_values(spark, case):
    root, (files, feed_of, specs, fields) = case
    exp = []
    for fp, no, d, v in _values(files, feed_of, specs, fields):
        out = re.sub("[\u0000-\u001f\u007f\u0080-\u009f]", "", v).strip(" ")
        if out == "" and d["default_val"] is not None:
            out = d["default_val"]
        if out == "" and d["data_type_cd"] in ("N", "S", "D", "T"):
            out = None
        exp.append((fp, no, d["fld_nm"], v, out))
    check(rules.standardize_field_values(spark, root), exp, "standardize_field_values")


def test_validate_numeric_fields(spark, case):
    root, (files, feed_of, specs, fields) = case
    exp = [(fp, no, d["fld_nm"], v, brute.number_ok(v)) for fp, no, d, v in _values(files, feed_of, specs, fields)
           if 25 in (d["rule_ids"] or [])]
    check(rules.validate_numeric_fields(spark, root), exp, "validate_numeric_fields")


def test_parse_rule_dates(spark, case):
    root, (files, feed_of, specs, fields) = case
    exp = []
    for fp, no, d, v in _values(files, feed_of, specs, fields):
        if d["date_fmt"]:
            exp.append((fp, no, d["fld_nm"], v, *brute.parse_date(v, d["date_fmt"])))
    for fp, lines in files.items():
        s = specs[feed_of[fp]]
        if s["layout_cd"] not in ("F", "FB"):
            continue
        decls = fields[s["feed_cd"]]["D"]
        w = max(d["end_pos"] for d in decls)
        for no, t in _data_lines(lines, True, drop_all=True):
            if len(t) != w:
                continue
            for d in decls:
                if d["date_fmt"]:
                    v = t[d["start_pos"]:d["end_pos"]].strip(" ")
                    exp.append((fp, no, d["fld_nm"], v, *brute.parse_date(v, d["date_fmt"])))
    check(rules.parse_rule_dates(spark, root), exp, "parse_rule_dates")


def test_apply_implied_decimals(spark, case):
    root, (files, _, _, _) = case
    exp = []
    for fp, lines in files.items():
        if "/CBS_ACCTBAL_D01_" not in fp:
            continue
        for no, t in _data_lines(lines, True):
            parts = t.split("|")
            if len(parts) != 7:
                continue
            vals, bad = [], False
            for raw in parts[2:4]:
                v = raw.strip(" ")
                if v == "":
                    vals.append(None)
                elif re.match(r"^-?\d+$", v) and abs(Decimal(v) / 100) < Decimal(10) ** 16:
                    vals.append(Decimal(v) / 100)
                else:
                    vals.append(None)
                    bad = True
            exp.append((fp, no, *vals, bad))
    check(rules.apply_implied_decimals(spark, root), exp, "apply_implied_decimals")


def _indicator_ok(value, expected):
    v, e = (value or "").strip(" "), (expected or "").strip(" ")
    if v.lower() == e.lower():
        return True
    a, b = brute.dec(v), brute.dec(e)
    return a is not None and b is not None and a == b


def test_extract_control_totals(spark, case):
    root, (files, feed_of, specs, fields) = case
    exp = []
    for fp, lines in files.items():
        s = specs[feed_of[fp]]
        if s["ctl_mode_cd"] != "HT":
            continue
        tagged = brute.roles(lines)
        hdr = next((t for _, t, r in tagged if r == "H"), None)
        trl = next((t for _, t, r in tagged if r == "T"), None)
        if hdr is None:
            continue
        fixed = s["layout_cd"] in ("F", "FB")

        def parts(line, role):
            if fixed:
                return [line[d["start_pos"]:d["end_pos"]] for d in fields[s["feed_cd"]][role]]
            return brute.split(line, s["layout_cd"])
        h = parts(hdr, "HR") + [None] * 6
        biz = brute.parse_date((h[1] or "").strip(" "), "YYYYMMDD")[0] if (h[1] or "").strip(" ") else None
        if biz is not None and (h[1] or "").strip(" ") in ("00000000", "99999999"):
            biz = None
        row = [fp, _indicator_ok(h[0], s["hdr_ind"] or "H"), False, biz.date() if biz else None,
               (h[2] or "").strip(" ") if h[2] is not None else None,
               (h[3] or "").strip(" ") if h[3] is not None else None, None, None]
        if trl is not None:
            t = parts(trl, "FR") + [None] * 3
            row[2] = _indicator_ok(t[0], s["trl_ind"] or "T")
            cnt = (t[1] or "").strip(" ") if t[1] is not None else None
            row[6] = int(cnt) if cnt is not None and re.match(r"^\d+$", cnt) and int(cnt) < 2 ** 63 else None
            tot = (t[2] or "").strip(" ") if t[2] is not None else None
            if tot is None:
                row[7] = None
            elif tot == "":
                row[7] = Decimal(0)
            elif s["implied_dec_flg"]:
                row[7] = Decimal(tot) / 100 if re.match(r"^-?\d+$", tot) and len(tot.lstrip("-0")) <= 38 else None
            else:
                d = brute.dec(tot)
                row[7] = round(d, 2) if d is not None and d.is_finite() and abs(d) < Decimal(10) ** 36 else None
        exp.append(tuple(row))
    check(reconcile.extract_control_totals(spark, root), exp, "extract_control_totals")


def test_parse_delimited_records(spark, case):
    root, (files, feed_of, specs, _) = case
    exp = []
    for fp, lines in files.items():
        s = specs[feed_of[fp]]
        if s["layout_cd"] not in brute.DELIMITED or fp.lower().endswith(".ctl"):
            continue
        for no, t in lines:
            parts = brute.split(t, s["layout_cd"])
            exp.append((fp, no, len(parts), tuple(parts)))
    check(parsing.parse_delimited_records(spark, root), exp, "parse_delimited_records")


def test_split_valid_rejects(spark, case):
    root, (files, feed_of, specs, fields) = case
    implied = set(range(12, 22)) | set(range(52, 60))
    dates = {r for r in range(5, 62) if r not in implied and r != 25}
    errors: dict[tuple, list] = {}
    for fp, no, d, v in _values(files, feed_of, specs, fields):
        errs = errors.setdefault((fp, no), [])
        for r in sorted(set(d["rule_ids"] or [])):
            bad = ((r == 25 and not brute.number_ok(v)) or (r in implied and not brute.implied_ok(v))
                   or (r in dates and d["date_fmt"] and not brute.parse_date(v, d["date_fmt"])[1]))
            if bad:
                errs.append((d["fld_nm"], r))
    exp = [(fp, no, not errs, tuple((f, r) for f, r in errs)) for (fp, no), errs in errors.items()]
    cols, got = spark_rows(rules.split_valid_rejects(spark, root))
    got = [(fp, no, ok, tuple((e[0][1], e[1][1]) if isinstance(e[0], tuple) else e for e in errs))
           for fp, no, ok, errs in got]
    # Lines repeated under one number (in the odd tables) give one key here and two rows there.
    assert_same(sorted(set(got), key=repr), sorted(set(exp), key=repr), "split_valid_rejects")
