"""Plain-Python versions of line-level jobs, written directly from their definitions,
used to check the Spark jobs on small tables."""

from __future__ import annotations

import datetime as _dt
import re
from decimal import Decimal, InvalidOperation

import duckdb

SEPARATORS = {"P": "|", "PQ": "|", "T": "\t", "B": "\u0007", "CS": ",", "CQ": ",", "~": "~", "|~|": "|~|"}
DELIMITED = ("P", "PQ", "T", "B", "CS", "~", "|~|")


def load(root: str):
    """Prepared files (latest delivery, rows once, one CR removed) with feed specs and fields."""
    con = duckdb.connect()
    rows = con.execute(f"SELECT DISTINCT file_path, feed_cd, line_no, line, landed_ts "
                       f"FROM read_parquet('{root}/feed_lines.parquet')").fetchall()
    latest = {}
    for fp, _, _, _, ts in rows:
        latest[fp] = max(latest.get(fp, ts), ts)
    files: dict[str, list] = {}
    feed_of = {}
    for fp, feed, no, line, ts in rows:
        if ts != latest[fp]:
            continue
        if line.endswith("\r"):
            line = line[:-1]
        files.setdefault(fp, []).append((no, line))
        feed_of.setdefault(fp, set()).add(feed)
    for v in files.values():
        v.sort()
    feed_of = {fp: min(feeds) for fp, feeds in feed_of.items()}
    specs = {r[0]: dict(zip([d[0] for d in con.description], r)) for r in
             con.execute(f"SELECT * FROM read_parquet('{root}/feed_specs.parquet')").fetchall()}
    specs = {v["feed_cd"]: v for v in specs.values()}
    by_id = {v["file_id"]: k for k, v in specs.items()}
    fields: dict[str, dict[str, list]] = {}
    res = con.execute(f"SELECT DISTINCT * FROM read_parquet('{root}/feed_fields.parquet')")
    names = [d[0] for d in res.description]
    for r in res.fetchall():
        d = dict(zip(names, r))
        fields.setdefault(by_id[d["file_id"]], {}).setdefault(d["record_role"], []).append(d)
    for f in fields.values():
        for lst in f.values():
            lst.sort(key=lambda d: d["fld_no"])
    return files, feed_of, specs, fields


def roles(lines, drop_all_marks=False):
    """(line_no, line, role) by position."""
    out = []
    if drop_all_marks:
        body = [(n, t) for n, t in lines if t != "\u001a"]
        z = [(n, t, "Z") for n, t in lines if t == "\u001a"]
    else:
        body = list(lines)
        z = []
        if body and body[-1][1] == "\u001a":
            z = [(body[-1][0], body[-1][1], "Z")]
            body = body[:-1]
    for i, (n, t) in enumerate(body):
        role = "H" if i == 0 else ("T" if i == len(body) - 1 else "D")
        out.append((n, t, role))
    return sorted(out + z)


def split(line, layout):
    parts = line.split(SEPARATORS[layout])
    if layout == "PQ":
        parts = [p[1:-1] if len(p) >= 2 and p.startswith('"') and p.endswith('"') else p for p in parts]
    return parts


def stitch(lines, done):
    """Sequential stitching: append lines with one space while ``done(record)`` is false."""
    recs, i = [], 0
    while i < len(lines):
        start, parts = lines[i][0], [lines[i][1]]
        i += 1
        while not done(" ".join(parts)) and i < len(lines):
            parts.append(lines[i][1])
            i += 1
        recs.append((start, len(parts), " ".join(parts)))
    return recs


NUMBER = re.compile(r"^[+-]?(\d+(\.\d+)?|\.\d+)$")


def number_ok(v):
    v = (v or "").strip(" ")
    return v in ("", "0") or bool(NUMBER.match(v))


def implied_ok(v):
    v = (v or "").strip(" ")
    return v == "" or bool(re.match(r"^-?\d+$", v))


PY_FORMATS = {"YYYYMMDD": "%Y%m%d", "YYYY-MM-DD": "%Y-%m-%d", "YYYYDDD": "%Y%j", "DDMMYYYY": "%d%m%Y",
              "YYYY-MM-DD HH:MI:SS": "%Y-%m-%d %H:%M:%S", "DD/MM/YYYY": "%d/%m/%Y",
              "YYYYMMDDHHMMSS": "%Y%m%d%H%M%S", "DD-MON-YYYY": "%d-%b-%Y", "YYYY/MM/DD": "%Y/%m/%d"}


def parse_date(raw, fmt):
    """(parsed, valid) of a value in a declared format."""
    v = (raw or "").strip(" ")
    digit_only = fmt.isalnum() and "MON" not in fmt
    if digit_only and len(v) < len(fmt):
        v = v.rjust(len(fmt), "0")
    sentinels = set()
    if "MON" not in fmt:
        sentinels = {"".join("0" if c.isalpha() else c for c in fmt), "".join("9" if c.isalpha() else c for c in fmt)}
    if raw is None or raw.strip(" ") in ("", "0") or v in sentinels or raw.strip(" ") in sentinels:
        return None, True
    widths = {"%Y": 4, "%m": 2, "%d": 2, "%j": 3, "%H": 2, "%M": 2, "%S": 2, "%b": 3}
    pyf = PY_FORMATS[fmt]
    expected = sum(widths.get(pyf[i:i + 2], 0) for i in range(len(pyf)) if pyf[i] == "%") + \
        len(re.sub(r"%.", "", pyf))
    if len(v) != expected:
        return None, False
    try:
        ts = _dt.datetime.strptime(v.title() if "%b" in pyf else v, pyf)
    except ValueError:
        return None, False
    return ts, True


def dec(text):
    try:
        return Decimal(text)
    except (InvalidOperation, TypeError):
        return None
