"""Declared date formats: preparation, sentinels, parsing and validity.

A declared format (as written in a feed's field declaration) maps to a Spark
datetime pattern. Values are trimmed; digit-only formats are left-padded with
zeros to their length; blank, ``0`` and the format's all-0 and all-9 sentinels
mean "no date" and are valid; any other value must be a real date or time.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Declared date and time formats and their Spark patterns (formats of the
# standard date rules 5-61). Time-only formats take the date 1900-01-01.
DATE_PATTERNS = {
    "YYYYMMDD": "yyyyMMdd",
    "00YYYYMMDD": "yyyyMMdd",
    "YYYYMMDDHHMMSS": "yyyyMMddHHmmss",
    "YYYYMMDDHHMI": "yyyyMMddHHmm",
    "YYYY-MM-DD": "yyyy-MM-dd",
    "CCYY-MM-DD": "yyyy-MM-dd",
    "YYYY-MM-DD HH:MI:SS": "yyyy-MM-dd HH:mm:ss",
    "24HHMISS": "HHmmss",
    "HHMMSS": "HHmmss",
    "00HHMMSS": "HHmmss",
    "DDMMYY": "ddMMyy",
    "00DDMMYY": "ddMMyy",
    "MON YYYY": "MMM yyyy",
    "MMM YYYY": "MMM yyyy",
    "YYYY": "yyyy",
    "YYYY-MM-DD-HH.MM.SS.NNNNNN": "yyyy-MM-dd-HH.mm.ss.SSSSSS",
    "YYYY-MM-DD-HH.MM.SS.mmmmmm": "yyyy-MM-dd-HH.mm.ss.SSSSSS",
    "DDMMYYYY": "ddMMyyyy",
    "00DDMMYYYY": "ddMMyyyy",
    "YYYYDDD": "yyyyDDD",
    "00YYYYDDD": "yyyyDDD",
    "DDDYYYY": "DDDyyyy",
    "00DDDYYYY": "DDDyyyy",
    "DD/MM/YY": "dd/MM/yy",
    "MM/DD/YY": "MM/dd/yy",
    "DD-MON-YYYY": "dd-MMM-yyyy",
    "DD-MMM-YY": "dd-MMM-yy",
    "YYYYMMDD-HHMMSS": "yyyyMMdd-HHmmss",
    "YYYY/MM/DD": "yyyy/MM/dd",
    "DD/MM/YYYY": "dd/MM/yyyy",
    "YYMMDD": "yyMMdd",
    "HHMMSSss": "HHmmss.SS",
    "YYYY-MM-DD-HH.MM.SS": "yyyy-MM-dd-HH.mm.ss",
    "MM/DD/YYYY HH:MM:SS": "MM/dd/yyyy HH:mm:ss",
    "DD/MM/YYYY HH:MI:SS AM/PM": "dd/MM/yyyy hh:mm:ss a",
    "HH:MM:SS AM(PM)": "hh:mm:ss a",
    "DD/MM/YYYY HH:MI:SS": "dd/MM/yyyy HH:mm:ss",
    "DD/MM/YYYY HH:MI": "dd/MM/yyyy HH:mm",
}

# Formats that describe a time of day only.
TIME_ONLY = {"24HHMISS", "HHMMSS", "00HHMMSS", "HHMMSSss", "HH:MM:SS AM(PM)"}


def is_digit_only(fmt: str) -> bool:
    """A format written without separators: every position is a digit."""
    return fmt.isalnum() and "MON" not in fmt and "MMM" not in fmt


def sentinels(fmt: str) -> tuple[str, ...]:
    """The format's digits written all as 0 and all as 9; none for month names or AM/PM."""
    if any(token in fmt for token in ("MON", "MMM", "AM", "PM")):
        return ()
    zeros = "".join("0" if ch.isalpha() else ch for ch in fmt)
    nines = "".join("9" if ch.isalpha() else ch for ch in fmt)
    return zeros, nines


def sql_str(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def prepare_sql(value: str, fmt: str) -> str:
    """SQL preparing a value of ``fmt``: trim, drop a ``00`` prefix of zero-prefixed formats,
    pad digit-only formats to their length, and normalise separators."""
    v = f"trim({value})"
    if fmt.startswith("00") and fmt != "00":
        v = f"(CASE WHEN length({v}) = {len(fmt)} AND startswith({v}, '00') THEN substr({v}, 3) ELSE {v} END)"
        fmt = fmt[2:]
    if is_digit_only(fmt):
        v = f"(CASE WHEN length({v}) < {len(fmt)} THEN lpad({v}, {len(fmt)}, '0') ELSE {v} END)"
    if fmt in ("YYYY-MM-DD-HH.MM.SS.NNNNNN", "YYYY-MM-DD-HH.MM.SS.mmmmmm"):
        v = f"translate({v}, ':', '.')"
    if fmt in ("MM/DD/YYYY HH:MM:SS", "DD/MM/YYYY HH:MI:SS AM/PM", "HH:MM:SS AM(PM)"):
        v = f"regexp_replace({v}, {sql_str(r'(\d)\.(\d)')}, '$1:$2')"
    if fmt == "HHMMSSss":
        v = f"concat(substr({v}, 1, 6), '.', substr({v}, 7, 2))"
    if fmt in TIME_ONLY:
        v = f"concat('19000101 ', {v})"
    return v


def _pattern(fmt: str) -> str:
    pattern = DATE_PATTERNS[fmt]
    return "yyyyMMdd " + pattern if fmt in TIME_ONLY else pattern


def no_date_sql(value: str, fmt: str) -> str:
    """SQL: blank, ``0`` or a sentinel of the format (as written or after preparation)."""
    v = f"trim({value})"
    marks = [f"{value} IS NULL", f"{v} = ''", f"{v} = '0'"]
    if sentinels(fmt):
        listed = ", ".join(sql_str(x) for x in sentinels(fmt))
        marks.append(f"{v} IN ({listed})")
        marks.append(f"{prepare_sql(value, fmt)} IN ({listed})")
    return "(" + " OR ".join(marks) + ")"


def parse_sql(value: str, fmt: str) -> str:
    """SQL: the timestamp (no zone) of a value in a declared format; null for no date or invalid."""
    if fmt not in DATE_PATTERNS:
        return "CAST(NULL AS TIMESTAMP_NTZ)"
    ts = f"CAST(try_to_timestamp({prepare_sql(value, fmt)}, {sql_str(_pattern(fmt))}) AS TIMESTAMP_NTZ)"
    return f"(CASE WHEN {no_date_sql(value, fmt)} THEN CAST(NULL AS TIMESTAMP_NTZ) ELSE {ts} END)"


def valid_sql(value: str, fmt: str) -> str:
    """SQL: blank, zero, sentinels and real dates are valid; anything else is not."""
    if fmt not in DATE_PATTERNS:
        return "true"
    ts = f"try_to_timestamp({prepare_sql(value, fmt)}, {sql_str(_pattern(fmt))})"
    return f"({no_date_sql(value, fmt)} OR {ts} IS NOT NULL)"


def _by_format(fmt_col: str, formats, builder, default: str) -> str:
    formats = [f for f in formats if f]
    if not formats:
        return default
    branches = " ".join(f"WHEN {sql_str(f)} THEN {builder(f)}" for f in formats)
    return f"(CASE {fmt_col} {branches} ELSE {default} END)"


def parse_by_format(value_col: str, fmt_col: str, formats) -> Column:
    """Parsed timestamps of a value column whose format is in another column."""
    return F.expr(_by_format(fmt_col, formats, lambda f: parse_sql(value_col, f), "CAST(NULL AS TIMESTAMP_NTZ)"))


def valid_by_format(value_col: str, fmt_col: str, formats) -> Column:
    """Validity of a value column whose format is in another column (unknown formats pass)."""
    return F.expr(_by_format(fmt_col, formats, lambda f: valid_sql(value_col, f), "true"))


def parse(value: str, fmt: str) -> Column:
    """Parsed timestamp of a named column in one declared format."""
    return F.expr(parse_sql(value, fmt))


def is_valid(value: str, fmt: str) -> Column:
    """Validity of a named column in one declared format."""
    return F.expr(valid_sql(value, fmt))


def wall_clock(moment) -> Column:
    """A zone-less timestamp literal of a Python datetime, independent of any time zone."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
