"""Parts of landed file paths: base name, country folder, dates in names."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def base_name(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def country_folder(path: Column) -> Column:
    """The country folder of ``/landing/<src>/<ctry>/...`` (also under ``/archive/``)."""
    return F.regexp_extract(path, r"^/[^/]+/[^/]+/([^/]+)/", 1)


def name_date8(path: Column) -> Column:
    """The first eight-digit run of the file's base name, as text ('' when absent)."""
    return F.regexp_extract(base_name(path), r"(\d{8})", 1)


def name_date(path: Column) -> Column:
    """The business date of a delivery: the first eight digits of the date token after the
    country code in its file name (``<feed>_<ctry>_<yyyyMMdd[HH]>_...``)."""
    token = F.regexp_extract(base_name(path), r"_[A-Za-z]{2}_(\d{8})", 1)
    return F.try_to_timestamp(F.nullif(token, F.lit("")), F.lit("yyyyMMdd")).cast("date")


def is_control_file(path: Column) -> Column:
    return F.lower(path).endswith(".ctl")
