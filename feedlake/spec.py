"""Feed layouts and field declarations as small metadata frames.

Feed specifications and field declarations are registry tables with one row
per registered feed or field, so they stay small however large the landed data
grows; joins against them are broadcast.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

# Layout codes of delimited text feeds and their field separators.
SEPARATORS = {
    "P": "|",
    "PQ": "|",
    "T": "\t",
    "B": "\u0007",
    "CS": ",",
    "CQ": ",",
    "~": "~",
    "|~|": "|~|",
    "FB": "\u0007",
}
# Delimited layouts whose lines split on the separator as plain text.
DELIMITED_LAYOUTS = ("P", "PQ", "T", "B", "CS", "~", "|~|")
# Layouts whose fields are enclosed in double quotes.
QUOTED_LAYOUTS = ("PQ",)
FIXED_LAYOUTS = ("F", "FB")

# Implied-decimal rule numbers: the point is shifted left by the field's scale.
IMPLIED_DECIMAL_RULES = tuple(range(12, 22)) + tuple(range(52, 60))
NUMERIC_RULE = 25
NUMERIC_TYPES = ("N", "S", "P")
DATE_TYPES = ("D", "T")


def split_by_layout(line: Column, layout: Column, layouts=DELIMITED_LAYOUTS) -> Column:
    """Split a line on its layout's separator, keeping trailing empty fields."""
    expr = None
    for code in layouts:
        part = F.split(line, re.escape(SEPARATORS[code]), -1)
        expr = F.when(layout == code, part) if expr is None else expr.when(layout == code, part)
    return expr


def unquote(value: Column) -> Column:
    """Remove one enclosing pair of double quotes."""
    return F.regexp_replace(value, r'(?s)\A"(.*)"\z', "$1")


def split_fields(line: Column, layout: Column, layouts=DELIMITED_LAYOUTS) -> Column:
    """Fields of a delimited line; quote-enclosed layouts lose their enclosing quotes."""
    parts = split_by_layout(line, layout, layouts)
    return F.when(layout.isin(*QUOTED_LAYOUTS), F.transform(parts, unquote)).otherwise(parts)


def field_count(line: Column, layout: Column) -> Column:
    """Separator occurrences plus one."""
    return F.size(split_by_layout(line, layout))


def data_fields(specs: DataFrame, fields: DataFrame) -> DataFrame:
    """Data-role field declarations with their feed code and layout."""
    return (fields.where(F.col("record_role") == "D")
            .join(F.broadcast(specs.select("file_id", "feed_cd", "layout_cd", "implied_dec_flg")), "file_id"))


def feed_shape(specs: DataFrame, fields: DataFrame) -> DataFrame:
    """Per feed: the count of data fields and the fixed record length (largest end_pos)."""
    shape = (fields.where(F.col("record_role") == "D").groupBy("file_id")
             .agg(F.count("*").alias("n_fields"), F.max("end_pos").alias("rec_len")))
    return specs.join(shape, "file_id", "left")
