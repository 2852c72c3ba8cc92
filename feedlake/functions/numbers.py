"""Numeric validation and exact implied-decimal conversion."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Rule 25: optional sign, digits, optionally a point followed by digits.
NUMBER_PATTERN = r"\A[+-]?(\d+(\.\d+)?|\.\d+)\z"
# An implied-decimal amount: optional minus and digits only.
IMPLIED_PATTERN = r"\A-?\d+\z"


def number_ok_sql(value: str) -> str:
    """SQL of rule 25 on a value: null, blank, 0 or a number passes."""
    v = f"trim({value})"
    return f"coalesce({v} IS NULL OR {v} = '' OR {v} = '0' OR {v} RLIKE '^[+-]?(\\\\d+(\\\\.\\\\d+)?|\\\\.\\\\d+)\\\\z', true)"


def implied_ok_sql(value: str) -> str:
    """SQL: an implied-decimal value is blank or an optional minus and digits (no point)."""
    v = f"trim({value})"
    return f"coalesce({v} IS NULL OR {v} = '' OR {v} RLIKE '^-?\\\\d+\\\\z', true)"


def is_number_ok(value: Column) -> Column:
    """Rule 25 on a value: null, blank, 0 or a number passes."""
    v = F.trim(value)
    return F.coalesce(v.isNull() | (v == "") | (v == "0") | v.rlike(NUMBER_PATTERN), F.lit(True))


def implied_amount(value: Column, scale: int, precision: int = 18) -> Column:
    """Implied-decimal text to decimal(precision, scale); blank gives null; invalid gives null."""
    v = F.trim(value)
    return F.when(v.rlike(IMPLIED_PATTERN),
                  F.concat(v, F.lit(f"E-{scale}")).try_cast(f"decimal({precision},{scale})"))
