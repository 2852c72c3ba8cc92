"""Text cleansing expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The default control-character replacements applied to landed lines before
# parsing, in this order: NUL, CR, SO, SI, NBSP and NEL each become one space.
# BEL (U+0007) is a separator of some layouts and is left alone.
DEFAULT_CONTROL_REPLACEMENTS = (
    ("\u0000", " "),
    ("\u000d", " "),
    ("\u000e", " "),
    ("\u000f", " "),
    ("\u00a0", " "),
    ("\u0085", " "),
)

# Characters the warehouse cannot store: SUB (U+001A), the surrogates,
# U+FFFD to U+FFFF, and every code point above U+FFFF.
UNSUPPORTED_CHAR_RANGES = (
    (0x001A, 0x001A),
    (0xD800, 0xDFFF),
    (0xFFFD, 0xFFFF),
    (0x10000, 0x10FFFF),
)

EOF_MARK = "\u001a"


def strip_line_end(line: Column) -> Column:
    """Remove one trailing CR (the CR of a CRLF line end)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def scrub(line: Column, rules=DEFAULT_CONTROL_REPLACEMENTS) -> Column:
    """Apply replacement rules in their declared order.

    Single-character rules become one ``translate``; others are regex replacements.
    """
    if all(len(src) == 1 and len(dst) == 1 for src, dst in rules):
        return F.translate(line, "".join(s for s, _ in rules), "".join(d for _, d in rules))
    out = line
    for pattern, replacement in rules:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def remove_junk(value: Column) -> Column:
    """Delete C0 and C1 control characters and DEL, then trim spaces."""
    return F.trim(F.regexp_replace(value, "[\\x{00}-\\x{1F}\\x{7F}\\x{80}-\\x{9F}]", ""))


def _char_class(ranges) -> str:
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "[" + "".join(parts) + "]"


def replace_unsupported(value: Column, replacement: str = " ", ranges=UNSUPPORTED_CHAR_RANGES) -> Column:
    """Replace each blocked code point with ``replacement``; null stays null."""
    return F.regexp_replace(value, _char_class(ranges), replacement)


def conform_name(name: Column) -> Column:
    """Column name: non-word characters to ``_``, runs collapsed, ends trimmed."""
    out = F.regexp_replace(name, "[^A-Za-z0-9_]", "_")
    out = F.regexp_replace(out, "_+", "_")
    return F.regexp_replace(out, "^_|_$", "")


def replace_each(value: Column, chars: str, replacement: str) -> Column:
    """Replace every character that occurs in ``chars``; none has a special meaning."""
    if not chars:
        return value
    listed = _char_class([(ord(char), ord(char)) for char in chars])
    return F.regexp_replace(value, listed, replacement.replace("\\", "\\\\").replace("$", "\\$"))


def collapse_spaces(value: Column) -> Column:
    """White-space runs become one space; ends trimmed."""
    return F.trim(F.regexp_replace(value, "\\s+", " "))
