"""Strict parsing of dates and timezone-naive timestamps in fixed-width formats.

Fields are extracted by position and passed to ``try_make_timestamp_ntz``. ``to_timestamp`` would
shift times that fall in a DST gap of the session time zone, and its NTZ variant fails on invalid
values instead of returning null.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, in calendar order.
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Regex for each supported format token.
_DATETIME_PART_PATTERNS = {
    "yyyy": r"(?!0000)\d\d\d\d",
    "MMM": "(?:{})".format("|".join(_MONTHS)),
    "MM": r"\d\d",
    "dd": r"\d\d",
    "HH": r"\d\d",
    "hh": "(?:0[1-9]|1[0-2])",
    "mm": r"\d\d",
    "ss": r"[0-5]\d",
    "a": "[AP]M",
}


def parse_date(text: Column, fmt: str) -> Column:
    """Parse a date in a format such as ``MM/dd/yyyy``; null if malformed or out of range."""
    return parse_timestamp_ntz(text, fmt).cast("date")


def parse_timestamp_ntz(text: Column, fmt: str) -> Column:
    """Parse a string in format ``fmt`` as ``TIMESTAMP_NTZ``; null if malformed or out of range.

    The format requires ``yyyy``, ``MM`` or ``MMM``, and ``dd``. Optional tokens are ``HH`` (or
    ``hh`` with ``a``), ``mm`` and ``ss``. All numeric fields must be zero-padded.
    """
    pattern, parts = _split_datetime_parts(text, fmt)
    int_parts = {name: part.cast("int") for name, part in parts.items()}
    if "MMM" in parts:
        int_parts["MM"] = F.find_in_set(parts["MMM"], F.lit(",".join(_MONTHS)))
    if "hh" in parts:
        int_parts["HH"] = int_parts["hh"] % 12 + F.when(
            parts["a"] == "PM", 12
        ).otherwise(0)
    date_parts = [int_parts[name] for name in ("yyyy", "MM", "dd")]
    time_parts = [int_parts.get(name, F.lit(0)) for name in ("HH", "mm", "ss")]
    return F.when(
        text.rlike(pattern), F.try_make_timestamp_ntz(*date_parts, *time_parts)
    )


def _split_datetime_parts(text: Column, fmt: str) -> tuple[str, dict[str, Column]]:
    """Return a validation regex for ``fmt`` and the substring of ``text`` for each format token."""
    pattern, parts, position = "", {}, 1
    for token in re.findall("|".join([*_DATETIME_PART_PATTERNS, "."]), fmt):
        width = len("AM") if token == "a" else len(token)
        if token in _DATETIME_PART_PATTERNS:
            parts[token] = F.substring(text, position, width)
        elif token.isalpha():
            raise ValueError(
                f"The layout {fmt!r} may only use {', '.join(_DATETIME_PART_PATTERNS)}."
            )
        pattern += _DATETIME_PART_PATTERNS.get(token, re.escape(token))
        position += width
    return rf"\A{pattern}\z", parts
