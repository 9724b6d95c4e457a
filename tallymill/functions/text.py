"""Column expressions for splitting text into fields, words and lines."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column, separator: str) -> Column:
    """Split a line on the literal ``separator``, keeping empty fields."""
    return F.split(line, re.escape(separator))


def field(line: Column, separator: str, index: int) -> Column:
    """Return the field at zero-based ``index``, or null if missing, without splitting the rest."""
    return F.get(F.split(line, re.escape(separator), index + 2), index)


def split_quoted_fields(line: Column, separator: str) -> Column:
    """Split a line on a single-character ``separator``, except inside double quotes.

    Quotes are preserved and may open mid-field. An unclosed quote extends to the end of the line.
    """
    escaped_sep = re.escape(separator)
    field_pattern = F.lit(f'{escaped_sep}((?:"[^"]*+"?|[^"{escaped_sep}]++)*+)')
    return F.regexp_extract_all(F.concat(F.lit(separator), line), field_pattern, 1)


def capture_groups(line: Column, pattern: str, count: int) -> Column:
    """Match ``pattern`` at the start of a line and return groups 1 to ``count`` as an array.

    A non-matching line yields empty strings. The regex is evaluated once, whereas
    ``regexp_extract`` would evaluate it once per group. The line is replaced with its groups
    joined by newlines and then split, which is safe because lines contain no newlines.
    """
    replacement = "\n".join(f"${group_index}" for group_index in range(1, count + 1))
    return F.split(
        F.regexp_replace(line, rf"(?s)\A(?:{pattern})?.*", replacement), "\n"
    )


def extract_char_runs(text: Column, characters: str) -> Column:
    """Extract the maximal runs matching a regex character class, such as ``A-Za-z``."""
    return F.array_remove(F.split(text, f"[^{characters}]+"), "")


def count_occurrences(text: Column, substring: str) -> Column:
    """Count non-overlapping occurrences of the literal ``substring``."""
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring))
    )
    return (removed_bytes / len(substring.encode())).cast("int")


def line_count(text: Column) -> Column:
    """Count lines terminated by LF, CRLF or CR, plus any unterminated last line."""
    bare_cr_count = F.regexp_count(text, F.lit(r"\r(?!\n)"))
    newline_count = count_occurrences(text, "\n") + F.when(
        text.contains("\r"), bare_cr_count
    ).otherwise(0)
    is_unterminated = ~(text.endswith("\n") | text.endswith("\r"))
    return (
        F.when(text != "", newline_count + is_unterminated.cast("int"))
        .otherwise(0)
        .cast("bigint")
    )


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return F.trim(text) == ""
