"""Trimming and splitting of unquoted, comma-separated text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's built-in `trim` strips only the ASCII space."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def split_fields(text: Column) -> Column:
    """Split a line into trimmed fields, keeping empty ones. Quotes are treated as literal characters."""
    return F.transform(F.split(text, ","), trim_space)


def field_at(line: Column, position: Column | str) -> Column:
    """Extract the field at the 1-based `position` without splitting the whole line; empty if the line is too short."""
    padded = F.concat(line, F.repeat(F.lit(","), position))
    return F.substring_index(
        F.call_function("substring_index", padded, F.lit(","), position), ",", -1
    )


def split_lines(body: Column | str) -> Column:
    """Split text into lines on LF or CRLF."""
    return F.split(F.replace(body, F.lit("\r\n"), F.lit("\n")), "\n")
