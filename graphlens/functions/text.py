"""Text splitting that matches how the graph files are written and read."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.split() sees it: Java's Unicode \s plus the
# information separators U+001C..U+001F.
_SPACE = r"\s\x1c-\x1f"
WHITESPACE_TOKEN = rf"(?U)[^{_SPACE}]+"
_FIRST_WORD = rf"(?U)^[{_SPACE}]*([^{_SPACE}]+)"


def strip_one_cr(line: Column) -> Column:
    """Remove a single trailing carriage return, keeping any before it."""
    return F.regexp_replace(line, r"\r\z", "")


def trim_white_space(text: Column) -> Column:
    """Remove Unicode white space from both ends."""
    return F.regexp_replace(text, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def tab_fields(line: Column) -> Column:
    """Split on tab characters only, keeping empty fields (``a\\t\\tb`` has 3)."""
    return F.split(line, "\t", -1)


def whitespace_tokens(line: Column) -> Column:
    """Split on runs of Unicode white space; leading or trailing space gives no token."""
    return F.regexp_extract_all(line, F.lit(WHITESPACE_TOKEN), 0)


def first_word(text: Column) -> Column:
    """First white-space separated word, or ``""`` when the text is null or blank."""
    return F.coalesce(F.regexp_extract(text, _FIRST_WORD, 1), F.lit(""))
