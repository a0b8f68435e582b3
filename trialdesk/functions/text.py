"""String and array column helpers used to take raw export lines apart.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialdesk.functions._util import as_col


# Characters with a meaning in Java regular expressions.
REGEX_METACHARACTERS = ".$|()[]{}^?*+\\"


def regex_quote(text: str) -> str:
    """Java-regex literal for ``text`` (split() takes a pattern, not a string).

    A single character is escaped with one backslash only when needed, so the
    JVM's fast path for one-character separators applies."""
    return "".join("\\" + ch if ch in REGEX_METACHARACTERS else ch for ch in text)


def regex_remove(col, pattern: str) -> Column:
    """Delete every match of a Java regular expression."""
    return F.regexp_replace(as_col(col), pattern, "")


def literal_replace(col, old: str, new: str = "") -> Column:
    """Replace every occurrence of a literal substring, scanning left to right
    without overlap (``a,,b,,,c`` with ``,,`` removed becomes ``ab,c``)."""
    return F.replace(as_col(col), F.lit(old), F.lit(new))


def trim_chars(col, chars: str) -> Column:
    """Strip any run of the given *set* of characters from both ends."""
    return F.btrim(as_col(col), F.lit(chars))


def split_string(col, sep: str) -> Column:
    """Split on a literal separator, keeping empty tokens (also trailing ones).

    ``''`` yields one empty token and NULL yields NULL.
    """
    return F.split(as_col(col), regex_quote(sep), -1)


def array_pad(col, n: int) -> list[Column]:
    """The first ``n`` elements of an array as ``n`` columns, NULL where the
    array is shorter; elements past ``n`` are ignored."""
    arr = as_col(col)
    return [F.get(arr, i) for i in range(n)]
