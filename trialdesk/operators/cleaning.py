"""Cleaning operators for ragged, delimited text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialdesk.functions._util import as_col
from trialdesk.functions.missing import is_missing
from trialdesk.functions.text import split_string, trim_chars


def drop_header(df: DataFrame, col, header: str) -> DataFrame:
    """Remove *every* row equal to the header text, so repeated headers go too.

    NULL rows are kept (they are not the header).
    """
    c = as_col(col)
    return df.where(c.isNull() | (c != F.lit(header)))


def filter_min_fields(df: DataFrame, fields, n: int) -> DataFrame:
    """Keep rows whose array has at least ``n`` elements."""
    return df.where(F.size(as_col(fields)) >= n)


def filter_not_null(df: DataFrame, col) -> DataFrame:
    """Keep rows whose value is not NULL."""
    return df.where(as_col(col).isNotNull())


def filter_null(df: DataFrame, col) -> DataFrame:
    """Keep only rows whose value is NULL."""
    return df.where(as_col(col).isNull())


def filter_non_empty(df: DataFrame, col) -> DataFrame:
    """Keep rows whose value is neither NULL nor ``''``."""
    c = as_col(col)
    return df.where(c.isNotNull() & (c != F.lit("")))


def positional_columns(fields, names: Sequence[str]) -> list[Column]:
    """Name array positions 0..n-1; short arrays give NULL, extras are ignored."""
    arr = as_col(fields)
    return [F.get(arr, i).alias(name) for i, name in enumerate(names)]


def last_field(fields) -> Column:
    """The last element of an array (NULL for an empty or NULL array)."""
    arr = as_col(fields)
    return F.when(F.size(arr) > 0, F.element_at(arr, -1))


def raise_on_long(fields, limit: int, describe: Column) -> Column:
    """A filter condition that fails the job on a row with more than ``limit``
    fields, and is true otherwise.  Used inside ``where`` so column pruning
    cannot drop the check."""
    n = F.size(as_col(fields))
    message = F.concat(F.lit(f"line has more than {limit} fields ("),
                       n.cast("string"), F.lit("): "), describe)
    return F.when(n > limit, F.raise_error(message)).otherwise(F.lit(True))


def scan_ragged_tsv(lines: DataFrame, names: Sequence[str], value: str = "value",
                    keep: Sequence[str] = (), sep: str = "\t") -> DataFrame:
    """Split lines on ``sep`` and project the fixed schema by position,
    padding short rows with NULL and ignoring extra fields."""
    fields = split_string(F.col(value), sep)
    return lines.select(*[F.col(k) for k in keep], *positional_columns(fields, names))


def explode_delimited(df: DataFrame, col, sep: str, out: str,
                      keep: Sequence[str] = (), drop_empty_tokens: bool = False) -> DataFrame:
    """One row per token of a delimited cell; no trimming, case folding or
    de-duplication, so a token repeated in a cell gives two rows."""
    token = F.explode(split_string(as_col(col), sep)).alias(out)
    exploded = df.select(*[F.col(k) for k in keep], token)
    if drop_empty_tokens:
        exploded = exploded.where(F.col(out) != F.lit(""))
    return exploded


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: for each column, the number of NULL or NaN cells (``''`` is
    not missing).  A single aggregation pass over the table."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    columns = list(columns) if columns is not None else list(fields)
    return df.agg(*[
        F.count_if(is_missing(F.col(f"`{c}`"), fields[c])).cast("bigint").alias(c)
        for c in columns])


def strip_line(col, chars: str = '",') -> Column:
    """The line with any run of ``chars`` stripped from both ends."""
    return trim_chars(as_col(col), chars)
