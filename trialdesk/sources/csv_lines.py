"""Parse a CSV file that is delivered as a table of text lines.

The company list arrives as ``(line_no, value)`` rows.  Line 1 is the header.
Each later line is parsed with Spark's own CSV parser (``from_csv``), so
quoting, commas inside quotes and doubled quotes are handled on executors,
not on the driver.  Only the header line (one small row) is read eagerly.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"escape": '"', "quote": '"', "sep": ","}

# Candidate types of the inference pass, narrowest first.
_INFER_ORDER = ("int", "bigint", "double", "date", "boolean")


def read_header(lines: DataFrame, line_no: str = "line_no", value: str = "value",
                header_line_no: int = 1) -> list[str]:
    """Column names from the header line (one row collected)."""
    rows = lines.where(F.col(line_no) == header_line_no).select(value).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one header line at {line_no}={header_line_no}, got {len(rows)}")
    return next(csv.reader([rows[0][0]], quotechar='"', doublequote=True))


def parse_csv_lines(lines: DataFrame, names: list[str] | None = None,
                    line_no: str = "line_no", value: str = "value",
                    header_line_no: int = 1, keep_line_no: bool = False) -> DataFrame:
    """All-string columns parsed from the lines after the header line.

    An empty field, quoted or not, is NULL.  ``names`` skips header discovery.
    """
    if names is None:
        names = read_header(lines, line_no, value, header_line_no)
    ddl = ", ".join(f"c{i} STRING" for i in range(len(names)))
    parsed = F.from_csv(F.col(value), ddl, CSV_OPTIONS).alias("_rec")
    body = lines.where(F.col(line_no) != header_line_no)
    cols = [F.col(f"_rec.c{i}").alias(name) for i, name in enumerate(names)]
    if keep_line_no:
        cols = [F.col(line_no)] + cols
    return body.select(F.col(line_no), parsed).select(*cols)


def _castable(col: F.Column, type_name: str) -> F.Column:
    if type_name == "date":
        return F.try_to_date(col, "yyyy-MM-dd")
    return col.try_cast(type_name)


def infer_types(df: DataFrame, columns: list[str] | None = None) -> dict[str, str]:
    """Narrowest type every non-NULL value of each string column fits, in one
    distributed aggregation pass (the same candidates as CSV inference:
    int, bigint, double, date, boolean, else string)."""
    columns = columns if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = []
    for i, name in enumerate(columns):
        c = F.col(f"`{name}`")
        for t in _INFER_ORDER:
            aggs.append(F.count_if(c.isNotNull() & _castable(c, t).isNull()).alias(f"{i}_{t}"))
    if not aggs:
        return {}
    misses = df.agg(*aggs).first().asDict()
    out = {}
    for i, name in enumerate(columns):
        out[name] = next((t for t in _INFER_ORDER if misses[f"{i}_{t}"] == 0), "string")
    return out


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to the given type names (values that do not fit become NULL)."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        t = types.get(f.name)
        if t and t != "string":
            c = _castable(c, t)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def select_columns_by_name(df: DataFrame, forbidden: str = '"') -> DataFrame:
    """Drop every column whose *name* contains ``forbidden``."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns if forbidden not in c])
