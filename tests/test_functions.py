"""Scalar column helpers on small literal inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from trialdesk.functions import (
    date_of_text,
    date_parts,
    date_text_parts,
    is_missing,
    literal_replace,
    month_abbreviation,
    month_abbreviation_of_number,
    month_full_name,
    trim_chars,
)
from trialdesk.functions.names import normalize_name


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_date_parts_validated_and_text(spark):
    values = ["2023-05-17", "2023-05", "2023-5", "2023", "2023-13", "2023-02-30", "", " 2023-05 ",
              "2023-05-17T10:00", "12023-01-01", None]
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    y, m = date_parts(F.col("v"))
    ty, tm = date_text_parts(F.col("v"))
    got = [tuple(r) for r in df.select(y, m, ty, tm).collect()]
    assert got == [
        (2023, 5, "2023", "05"), (2023, 5, "2023", "05"), (2023, 5, "2023", "5"), (2023, 1, "2023", None),
        (None, None, "2023", "13"), (None, None, "2023", "02"), (None, None, "", None),
        (2023, 5, " 2023", "05 "), (None, None, "2023", "05"), (None, None, "12023", "01"),
        (None, None, None, None)]


def test_date_of_text_does_not_raise_under_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        assert one_col(spark, ["2023-13", "x", "2023-02-30"], date_of_text) == [None, None, None]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_is_missing(spark):
    assert one_col(spark, [None, "NaN", "nan", " NAN ", "abc", "", "0"], is_missing) == [
        True, True, True, True, False, False, False]


def test_literal_replace_and_trim(spark):
    assert one_col(spark, ["a,,b,,,c"], lambda c: literal_replace(c, ",,")) == ["ab,c"]
    assert one_col(spark, ['",a,",,', ',"",'], lambda c: trim_chars(c, '",')) == ["a", ""]


def test_month_labels(spark):
    df = spark.createDataFrame([(m,) for m in [1, 9, 12, 0, 13, None]], "m INT")
    got = [tuple(r) for r in df.select(month_full_name("m"), month_abbreviation_of_number("m")).collect()]
    assert got == [("January", "Jan"), ("September", "Sep"), ("December", "Dec"),
                   ("Unknown", None), ("Unknown", None), ("Unknown", None)]
    assert one_col(spark, ["01", "12", "1", "13", ""], month_abbreviation) == ["Jan", "Dec", None, None, None]


def test_normalize_name():
    assert normalize_name("  Veltrana  Pharmaceuticals ") == "veltrana pharmaceuticals"
    assert normalize_name("ＡＣＭＥ") == "acme"
    assert normalize_name(None) is None
