"""Matching key for organisation names written in more than one way."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialdesk.functions._util import as_col


def normalize_name(text: str | None) -> str | None:
    """Unicode NFKC form, case-folded, white space trimmed and inner runs of
    white space made one space."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


@F.pandas_udf(T.StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(normalize_name, na_action="ignore")


def name_key(col) -> Column:
    """Column form of ``normalize_name`` (Arrow-batched).  Spark has no NFKC
    function, so this is a small Python step: apply it after aggregating to
    distinct names, not per study row."""
    return _name_key(as_col(col))
