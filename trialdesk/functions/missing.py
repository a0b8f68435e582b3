"""Missing-value predicate used by the null profile."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialdesk.functions._util import as_col

# Text that reads as floating-point NaN: any letter case, white space around it.
NAN_TEXT_PATTERN = r"^\s*(?i:nan)\s*$"


def is_missing(col, data_type: T.DataType | None = None) -> Column:
    """True for NULL, and for values that read as floating-point NaN.

    Strings count as NaN when they parse as one (``NaN`` in any case, white
    space around it ignored); ``''`` and other text are not missing.  Columns
    of other non-floating types can only be NULL.
    """
    c = as_col(col)
    if data_type is None or isinstance(data_type, T.StringType):
        # A pattern test instead of a cast to double: parsing every cell as a
        # number is far slower, and only the NaN spelling matters here.
        return c.isNull() | c.rlike(NAN_TEXT_PATTERN)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()
