"""Date helpers for the registry's partial, loosely written dates.

The export writes dates as ``yyyy-MM-dd``, ``yyyy-MM`` or ``yyyy`` and has
invalid ones mixed in (``2023-13``, ``2023-02-30``).  ``date_of_text`` gives
the calendar date of such a text or NULL, never an error, whatever the ANSI
setting.  ``date_text_parts`` keeps the older text-token reading, where the
year and month are whatever lies between the dashes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialdesk.functions._util import as_col

# Four-digit year, then an optional one- or two-digit month and day.
DATE_TEXT_PATTERN = r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?$"

# English month names and their three-letter abbreviations, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
MONTH_ABBRS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def strip_space(col) -> Column:
    """The text with white space trimmed from both ends."""
    return F.regexp_replace(as_col(col), r"^\s+|\s+$", "")


def date_of_text(col) -> Column:
    """DATE of ``yyyy``, ``yyyy-M[M]`` or ``yyyy-M[M]-d[d]`` (a missing month
    or day is 1) after trimming white space; NULL for anything else, for
    impossible days and for NULL."""
    text = strip_space(col)
    return F.when(text.rlike(DATE_TEXT_PATTERN), text.try_cast("date"))


def date_parts(col) -> tuple[Column, Column]:
    """Integer (year, month) of ``date_of_text``; both NULL without a date."""
    d = date_of_text(col)
    return F.year(d), F.month(d)


def date_text_parts(col) -> tuple[Column, Column]:
    """Unvalidated (year, month) text tokens: the text before the first ``-``
    (the whole text if none) and the text between the first and second ``-``
    (NULL if there is no ``-``)."""
    parts = F.split(as_col(col), "-", -1)
    return F.get(parts, 0), F.get(parts, 1)


def month_full_name(month) -> Column:
    """``January`` .. ``December`` for 1..12, ``Unknown`` otherwise."""
    m = as_col(month).cast("int")
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.coalesce(F.when(m.between(1, 12), F.get(names, m - 1)), F.lit("Unknown"))


def month_abbreviation_of_number(month) -> Column:
    """``Jan`` .. ``Dec`` for 1..12, NULL otherwise."""
    m = as_col(month).cast("int")
    abbrs = F.array(*[F.lit(a) for a in MONTH_ABBRS])
    return F.when(m.between(1, 12), F.get(abbrs, m - 1))


def month_abbreviation(token) -> Column:
    """``Jan`` .. ``Dec`` for the two-digit text tokens ``01`` .. ``12``;
    NULL for every other text (``5``, ``13``, ``''``)."""
    pairs = []
    for i, abbr in enumerate(MONTH_ABBRS, start=1):
        pairs += [F.lit(f"{i:02d}"), F.lit(abbr)]
    return F.try_element_at(F.create_map(*pairs), as_col(token))
