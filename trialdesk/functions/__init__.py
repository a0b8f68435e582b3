"""Column-level helpers: every function takes and returns Spark Columns."""

from trialdesk.functions.text import (
    array_pad,
    literal_replace,
    regex_remove,
    split_string,
    trim_chars,
)
from trialdesk.functions.dates import (
    date_of_text,
    date_parts,
    date_text_parts,
    month_abbreviation,
    month_abbreviation_of_number,
    month_full_name,
)
from trialdesk.functions.missing import is_missing

__all__ = [
    "array_pad",
    "literal_replace",
    "regex_remove",
    "split_string",
    "trim_chars",
    "date_of_text",
    "date_parts",
    "date_text_parts",
    "month_abbreviation",
    "month_abbreviation_of_number",
    "month_full_name",
    "is_missing",
]
