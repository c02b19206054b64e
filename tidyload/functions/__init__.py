"""Column expressions used by the cleaning jobs. All run JVM-side inside whole-stage codegen."""

from tidyload.functions.dates import (
    DATE_PATTERNS,
    DAY_FIRST_PATTERN,
    date_outcome,
    parse_timestamp,
    parse_with_pattern,
    to_calendar_date,
    to_day_text,
)
from tidyload.functions.numbers import coerce_integer, fits_int32, to_int32
from tidyload.functions.text import WHITESPACE, strip_text
from tidyload.functions.vocabulary import STATUS_VOCABULARY, map_vocabulary

__all__ = [
    "DATE_PATTERNS",
    "DAY_FIRST_PATTERN",
    "STATUS_VOCABULARY",
    "WHITESPACE",
    "coerce_integer",
    "date_outcome",
    "fits_int32",
    "map_vocabulary",
    "parse_timestamp",
    "parse_with_pattern",
    "strip_text",
    "to_calendar_date",
    "to_day_text",
    "to_int32",
]
