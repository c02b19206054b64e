"""Lenient date parsing.

Raw booking dates come in several spellings. Each spelling is described by a whole-value
regular expression and the way its parts are read; impossible dates such as 2025-02-30 give
null. No time zone is ever applied: the result is a ``timestamp_ntz``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyload.functions.text import strip_text

# Earliest and latest calendar day a parsed moment may fall on (the range of a
# nanosecond-precision 64-bit timestamp); days outside become null.
MIN_DAY = dt.date(1677, 9, 22)
MAX_DAY = dt.date(2262, 4, 11)


@dataclass(frozen=True)
class DatePattern:
    """One accepted spelling: its name, a whole-value regex and how to take its parts.

    ``layout`` is either ``"iso"`` (yyyy-MM-dd, then an optional HH:mm:ss with an optional
    fraction, which a plain cast reads) or a pair ``("/", order)`` for slash-separated
    day, month and year whose ``order`` gives the position of year, month and day.
    Once the regex has matched, those parts are cut with split, which is much cheaper than
    extracting regex groups.
    """

    name: str
    regex: str
    layout: object

    def matches(self, s: Column) -> Column:
        return s.rlike(self.regex)

    def build(self, s: Column) -> Column:
        """The moment the value spells, assuming it matched; null when impossible."""
        if self.layout == "iso":
            return s.try_cast("timestamp_ntz")
        parts = F.split(s, "/")
        year, month, day = (parts.getItem(at).try_cast("int") for at in self.layout[1])
        return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"))


# The accepted spellings, tried in this order; the first that reads the whole value wins.
DATE_PATTERNS: tuple[DatePattern, ...] = (
    DatePattern(
        "yyyy-MM-dd HH:mm:ss[.f]",
        r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,6})?$",
        "iso",
    ),
    DatePattern("yyyy-MM-ddTHH:mm:ss", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]$", "iso"),
    DatePattern("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "iso"),
    DatePattern("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", ("/", (2, 0, 1))),
    DatePattern("yyyy/M/d", r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", ("/", (0, 1, 2))),
)

# Day-first spelling, used only when guessing one spelling for a whole column.
DAY_FIRST_PATTERN = DatePattern("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", ("/", (2, 1, 0)))


def bound_moment(moment: Column) -> Column:
    """Null for moments whose day lies outside 1677-09-22..2262-04-11.

    Apply it to an already computed column (an earlier projection) so the moment is not
    rebuilt for each comparison.
    """
    return F.when(_in_range(moment), moment)


def _in_range(moment: Column) -> Column:
    day = moment.cast("date")
    return day.between(F.lit(MIN_DAY), F.lit(MAX_DAY))


def parse_timestamp(
    col: Column | str,
    patterns: tuple[DatePattern, ...] = DATE_PATTERNS,
    bounded: bool = True,
    strip: bool = True,
) -> Column:
    """Read text as a ``timestamp_ntz`` using the first pattern that matches the whole value.

    A missing time means midnight. Values that fit no pattern, impossible dates and (when
    ``bounded``) moments whose day lies outside 1677-09-22..2262-04-11 give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = strip_text(c) if strip else c
    result = None
    for pattern in patterns:
        result = (F.when if result is None else result.when)(pattern.matches(s), pattern.build(s))
    moment = result if result is not None else F.lit(None).cast("timestamp_ntz")
    if bounded:
        moment = F.when(_in_range(moment), moment)
    return moment


def parse_with_pattern(col: Column | str, pattern_name: Column, bounded: bool = True, strip: bool = True) -> Column:
    """Read text with one pattern chosen per row by name (null name gives null).

    Used for the inferred mode, where one pattern guessed from the first value is applied
    to the whole column.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = strip_text(c) if strip else c
    result = None
    for pattern in (*DATE_PATTERNS, DAY_FIRST_PATTERN):
        built = F.when(pattern.matches(s), pattern.build(s))
        result = (F.when if result is None else result.when)(pattern_name == F.lit(pattern.name), built)
    moment = result
    if bounded:
        moment = F.when(_in_range(moment), moment)
    return moment


def first_fitting_pattern(col: Column | str) -> Column:
    """Name of the first pattern (day-first last) that reads the value as a real date."""
    c = F.col(col) if isinstance(col, str) else col
    s = strip_text(c)
    result = None
    for pattern in (*DATE_PATTERNS, DAY_FIRST_PATTERN):
        ok = pattern.matches(s) & pattern.build(s).isNotNull()
        result = (F.when if result is None else result.when)(ok, F.lit(pattern.name))
    return result


def date_outcome(col: Column | str) -> Column:
    """Which spelling a raw date matched: a pattern name, 'out_of_range', 'null' or 'unparsed'."""
    c = F.col(col) if isinstance(col, str) else col
    s = strip_text(c)
    unbounded = parse_timestamp(s, bounded=False, strip=False)
    result = None
    for pattern in DATE_PATTERNS:
        good = pattern.matches(s) & _in_range(pattern.build(s))
        result = (F.when if result is None else result.when)(good, F.lit(pattern.name))
    return (
        result.when(unbounded.isNotNull(), F.lit("out_of_range"))
        .when(c.isNull(), F.lit("null"))
        .otherwise(F.lit("unparsed"))
    )


def to_calendar_date(col: Column | str) -> Column:
    """The calendar day of a ``timestamp_ntz`` (time of day dropped, no zone shift)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("date")


def to_day_text(col: Column | str) -> Column:
    """A day as ``yyyy-MM-dd`` text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c.cast("date"), "yyyy-MM-dd")
