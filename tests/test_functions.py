"""Column expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidyload.functions import (
    WHITESPACE,
    coerce_integer,
    date_outcome,
    map_vocabulary,
    parse_timestamp,
    strip_text,
)


def py_integer(text):
    """A signed decimal, exponent allowed, whole and within 64 bits; else None."""
    if text is None:
        return None
    s = text.strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    try:
        d = Decimal(s)
    except InvalidOperation:
        return None
    if d != d.to_integral_value():
        return None
    v = int(d)
    return v if -(2**63) <= v < 2**63 else None


PATTERNS = [
    (r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?", None),
    (r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%dT%H:%M:%S"),
    (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
    (r"[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "%Y/%m/%d"),
]


def py_timestamp(text):
    if text is None:
        return None
    s = text.strip()
    for regex, fmt in PATTERNS:
        if re.fullmatch(regex, s):
            try:
                if fmt is None:
                    base, _, frac = s.partition(".")
                    moment = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
                    moment += dt.timedelta(microseconds=int(frac.ljust(6, "0")) if frac else 0)
                else:
                    moment = dt.datetime.strptime(s, fmt)
            except ValueError:
                return None
            if not dt.date(1677, 9, 22) <= moment.date() <= dt.date(2262, 4, 11):
                return None
            return moment
    return None


# made-up cell texts covering the spellings seen in sheet exports, odd ones included
INTEGER_TEXTS = [
    "34", " 34 ", "34.0", "1e2", "+7", "007", "-5", "abc", "", "nan", "1,000", "34,0", "34d", "34.5",
    "inf", "1e-30", "100e-2", "5.", ".5e1", "9223372036854775807", "9223372036854775808",
    "-9223372036854775808", "12345678901234567", "9007199254740993", " 34\t", "#REF!", "12a", "x",
    "1e18", "1e19", "0.0", "-0", "34.000000000000000000001", None,
]
DATE_TEXTS = [
    "2025-10-21 10:00:00", "2025-10-21 10:00:00.250000", "2025-10-21 10:00:00.5", "2025-10-21T10:00:00",
    "2025-10-21", "10/21/2025", "1/2/2025", "2025/1/2", "2025/10/21", "2025-02-30", "21/10/2025",
    "10/21/25", "2025", "tomorrow", None, "2300-10-24", "2262-04-11 23:59:59", "2262-04-12",
    "1677-09-21", "1677-09-22", "2025-10-21 24:00:00", "2025-10-21 10:00:60", " 2025-10-21　",
    "2024-02-29", "2025-13-01", "",
]


def test_strip_removes_every_unicode_space(spark):
    text = f"{WHITESPACE} a b {WHITESPACE}"
    got = spark.createDataFrame([(text,)], "s string").select(strip_text("s")).first()[0]
    assert got == text.strip() == "a b"


def test_strip_looks_at_both_ends_of_a_value(spark):
    texts = ["", "a", "~", "!", "\x7f", " a", "a\u3000", "\u00a0", "ñ", "a ñ\x85", "ñ a", "\x1fb", "b\x1f", "\x01 a", "\U0001f600 ", None]
    got = spark.createDataFrame([(t,) for t in texts], "s string").select(strip_text("s")).collect()
    assert [r[0] for r in got] == [t if t is None else t.strip() for t in texts]


def test_values_without_outer_spaces_are_not_searched_for_them(spark):
    plan = spark.range(1).select(F.col("id").cast("string").alias("s")).select(strip_text("s"))
    assert "CASE WHEN" in plan._jdf.queryExecution().optimizedPlan().toString()


def test_status_is_lowercased_once_per_status(spark):
    plan = spark.createDataFrame([("x",)], "s string").select(map_vocabulary("s", strip=False).alias("status"))
    assert plan._jdf.queryExecution().analyzed().toString().count("lower(") == 2


def test_coerce_integer_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in INTEGER_TEXTS], "s string")
    got = [r[1] for r in df.select("s", coerce_integer("s")).collect()]
    assert got == [py_integer(t) for t in INTEGER_TEXTS]


def test_coerce_integer_error_mode_fails_on_fraction(spark):
    df = spark.createDataFrame([("34.5",)], "s string")
    with pytest.raises(Exception, match="not a whole number"):
        df.select(coerce_integer("s", on_lossy="error")).collect()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.integers(-(2**64), 2**64).map(str), st.text(alphabet="0123456789.eE+- ,x", max_size=12)), min_size=1, max_size=30))
def test_coerce_integer_property(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(coerce_integer("s")).collect()]
    assert got == [py_integer(t) for t in texts]


def test_parse_timestamp_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in DATE_TEXTS], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [py_timestamp(t) for t in DATE_TEXTS]


def test_date_outcomes(spark):
    df = spark.createDataFrame([(t,) for t in ["2025-10-21", "2300-10-24", None, "2025-02-30", "10/21/2025"]], "s string")
    got = [r[0] for r in df.select(date_outcome("s")).collect()]
    assert got == ["yyyy-MM-dd", "out_of_range", "null", "unparsed", "M/d/yyyy"]


def test_status_vocabulary(spark):
    raw = ["Confirmed", " CONFIRMADO\t", "confirmada", "Cancelled\n", "canceled", "cancelado", "cancelada",
           "pending", "confirmed.", "", None, " confirmed ", "no-show"]
    df = spark.createDataFrame([(t,) for t in raw], "s string")
    got = [r[0] for r in df.select(map_vocabulary("s")).collect()]
    assert got == ["confirmed", "confirmed", "confirmed", "cancelled", "cancelled", None, None,
                   None, None, None, None, "confirmed", None]


def test_vocabulary_is_a_parameter(spark):
    df = spark.createDataFrame([("Cancelado",)], "s string")
    got = df.select(map_vocabulary("s", {"cancelado": "cancelled"})).first()[0]
    assert got == "cancelled"
