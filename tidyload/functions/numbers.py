"""Lenient integer parsing.

A value is an integer when it reads as a signed decimal number, exponent allowed,
whose value is whole and fits 64 bits: '34', '34.0', '1e2', '+7', '007' and '-5' are
valid; 'abc', '', 'nan', '1,000', '34,0', '34d', '34.5' and 'inf' are not.

The wholeness test is done on the digits themselves, so it is exact for any length of
mantissa or exponent; the value goes through decimal(38,18), never through double, so
ids above 2**53 keep every digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyload.functions.text import strip_text

_NUMBER = r"^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$"


def _is_whole(s: Column) -> Column:
    """True when the (already well-formed) decimal text has no fractional part."""
    int_digits = F.regexp_extract(s, _NUMBER, 2)
    frac_digits = F.regexp_replace(F.regexp_extract(s, _NUMBER, 3), "0+$", "")
    exp_text = F.regexp_extract(s, _NUMBER, 4)
    exponent = F.when(exp_text == "", F.lit(0)).otherwise(exp_text.try_cast("int"))
    mantissa = F.concat(int_digits, frac_digits)
    significant = F.regexp_replace(mantissa, "0+$", "")
    # digits left after the decimal point once the exponent is applied
    scale = F.length(frac_digits) - exponent - (F.length(mantissa) - F.length(significant))
    return (significant == "") | (scale <= 0)


_PLAIN = r"^[+-]?[0-9]{1,18}$"
_SIMPLE = r"^[+-]?[0-9]*\.?[0-9]*([eE][+-]?[0-9]+)?$"
# Texts whose fraction could be rounded away by decimal(38,18): a negative exponent or
# more than 18 fraction digits. Only these take the exact digit-by-digit wholeness test.
_ROUNDING_RISK = r"[eE]-|\.[0-9]{19}"


def coerce_integer(col: Column | str, on_lossy: str = "null", strip: bool = True) -> Column:
    """Parse text as a 64-bit integer; anything else becomes null.

    ``on_lossy="error"`` makes a well-formed number with a fractional part fail the job
    instead of becoming null. Pass ``strip=False`` when the input is already stripped
    (for instance a column computed once in an earlier projection).
    """
    c = F.col(col) if isinstance(col, str) else col
    s = strip_text(c) if strip else c
    if on_lossy not in ("null", "error"):
        raise ValueError(f"on_lossy must be 'null' or 'error', not {on_lossy!r}")
    # Fast path: plain digits that always fit 64 bits need no decimal arithmetic.
    plain = s.rlike(_PLAIN)
    d = F.when(s.rlike(_SIMPLE) & s.rlike("[0-9]"), s.try_cast("decimal(38,18)"))
    # As a higher-order function the rare exact test stays out of the generated code; inlined
    # for each id it makes one method too long for the JVM to compile, and every row slow.
    whole = F.when(s.rlike(_ROUNDING_RISK), F.exists(F.array(s), _is_whole)).otherwise(d == F.floor(d))
    value = d.try_cast("long")
    if on_lossy == "error":
        general = (
            F.when(d.isNotNull() & ~whole, F.raise_error(F.concat(F.lit("not a whole number: "), s)))
            .when(d.isNotNull(), value)
            .cast("long")
        )
    else:
        general = F.when(whole, value)
    return F.when(plain, s.cast("long")).otherwise(general)


def to_int32(col: Column | str) -> Column:
    """Narrow a 64-bit integer column to 32 bits; values that do not fit become null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("int")


def fits_int32(col: Column | str) -> Column:
    """True when a non-null 64-bit integer fits a 32-bit column."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(-(2**31), 2**31 - 1)
