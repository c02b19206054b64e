"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Unicode-aware strip() treats as white space: tab, line breaks,
# the ASCII separators 0x1c-0x1f, space, NEL, no-break space and the Unicode spaces.
# Spark's trim() removes only the ASCII space, so the set is passed to btrim explicitly.
WHITESPACE = "".join(chr(code) for code in range(0x110000) if chr(code).isspace())


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing white space (the full Unicode set); inner spaces stay.

    Most values begin and end with a printable ASCII character and are kept as they are:
    comparing two characters takes much less time than a search for the whole set.
    """
    c = F.col(col) if isinstance(col, str) else col
    last = F.substring(c, -1, 1)
    clean = (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(clean, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))
