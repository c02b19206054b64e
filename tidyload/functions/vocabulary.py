"""Mapping of free-text status spellings onto the allowed statuses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyload.functions.text import strip_text

# Known spellings (already lowercased and stripped) and the status each stands for.
# Anything else, including 'cancelado', 'pending' and 'confirmed.', is unknown.
STATUS_VOCABULARY: Mapping[str, str] = {
    "confirmed": "confirmed",
    "confirmado": "confirmed",
    "confirmada": "confirmed",
    "cancelled": "cancelled",
    "canceled": "cancelled",
}


def map_vocabulary(col: Column | str, mapping: Mapping[str, str] | None = None, strip: bool = True) -> Column:
    """Lowercase and strip a value, then look it up; unknown values and nulls give null.

    The lookup compiles to a CASE expression with one branch per status, so it stays inside
    generated code and a value is lowercased once per status, not once per spelling.
    """
    c = F.col(col) if isinstance(col, str) else col
    mapping = STATUS_VOCABULARY if mapping is None else mapping
    key = F.lower(strip_text(c) if strip else c)
    spellings: dict[str, list[str]] = {}
    for raw, canonical in mapping.items():
        spellings.setdefault(canonical, []).append(raw)
    result = None
    for canonical, known in spellings.items():
        result = (F.when if result is None else result.when)(key.isin(known), F.lit(canonical))
    return F.lit(None).cast("string") if result is None else result
