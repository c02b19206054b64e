"""Change sets between a new version of a keyed table and the stored one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_changes(new: DataFrame, old: DataFrame, key: str, compare: Sequence[str]) -> DataFrame:
    """One row per key whose rows differ: 'insert', 'delete' or 'update'.

    Values are compared null-safely (two nulls are equal). Keys equal in both are absent.
    One full outer join on the key; nothing is written.
    """
    n = new.select(F.col(key).cast("long").alias(key), *[F.col(c).alias(f"_n_{c}") for c in compare]).withColumn(
        "_in_new", F.lit(True)
    )
    o = old.select(F.col(key).cast("long").alias(key), *[F.col(c).alias(f"_o_{c}") for c in compare]).withColumn(
        "_in_old", F.lit(True)
    )
    joined = n.join(o, key, "full_outer")
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(f"_n_{c}").eqNullSafe(F.col(f"_o_{c}"))
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("insert"))
        .when(F.col("_in_new").isNull(), F.lit("delete"))
        .when(differs, F.lit("update"))
    )
    return joined.select(key, change.alias("change")).where(F.col("change").isNotNull())
