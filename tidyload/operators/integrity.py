"""Key sets, dimension repair and constraint checks.

Each check returns its violations as a DataFrame (empty when the check passes) so that a
publish step can refuse to run, and so that the offending rows can be inspected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyload.functions.numbers import fits_int32


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-null values of one key column."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "rows") -> DataFrame:
    """Key values that occur on two or more rows, with how often."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def missing_keys(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Distinct non-null keys used by ``fact`` that ``dim`` lacks.

    Both sides are reduced to distinct keys first (partial aggregation on the map side),
    so a key that holds a large share of the fact rows costs one row per map task.
    """
    return distinct_keys(fact, key).join(distinct_keys(dim, key), key, "left_anti")


def add_placeholder_members(
    dim: DataFrame, fact: DataFrame, key: str, defaults: Mapping[str, object]
) -> DataFrame:
    """Add one row per key that ``fact`` uses and ``dim`` lacks, filled with ``defaults``."""
    missing = missing_keys(fact, dim, key).select(F.col(key).cast(dim.schema[key].dataType).alias(key))
    filled = missing.withColumns({c: F.lit(v).cast(dim.schema[c].dataType) for c, v in defaults.items()})
    return dim.unionByName(filled, allowMissingColumns=True)


def append_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union-all aligned by column name; a column one side lacks is null there."""
    return left.unionByName(right, allowMissingColumns=True)


def check_primary_key(df: DataFrame, keys: Sequence[str], count_col: str = "rows") -> DataFrame:
    """Key values that are null or occur more than once, with their row counts."""
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    return counted.where((F.col(count_col) > 1) | any_null)


def any_null(cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return cond if cond is not None else F.lit(False)


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a null in any of ``cols``."""
    return df.where(any_null(cols))


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows with a non-null key that the parent does not contain."""
    return child.where(F.col(key).isNotNull()).join(distinct_keys(parent, key), key, "left_anti")


def check_allowed_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows whose non-null value is not exactly one of ``values``; nulls are left to not-null."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def check_type_range(df: DataFrame, col: str, dtype: str = "int") -> DataFrame:
    """Rows whose non-null integer value does not fit ``dtype``."""
    if dtype != "int":
        return df.where(F.col(col).isNotNull() & F.col(col).try_cast(dtype).isNull())
    return df.where(F.col(col).isNotNull() & ~fits_int32(col))


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Number of rows whose key is null or repeated, as one row holding ``violations``."""
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return grouped.agg(
        F.coalesce(F.sum(F.when((F.col("n") > 1) | F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("violations")
    )
