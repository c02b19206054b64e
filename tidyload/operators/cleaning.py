"""Row and column clean-up steps for raw sheet rows.

Every step is a plain DataFrame-to-DataFrame function that adds no Spark job of its own.
Raw sheets carry their source order explicitly in ``_src_file`` and ``_src_row``; the
deduplication steps use it so that the surviving row never depends on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from tidyload.functions.text import strip_text

SOURCE_ORDER = ("_src_file", "_src_row")


def normalize_name(name: str) -> str:
    """Normalised column name: outer white space stripped, lowercased, each space made '_'.

    Runs of spaces are not collapsed and punctuation stays ('A  B' gives 'a__b').
    """
    return name.strip().lower().replace(" ", "_")


def normalize_name_col(col: Column | str) -> Column:
    """The same naming rule as a column expression, for header tables."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(F.lower(strip_text(c)), F.lit(" "), F.lit("_"))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalize_name`; two columns with one name is an error."""
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {original!r} both normalise to {name!r}")
        seen[name] = original
    return df.toDF(*names)


def drop_header_rows_exact(df: DataFrame, col: str, token: str) -> DataFrame:
    """Drop rows whose value, lowercased but not stripped, equals ``token``; nulls stay."""
    if col not in df.columns:
        return df
    return df.where(~F.lower(F.col(col)).eqNullSafe(F.lit(token)))


def is_header_containing(col: str, token: str) -> Column:
    """True when the lowercased value contains ``token``; false (not null) for null values."""
    return F.coalesce(F.lower(F.col(col)).contains(F.lit(token)), F.lit(False))


def drop_header_rows_containing(df: DataFrame, col: str, token: str) -> DataFrame:
    """Drop rows whose lowercased value contains ``token``; nulls stay."""
    if col not in df.columns:
        return df
    return df.where(~is_header_containing(col, token))


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column; empty text counts as present."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"required columns absent: {missing}")
    return df.dropna(subset=list(required))


def conform_schema(df: DataFrame, schema: StructType | Mapping[str, Column]) -> DataFrame:
    """Keep only the target columns, in order, with their final types.

    ``schema`` is a ``StructType`` (plain casts) or a mapping from target name to an
    expression that computes it.
    """
    if isinstance(schema, StructType):
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"columns absent: {missing}")
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df.select(*[expr.alias(name) for name, expr in schema.items()])


def trim_columns(df: DataFrame, cols: Iterable[str], null_as: str | None = None) -> DataFrame:
    """Strip outer white space from the given columns (skipping absent ones).

    Values are turned into text first; ``null_as`` replaces nulls when given.
    """
    present = [c for c in cols if c in df.columns]
    replaced: dict[str, Column] = {}
    for c in present:
        value = strip_text(F.col(c).cast("string"))
        if null_as is not None:
            value = F.coalesce(value, F.lit(null_as))
        replaced[c] = value
    return df.withColumns(replaced) if replaced else df


def trim_all_strings(df: DataFrame, exclude: Iterable[str] = ("_src_file",)) -> DataFrame:
    """Strip outer white space from every text column except ``exclude``; nulls stay."""
    skip = set(exclude)
    return df.select(
        *[
            strip_text(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType) and f.name not in skip
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


FENCE = "_fence"


def fence(df: DataFrame) -> DataFrame:
    """Mark a projection of expensive computed columns (parsers) as a filter boundary.

    Catalyst pushes a filter below any projection of deterministic expressions by
    substituting the expressions into the condition. Over a parser that copies the whole
    parse into the filter and evaluates it twice, and the generated method can grow past
    the compiler limit and fall back to interpretation. The partition id added here is
    non-deterministic, so a filter that refers to it (see :func:`where_fenced`) stays above
    the projection and reads the computed columns instead.
    """
    return df.withColumn(FENCE, F.spark_partition_id())


def where_fenced(df: DataFrame, condition: Column) -> DataFrame:
    """Filter a fenced frame without moving the filter below the fence, then drop it."""
    return df.where(condition & (F.col(FENCE) >= 0)).drop(FENCE)


def rank_within(keys: Sequence[str], order: Sequence[Column | str]) -> Column:
    """Row number within each key group, in the given order (1 = survivor)."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep one whole row per key: the first in ``order``.

    Spark plans this as a shuffle on the key with a per-partition top-1 limit before and
    after the exchange, so at most one candidate per key and map task crosses the network.
    """
    return df.withColumn("_rank", rank_within(keys, order)).where("_rank = 1").drop("_rank")


def dedup_keep_first(df: DataFrame, keys: Sequence[str], source_order: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """Keep the first row per key in source order."""
    return keep_first(df, keys, list(source_order))


def dedup_keep_earliest(
    df: DataFrame, keys: Sequence[str], time_col: str, source_order: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Keep the row with the earliest ``time_col`` per key; source order breaks ties."""
    return keep_first(df, keys, [time_col, *source_order])


def cast_all(df: DataFrame, dtype: DataType | str) -> DataFrame:
    """Cast every column to one type (used to present sheets as text)."""
    return df.select(*[F.col(c).cast(dtype).alias(c) for c in df.columns])
