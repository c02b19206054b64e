"""A stored table partitioned by one column, of which a refresh replaces only what changed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyload.sinks.folders import Workspace
from tidyload.sinks.store import TableStore, ValidationError, quote

_OVERWRITE = "spark.sql.sources.partitionOverwriteMode"
#: partitions dropped by one statement
DROPPED_AT_ONCE = 500


def ensure_partitioned(store: TableStore, table: str, schema: StructType, by: str) -> None:
    """Create ``table``, partitioned by the column ``by``, if it is absent."""
    store.ensure_tables({})
    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    store.spark.sql(f"CREATE TABLE IF NOT EXISTS {store.qualified(table)} ({columns}) USING parquet PARTITIONED BY ({quote(by)})")


def _fingerprints(rows: DataFrame, by: str, side: str) -> DataFrame:
    """Per partition the number of its rows and two sums over row hashes, which do not depend
    on the order of the rows but on how often each occurs."""
    columns = sorted(rows.columns)
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)"))
    return rows.groupBy(by).agg(F.count(F.lit(1)).alias(f"{side}_rows"), F.struct(total(1), total(2)).alias(side))


def partition_changes(old: DataFrame, new: DataFrame, by: str) -> DataFrame:
    """One row per partition of either table: ``by``, change and rows (in ``new``).

    change is added, removed, rewritten or unchanged; partitions are compared as multisets of
    rows. Both tables are reduced to one row per partition before anything is shuffled.
    """
    found = _fingerprints(old, by, "old").join(_fingerprints(new, by, "new"), by, "full")
    same = (F.col("old_rows") == F.col("new_rows")) & (F.col("old") == F.col("new"))
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(same, "unchanged").otherwise("rewritten")
    )
    return found.select(by, change.alias("change"), F.coalesce("new_rows", F.lit(0)).cast("long").alias("rows"))


def refresh_partitions(
    store: TableStore, table: str, new: DataFrame, by: str, validate: Callable[[DataFrame], dict[str, int]]
) -> DataFrame:
    """Make ``table`` hold exactly ``new``, touching only partitions whose rows differ.

    ``validate`` gets the new rows and returns the failed checks; with any, the table stays as
    it is. Files of unchanged partitions are not written, partitions without new rows are
    dropped. A run that stops half-way is completed by the next one. Returns
    :func:`partition_changes` against the table before the refresh.
    """
    spark = store.spark
    work = Workspace(spark, "partition-refresh")
    schema = store.read(table).schema
    new = work.write(new.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]), "new")
    if failures := validate(new):
        raise ValidationError(f"refusing to publish: {failures}")
    report = work.write(partition_changes(store.read(table), new, by), "report")
    changed = report.where(F.col("change").isin("added", "rewritten")).select(by)
    if not changed.isEmpty():
        before = spark.conf.get(_OVERWRITE)
        spark.conf.set(_OVERWRITE, "dynamic")
        try:
            # rebalanced: a large partition is written by several tasks, small ones share a task
            new.join(changed, by, "left_semi").select(*schema.names).hint("rebalance", by).write.insertInto(store.qualified(table), overwrite=True)
        finally:
            spark.conf.set(_OVERWRITE, before)
    gone = [r[0] for r in report.where("change = 'removed'").select(F.col(by).cast("string")).collect()]  # partition names
    for at in range(0, len(gone), DROPPED_AT_ONCE):
        named = ", ".join(f"PARTITION ({quote(by)} = '{value}')" for value in gone[at : at + DROPPED_AT_ONCE])
        spark.sql(f"ALTER TABLE {store.qualified(table)} DROP IF EXISTS {named}")
    spark.catalog.refreshTable(store.qualified(table))
    work.drop("new")
    return report
