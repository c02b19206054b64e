"""Loading the clean tables into a relational database in one transaction.

Executors write the new rows to staging tables in parallel (``batchsize`` rows per
insert); the driver then runs one transaction that deletes the old rows, child table
first, and inserts from staging, parent table first. A constraint violation rolls the
whole transaction back, so the targets keep their old rows. The transaction runs over
JDBC through the JVM of a classic Spark session.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidyload.sinks.store import quote


def write_staging(df: DataFrame, url: str, table: str, properties: Mapping[str, str], batch_size: int = 10000) -> None:
    df.write.mode("overwrite").option("batchsize", str(batch_size)).jdbc(url, table, properties=dict(properties))


def swap_in_transaction(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    order: Sequence[tuple[str, str]],
    schema: str | None = None,
) -> None:
    """Replace each target's rows with its staging table's rows in one transaction.

    ``order`` lists (target, staging) pairs parent first; deletes run in reverse order.
    """
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    prefix = f"{quote(schema)}." if schema else ""
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for target, _ in reversed(order):
            stmt.executeUpdate(f"DELETE FROM {prefix}{quote(target)}")
        for target, staging in order:
            stmt.executeUpdate(f"INSERT INTO {prefix}{quote(target)} SELECT * FROM {prefix}{quote(staging)}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def jdbc_load(
    spark: SparkSession,
    tables: Sequence[tuple[str, DataFrame]],
    url: str,
    properties: Mapping[str, str],
    schema: str | None = None,
    batch_size: int = 10000,
) -> None:
    """Load (table name, rows) pairs, parent first, replacing each table's rows atomically.

    The targets must exist with their keys and checks; the database enforces them.
    """
    prefix = f"{schema}." if schema else ""
    order = []
    for name, df in tables:
        staging = f"staging_{name}"
        write_staging(df, url, f"{prefix}{staging}", properties, batch_size)
        order.append((name, staging))
    swap_in_transaction(spark, url, properties, order, schema)
