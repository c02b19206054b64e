"""Where jobs put the files they create."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared working folder: the session's checkpoint directory.

    Set it with ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``) to a
    location every executor can reach.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir to a location all executors can reach")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of one job under the shared folder."""
    return f"{shared_folder(spark)}/tidyload/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under a new run folder and read it back.

    Used where several readers must see the very same rows (for example row tags that
    depend on the order an upstream shuffle delivers rows in). Unlike a reliable RDD
    checkpoint, the input is computed once, and readers get column pruning.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Workspace:
    """Parquet tables that one run of a job writes between its steps.

    Writing a step once and reading it back cuts the lineage, so an executor lost later
    costs one read of the shared folder instead of the whole job, and every reader sees
    the same rows. ``drop`` removes a table that no later step reads; tables that the
    job's lazy result still reads stay in the shared folder.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = run_folder(spark, label)
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = (), codec: str = "zstd") -> DataFrame:
        """Write ``df`` as the table ``name`` (once per name) and return it as read back."""
        writer = df.write.option("compression", codec)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Remove tables that this workspace wrote."""
        for name in names:
            if name in self._written:
                target = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
                target.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)
                self._written.discard(name)
