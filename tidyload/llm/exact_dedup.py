"""Exact deduplication over a stream of digests with a lasting, disk-backed index.

The index is the keyed state of a Structured Streaming aggregation in RocksDB: per digest
of a normalised text, the smallest document id, where that document lies, and how many
documents have the text. State never expires, so running again with the same checkpoint
folder adds new documents to the old index. A digest hit is only a suspicion: the texts of
every group are compared in full, and a group that holds different texts is split.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyload.llm.joins import join_counted, without_rows
from tidyload.sinks.folders import Workspace

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # an open store holds memory and disk on its executor; close each when its part is done
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def normalised(text: Column) -> Column:
    """A text with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def update_index(digests: DataFrame, checkpoint: str) -> DataFrame:
    """Feed a streaming (digest, doc_id, locator) table to the index; return the index.

    One row per digest ever seen: digest, keep_id, locator (of keep_id) and group_size.
    """
    spark = digests.sparkSession
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        groups = digests.groupBy("digest").agg(
            F.min(F.struct("doc_id", "locator")).alias("kept"), F.count(F.lit(1)).alias("group_size")
        )
        query = (
            groups.writeStream.format("noop").outputMode("update")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    state = spark.read.format("statestore").load(checkpoint)
    kept, size = (F.col("value")[f.name] for f in state.schema["value"].dataType.fields)
    return state.select(
        F.col("key.digest").alias("digest"), kept["doc_id"].alias("keep_id"), kept["locator"].alias("locator"),
        size.alias("group_size"),
    )


def _located(docs: DataFrame, work: Workspace) -> DataFrame:
    """doc_id, text and the file that holds them. A table joined from several is written
    first, so that each of its rows has such a file."""
    columns = ["doc_id", "text", F.input_file_name().alias("locator")]
    try:
        return docs.select(columns)
    except AnalysisException as error:
        if error.getCondition() != "MULTI_SOURCES_UNSUPPORTED_FOR_EXPRESSION":
            raise
    return work.write(docs.select("doc_id", "text"), "joined").select(columns)


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Of documents whose normalised texts are equal, the one with the smallest id stays.
    Null texts count as empty and so form one group with empty ones. Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "exact-dedup")
    # a text is replaced by its digest before anything is shuffled
    docs = _located(docs, work)
    digests = work.write(docs.select("doc_id", F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"), "locator"), "digests")
    arriving = docs.sparkSession.readStream.schema(digests.schema).option("maxBytesPerTrigger", 64 << 30).parquet(work.path("digests"))
    index = work.write(update_index(arriving, work.path("index")), "groups")
    decided = digests.drop("locator").join(index.drop("locator"), "digest")
    suspects = work.write(decided.where(F.col("group_size") > 1).select("doc_id", "keep_id"), "suspects")
    texts = work.write(
        join_counted(docs.select("doc_id", "text"), suspects, "doc_id").withColumn("text", normalised(F.col("text"))), "suspect-texts"
    )
    kept = texts.where(F.col("doc_id") == F.col("keep_id")).select("keep_id", F.col("text").alias("kept_text"))
    differing = work.write(
        texts.where(F.col("doc_id") != F.col("keep_id")).join(kept, "keep_id").where(F.col("text") != F.col("kept_text"))
        .select("keep_id", "doc_id", "text"),
        "differing",
    )
    work.drop("suspects", "suspect-texts")
    if not differing.isEmpty():
        decided = _split_collisions(decided, differing)
    return decided.select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _split_collisions(decided: DataFrame, differing: DataFrame) -> DataFrame:
    """Regroup documents that share a digest with a kept document but not its text."""
    groups = differing.groupBy("keep_id", "text").agg(F.min("doc_id").alias("own"), F.count(F.lit(1)).alias("own_size"))
    moved = differing.join(groups, ["keep_id", "text"]).select("doc_id", "own", "own_size")
    left = differing.groupBy("keep_id").agg(F.count(F.lit(1)).alias("gone"))
    return decided.join(moved, "doc_id", "left").join(left, "keep_id", "left").select(
        "doc_id", "digest", F.coalesce("own", "keep_id").alias("keep_id"),
        F.coalesce("own_size", F.col("group_size") - F.coalesce("gone", F.lit(0))).alias("group_size"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose text an earlier document (by id) has."""
    return without_rows(docs, exact_groups(docs).where(~F.col("kept")), "doc_id")
