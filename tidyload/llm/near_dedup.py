"""Near-duplicate documents by bottom-k sketches, confirmed on full shingle sets.

One hash function orders all word shingles; a document's sketch is its k smallest hashes.

1. Documents with the same shingle set form a class; one of each class goes on.
2. Inverted lists of the sketch values give the overlaps. Values in few documents pair these
   documents. Of the values that many documents hold, each pairs its documents with one of
   them, its centre, so that the pairs grow in number with the documents.
3. The k smallest values of both sketches together estimate a pair's similarity: the share
   that both hold. Pairs far below the threshold are dropped, the others are compared by
   their full sets.
4. Pairs around a centre may still be missing. Of a group of documents joined through centres,
   most are in one component by now. The others are compared with a few members of it. For
   those still outside, similar sets must share one of their rarest shingles: these pair the
   documents. Where even the rarest shingles are in many documents, the documents meet in cells
   of bounded size: first by their sketches, then, where the estimate leaves a chance, by their
   full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyload.llm.arrays import SubstringHashes, mix, text_slices, word_bounds
from tidyload.llm.cells import compare, deal_to_cells, meets, stars
from tidyload.llm.components import connected_components
from tidyload.llm.joins import join_counted, without_rows
from tidyload.sinks.folders import Workspace

SKETCH = 32
#: a value in more documents than this joins documents through one of them, not in pairs
SHORT_LIST = 16
RARE_KEYS = 12
COMMON_KEYS = 6
SET_COLUMNS = 4096
#: how far below the threshold an estimate may lie: about five standard errors
MARGIN = 0.36
#: members of a group's largest component that its other documents are compared with first
PIVOTS = 64
#: sets of one block in the comparison of whole groups
SET_BLOCK = 512
#: documents with one of their rarest shingles in common that are compared in pairs
LISTED = 64


def shingle_sets(hashes: SubstringHashes, data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``words``-word shingles.

    Words are runs of anything but ASCII white space. A text with fewer words is one
    shingle; a text without words gives an empty set.
    """
    hashes.load(data)
    starts, ends = word_bounds(data, offsets)
    word = hashes.of(starts, ends)
    weights = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    count = max(0, len(word) - words + 1)
    rolled = np.zeros(count, np.uint64)
    for i, weight in enumerate(weights):
        rolled += word[i : i + count] * weight
    rolled = mix(rolled).view(np.int64)
    first = np.searchsorted(starts, offsets)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            yield np.unique(rolled[a : b - words + 1])
        else:
            yield mix(np.array([(word[a:b] * weights[: b - a]).sum() + np.uint64(b - a)], np.uint64)).view(np.int64)[: b - a]


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, digest of the shingle set (null if empty) and sketch."""
    schema = "doc_id long, n_shingles long, digest binary, sketch array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = SubstringHashes(256, fold_case=True)
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                found = list(shingle_sets(hashes, data, offsets, words))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[rows],
                    "n_shingles": pa.array([len(s) for s in found], pa.int64()),
                    "digest": pa.array([blake2b(s, digest_size=16).digest() if len(s) else None for s in found], pa.binary()),
                    "sketch": pa.array([s[:SKETCH] for s in found], pa.list_(pa.int64())),
                })

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and the whole shingle set as packed 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = SubstringHashes(256, fold_case=True)
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                found = [s.tobytes() for s in shingle_sets(hashes, data, offsets, words)]
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")[rows], "shingles": pa.array(found, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles binary")


def candidate_links(classes: DataFrame, work: Workspace) -> DataFrame:
    """(a, b, central) links that join all documents which may be similar enough; central
    ones lead to the centre b of a common value."""
    values = classes.select("doc_id", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = work.write(values.groupBy("value").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1"), "shared-values")
    held = values.join(shared, "value").groupBy("doc_id", "size").agg(F.array_sort(F.collect_list(F.struct("value", "holders"))).alias("held"))
    common = F.filter("held", lambda v: v["holders"] > SHORT_LIST)
    rare = F.filter("held", lambda v: v["holders"] <= SHORT_LIST)
    keys = work.write(
        held.select(
            "doc_id", F.least(F.lit(RARE_KEYS), F.col("size") - F.size(common)).alias("slots"),
            F.slice(rare["value"], 1, RARE_KEYS).alias("rare"),
            F.when(F.size(common) * 3 >= F.col("size"), F.slice(common["value"], 1, COMMON_KEYS)).alias("common"),
        ),
        "keys",
    )
    a = keys.select(F.col("doc_id").alias("a"), F.col("slots").alias("a_slots"), F.explode("rare").alias("value"))
    b = keys.select(F.col("doc_id").alias("b"), F.col("slots").alias("b_slots"), F.explode("rare").alias("value"))
    overlaps = a.join(b, "value").where("a < b").groupBy("a", "b", "a_slots", "b_slots").agg(F.count(F.lit(1)).alias("overlap"))
    similar = overlaps.where(F.col("overlap") >= 0.3 * F.least("a_slots", "b_slots")).select("a", "b", F.lit(False).alias("central"))
    through = keys.select(F.col("doc_id").alias("a"), F.explode("common").alias("value"))
    centres = work.write(through.groupBy("value").agg(F.min("a").alias("b")), "centres")
    central = through.join(centres, "value").where("a <> b").select("a", "b", F.lit(True).alias("central")).distinct()
    return similar.unionByName(central)


def union_estimate(a: str, b: str) -> Column:
    """The similarity of two sets by their sketches: of the smallest values of the union, as
    many as a sketch has, the share that both sets hold."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(union, a), b)) / F.size(union)


def likely_pairs(links: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The links whose estimate is not far below the threshold; of a document's central ones,
    only the best."""
    sketches = classes.select("doc_id", "sketch")
    of = lambda side: sketches.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"{side}_sketch"))
    estimated = links.join(of("a"), "a").join(of("b"), "b").select("a", "b", "central", union_estimate("a_sketch", "b_sketch").alias("estimate"))
    likely = estimated.where(F.col("estimate") >= percent / 100 - MARGIN)
    best = likely.where("central").groupBy("a").agg(F.max(F.struct("estimate", "b")).alias("best")).select("a", "best.b")
    return likely.where("not central").select("a", "b").unionByName(best).distinct()


def _similar(percent: int):
    """Keeps the pairs of sets that are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(*([np.frombuffer(s.as_buffer(), np.int64) for s in batch.column(side)] for side in ("a_set", "b_set")))
            common = [(len(a) + len(b), len(np.intersect1d(a, b, assume_unique=True))) for a, b in sets]
            linked = pa.array([100 * both >= percent * (total - both) for total, both in common], pa.bool_())
            yield batch.select(["a", "b"]).filter(linked)

    return run


def _with_likely_partners(percent: int):
    """The documents of a cell that the union estimate finds near enough to another one."""

    def run(cell: pa.Table) -> pa.RecordBatch:
        ids = cell.column("doc_id").to_numpy()
        sketches = [s.values.to_numpy() for s in cell.column("sketch")]
        least = percent / 100 - MARGIN
        # the values that count for the estimate are among those that both sketches hold
        sizes = np.array([len(s) for s in sketches])
        common = _common_values(sketches)
        a, b = np.nonzero(meets(cell) & (common >= least * np.minimum(sizes[:, None], sizes[None, :])))
        found = np.zeros(len(ids), bool)
        for i, j in zip(a.tolist(), b.tolist()):
            if not (found[i] and found[j]):
                union = np.union1d(sketches[i], sketches[j])[:SKETCH]
                both = np.isin(union, sketches[i]) & np.isin(union, sketches[j])
                if both.mean() >= least:
                    found[i] = found[j] = True
        return pa.RecordBatch.from_pydict({"doc_id": ids[found]})

    return run


def _common_values(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets share."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders > 1  # others are in no intersection
    place = np.cumsum(shared) - 1
    rows, column = rows[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), SET_COLUMNS):
        part = slice(*np.searchsorted(column, (start, start + SET_COLUMNS)))
        holds = np.zeros((len(sets), SET_COLUMNS), np.float32)
        holds[rows[part], column[part] - start] = 1
        common += holds @ holds.T
    return common.astype(np.int64)


def _linked_sets(percent: int):
    def links(cell: pa.Table) -> pa.RecordBatch:
        ids = cell.column("doc_id").to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.int64) for s in cell.column("shingles")]
        sizes = np.array([len(s) for s in sets])
        common = _common_values(sets)
        a, b = stars((100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)) & meets(cell), ids)
        return pa.RecordBatch.from_pydict({"a": a, "b": b})

    return links


def _centred_groups(links: DataFrame, work: Workspace) -> DataFrame:
    """doc_id and group (``candidates``) of documents joined by links, where a centre is among
    them: there, not every pair has a link of its own."""
    found = connected_components(links, work, "candidates")
    whole = found.select(F.col("node").alias("doc_id"), F.col("component").alias("candidates")).unionByName(
        found.select(F.col("component").alias("doc_id"), F.col("component").alias("candidates")).distinct()
    )
    central = links.where("central").select(F.col("a").alias("doc_id")).distinct()
    centred = whole.join(central, "doc_id", "left_semi").select("candidates").distinct()
    return work.write(whole.join(centred, "candidates", "left_semi"), "candidate-groups")


def _open_groups(groups: DataFrame, linked: DataFrame, work: Workspace, name: str) -> DataFrame:
    """The groups that the links found so far do not make one component: doc_id, group and
    ``settled``, whether the document is in the group's largest component."""
    labels = connected_components(linked, work, name).withColumnsRenamed({"node": "doc_id", "component": "label"})
    labelled = work.write(groups.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id")), f"{name}-labels")
    parts = labelled.groupBy("candidates", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("candidates").agg(
        F.max(F.struct("n", "label"))["label"].alias("largest"), F.count(F.lit(1)).alias("parts")
    )
    settled = (F.col("label") == F.col("largest")).alias("settled")
    return work.write(labelled.join(parts.where("parts > 1"), "candidates").select("doc_id", "candidates", settled), f"{name}-open")


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and shingle."""
    for batch in batches:
        sets = [np.frombuffer(s.as_buffer(), np.int64) for s in batch.column("shingles")]
        if sets:
            sizes = np.array([len(s) for s in sets])
            rows = pa.array(np.repeat(np.arange(len(sets)), sizes))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(rows), "settled": batch.column("settled").take(rows),
                "size": np.repeat(sizes, sizes), "value": np.concatenate(sets),
            })


def _rarest_shingles(sets: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """doc_id, settled, size and value: of each set the rarest shingles, so many that two similar
    sets share one of them. Shingles of a single set are left out."""
    single = work.write(sets.select("doc_id", "settled", "shingles").mapInArrow(_single_shingles, "doc_id long, settled boolean, size long, value long"), "single-shingles")
    shared = single.groupBy("value").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    held = single.join(shared, "value").groupBy("doc_id", "settled", "size").agg(F.array_sort(F.collect_list(F.struct("holders", "value"))).alias("held"))
    # a similar set lacks at most this many of the set's shingles; those of no other set count first
    lacking = F.floor(F.col("size") * (100 - percent) / 100)
    rarest = F.slice("held", 1, F.greatest(F.lit(0), lacking + 1 - (F.col("size") - F.size("held"))).cast("int"))
    return work.write(held.select("doc_id", "settled", "size", F.explode(rarest["value"]).alias("value")), "rarest-shingles")


def _pairs_by_rarest(rarest: DataFrame, percent: int, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """(a, b) pairs of documents that share one of their rarest shingles, unless it is one of
    many documents, and the documents (doc_id) that have such a crowded one."""
    lists = rarest.groupBy("value").agg(F.count(F.lit(1)).alias("holders"), F.count_if(~F.col("settled")).alias("open"))
    lists = work.write(lists.where("open > 0 and holders > 1"), "rarest-lists")
    short = rarest.join(lists.where(F.col("holders") <= LISTED).select("value"), "value")
    a = short.where("not settled").select("value", F.col("doc_id").alias("a"), F.col("size").alias("a_size"))
    b = short.select("value", F.col("doc_id").alias("b"), F.col("size").alias("b_size"), F.col("settled").alias("b_settled"))
    near = (F.col("a_size") * 100 >= F.col("b_size") * percent) & (F.col("b_size") * 100 >= F.col("a_size") * percent)
    pairs = a.join(b, "value").where(near & (F.col("b_settled") | (F.col("a") < F.col("b")))).select("a", "b").distinct()
    crowded = rarest.join(lists.where(F.col("holders") > LISTED).select("value"), "value").select("doc_id").distinct()
    return work.write(pairs, "rarest-pairs"), work.write(crowded, "crowded")


def near_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when the sets of their distinct ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths; a component is all that links
    reach, named by its smallest document, which is kept. Null and wordless texts have an
    empty set and are linked with nothing. Other columns are ignored; an empty table gives
    an empty result.
    """
    work = Workspace(docs.sparkSession, "near-dedup")
    found = work.write(sketches(docs, words), "sketches")
    classes = work.write(
        found.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("class_id")), "classes"
    )
    one_each = found.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    links = work.write(candidate_links(one_each, work), "candidate-links")
    pairs = work.write(likely_pairs(links, one_each, percent), "pairs")
    groups = _centred_groups(links, work)
    asked = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).union(groups.select("doc_id")).distinct()
    sets = work.write(full_sets(join_counted(docs.select("doc_id", "text"), work.write(asked, "asked"), "doc_id"), words), "shingle-sets")
    of = lambda side: sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"{side}_set"))
    confirmed = lambda pairs: pairs.join(of("a"), "a").join(of("b"), "b").mapInArrow(_similar(percent), "a long, b long")
    linked = work.write(confirmed(pairs), "linked-pairs")
    dealt = {"group": "candidates", "key": "doc_id", "work": work, "settled": F.col("settled"), "block_rows": SET_BLOCK}
    placed = _open_groups(groups, linked, work, "first")
    by_chance = Window.partitionBy("candidates", "settled").orderBy(F.xxhash64("doc_id"), "doc_id")
    some = placed.where("settled").withColumn("nth", F.row_number().over(by_chance)).where(F.col("nth") <= PIVOTS).drop("nth")
    asked = sets.join(placed.where("not settled").unionByName(some), "doc_id")
    met = compare(deal_to_cells(asked, name="pivot-cells", all_open=False, **dealt), _linked_sets(percent), "a long, b long")
    linked = linked.unionByName(work.write(met, "pivot-links"))
    placed = _open_groups(groups, linked, work, "second")
    listed, crowded = _pairs_by_rarest(_rarest_shingles(sets.join(placed, "doc_id"), percent, work), percent, work)
    likely = likely_pairs(listed.withColumn("central", F.lit(False)), one_each, percent)
    linked = linked.unionByName(work.write(confirmed(work.write(likely, "likely-pairs")), "rarest-links"))
    placed = placed.join(crowded, "doc_id", "left_semi")
    sketched = one_each.select("doc_id", "sketch").join(placed, "doc_id")
    likely = compare(deal_to_cells(sketched, name="sketch-cells", **dealt), _with_likely_partners(percent), "doc_id long")
    left = sets.join(placed.join(work.write(likely.distinct(), "likely"), "doc_id", "left_semi"), "doc_id")
    others = compare(deal_to_cells(left, name="cells", **dealt), _linked_sets(percent), "a long, b long")
    components = connected_components(linked.unionByName(others), work, "links")
    work.drop("single-shingles", "rarest-shingles", "rarest-lists", "rarest-pairs", "likely-pairs")
    work.drop("shingle-sets", "shared-values", "keys", "centres", "candidate-links", "pairs", "asked")
    named = found.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
    named = named.withColumn("class_id", F.coalesce("class_id", "doc_id"))
    component = F.coalesce("component", "class_id")
    return named.join(components.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates."""
    return without_rows(docs, near_groups(docs, words, percent).where(~F.col("kept")), "doc_id")
