"""Hard negatives for contrastive training: near misses of other labels, by exact search.

Anchors are gathered in small clusters of one label and similar direction. For each cluster
the candidates of a block are sorted once by an upper bound on their inner product with any
member of the cluster: the candidate's length times the cosine of its angle to the cluster's
centre less the cluster's own spread. Every member walks down this shared list and stops as
soon as the bound certifies that nothing further down can enter its result.

Anchors are dealt into bundles and candidates into blocks, and each bundle meets each block
in a task of its own, so no task holds more than one of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyload.sinks.folders import Workspace

BUNDLE, BLOCK = 4096, 4096
#: anchors of a cluster, on average
CLUSTER = 64
#: candidates that members of a cluster look at between two tests for the end
STEP = 256


def _matrix(table: pa.Table, column: str, size: int) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), size)


def _units(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to length one (zero rows stay zero), and their lengths."""
    x = x.astype(np.float64)
    lengths = np.linalg.norm(x, axis=1)
    return x / np.where(lengths, lengths, 1)[:, None], lengths


def cluster_anchors(anchors: pa.Table) -> pa.Table:
    """The anchors of a bundle with the ``cluster`` of each: k-means by cosine in each label."""
    size = anchors.column("size")[0].as_py()
    units, _ = _units(_matrix(anchors, "vector", size))
    labels, cluster, first = anchors.column("label").to_numpy(), np.zeros(len(anchors), np.int64), 0
    for label in np.unique(labels):
        rows = np.flatnonzero(labels == label)
        x, number = units[rows], -(-len(rows) // CLUSTER)
        centres = x[:: -(-len(rows) // number)]
        for _ in range(5):
            nearest = (x @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, x)
            centres = _units(sums)[0]
        cluster[rows] = first + (x @ centres.T).argmax(axis=1)
        first += number
    return anchors.append_column("cluster", pa.array(cluster))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows, as long as they fit 64 bits."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def first_in_order(walker: np.ndarray, score: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """The places of each walker's best ``keep`` finds, best first: high scores, then small ids."""
    order = np.lexsort((ids, -score, walker))
    begins = np.searchsorted(walker[order], walker[order])
    return order[np.arange(len(order)) - begins < keep]


def walk(
    members: np.ndarray, of: np.ndarray, low: np.ndarray, high: np.ndarray, own: np.ndarray,
    candidates: np.ndarray, ids: np.ndarray, keep: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(walker, candidate id, score) of each walker's best ``keep`` candidates.

    A walker is a member (``of``) that looks for scores from ``low`` to ``high``; ``own`` is
    its own id, which it passes over. The members form one cluster.
    """
    units, lengths = _units(members)
    centre = _units(units.sum(axis=0, keepdims=True))[0][0]
    spread = np.arccos(np.clip(units @ centre, -1, 1)).max() if centre.any() else np.pi
    directions, reach = _units(candidates)
    angle = np.arccos(np.clip(directions @ centre, -1, 1))
    bound = reach * (np.cos(np.maximum(angle - spread, 0)) + 1e-9)
    listed = np.argsort(-bound)
    found = walker, near, score = tuple(np.zeros(0, np.int64) for _ in range(3))
    limit, active = low.astype(np.float64), np.arange(len(of))
    for at in range(0, len(listed), STEP):
        active = active[lengths[of[active]] * bound[listed[at]] >= limit[active]]
        if not len(active):
            break
        step = listed[at : at + STEP]
        asked, row = np.unique(of[active], return_inverse=True)
        scores = products(members[asked], candidates[step])[row]
        fits = (scores >= limit[active, None]) & (scores <= high[active, None]) & (ids[step] != own[active, None])
        i, j = np.nonzero(fits)
        found = tuple(np.concatenate(x) for x in zip(found, (active[i], ids[step[j]], scores[i, j])))
        walker, near, score = (x[first_in_order(found[0], found[2], found[1], keep)] for x in found)
        found = walker, near, score
        full = np.flatnonzero(np.bincount(walker, minlength=len(of)) >= keep)
        limit[full] = score[np.searchsorted(walker, full, "right") - 1]
    return found


def _search(same_label: bool, keep: int):
    """The search of one bundle of anchors in one block of candidates."""

    def run(anchors: pa.Table, block: pa.Table) -> pa.Table:
        parts = [(np.zeros(0, np.int64),) * 4]
        if len(anchors) and len(block):
            size = anchors.column("size")[0].as_py()
            members, rows = _matrix(anchors, "vector", size), _matrix(block, "vector", size)
            ids, labels = block.column("vec_id").to_numpy(), block.column("label").to_numpy()
            own, cluster, label = (anchors.column(c).to_numpy() for c in ("vec_id", "cluster", "label"))
            asked, low, high = (anchors.column(c).to_numpy() for c in ("asked", "low", "high"))
            for number in np.unique(cluster):
                mine = np.flatnonzero(cluster == number)
                listed = np.flatnonzero((labels == label[mine[0]]) == same_label)
                _, first, of = np.unique(own[mine], return_index=True, return_inverse=True)
                walker, near, score = walk(
                    members[mine[first]], of, low[mine], high[mine], own[mine], rows[listed], ids[listed], keep
                )
                parts.append((own[mine[walker]], asked[mine[walker]], near, score))
        columns = [np.concatenate(c) for c in zip(*parts)]
        return pa.table(dict(zip(("anchor_id", "asked", "found_id", "score"), columns)))

    return run


def _best(anchors: DataFrame, blocks: DataFrame, bundles: int, same_label: bool, keep: int) -> DataFrame:
    """anchor_id, asked, found_id, score and rank: what each row of ``anchors`` finds in all blocks."""
    count = blocks.agg(F.max("block")).first()[0]
    everywhere = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count or 0))))
    met = blocks.withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))))
    cell = ("size", "bundle", "block")
    found = everywhere.groupBy(*cell).cogroup(met.groupBy(*cell)).applyInArrow(
        _search(same_label, keep), "anchor_id long, asked long, found_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "asked").orderBy(F.col("score").desc(), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100), scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within reach.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` tells which rows are anchors.
    Components become floor(scale * x), and scores are integer inner products (of up to 64
    bits); equal scores are ordered by id. An anchor's positives are its best ``positives``
    other rows of its label. A negative's score lies between the two ``percent`` of the
    positive's score.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; fewer than ``negatives`` rows where there are no more. Rows with a null
    label or vector, or with null or non-finite components, take no part; vectors of
    different lengths never meet. Ids are expected to be unique. Other columns are ignored,
    and an empty table gives an empty result.
    """
    work = Workspace(vectors.sparkSession, "hard-negatives")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = work.write(
        vectors.where(F.col("label").isNotNull() & finite).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
            F.size("embedding").alias("size"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        ),
        "rows",
    )
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    deal = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    bundles = max(1, -(-asking // BUNDLE))
    blocks = rows.drop("anchor").withColumn("block", deal(max(1, -(-total // BLOCK))))
    anchors = rows.where("anchor").drop("anchor").withColumn("bundle", deal(bundles))
    clustered = work.write(
        anchors.groupBy("size", "bundle").applyInArrow(
            cluster_anchors, "vec_id long, label long, size int, vector array<long>, bundle int, cluster long"
        ),
        "anchors",
    )
    every = {"asked": F.lit(0).cast("long"), "low": F.lit(-(2**63)).cast("long"), "high": F.lit(2**63 - 1).cast("long")}
    liked = work.write(
        _best(clustered.withColumns(every), blocks, bundles, True, positives)
        .select(F.col("anchor_id").alias("vec_id"), F.col("found_id").alias("asked"), F.col("score").alias("positive_score")),
        "positives",
    )
    low, high = (F.lit(p) * F.col("positive_score") for p in percent)
    ranges = {
        "low": F.ceil(low.cast("decimal(20,0)") / 100).cast("long"), "high": F.floor(high.cast("decimal(20,0)") / 100).cast("long"),
    }
    asked = clustered.join(liked, "vec_id").withColumns(ranges).where("low <= high")
    found = _best(asked.drop("positive_score"), blocks, bundles, False, negatives)
    scores = liked.withColumnsRenamed({"vec_id": "anchor_id"})
    return found.join(scores, ["anchor_id", "asked"]).select(
        "anchor_id", F.col("asked").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
