"""Hard negatives for contrastive training: rows of other labels that score close to an anchor's positives.

Anchors meet all rows in blocks, of which a task scores one pair at a time with
a matrix product.  From each block an anchor takes only what can be in its
result: the best rows of its own label, and then, for each positive, the best
rows of other labels inside the positive's window of scores.  These few scored
pairs are shuffled by anchor and sorted by descending score and id within
partitions; one pass over the sorted stream opens a window at each positive and
hands out the negatives that follow, so that no anchor's pairs are held at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slackline.session import cut_lineage

BLOCK_ROWS = 32_768
TILE = 256  # anchors scored at once
SCALE = 256
PAIR = "anchor_id long, vec_id long, score long"


@dataclass(frozen=True)
class Mining:
    """How many positives and negatives to take, and the percentages of a positive's score that bound its window."""

    positives: int = 5
    negatives: int = 10
    low: int = 30
    high: int = 90

    def in_window(self, scores: np.ndarray, positive: int) -> np.ndarray:
        return (100 * scores >= self.low * positive) & (100 * scores <= self.high * positive)


def scored_vectors(rows: DataFrame) -> DataFrame:
    """One row per id with its ``vector`` in whole steps of 1 / ``SCALE``; rows that can't be scored are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), steps.alias("vector"), "is_anchor"))
    return usable.groupBy("vec_id").agg(one.alias("x")).select("vec_id", "x.*")


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; the places that shorter ones lack are 0."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact whole inner products: by floating point where no sum can exceed its exact range."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * anchors.shape[1]
    if largest < 2**53:
        return (anchors.astype(np.float64) @ rows.astype(np.float64).T).astype(np.int64)
    if largest * 100 < 2**63:
        return anchors @ rows.T
    raise OverflowError("the vectors' components are too large for whole scores")


def _first(scores: np.ndarray, among: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` highest scores' places among some, lower places first on ties."""
    if len(among) > n:
        own = scores[among]
        least = np.partition(own, len(own) - n)[len(own) - n]
        above, equal = among[own > least], among[own == least]
        among = np.concatenate([above, equal[: n - len(above)]])
    return among


def block_pairs(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, choose: Callable) -> DataFrame:
    """Pairs that ``choose`` takes from every block of anchors and rows.

    ``choose(anchor, ids, labels, scores)`` gets one anchor's row and what it
    is scored against, in order of id, and returns places in these.
    """
    parallel = rows.sparkSession.sparkContext.defaultParallelism
    many, few = max(n_rows // BLOCK_ROWS + 1, parallel), n_anchors // BLOCK_ROWS + 1

    def dealt(side: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        each = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        side = side.toDF(*side.columns)  # both sides come from one table; this gives each columns of its own
        return side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(other, each)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if left.num_rows and right.num_rows:
            right = right.sort_by("vec_id")
            width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (left, right))
            ids, labels, vectors = right["vec_id"].to_numpy(), right["label"].to_numpy(), _matrix(right["vector"], width)
            for k in range(0, left.num_rows, TILE):
                tile = left.slice(k, TILE)
                for anchor, scores in zip(tile.drop_columns("vector").to_pylist(), _scores(_matrix(tile["vector"], width), vectors)):
                    at = choose(anchor, ids, labels, scores)
                    found.append((np.full(len(at), anchor["vec_id"]), ids[at], scores[at]))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("anchor_id", "vec_id", "score"), columns)})

    left = dealt(anchors, "a", few, "b", many).groupBy("a", "b")
    right = dealt(rows, "b", many, "a", few).groupBy("a", "b")
    return left.cogroup(right).applyInArrow(score, PAIR)


def open_windows(batches: Iterator[pa.RecordBatch], mining: Mining) -> Iterator[pa.RecordBatch]:
    """Read pairs in order of anchor, descending score and id, and give each open positive its next negatives."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    anchor, windows = None, []
    for batch in batches:
        out = []
        for own, vec_id, score, positive in zip(*(c.to_pylist() for c in batch.columns)):
            if own != anchor:
                anchor, windows = own, []
            if positive:
                windows.append([vec_id, score, 0])
                continue
            for window in windows:
                if window[2] < mining.negatives and mining.low * window[1] <= 100 * score <= mining.high * window[1]:
                    window[2] += 1
                    out.append((anchor, window[0], window[2], vec_id, window[1], score))
        columns = list(zip(*out)) or [()] * 6
        kinds = [pa.int32() if n == "rank" else pa.int64() for n in names]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def mine_hard_negatives(rows: DataFrame, mining: Mining = Mining()) -> DataFrame:
    """For each anchor and positive, its hardest negatives by ``rank`` (from 1), with both scores.

    ``rows`` has ``vec_id``, ``label``, ``embedding`` and ``is_anchor``; other
    columns are not read.  A score is the whole inner product of two vectors
    with components in steps of 1 / ``SCALE``; ties go to the smaller id.  An
    anchor's positives are its best other rows of the same label, and a
    positive's negatives the best rows of other labels whose score lies in its
    window.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part, and a null ``is_anchor`` is false.  Of several rows
    with one id the one with the smallest label and then vector counts.  A
    shorter vector is read as if it ended in zeros.
    """
    flagged = rows.select("vec_id", "label", "embedding", F.coalesce("is_anchor", F.lit(False)).alias("is_anchor"))
    vectors = cut_lineage(scored_vectors(flagged))
    counts = vectors.agg(F.count("*").alias("n"), F.count_if("is_anchor").alias("anchors")).first()
    every = vectors.select("vec_id", "label", "vector")
    anchors = vectors.where("is_anchor").select("vec_id", "label", "vector")

    def positives(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return _first(scores, np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"])), mining.positives)

    def negatives(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        others = np.flatnonzero(labels != anchor["label"])
        own = scores[others]
        picks = [_first(scores, others[mining.in_window(own, p)], mining.negatives) for p in set(anchor["windows"])]
        return np.unique(np.concatenate(picks))

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = block_pairs(anchors, every, counts["anchors"], counts["n"], positives)
    near = cut_lineage(near.withColumn("k", F.row_number().over(best)).where(F.col("k") <= mining.positives).drop("k"))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("windows"))
    hard = block_pairs(anchors.join(windows, "vec_id"), every, counts["anchors"], counts["n"], negatives)
    pairs = near.withColumn("positive", F.lit(True)).union(hard.withColumn("positive", F.lit(False)))
    # at equal scores a positive comes first, so that its window is open
    ordered = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), F.desc("positive"), "vec_id")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return ordered.mapInArrow(lambda batches: open_windows(batches, mining), schema)
