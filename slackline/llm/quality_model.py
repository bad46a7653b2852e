"""Document quality from a byte-level convolutional network in numpy.

A document's UTF-8 bytes are cut into overlapping chunks that cover all of it.
In each chunk learned filters slide over byte embeddings, each filter keeps its
largest response, and a linear layer turns the responses into the chunk's
evidence.  The mean evidence of all chunks gives the document's probability of
being good.

The network is small (about 20,000 weights).  It is fitted on the driver from a
bounded sample of labelled documents; scoring runs in Arrow batches and holds a
few chunks at a time, however long a text is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from slackline.llm.text import by_bytes, documents

CHUNK = 512  # bytes in a chunk; neighbours overlap by half
WIDTH = 12  # bytes under a filter
STRIDE = 4
EMBED = 8
FILTERS = 48
THRESHOLD = 0.3  # documents below this probability of being good are poor
PAD = 256  # the embedding row for positions after a text's end
_WINDOWS = np.arange(0, CHUNK - WIDTH + 1, STRIDE)[:, None] + np.arange(WIDTH)[None, :]


@dataclass
class ChunkNet:
    """Weights: byte embeddings, filters with biases, and the output layer."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def start(cls, seed: int = 7) -> ChunkNet:
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        return cls(
            draw(0.5, PAD + 1, EMBED),
            draw((2 / (WIDTH * EMBED)) ** 0.5, WIDTH * EMBED, FILTERS),
            np.zeros(FILTERS, np.float32),
            draw(0.1, FILTERS),
            np.zeros(1, np.float32),
        )

    def responses(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Largest response of each filter in each chunk, where it was, and the embedded windows."""
        seen = self.embed[chunks[:, _WINDOWS]].reshape(len(chunks), len(_WINDOWS), WIDTH * EMBED)
        response = seen @ self.filters
        best = response.argmax(axis=1)
        top = np.take_along_axis(response, best[:, None, :], axis=1)[:, 0, :] + self.bias
        return np.maximum(top, 0), best, seen

    def evidence(self, chunks: np.ndarray) -> np.ndarray:
        """Log odds of good quality for each chunk."""
        return self.responses(chunks)[0] @ self.out + self.out_bias[0]


def chunk_bytes(text: bytes) -> np.ndarray:
    """Overlapping chunks that cover the whole text; an empty text is one empty chunk."""
    data = np.frombuffer(text, np.uint8)
    step = CHUNK // 2
    count = max(1, -(-(len(data) - step) // step))
    padded = np.full((count + 1) * step, PAD, np.int16)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


def fit_chunk_net(chunks: np.ndarray, goal: np.ndarray, epochs: int = 8, seed: int = 7) -> ChunkNet:
    """Fit by Adam on chunks, each with the label of its document."""
    rng = np.random.default_rng(seed)
    net = ChunkNet.start(seed)
    goal = goal.astype(np.float32)
    names = ("embed", "filters", "bias", "out", "out_bias")
    moments = {n: (np.zeros_like(getattr(net, n)), np.zeros_like(getattr(net, n))) for n in names}
    step, size = 0, 64
    for epoch in range(epochs):
        order = rng.permutation(len(chunks))
        rate = 0.004 * (1 - epoch / epochs) + 0.0003
        for at in range(0, len(order), size):
            rows = order[at : at + size]
            own = chunks[rows]
            top, best, seen = net.responses(own)
            odds = np.clip(top @ net.out + net.out_bias[0], -30, 30)
            error = (1 / (1 + np.exp(-odds)) - goal[rows]) / len(rows)
            back = error[:, None] * net.out * (top > 0)
            picked = np.take_along_axis(seen, best[:, :, None], axis=1)  # chunk, filter, inputs
            grads = {
                "out": top.T @ error + 1e-5 * net.out,
                "out_bias": np.array([error.sum()], np.float32),
                "bias": back.sum(axis=0),
                "filters": np.einsum("cf,cfi->if", back, picked, optimize=True),
            }
            to_input = (back[:, :, None] * net.filters.T[None]).reshape(-1, EMBED)
            where = own[np.arange(len(own))[:, None, None], _WINDOWS[best]].reshape(-1)
            grads["embed"] = np.stack(
                [np.bincount(where, to_input[:, e], PAD + 1) for e in range(EMBED)], axis=1
            ).astype(np.float32)
            step += 1
            for n, g in grads.items():
                first, second = moments[n]
                first += 0.1 * (g - first)
                second += 0.001 * (g * g - second)
                size_now = np.sqrt(second / (1 - 0.999**step)) + 1e-8
                getattr(net, n)[...] -= rate * (first / (1 - 0.9**step)) / size_now
    return net


def labelled_chunks(
    docs: DataFrame, labels: DataFrame, most: int, per_text: int = 3
) -> tuple[np.ndarray, np.ndarray]:
    """Chunks and labels for fitting: at most ``most`` labelled keys, ``per_text`` chunks of each text.

    Keys are chosen by a hash, chunks at random over the whole text.  Labels
    other than 0 and 1 are left out; of repeated keys one label counts.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            picked, labels = [], []
            for text, label in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["quality"].to_pylist()):
                chunks = chunk_bytes(text or b"")
                order = np.random.default_rng(zlib.crc32(text or b"")).permutation(len(chunks))[:per_text]
                picked += [chunks[k].tobytes() for k in order]
                labels += [label] * len(order)
            yield pa.RecordBatch.from_arrays(
                [pa.array(labels, pa.int32()), pa.array(picked, pa.binary())], ["quality", "chunk"]
            )

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("text", F.col("quality").cast("int"))
        .mapInArrow(pick, "quality int, chunk binary")
        .orderBy("chunk", "quality")
        .limit(most * per_text)
        .toArrow()
    )
    chunks = np.frombuffer(b"".join(rows["chunk"].to_pylist()), np.int16).reshape(-1, CHUNK)
    return chunks, rows["quality"].to_numpy()


def score_quality(docs: DataFrame, net: ChunkNet | None, prior: float = 0.5) -> DataFrame:
    """All columns of ``docs`` and ``score``, which replaces a column of that name.

    Null texts count as empty.  Without a network each score is ``prior``.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            scores = np.full(batch.num_rows, prior)
            if net is not None:
                chunks = [chunk_bytes(t or b"") for t in batch["text"].cast(pa.binary()).to_pylist()]
                counts = [len(c) for c in chunks]
                whole = np.concatenate(chunks)
                odds = np.concatenate([net.evidence(whole[k : k + 64]) for k in range(0, len(whole), 64)])
                means = np.add.reduceat(odds.astype(np.float64), np.concatenate([[0], np.cumsum(counts)[:-1]])) / counts
                scores = 1 / (1 + np.exp(-np.clip(means, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, most: int = 4000) -> ChunkNet | None:
    """A network fitted on at most ``most`` labelled documents; None without both labels."""
    chunks, goal = labelled_chunks(docs, labels, most)
    return fit_chunk_net(chunks, goal) if len(set(goal.tolist())) == 2 else None


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those whose probability of being good is below ``THRESHOLD``."""
    scored = score_quality(docs, fit_quality_model(docs, labels))
    return scored.where(F.col("score") >= THRESHOLD).select(*docs.columns)


def held_out() -> Column:
    """Whether a key belongs to the fifth whose labels are kept for testing; false for a null key."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents; a fifth of the labels, by key hash, is never learned from."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    scored = score_quality(docs.select("doc_id", "text"), fit_quality_model(docs, labels.where(~held_out())))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
