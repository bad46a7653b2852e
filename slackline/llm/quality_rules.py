"""Quality rules for documents: plain counts, and a learned n-gram verdict.

Counts of words, symbols, repeated lines and repeated three-word windows catch
plain junk.  For the rest, hashed word and byte n-grams feed a logistic
regression trained on labelled rows; its output is calibrated on documents it
was not fitted on and held against a fixed threshold.

Counts and scores come from whole texts, in Arrow batches.  A text's score is
the mean weight of its n-grams, so nothing larger than the text is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slackline.llm.text import by_bytes, documents, hash_words, keyed_text, mix, split_words, window_hashes

BITS = 18  # the n-gram table has 2**BITS weights
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
KEEP_FROM = 0.5  # the calibrated probability of good quality from which a document stays
SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each range between neighbouring offsets."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a batch's texts and each text's offsets into them."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines that have a word and equal an earlier line."""
    split = pc.split_pattern(texts, "\n")
    offsets = split.offsets.to_numpy().astype(np.int64)
    lines = split.flatten()
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    worded = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0).to_numpy(zero_copy_only=False)
    codes = lines.dictionary_encode().indices.to_numpy().astype(np.int64)
    width = int(codes.max(initial=0)) + 1
    first = np.unique((row * width + codes)[worded]) // width
    return np.bincount(row[worded], minlength=len(texts)) - np.bincount(first, minlength=len(texts))


def repeated_window_words(hashes: np.ndarray, offsets: np.ndarray, width: int = 3) -> np.ndarray:
    """Per text, the words inside windows of ``width`` words that occur twice or more in the text."""
    windows, starts = window_hashes(hashes, offsets, width)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(starts))
    keys = windows ^ mix(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at = (np.arange(len(keys)) + (offsets[:-1] - starts[:-1])[row])[twice]
    covered = np.zeros(len(hashes), bool)
    for k in range(width):
        covered[at + k] = True
    return sums(covered, offsets)


def word_counts(texts: pa.Array, words: pa.Array, hashes: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts that the plain rules use, one value per text."""
    data, edges = text_bytes(texts)
    return {
        "n_words": np.diff(offsets),
        "word_chars": sums(pc.utf8_length(words).to_numpy().astype(np.int64), offsets),
        "n_symbols": sums(_IS_SYMBOL[data], edges),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": repeated_window_words(hashes, offsets),
    }


def ngram_slots(texts: pa.Array, hashes: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weight slots of word 1- and 2-grams and byte 2- and 4-grams, each with its offsets by text."""
    shift = np.uint64(64 - BITS)
    pairs, pair_offsets = window_hashes(hashes, offsets, 2)
    found = [((mix(hashes) >> shift).astype(np.int32), offsets), ((pairs >> shift).astype(np.int32), pair_offsets)]
    data, edges = text_bytes(texts)
    wide = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
    two = wide[:-1] | (wide[1:] << np.uint32(8))
    four = two[:-2] | (two[2:] << np.uint32(16))
    for width, grams, salt in ((2, two, 0x9E3779B1), (4, four, 0x85EBCA6B)):
        # only those that end inside their text
        counts = np.maximum(np.diff(edges) - width + 1, 0)
        starts = np.concatenate([[0], np.cumsum(counts)])
        at = np.repeat(edges[:-1] - starts[:-1], counts) + np.arange(starts[-1])
        slots = (grams[at] * np.uint32(salt)) >> np.uint32(32 - BITS)
        found.append((slots.astype(np.int32), starts))
    return found


@dataclass
class NgramModel:
    """Weights of the n-gram slots, and the line that calibrates their mean to log odds."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def log_odds(self, slots: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        raw = sum(sums(self.weights[s], o) / np.maximum(np.diff(o), 1) for s, o in slots)
        return self.slope * raw + self.intercept


def labelled_ngrams(docs: DataFrame, labels: DataFrame, most: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Label, slots and frequencies of at most ``most`` labelled documents, chosen by a hash of the key."""
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            texts = batch["text"]
            words, offsets = split_words(texts)
            slots = ngram_slots(texts, hash_words(words), offsets)
            rows = []
            for k, label in enumerate(batch["quality"].to_pylist()):
                own = [s[o[k] : o[k + 1]] for s, o in slots]
                share = np.concatenate([np.full(len(s), 1 / max(len(s), 1)) for s in own])
                used, where = np.unique(np.concatenate(own), return_inverse=True)
                value = np.bincount(where, share, len(used)).astype(np.float32)
                rows.append({"quality": label, "slots": used.astype(np.int32).tobytes(), "shares": value.tobytes()})
            yield pa.RecordBatch.from_pylist(rows, _NGRAM_ROW)

    rows = (
        keyed_text(docs)
        .join(F.broadcast(chosen), "doc_id")
        .select("text", F.col("quality").cast("int"))
        .mapInArrow(count, "quality int, slots binary, shares binary")
        .orderBy("slots", "shares", "quality")
        .limit(most)
        .toArrow()
    )
    return [
        (label, np.frombuffer(s, np.int32), np.frombuffer(v, np.float32))
        for label, s, v in zip(*(rows[c].to_pylist() for c in ("quality", "slots", "shares")))
    ]


_NGRAM_ROW = pa.schema([("quality", pa.int32()), ("slots", pa.binary()), ("shares", pa.binary())])


def fit_ngram_model(rows: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = 12, seed: int = 3) -> NgramModel:
    """Logistic regression by AdaGrad; every fifth row only calibrates."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    fitted, rest = order[len(rows) // 5 :], order[: len(rows) // 5]
    weights, seen, bias = np.zeros(1 << BITS, np.float32), np.full(1 << BITS, 1e-8, np.float32), 0.0
    for _ in range(epochs):
        for k in rng.permutation(fitted):
            label, slots, shares = rows[k]
            error = 1 / (1 + np.exp(-np.clip(weights[slots] @ shares + bias, -30, 30))) - label
            step = error * shares
            seen[slots] += step * step
            weights[slots] -= 0.3 * step / np.sqrt(seen[slots])
            bias -= 0.02 * error
    raw = np.array([weights[rows[k][1]] @ rows[k][2] for k in rest])
    goal = np.array([rows[k][0] for k in rest], float)
    # Platt's smoothed goals keep the fit finite when the classes are separable
    good, poor = goal.sum(), len(goal) - goal.sum()
    goal = np.where(goal == 1, (good + 1) / (good + 2), 1 / (poor + 2))
    line = np.array([1.0, bias])
    inputs = np.stack([raw, np.ones(len(raw))], axis=1)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        move = np.linalg.solve(bend, inputs.T @ (chance - goal) + 1e-3 * (line - [1.0, bias]))
        line -= np.clip(move, -2, 2)
    return NgramModel(weights, float(line[0]), float(line[1]))


RULE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def apply_rules(docs: DataFrame, model: NgramModel | None) -> DataFrame:
    """Counts, ``base_failed``, the n-gram ``score`` and ``kept`` for every row, by ``doc_id``.

    Null texts count as empty and fail the base rules.  Without a model the
    base rules decide alone and ``score`` is null.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            texts = batch["text"]
            words, offsets = split_words(texts)
            hashes = hash_words(words)
            counts = word_counts(texts, words, hashes, offsets)
            failed = (counts["n_words"] < MIN_WORDS) | (
                100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
            )
            score, kept = pa.nulls(batch.num_rows, pa.float64()), ~failed
            if model is not None:
                odds = model.log_odds(ngram_slots(texts, hashes, offsets))
                chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
                score, kept = pa.array(chance), kept & (chance >= KEEP_FROM)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(counts[c].astype(np.int64)) for c in RULE_COLUMNS]]
                + [pa.array(failed), score, pa.array(kept)],
                ["doc_id", *RULE_COLUMNS, "base_failed", "score", "kept"],
            )

    rows = keyed_text(docs)
    kind = rows.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in RULE_COLUMNS)
    return rows.mapInArrow(judge, f"doc_id {kind}, {counts}, base_failed boolean, score double, kept boolean")


def quality_rules(spark: SparkSession, data_dir: str, most: int = 3000) -> DataFrame:
    """Rule counts and the verdict for all documents, learned from at most ``most`` labelled ones."""
    docs = documents(spark, data_dir)
    rows = labelled_ngrams(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"), most)
    both = len({label for label, _, _ in rows}) == 2
    return apply_rules(docs, fit_ngram_model(rows) if both else None)
