"""Text helpers shared by the corpus operators.

Words are runs of characters other than space and the control characters tab
to carriage return.  Everything here works on whole Arrow batches inside a
task; batches are cut by bytes, never by dropping text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 8 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def keyed_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the key and the text, with a null text read as empty."""
    return docs.select(
        F.col(key).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")
    )


def by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // limit
        cuts = np.flatnonzero(np.diff(part)) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a batch in order, and each text's offsets into them."""
    lists = pc.ascii_split_whitespace(texts)
    words, offsets = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    full = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    if not full.all():
        before = np.concatenate([[0], np.cumsum(full)])
        words, offsets = words.filter(pa.array(full)), before[offsets]
    return words, offsets


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word; equal words hash alike in every batch and task."""
    coded = words.dictionary_encode()
    values = coded.dictionary.to_numpy(zero_copy_only=False)
    if not len(values):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(values, categorize=False)[coded.indices.to_numpy()]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of a common integer hash)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def window_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words inside one text, and the new offsets."""
    n = len(words) - width + 1
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    if n <= 0:
        return np.zeros(0, np.uint64), starts
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n] + np.uint64(k + 1))
    at = np.repeat(offsets[:-1] - starts[:-1], counts) + np.arange(starts[-1])
    return total[at], starts
