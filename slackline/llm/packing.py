"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents are dealt to groups of bounded size, and each group is packed by
best-fit decreasing.  Lower bounds from dual-feasible functions certify a
group's number of sequences: where the bound is met, no packing of that group
is shorter.  Groups with a gap give up all sequences that are not full, deal
their documents out anew among each other and are packed again, for as long as
that saves sequences.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slackline.llm.text import BATCH_BYTES, by_bytes, documents, keyed_text
from slackline.llm.tokenize import CACHED_PIECES, encode_texts
from slackline.session import scratch_path

SEQUENCE = 2048
END_ID = 0
GROUP_ROWS = 50_000
MAX_ROUNDS = 6
WITH_IDS_BYTES = 1 << 20  # text bytes tokenized at once if the ids are kept as well
WITH_IDS_PIECES = 150_000  # pieces then remembered by a worker, about 6 MB


def cut_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Token pieces of every document: its ids, then the end id, cut only where longer than ``length``.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if
    asked for, ``ids``.  A null text counts as empty and is the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, limit=WITH_IDS_BYTES if with_ids else BATCH_BYTES):
            remember = WITH_IDS_PIECES if with_ids else CACHED_PIECES
            ids, edges = encode_texts(batch["text"], tokenizer, spaces_matter=False, lower=True, remember=remember)
            row, piece, start, size, check, kept = [], [], [], [], [], []
            for k in range(batch.num_rows):
                own = np.append(ids[edges[k] : edges[k + 1]], np.uint32(END_ID)).astype("<u4")
                for number, at in enumerate(range(0, len(own), length)):
                    part = own[at : at + length]
                    row.append(k)
                    piece.append(number)
                    start.append(at)
                    size.append(len(part))
                    check.append(zlib.crc32(part))
                    if with_ids:
                        kept.append(part.astype(np.int32))
            columns = [batch["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32())]
            columns += [pa.array(x, pa.int64()) for x in (start, size, check)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns, names = [*columns, pa.array(kept, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = keyed_text(docs)
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return rows.mapInArrow(cut, schema + ", ids array<int>" * with_ids)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``lengths`` can go below.

    A dual-feasible function maps sizes so that what fits together still does;
    the sum of mapped sizes then bounds the count.  Tried are the sizes
    themselves, rounding to steps of 1/k, and leaving out small sizes while
    counting their large partners as whole.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    best = -(-int(sizes @ counts) // capacity)
    for k in range(1, 40):
        scaled = sizes * (k + 1)
        even = scaled % capacity == 0
        # in units of 1 / (k * capacity), so that all sums are exact
        mapped = np.where(even, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int(mapped @ counts) // (k * capacity)))
    for small in sizes[sizes * 2 <= capacity]:
        mapped = np.where(sizes > capacity - small, capacity, np.where(sizes < small, 0, sizes))
        best = max(best, -(-int(mapped @ counts) // capacity))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of every piece, longest first into the fullest sequence it fits; and each fill."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0  # bit r is set while a sequence with room r exists
    fills: list[int] = []
    for k in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[k])
        fitting = free >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            own = room[left].pop()
            if not room[left]:
                free &= ~(1 << left)
        else:
            left, own = capacity, len(fills)
            fills.append(0)
        sequence[k], offset[k] = own, fills[own]
        fills[own] += size
        if left > size:
            room[left - size].append(own)
            free |= 1 << (left - size)
    return sequence, offset, np.array(fills, np.int64)


def pack_groups(pieces: DataFrame, groups: int, salt: int, capacity: int) -> DataFrame:
    """Deal ``row``, ``length`` to groups and pack each; ``settled`` marks what needs no other try."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        sequence, offset, fills = best_fit_decreasing(lengths, capacity)
        certified = len(fills) == fewest_sequences(lengths, capacity)
        group = int(rows["deal"].iloc[0])
        return pd.DataFrame(
            {
                "row": rows["row"],
                "length": lengths,
                "sequence_id": ((salt << 24 | group) << 32) + sequence,
                "offset": offset,
                "settled": certified | (fills[sequence] == capacity),
            }
        )

    deal = F.pmod(F.xxhash64("row", F.lit(salt)), F.lit(groups)).cast("int")
    schema = "row long, length long, sequence_id long, offset long, settled boolean"
    return pieces.select("row", "length", deal.alias("deal")).groupBy("deal").applyInPandas(pack, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """``row``, ``sequence_id`` and ``offset`` for pieces given as unique ``row`` and ``length``."""
    spark = pieces.sparkSession
    done, waiting, previous = [], pieces, None
    for salt in range(MAX_ROUNDS):
        count = waiting.count()
        groups = -(-count // GROUP_ROWS)
        if not count:
            previous = None
            break
        path = scratch_path(spark, "packed-groups")
        pack_groups(waiting, groups, salt, capacity).write.parquet(path)
        packed = spark.read.parquet(path)
        if previous is not None:
            before, after = (x.select("sequence_id").distinct().count() for x in (previous, packed))
            if after >= before:
                break
        done.append(packed.where("settled"))
        previous = packed.where("not settled")
        waiting = previous.select("row", "length")
        if groups == 1:
            break
    if previous is not None:
        done.append(previous)
    if not done:
        return pieces.selectExpr("row", "0L as sequence_id", "0L as offset")
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out.select("row", "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents with their ``sequence_id`` and ``offset`` there.

    Sequences are filled without gaps from offset 0.  Every row is packed, so
    repeated rows and null ids take room of their own.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "token-pieces")
    pieces = cut_documents(docs, tokenizer, length, with_ids)
    pieces.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    pieces = spark.read.parquet(path)
    return pieces.join(pack_pieces(pieces.select("row", "length"), length), "row").drop("row")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))
