"""Token ids in compact binary files.

Ids are replaced by their rank among all ids of the corpus, most frequent
first, and written in as few bytes as the rank needs, one to four.  The byte
lengths stand apart from the data: a control byte holds those of four ids, two
bits each.  A reader turns control bytes into lengths and positions through a
table, and so decodes whole blocks in numpy without a loop over ids.

A store is a folder of Parquet tables: ``vocabulary`` (rank to id) and
``blocks``, in ascending order of document keys.  Each block holds whole
documents: their keys, their numbers of ids, control bytes and data bytes.
Blocks are written by Spark, so any file system that Spark reaches will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slackline.llm.packing import tokenizer_file
from slackline.llm.text import by_bytes, documents, keyed_text
from slackline.llm.tokenize import encode_texts, load_tokenizer
from slackline.session import scratch_path

#: For each control byte the data bytes of its four ids.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
BLOCK_COLUMNS = ["shard", "before", "doc_id", "n_ids", "control", "data"]


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of a run of ranks."""
    size = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[: len(ranks)] = size
    control = padded.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = np.ascontiguousarray(ranks.astype("<u4")).view(np.uint8).reshape(-1, 4)
    return control.astype(np.uint8).tobytes(), data[np.arange(4)[None, :] <= size[:, None]].tobytes()


def data_sizes(control: bytes, counts: np.ndarray) -> np.ndarray:
    """Data bytes of every id of several documents, whose control bytes each start anew."""
    groups = -(-counts // 4)
    ends = np.cumsum(groups) * 4
    used = np.ones(int(groups.sum()) * 4, bool)
    for spare in range(1, 4):
        used[ends[groups * 4 - counts >= spare] - spare] = False
    return LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[used]


def decode_ranks(control: bytes, data: bytes, counts: np.ndarray) -> np.ndarray:
    """Ranks of documents with the given numbers of ids."""
    size = data_sizes(control, counts)
    start = np.cumsum(size) - size
    stream = np.frombuffer(data, np.uint8)
    ranks = stream[start].astype(np.uint32)
    for k in range(1, 4):
        longer = np.flatnonzero(size > k)
        ranks[longer] |= stream[start[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


def id_type(tokenizer: str, end_id: int) -> str:
    """The little-endian type that holds every id: 16 bits, or 32 for a vocabulary beyond them."""
    return "<u2" if max(load_tokenizer(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` (in the form of ``id_type``) of every document, with its end id."""
    kind = id_type(tokenizer, end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            found, edges = encode_texts(batch["text"], tokenizer, spaces_matter=True)
            ids = [np.append(found[a:b], np.uint32(end_id)).astype(kind).tobytes() for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def _ids(batch: pa.RecordBatch, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in batch["ids"]]


def count_ids(rows: DataFrame, size: int, kind: str) -> DataFrame:
    """``id`` and its ``count`` over all tokenized documents, for ids below ``size``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in by_bytes(batches, "ids"):
            total += np.bincount(np.concatenate(_ids(batch, kind)), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "count"])

    return rows.select("ids").mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Tokenize all documents, end each with ``end_id`` and write the store at ``path``.

    Null texts count as empty.  Documents lie in ascending order of ``doc_id``,
    null keys first; rows with the same key lie next to each other.
    """
    spark = docs.sparkSession
    # written once, because both the ranks and the order of documents need all ids
    unordered = scratch_path(spark, "token-ids")
    tokenized(keyed_text(docs), tokenizer, end_id).write.parquet(unordered)
    rows = spark.read.parquet(unordered)
    size = max(load_tokenizer(tokenizer).get_vocab_size(), end_id + 1)
    by_count = Window.orderBy(F.desc("count"), "id")  # over the vocabulary, whose size is fixed
    kind = id_type(tokenizer, end_id)
    ranked = count_ids(rows, size, kind).select((F.row_number().over(by_count) - 1).alias("rank"), "id")
    ranked.coalesce(1).write.parquet(f"{path}/vocabulary")
    ids = read_vocabulary(spark, path)
    rank_of = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
    rank_of[ids] = np.arange(len(ids), dtype=np.uint32)
    shared = spark.sparkContext.broadcast(rank_of)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in by_bytes(batches, "ids"):
            own = _ids(batch, kind)
            control, data = zip(*(encode_ranks(shared.value[x]) for x in own))
            counts = np.array([len(x) for x in own])
            columns = [
                batch["shard"][:1],
                pa.array([before], pa.int64()),
                pa.array([batch["doc_id"].to_pylist()], pa.list_(batch["doc_id"].type)),
                pa.array([counts], pa.list_(pa.int64())),
                pa.array([b"".join(control)], pa.binary()),
                pa.array([b"".join(data)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, BLOCK_COLUMNS)
            before += int(counts.sum())

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("shard", F.spark_partition_id())
    key = rows.schema["doc_id"].dataType.simpleString()
    schema = f"shard int, before long, doc_id array<{key}>, n_ids array<long>, control binary, data binary"
    ordered.mapInArrow(encode, schema).write.parquet(f"{path}/blocks")


def read_vocabulary(spark: SparkSession, path: str) -> np.ndarray:
    """The id of each rank."""
    rows = spark.read.parquet(f"{path}/vocabulary").orderBy("rank").toArrow()
    return rows["id"].to_numpy()


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``, ``ids``."""
    ids = spark.sparkContext.broadcast(read_vocabulary(spark, path).astype("<u4"))
    blocks = spark.read.parquet(f"{path}/blocks")
    own = F.aggregate("n_ids", F.lit(0).cast("long"), lambda s, x: s + x)
    shards = blocks.groupBy("shard").agg(F.sum(own).alias("total"))  # a row for each written partition
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = blocks.join(F.broadcast(shards), "shard").withColumn("first", F.col("before") + F.col("base"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                keys, counts = batch["doc_id"][k].values, batch["n_ids"][k].values.to_numpy()
                found = ids.value[decode_ranks(batch["control"][k].as_py(), batch["data"][k].as_py(), counts)]
                edges = np.concatenate([[0], np.cumsum(counts)])
                own = [found[a:b] for a, b in zip(edges, edges[1:])]
                columns = [keys, pa.array(edges[:-1] + batch["first"][k].as_py()), pa.array(counts)]
                columns.append(pa.array([zlib.crc32(x) for x in own], pa.int64()))
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(edges.astype(np.int32), pa.array(found.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = blocks.schema["doc_id"].dataType.elementType.simpleString()
    schema = f"doc_id {kind}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return placed.select("doc_id", "n_ids", "control", "data", "first").mapInArrow(decode, schema)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and report each document as read back from them."""
    path = scratch_path(spark, "token-files")
    write_token_files(documents(spark, data_dir), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path, with_ids=False)
