"""Find benchmark passages in training documents, tolerating changed words.

Spaced seeds are fixed masks over a run of words that ignore some positions.
Hashing only the words a mask keeps lets a passage match although single words
were substituted.  Seeds of the benchmark meet those of the documents in a
join; around each hit the words are compared one by one, and a passage counts
if enough of it agrees.

A bit table of fixed size, filled from the benchmark's seeds, drops almost all
document seeds inside the scan, so what is shuffled follows the number of real
matches.  The same plan holds for a benchmark of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slackline.llm.text import by_bytes, documents, hash_words, keyed_text, split_words

#: 1 keeps a word, 0 ignores it.  One changed word in a passage of ``MIN_WORDS`` leaves a seed whole, wherever it is.
MASKS = ("11111111", "1101100110111", "1110010110011", "101110001011101", "1110110011011")
FILTER_BITS = 24  # the bit table has 2**FILTER_BITS bits (2 MB)
MIN_WORDS = 13  # an overlap this long counts; shorter benchmark items must match as a whole
BLOCK_BYTES = 1 << 20  # text bytes whose seeds are held at once
SENT_HITS = 1000  # hits sent on together, as each carries the words around it
MIN_PERCENT = 80  # of an overlap's words must agree


def clean_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of lower-case words without punctuation at their ends, and the texts' offsets."""
    words, offsets = split_words(pc.utf8_lower(texts))
    return hash_words(pc.utf8_trim(words, ".,;:!?\"'()[]*$%&#|")), offsets


def seed_hashes(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every seed of every mask that fits inside one text."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for number, mask in enumerate(MASKS):
        n = len(words) - len(mask) + 1
        if n <= 0:
            continue
        total = np.full(n, number + 1, np.uint64)
        for k, kept in enumerate(mask):
            if kept == "1":
                total = (total ^ words[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
                total ^= total >> np.uint64(29)
        inside = np.flatnonzero(np.arange(n) + len(mask) <= ends[:n])
        hashes.append(total[inside])
        places.append(inside)
    return np.concatenate(hashes), np.concatenate(places)


def benchmark_seeds(items: DataFrame, key: str = "item_id") -> DataFrame:
    """Seeds of all benchmark items: ``seed``, the item's key, the seed's ``place`` and the item's words.

    Items of fewer words than the shortest mask (8) have no seed and are not found.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, limit=1 << 20):
            words, offsets = clean_words(batch["text"])
            seeds, places = seed_hashes(words, offsets)
            row = np.searchsorted(offsets, places, side="right") - 1
            packed = pa.array([words[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(seeds.view(np.int64)),
                    batch["item"].take(pa.array(row)),
                    pa.array(places - offsets[row]),
                    packed.take(pa.array(row)),
                ],
                ["seed", "item", "place", "item_words"],
            )

    rows = items.select(F.col(key).alias("item"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["item"].dataType.simpleString()
    return rows.mapInArrow(build, f"seed long, item {kind}, place long, item_words binary")


def bit_table(seeds: DataFrame, width: int = FILTER_BITS) -> np.ndarray:
    """A table of ``2**width`` bits with a bit set for every ``seed``; its size never grows."""
    slot = F.col("seed").bitwiseAND(F.lit((1 << width) - 1))
    rows = (
        seeds.select(F.shiftright(slot, 3).cast("int").alias("byte"), F.expr("shiftleft(1, cast(seed & 7 as int))").alias("bit"))
        .groupBy("byte")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << (width - 3), np.uint8)
    table[rows["byte"].to_numpy()] = rows["bits"].to_numpy()
    return table


def candidate_seeds(docs: DataFrame, table: np.ndarray, around: int) -> DataFrame:
    """Document seeds that pass the bit table, each with up to ``around`` words on both sides."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in by_bytes(batches, limit=BLOCK_BYTES):
            words, offsets = clean_words(batch["text"])
            seeds, places = seed_hashes(words, offsets)
            slot = (seeds & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
            hit = np.flatnonzero((bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1)
            for part in np.array_split(hit, len(hit) // SENT_HITS + 1):
                at = places[part]
                row = np.searchsorted(offsets, at, side="right") - 1
                low, high = np.maximum(at - around, offsets[row]), np.minimum(at + around, offsets[row + 1])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(seeds[part].view(np.int64)),
                        batch["doc_id"].take(pa.array(row)),
                        pa.array(at - offsets[row]),
                        pa.array(at - low),
                        pa.array([words[a:b].tobytes() for a, b in zip(low, high)], pa.binary()),
                    ],
                    ["seed", "doc_id", "doc_place", "lead", "near_words"],
                )

    rows = keyed_text(docs)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"seed long, doc_id {kind}, doc_place long, lead long, near_words binary")


def longest_overlap(same: np.ndarray) -> tuple[int, int]:
    """Start and end of the longest run in which ``MIN_PERCENT`` percent of the words agree."""
    total = np.concatenate([[0], np.cumsum(np.where(same, 100 - MIN_PERCENT, -MIN_PERCENT))])
    # a run has enough equal words if the total is no lower at its end than at its start
    starts = np.searchsorted(-np.minimum.accumulate(total), -total)
    end = int((np.arange(len(total)) - starts).argmax())
    return int(starts[end]), end


def find_overlaps(docs: DataFrame, items: DataFrame, key: str = "item_id", around: int = 512) -> DataFrame:
    """Passages of benchmark items inside documents.

    Returns one row per document and item: ``doc_id``, ``item_id``,
    ``doc_word`` and ``item_word`` (where the longest overlap starts),
    ``n_words`` (its length) and ``n_equal`` (its equal words).  An overlap has
    ``MIN_WORDS`` words, or all words of a shorter item, of which
    ``MIN_PERCENT`` percent agree.  ``around`` bounds the words compared on
    each side of a hit; a longer passage has further hits of its own.
    Null and empty texts match nothing.
    """
    seeds = benchmark_seeds(items, key)
    found = candidate_seeds(docs, bit_table(seeds), around)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "near_words", BLOCK_BYTES):
            keep, starts, places, lengths, equal = [], [], [], [], []
            columns = [batch[c].to_pylist() for c in ("doc_place", "lead", "near_words", "place", "item_words")]
            for k, (doc_place, lead, near, place, item) in enumerate(zip(*columns)):
                near, item = np.frombuffer(near, np.uint64), np.frombuffer(item, np.uint64)
                back = min(lead, place)
                size = min(len(near) - lead, len(item) - place) + back
                same = near[lead - back : lead - back + size] == item[place - back : place - back + size]
                a, b = longest_overlap(same)
                if b - a >= min(MIN_WORDS, len(item)):
                    keep.append(k)
                    starts.append(doc_place - back + a)
                    places.append(place - back + a)
                    lengths.append(b - a)
                    equal.append(int(same[a:b].sum()))
            rows = batch.take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["item"], *(pa.array(x, pa.int64()) for x in (starts, places, lengths, equal))],
                ["doc_id", "item_id", "doc_word", "item_word", "n_words", "n_equal"],
            )

    kinds = {f.name: f.dataType.simpleString() for f in [*found.schema, *seeds.schema]}
    counts = "doc_word long, item_word long, n_words long, n_equal long"
    best = F.max(F.struct("n_words", "n_equal", (-F.col("doc_word")).alias("d"), (-F.col("item_word")).alias("i")))
    return (
        found.join(seeds, "seed")
        .select("doc_id", "item", "doc_place", "lead", "near_words", "place", "item_words")
        .mapInArrow(verify, f"doc_id {kinds['doc_id']}, item_id {kinds['item']}, {counts}")
        .groupBy("doc_id", "item_id")
        .agg(best.alias("x"))
        .select("doc_id", "item_id", (-F.col("x.d")).alias("doc_word"), (-F.col("x.i")).alias("item_word"), "x.n_words", "x.n_equal")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "item_id") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; rows with a null id always stay."""
    return docs.join(find_overlaps(docs, items, key).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``benchmark`` table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and the overlap."""
    return find_overlaps(documents(spark, data_dir), benchmark(spark, data_dir))
