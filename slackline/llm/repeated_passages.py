"""Remove passages of words that occur more than once in a corpus, found by recompression.

Recompression replaces runs of equal words, and then pairs of neighbours, by new
symbols, round by round.  A symbol's name is a hash of what it consists of, so
all tasks give equal names without exchanging a dictionary, and whether two
neighbours join depends on their names alone.  Equal passages are therefore cut
into equal symbols, except for a few words at each end, where words outside may
take part (``LOST`` words at most).

So the symbols that begin in the middle of a window are the same wherever the
window occurs.  The one with the least name stands for the window, and windows
in a row with one symbol form a bundle:

* A bundle can only repeat if its symbol does, together with the words that all
  its windows have around it.  Most text ends here.
* Where such a symbol has one kind of bundle only, all its windows repeat.
* Otherwise the windows of one bundle of each kind are named and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slackline.llm.repeated_text import sliding
from slackline.llm.text import by_bytes, documents, hash_words, keyed_text, mix, split_words
from slackline.session import scratch_path

WIDTH = 35
ROUNDS = 2
RUN_WORDS = 2  # longest run of equal words that becomes one symbol
SYMBOL_WORDS = 2**ROUNDS  # longest symbol, as pairs join symbols of 1 word at most, then of 2, and so on
LOST = RUN_WORDS + SYMBOL_WORDS - 1
BLOCK_BYTES = 1 << 20
SPREAD = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 32) - 1)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * SPREAD + right)


def span_names(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit name of the ``width`` words from each place that has so many."""
    power, size, done, name = words, 1, 0, None
    while done < width:
        if width & size:
            part = power[done:]
            name = part if name is None else _join(name[: len(part)], part)
            done += size
        power, size = _join(power[:-size], power[size:]), 2 * size
    return name


def symbols(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the symbols that recompression leaves, and where each begins.

    ``first`` marks the words that begin a text; no symbol goes beyond it.
    """
    begins = first | (words != np.roll(words, 1))
    run, length = np.cumsum(begins) - 1, np.diff(np.append(np.flatnonzero(begins), len(words)))
    joined = ((length > 1) & (length <= RUN_WORDS))[run]
    name = np.where(joined, mix(words + length[run].astype(np.uint64)), words)
    at = np.flatnonzero(begins | ~joined)
    name = name[at]
    for k in range(ROUNDS):
        size = np.diff(np.append(at, len(words)))
        left = mix(name + np.uint64(k + 1)) >> np.uint64(63) == 1
        pair = left[:-1] & ~left[1:] & ~first[at[1:]] & (np.maximum(size[:-1], size[1:]) <= 2**k)
        name = np.concatenate([np.where(pair, _join(name[:-1], name[1:]), name[:-1]), name[-1:]])
        stays = np.concatenate([[True], ~pair])
        at, name = at[stays], name[stays]
    return name, at


def bundles(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Windows in a row that one symbol stands for: the names of the symbol with its surroundings and of
    the windows, the bundles' texts, first places and numbers of windows."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[: len(words) - width + 1] == text[width - 1 :]
    name, at = symbols(words, np.diff(text, prepend=-1) > 0)
    # the least upper half of a name, then the first place
    place = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    place[at] = (name & ~_PLACE) | at.astype(np.uint64)
    chosen = (sliding(place[LOST : len(words) - LOST], width - 2 * LOST, np.minimum) & _PLACE).astype(np.int64)
    stands = np.where(whole, chosen, -1)
    begins = np.flatnonzero(np.diff(stands, prepend=-2))
    size = np.diff(np.append(begins, len(stands)))
    begins, size = begins[whole[begins]], size[whole[begins]]
    around = span_names(words, 2 * LOST + 1)[chosen[begins] - LOST]
    offset = (chosen - np.arange(len(chosen))).astype(np.uint64)
    total = np.cumsum(np.append(np.uint64(0), mix(span_names(words, width) + SPREAD * offset)), dtype=np.uint64)
    return around, mix(total[begins + size] - total[begins]), text[begins], begins - offsets[text[begins]], size


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def find_bundles(texts: DataFrame, width: int) -> DataFrame:
    """All bundles of all texts as ``symbol``, ``windows``, ``row_key``, ``place`` and ``size``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, limit=BLOCK_BYTES):
            words, offsets = split_words(batch["text"])
            if len(words) < width:
                continue
            symbol, windows, text, place, size = bundles(hash_words(words), offsets, width)
            columns = [_signed(symbol), _signed(windows), batch["row_key"].take(pa.array(text)), pa.array(place.astype(np.int32)), pa.array(size.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["symbol", "windows", "row_key", "place", "size"])

    return texts.mapInArrow(scan, "symbol long, windows long, row_key long, place int, size int")


def name_windows(texts: DataFrame, width: int) -> DataFrame:
    """Every window of the given ``bundles`` of texts as ``symbol``, ``window``, ``row_key`` and ``place``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, limit=BLOCK_BYTES):
            words, offsets = split_words(batch["text"])
            names = span_names(hash_words(words), width)
            lists = batch["bundles"]
            own = lists.flatten()
            text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            place, size = own.field("place").to_numpy(), own.field("size").to_numpy()
            bundle = np.repeat(np.arange(len(size)), size)
            place = place[bundle] + np.arange(len(bundle)) - np.repeat(np.cumsum(size) - size, size)
            text = text[bundle]
            columns = [own.field("symbol").take(pa.array(bundle)), _signed(names[offsets[text] + place]), batch["row_key"].take(pa.array(text)), pa.array(place.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["symbol", "window", "row_key", "place"])

    return texts.mapInArrow(scan, "symbol long, window long, row_key long, place int")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as Parquet in the shared folder, where they take less room than in a checkpoint."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def repeated_windows(texts: DataFrame, width: int) -> DataFrame:
    """Runs of windows that occur more than once, as ``row_key``, ``place`` and ``size``."""
    found = _stored(find_bundles(texts, width), "passage-bundles")
    kinds = found.groupBy("symbol").agg(F.count("*").alias("n"), (F.min("windows") < F.max("windows")).alias("mixed"))
    shared = _stored(found.join(_stored(kinds.where("n > 1").drop("n"), "passage-symbols"), "symbol"), "shared-bundles")
    mixed = shared.where("mixed")
    one = F.min(F.struct("row_key", "place", "size")).alias("one")
    kinds = _stored(mixed.groupBy("symbol", "windows").agg(F.count("*").alias("n"), one), "bundle-kinds")
    again = mixed.join(kinds.where("n > 1").select("symbol", "windows"), ["symbol", "windows"], "left_semi")
    compared = kinds.groupBy("one.row_key").agg(F.collect_list(F.struct("symbol", "one.place", "one.size")).alias("bundles"))
    windows = _stored(name_windows(texts.join(compared, "row_key").select("row_key", "text", "bundles"), width), "passage-windows")
    twice = _stored(windows.groupBy("symbol", "window").count().where("count > 1").drop("count"), "repeated-windows")
    alone = windows.join(twice, ["symbol", "window"], "left_semi").select("row_key", "place", F.lit(1).alias("size"))
    return shared.where("not mixed").union(again).select("row_key", "place", "size").union(alone)


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Every row's ``doc_id``, ``kept`` text, ``n_words`` and ``n_removed`` words.

    A word goes if it lies in ``width`` consecutive words (14 at least) that also
    start anywhere else, in the same document or another; windows are judged on
    the input, not on what is left.  Kept words are joined by single spaces.  A
    null text has no words.  Repeated rows are copies like any others, and other
    columns are not read.
    """
    if width - 2 * LOST < SYMBOL_WORDS:
        raise ValueError(f"a window needs at least {SYMBOL_WORDS + 2 * LOST} words")
    texts = keyed_text(docs).withColumn("row_key", F.xxhash64("doc_id", "text"))
    spans = repeated_windows(texts.select("row_key", "text"), width).distinct()
    spans = spans.groupBy("row_key").agg(F.collect_list(F.struct("place", "size")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, limit=BLOCK_BYTES):
            words, offsets = split_words(batch["text"])
            lists = batch["spans"]
            own = lists.flatten()
            counts = np.where(lists.is_valid().to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy()), 0)
            start = np.repeat(offsets[:-1], counts) + own.field("place").to_numpy()
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + own.field("size").to_numpy() + width - 1, -1)
            stays = np.cumsum(change)[:-1] == 0
            before = np.concatenate([[0], np.cumsum(stays)])[offsets]
            kept = pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), words.filter(pa.array(stays)))
            columns = [batch["doc_id"], pc.binary_join(kept, " "), pa.array(np.diff(offsets)), pa.array(np.diff(offsets) - np.diff(before))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_words", "n_removed"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    joined = texts.join(spans, "row_key", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, f"doc_id {kind}, kept string, n_words long, n_removed long")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages takes from each document, with a digest of what stays."""
    cut = remove_repeated_passages(documents(spark, data_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
