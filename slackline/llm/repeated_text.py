"""Remove long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts anywhere
else goes, in the same document or another.  Whether a string repeats is
decided in the array of all ``LENGTH``-byte suffix prefixes, sorted by a 64-bit
name of each prefix: equal prefixes are neighbours there.  Names take the
place of recursive ranking, so no order has to be sent back between rounds.

Most repeats are settled before that, so that the sorted array stays small:

* Texts that occur as a whole more than once are repeats; one copy goes on.
* A string's smallest 32-byte gram is the same in each of its copies, so only
  strings whose smallest gram occurs twice can repeat.
* Neighbouring strings with one smallest gram form a window of about 85.  All
  strings of a window that occurs twice repeat.  Strings are named one by one
  only where a gram has different windows, and once for each of these.

Bit tables of fixed size hold the choices.  Fuller tables only let more strings
through to the exact steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slackline.llm.decontamination import bit_table
from slackline.llm.text import by_bytes, documents, keyed_text, mix
from slackline.session import scratch_path

LENGTH = 200
GRAM = 32
TABLE_BITS = 27  # 16 MB
BLOCK_BYTES = 1 << 18  # text bytes read at once, few enough for a processor's cache
PART_BYTES = 4 << 20  # text bytes whose prefixes are sorted together
COMMON = 1000  # a gram with more different windows has its strings sorted in ``SHARES`` places
SHARES = 64
SPREAD = np.uint64(0x9E3779B97F4A7C15)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    both = left * SPREAD + right
    return both ^ (both >> np.uint64(31))


def prefix_names(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name for the string of ``length`` bytes at every place that has one."""
    power, size, done, name = _BYTE[data], 1, 0, None
    while True:
        if length & size:
            # the part of this size follows the parts already named
            part = power[done:]
            name = part.copy() if name is None else _join(name[: len(part)], part)
            done += size
        if done == length:
            return mix(name)
        power = _join(power[:-size], power[size:])
        size *= 2


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    rest = width - size
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def in_table(bits: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Whether the bit of each name is set in a table (see ``bit_table``)."""
    slot = (names & np.uint64(8 * len(bits) - 1)).astype(np.int64)
    return ((bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1).astype(bool)


class Block:
    """Several texts in one run of bytes, and the windows of neighbouring strings with one smallest gram."""

    def __init__(self, keys: np.ndarray, texts: list[bytes]) -> None:
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        length = np.fromiter(map(len, texts), np.int64, len(texts))
        lead = LENGTH - 1  # a text's last places start no string
        inside = np.stack([length - lead, np.full(len(texts), lead)], 1).reshape(-1)
        fits = np.repeat(np.tile([True, False], len(texts)), inside)[: len(self.data) - lead]
        self.grams = prefix_names(self.data, GRAM)
        self.least = np.where(fits, sliding(self.grams, LENGTH - GRAM + 1, np.minimum), 0)
        change = np.concatenate([[True], self.least[1:] != self.least[:-1], [True]]) | np.diff(fits, prepend=False, append=False)
        edges = np.flatnonzero(change)
        held = fits[edges[:-1]]
        self.starts, self.sizes = edges[:-1][held], np.diff(edges)[held]
        self.row = np.searchsorted(np.cumsum(length), self.starts, side="right")
        self.keys, self.places = keys[self.row], self.starts - (np.cumsum(length) - length)[self.row]
        self.gram = self.least[self.starts]
        self.spots = mix(self.keys.view(np.uint64) + SPREAD * (self.places + 1).astype(np.uint64))
        self.ends = np.cumsum(length)

    def anchors(self) -> np.ndarray:
        """Places of the grams that are smallest in some string."""
        edge = np.zeros(LENGTH - GRAM, np.uint64)
        return np.flatnonzero(sliding(np.concatenate([edge, self.least, edge]), LENGTH - GRAM + 1, np.maximum) == self.grams)

    def strings(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Names of all strings in some windows, their places in the window, and where each window begins in these."""
        sizes = self.sizes[windows]
        begin = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(begin, sizes)
        if not len(place):
            return np.zeros(0, np.uint64), place, begin
        return prefix_names(self.data, LENGTH)[np.repeat(self.starts[windows], sizes) + place], place, begin


def _blocks(batches: Iterator[pa.RecordBatch], chosen: np.ndarray) -> Iterator[Block]:
    """The texts whose rows are chosen."""
    for batch in by_bytes(batches, limit=BLOCK_BYTES):
        held = pa.array(in_table(chosen, batch["row_key"].to_numpy().view(np.uint64)))
        texts = batch["text"].filter(held).to_pylist()
        if texts:
            yield Block(batch["text_key"].filter(held).to_numpy(), texts)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def repeated_grams(texts: DataFrame, chosen: Broadcast) -> DataFrame:
    """Names (``seed``) of grams that are smallest in some long string and occur at two places or more."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, chosen.value):
            names, times = np.unique(block.grams[block.anchors()], return_counts=True)
            yield pa.RecordBatch.from_arrays([_signed(names), pa.array(times)], ["seed", "times"])

    seen = texts.mapInArrow(scan, "seed long, times long").groupBy("seed").agg(F.sum("times").alias("times"))
    return seen.where("times > 1").select("seed")


def candidate_windows(texts: DataFrame, chosen: Broadcast, grams: Broadcast) -> DataFrame:
    """Windows whose gram is in the table ``grams``.

    ``within`` tells that the gram lies at several places of the text, so that
    strings of one window may equal each other.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, chosen.value):
            keep = np.flatnonzero(in_table(grams.value, block.gram))
            if not len(keep):
                continue
            anchors = block.anchors()
            text = np.searchsorted(block.ends, anchors, side="right")
            own, times = np.unique(mix(block.grams[anchors] + text.astype(np.uint64)), return_counts=True)
            within = np.isin(mix(block.gram[keep] + block.row[keep].astype(np.uint64)), own[times > 1])
            names, place, begin = block.strings(keep)
            total = np.add.reduceat(mix(names + SPREAD * place.astype(np.uint64)), begin)
            windows = mix(total + block.sizes[keep].astype(np.uint64))
            columns = [_signed(x) for x in (block.gram[keep], windows, block.spots[keep])]
            columns += [pa.array(block.keys[keep]), pa.array(within)]
            columns += [pa.array(x[keep].astype(np.int32)) for x in (block.places, block.sizes)]
            yield pa.RecordBatch.from_arrays(columns, ["gram", "name", "spot", "text_key", "within", "place", "size"])

    return texts.mapInArrow(scan, "gram long, name long, spot long, text_key long, within boolean, place int, size int")


def equal_strings(texts: DataFrame, chosen: Broadcast, grams: Broadcast, spots: Broadcast, common: Broadcast) -> DataFrame:
    """``text_key`` and ``runs`` (starts and sizes, 32-bit numbers) of equal strings in windows that ``grams`` and ``spots`` hold.

    Equal strings have the same smallest gram, so a window's strings are sorted
    together with those of all windows of its gram and travel as one run.  Only
    windows of a gram in ``common`` are taken apart, and dealt by their strings.
    """
    size = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for block in _blocks(batches, chosen.value):
            named = np.flatnonzero(in_table(grams.value, block.gram) & in_table(spots.value, block.spots))
            names, place, _ = block.strings(named)
            apart = in_table(common.value, block.gram[named])
            starts = np.flatnonzero((place == 0) | np.repeat(apart, block.sizes[named]))
            window = np.repeat(np.arange(len(named)), block.sizes[named])[starts]
            share = np.where(apart[window], names[starts] % np.uint64(SHARES), np.uint64(0))
            part = mix(block.gram[named][window] + share) % np.uint64(parts)
            places = (block.places[named][window] + place[starts]).astype(np.uint32)
            sizes = np.diff(starts, append=len(names)).astype(np.uint32)
            held.append((names, part.astype(np.int64), block.keys[named][window], places, sizes))
            total += len(names)
            if total > 1 << 20:
                yield deal(held)
                held, total = [], 0
        if total:
            yield deal(held)

    def deal(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        names, part, *runs = [np.concatenate(x) for x in zip(*held)]
        names = names[np.argsort(np.repeat(part, runs[-1]), kind="stable")]
        order = np.argsort(part, kind="stable")
        part, runs = part[order], [x[order] for x in runs]
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        ends = np.concatenate([[0], np.cumsum(runs[-1], dtype=np.int64)])
        pack = lambda x, at: pa.array([x[a:b].tobytes() for a, b in zip(at, [*at[1:], len(x)])], pa.binary())
        columns = [pa.array(part[cuts]), pack(names, ends[cuts]), *(pack(x, cuts) for x in runs)]
        return pa.RecordBatch.from_arrays(columns, ["part", "names", "keys", "places", "sizes"])

    def compare(group: pa.Table) -> pa.Table:
        read = lambda c, kind: np.frombuffer(b"".join(group[c].to_pylist()), kind)
        names, keys, places, sizes = read("names", np.uint64), read("keys", np.int64), read("places", np.uint32), read("sizes", np.uint32)
        order = np.argsort(names)
        same = names[order][1:] == names[order][:-1]
        again = np.zeros(len(names) + 1, bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        begin = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        edge = np.zeros(len(names) + 1, bool)
        edge[begin] = True
        starts = np.flatnonzero(again[:-1] & (edge[:-1] | ~np.concatenate([[False], again[:-2]])))
        stops = np.flatnonzero(again[:-1] & (edge[1:] | ~again[1:])) + 1
        run = np.searchsorted(begin, starts, side="right") - 1
        found = np.stack([places[run] + starts - begin[run], stops - starts], 1).astype(np.uint32)
        order = np.argsort(keys[run], kind="stable")
        keys, found = keys[run][order], found[order]
        cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        lists = [found[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(keys)])]
        return pa.table({"text_key": pa.array(keys[cuts], pa.int64()), "strings": pa.array(lists, pa.binary())})

    named = texts.mapInArrow(name, "part long, names binary, keys binary, places binary, sizes binary")
    return named.groupBy("part").applyInArrow(compare, "text_key long, strings binary")


def repeated_places(texts: DataFrame) -> DataFrame:
    """Where repeated strings start in each text: ``runs`` of starts, and more of them as ``strings`` (see ``equal_strings``)."""
    spark = texts.sparkSession
    share = lambda seeds, width=TABLE_BITS: spark.sparkContext.broadcast(bit_table(seeds, width))
    texts = texts.where(F.octet_length("text") >= LENGTH)
    copies = texts.groupBy("text_key").agg(
        F.count("*").alias("times"), F.min("row_key").alias("seed"), F.max(F.octet_length("text")).alias("n_bytes")
    )
    chosen = share(copies.select("seed"))
    path = scratch_path(spark, "repeated-windows")
    candidate_windows(texts, chosen, share(repeated_grams(texts, chosen))).write.parquet(path)
    windows = spark.read.parquet(path)
    different = windows.groupBy("gram", "name").agg(
        F.count("*").alias("times"), F.min("spot").alias("seed"), F.max("within").alias("within")
    )
    path = scratch_path(spark, "different-windows")
    different.write.parquet(path)
    different = spark.read.parquet(path)
    mixed = different.groupBy(F.col("gram").alias("seed")).agg(F.count("*").alias("n"), F.max("within").alias("within"))
    grams, common = share(mixed.where("n > 1 or within").select("seed")), share(mixed.where(f"n > {COMMON}").select("seed"), 20)
    strings = equal_strings(texts, chosen, grams, share(different.select("seed")), common)
    whole = copies.where("times > 1").select("text_key", F.lit(0).alias("place"), F.expr(f"n_bytes - {LENGTH - 1}").alias("size"))
    again = windows.join(different.where("times > 1").select("gram", "name"), ["gram", "name"], "left_semi")
    runs = whole.unionByName(again.select("text_key", "place", "size")).select("text_key", F.struct("place", "size").alias("run"))
    found = runs.unionByName(strings, allowMissingColumns=True).groupBy("text_key")
    return found.agg(F.collect_list("run").alias("runs"), F.collect_list("strings").alias("strings"))


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, ``kept`` bytes, ``n_bytes``, ``n_removed`` and ``n_spans`` (runs removed).

    Texts are taken as UTF-8 bytes, a null text as empty; strings are judged on
    the input, not on what is left.  Repeated rows are copies like any others.
    """
    rows = keyed_text(docs).withColumn("text_key", F.xxhash64("text"))
    texts = rows.select("text_key", F.xxhash64("doc_id", "text_key").alias("row_key"), F.encode("text", "utf-8").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            kept, counts = [], []
            for text, runs, lists in zip(batch["text"], batch["runs"], batch["strings"].to_pylist()):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if runs.is_valid:
                    more = np.frombuffer(b"".join(lists), np.uint32).astype(np.int64)
                    starts = np.concatenate([runs.values.field("place").to_numpy(), more[::2]])
                    sizes = np.concatenate([runs.values.field("size").to_numpy(), more[1::2]])
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + sizes + LENGTH - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                kept.append(data[~gone].tobytes())
                counts.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone))))
            columns = [pa.array(c, pa.int64()) for c in np.array(counts, np.int64).reshape(-1, 3).T]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.binary()), *columns], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    joined = rows.withColumn("text", F.encode("text", "utf-8")).join(repeated_places(texts), "text_key", "left")
    schema = f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long"
    return joined.select("doc_id", "text", "runs", "strings").mapInArrow(cut, schema)


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated text takes from each document, with a digest of what stays."""
    cut = remove_repeated_text(documents(spark, data_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
