"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of word shingles.  In each of several independent trees
documents branch by selected minwise tokens of their sets, so two documents
follow the same path with a probability that grows with their similarity.
Nodes are compared exhaustively: as pairs where few documents are outside the
largest known component, else block by block on full sets.  Only in nodes too
large for that are all documents compared with one pivot and branch further,
until their parts are small enough.  Every link is confirmed on full sets.

Groups of copies never meet in one task: equal sets are merged by a map-side
aggregate first, and members of one component are not compared again.

With 24 trees whose first nodes lie four tokens deep, a pair at the threshold
of 0.8 shares a first node with probability above 0.99999, and closer pairs with
more.  Deeper nodes branch by four tokens at once into four children.  A pair at
the threshold shares 1.64 of them on average, so however often its nodes branch,
some shared node is left in one of the trees with probability above 0.9999.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slackline.llm.text import by_bytes, documents, hash_words, mix, split_words, window_hashes
from slackline.session import cut_lineage, scratch_path

TREES = 24
FIRST_DEPTH = 4
TOKENS = TREES * FIRST_DEPTH
CHILDREN = 4
FEW_OUTSIDERS = 8
BLOCK_SHINGLES = 1 << 16  # in one block of a node, about
NODE_BLOCKS = 16  # nodes of more blocks branch
SIMILAR_PERCENT = 80


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and the texts' offsets into them.

    A text with fewer than ``width`` words has its whole word sequence as its
    only shingle; one without words has none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    hashes = hash_words(words)
    shingles, starts = window_hashes(hashes, offsets, width)
    counts = np.diff(offsets)
    rows = np.repeat(np.arange(len(texts)), np.diff(starts))
    for short in range(1, width):
        own = np.flatnonzero(counts == short)
        if len(own):
            whole, at = window_hashes(hashes, offsets, short)
            shingles = np.concatenate([shingles, mix(whole[at[own]] + np.uint64(short))])
            rows = np.concatenate([rows, own])
    order = np.lexsort((shingles, rows))
    shingles, rows = shingles[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (shingles[1:] != shingles[:-1])
    sizes = np.bincount(rows[new], minlength=len(texts))
    return shingles[new], np.concatenate([[0], np.cumsum(sizes)])


def minwise_tokens(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every text and each of ``TOKENS`` orders, the smallest shingle in that order (32 bits of it)."""
    full = np.flatnonzero(np.diff(offsets))
    out = np.zeros((len(offsets) - 1, TOKENS), np.int32)
    if len(full):
        salts = mix(np.arange(1, 2 * TOKENS + 1, dtype=np.uint64)).reshape(-1, 2)
        for k, (salt, factor) in enumerate(salts):
            least = np.minimum.reduceat((shingles ^ salt) * (factor | np.uint64(1)), offsets[full])
            out[full, k] = (mix(least) >> np.uint64(33)).astype(np.int32)
    return out


def _set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """Per row: ``doc_id``, ``text_key``, ``n_shingles``, ``set_key`` (null without shingles) and tokens."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            shingles, offsets = shingle_sets(batch["text"], width)
            tokens = minwise_tokens(shingles, offsets)
            keys = [_set_key(shingles[a:b]) if b > a else None for a, b in zip(offsets, offsets[1:])]
            lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * TOKENS, tokens.reshape(-1))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(np.diff(offsets)), pa.array(keys, pa.binary()), lists],
                ["doc_id", "text_key", "n_shingles", "set_key", "tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_key long, n_shingles long, set_key binary, tokens array<int>"
    return docs.select("doc_id", "text", "text_key").mapInArrow(sketch, schema)


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """``set_key`` and the sorted shingle hashes of each different set."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            shingles, offsets = shingle_sets(batch["text"], width)
            sets = [shingles[a:b] for a, b in zip(offsets, offsets[1:]) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_key(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["set_key", "shingles"],
            )

    return docs.select("text").mapInArrow(build, "set_key binary, shingles binary").dropDuplicates(["set_key"])


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets share at least ``percent`` of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch["one"], batch["two"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, two))
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                both = int((y[at] == x).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.select("a", "b")
        .join(sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("one")), "a")
        .join(sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("two")), "b")
        .select("a", "b", "one", "two")
        .mapInArrow(compare, "a binary, b binary")
    )


def connected(edges: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the smallest connected id) for every end of the edges ``a``, ``b``.

    Each step hangs every node's larger neighbours on its smallest neighbour,
    then the same for the smaller ones, until all hang on one root.
    """
    state = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while True:
        both = state.union(state.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = cut_lineage(small.union(low).distinct())
        inner = after.select(F.col("b").alias("a")).distinct().join(after, "a", "left_semi")
        if after.groupBy("a").count().where("count > 1").isEmpty() and inner.isEmpty():
            return after.select(F.col("a").alias("id"), F.col("b").alias("root"))
        state = after


def first_nodes(sets: DataFrame) -> DataFrame:
    """Each set's node in every tree: ``path``, ``set_key``, ``n_shingles`` and ``tokens``."""
    paths = [
        F.xxhash64(F.lit(t), *[F.col("tokens")[t * FIRST_DEPTH + k] for k in range(FIRST_DEPTH)]) for t in range(TREES)
    ]
    return sets.select(F.explode(F.array(*paths)).alias("path"), "set_key", "n_shingles")


def next_nodes(members: DataFrame, tokens: DataFrame) -> DataFrame:
    """Branch the members of nodes into ``CHILDREN`` nodes each, by ``FIRST_DEPTH`` tokens that their path selects."""

    def child(salt: int) -> Column:
        places = [F.pmod(F.xxhash64("path", F.lit(salt), F.lit(k)), F.lit(TOKENS)) + 1 for k in range(FIRST_DEPTH)]
        return F.xxhash64("path", F.lit(salt), *[F.element_at("tokens", p.cast("int")) for p in places])

    children = F.array(*map(child, range(CHILDREN)))
    return members.join(tokens, "set_key").select(F.explode(children).alias("path"), "set_key", "n_shingles")


def similar_rows(
    sets: list[np.ndarray], rows: np.ndarray, others: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """For each of ``rows``, those of ``others`` whose sets share at least ``percent`` of the union with its set."""
    if not len(rows) or not len(others):
        return
    sizes = np.array([len(s) for s in sets])
    shingles, codes = np.unique(np.concatenate([sets[k] for k in others]), return_inverse=True)
    holders = np.repeat(np.arange(len(others)), sizes[others])[np.argsort(codes, kind="stable")]
    starts = np.concatenate([[0], np.cumsum(np.bincount(codes))])
    for row in rows:
        at = np.minimum(np.searchsorted(shingles, sets[row]), len(shingles) - 1)
        at = at[shingles[at] == sets[row]]
        n = starts[at + 1] - starts[at]
        places = np.repeat(starts[at] - np.cumsum(n) + n, n) + np.arange(n.sum())
        both = np.bincount(holders[places], minlength=len(others))
        yield row, others[100 * both >= percent * (sizes[row] + sizes[others] - both)]


def node_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join all similar members of each node, found by comparing its blocks with each other.

    Members of one known component are not compared.
    """
    blocks = F.ceil(F.col("shingles") / BLOCK_SHINGLES)
    block = F.pmod(F.xxhash64("set_key", F.lit(1)), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    dealt = (
        members.select("path", "set_key", "root", (F.col("root") == F.col("main")).alias("inside"), block.alias("block"), other.alias("other"))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .join(sets.select("set_key", F.col("shingles").alias("own")), "set_key")
        .select("path", "low", "high", "block", "set_key", "root", "inside", "own")
    )

    def compare(rows: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows["own"]]
        group = rows["root"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
        inside = rows["inside"].to_numpy()
        first = rows["block"].to_numpy() == rows["low"].to_numpy()
        one = rows["low"][0].as_py() == rows["high"][0].as_py()
        left, right = first, first if one else ~first
        found = similar_rows(sets, np.flatnonzero(left & ~inside), np.flatnonzero(right), percent)
        if not one:
            found = chain(found, similar_rows(sets, np.flatnonzero(right & ~inside), np.flatnonzero(left & inside), percent))
        links = []
        for row, near in found:
            for k in near[group[near] != group[row]]:
                if group[k] != group[row]:
                    links.append((row, k))
                    group[group == group[k]] = group[row]
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({name: rows["set_key"].take(pa.array(ends[:, k])) for k, name in enumerate("ab")})

    return dealt.groupBy("path", "low", "high").applyInArrow(compare, "a binary, b binary")


def _pair(x: str, y: str) -> list[Column]:
    names = {"set_key": "ab", "n_shingles": "nm"}
    return [F.col(f"{side}.{c}").alias(n[k]) for c, n in names.items() for k, side in enumerate((x, y))]


def _with_pivot(members: DataFrame) -> DataFrame:
    own = members.select(F.struct("set_key", "n_shingles", "root").alias("x"), "pivot")
    return own.where("x.root <> pivot.root").select(*_pair("x", "pivot"))


def _outsider_pairs(members: DataFrame) -> DataFrame:
    """Pairs of each node's few outsiders with all its members from other components."""
    own = F.struct("set_key", "n_shingles", "root")
    listed = members.where("root <> main").groupBy("path").agg(F.collect_list(own).alias("all"))
    every = members.select("path", own.alias("x")).join(listed, "path").select("x", F.explode("all").alias("y"))
    pairs = every.where("x.root <> y.root").select(*_pair("x", "y"))
    swap = F.col("a") < F.col("b")
    return pairs.select(
        F.greatest("a", "b").alias("a"),
        F.least("a", "b").alias("b"),
        F.when(swap, F.col("m")).otherwise(F.col("n")).alias("n"),
        F.when(swap, F.col("n")).otherwise(F.col("m")).alias("m"),
    )


def _mixed_nodes(members: DataFrame, common_pivot: bool) -> DataFrame:
    """Members of nodes with several components, and of each node its largest one (``main``), the
    number of members outside it (``outsiders``), of ``shingles`` in all its sets, and a ``pivot``."""
    order = F.lit(0).cast("long") if common_pivot else F.xxhash64("path", "set_key")
    own = F.struct(order.alias("order"), "set_key", "n_shingles", "root")
    parts = members.groupBy("path", "root").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("shingles"), F.min(own).alias("pivot"))
    nodes = parts.groupBy("path").agg(
        (F.sum("size") - F.max("size")).alias("outsiders"),
        F.max_by("root", F.struct("size", "root")).alias("main"),
        F.sum("shingles").alias("shingles"),
        F.min("pivot").alias("pivot"),
    )
    return members.join(nodes.where("outsiders > 0"), "path")


def link_sets(sets: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame | None:
    """Components of similar sets as ``id`` and ``root``; sets linked with nothing are absent.

    ``sets`` has one row per different set; ``texts`` yields the full sets of
    given ones.  None if no two sets are similar.
    """
    nodes = first_nodes(sets)
    shared = nodes.groupBy("path").count().where("count > 1").select("path")
    nodes = cut_lineage(nodes.join(shared, "path"))
    if nodes.isEmpty():
        return None
    wanted = sets.join(nodes.select("set_key").distinct(), "set_key", "left_semi").select("doc_id", "text_key")
    chosen = texts.join(wanted, (texts["text_key"] == wanted["text_key"]) & texts["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi")
    full = cut_lineage(full_sets(chosen, width))
    roots, edges, tried = None, None, None
    for depth in count():
        members = nodes.withColumn("root", F.col("set_key"))
        if roots is not None:
            known = roots.withColumnRenamed("id", "set_key")
            members = nodes.join(known, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
        mixed = cut_lineage(_mixed_nodes(members, common_pivot=depth == 0))
        if mixed.isEmpty():
            return roots
        if depth == 0:
            # most copies hang on the pivot they meet most often; the next step compares what is left
            often = _with_pivot(mixed).groupBy("a", "b", "n", "m").count()
            best = F.max_by(F.struct("b", "n", "m"), F.struct("count", "b"))
            pairs = often.groupBy("a").agg(best.alias("x")).select("a", "x.*")
        else:
            few = F.col("outsiders") <= FEW_OUTSIDERS
            large = ~few & (F.col("shingles") > NODE_BLOCKS * BLOCK_SHINGLES)
            pairs = _outsider_pairs(mixed.where(few)).union(_with_pivot(mixed.where(large))).distinct()
        able = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
        pairs = pairs.where(able).select("a", "b")
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = cut_lineage(pairs)
        tried = pairs if tried is None else tried.union(pairs)
        found = confirm(pairs, full, percent)
        if depth:
            found = found.union(node_links(mixed.where(~few & ~large), full, percent))
        found = cut_lineage(found)
        if not found.isEmpty():
            edges = found if edges is None else edges.union(found)
            roots = connected(edges)
            edges = roots.select(F.col("id").alias("a"), F.col("root").alias("b"))
        if depth:
            nodes = next_nodes(mixed.where(large).select("path", "set_key", "n_shingles"), sets.select("set_key", "tokens"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group every row of ``docs`` with the documents it is linked to, directly or through others.

    Two documents are linked if their sets of ``width``-word shingles (letters
    A-Z in lower case) share at least ``percent`` of their union.  Returns per
    row ``doc_id``, ``text_key`` (a hash of the text), ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` of its group) and ``stays``, true
    for one document of each group.  Null and blank texts are linked with
    nothing and stay; null ids are passed over as a group's smallest unless it
    has no other.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
    path = scratch_path(spark, "near-duplicate-sketches")
    sketch_documents(texts, width).write.parquet(path)
    sketches = spark.read.parquet(path)
    own = F.struct("doc_id", "text_key")
    sets = (
        sketches.where("set_key is not null")
        .groupBy("set_key")
        .agg(F.min(own).alias("x"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens"))
        .select("set_key", "x.*", "n_shingles", "tokens")
    )
    sets = cut_lineage(sets)
    roots = link_sets(sets, texts, width, percent)
    rows = sketches.drop("tokens").withColumn("root", F.col("set_key"))
    if roots is not None:
        known = roots.withColumnRenamed("id", "set_key")
        rows = rows.drop("root").join(known, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    first = rows.where("root is not null").groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    )
    grouped = rows.join(first, "root", "left")
    is_first = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key").eqNullSafe(F.col("first"))
    return grouped.select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (F.col("root").isNull() | is_first).alias("stays"),
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; rows with equal id and text count as one."""
    staying = near_duplicate_groups(docs, width, percent).where("stays").select("doc_id", "text_key").distinct()
    keyed = docs.withColumn("__text_key", F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))))
    same = (keyed["__text_key"] == staying["text_key"]) & keyed["doc_id"].eqNullSafe(staying["doc_id"])
    return keyed.join(staying, same, "left_semi").dropDuplicates(["doc_id", "__text_key"]).drop("__text_key")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    return near_duplicate_groups(documents(spark, data_dir), width=2).select(
        "doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")
    )
