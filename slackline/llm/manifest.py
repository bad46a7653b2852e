"""A Merkle manifest of a document table: one root digest, and short proofs that a document belongs to it.

Every document is a leaf, the SHA-256 of its fields.  The leaves of one source,
in order of ``doc_id``, form a tree in which ``RUN`` neighbours make one node;
the roots of all sources form one more tree in the same way.  Digests are
hashed and returned as lowercase hex text.

Only every ``SPAN``-th level is stored.  A stored node stands for an aligned
subtree of ``RUN ** SPAN`` stored nodes below it, few enough for one row, so the
levels between are computed anew from these wherever a proof needs them, and
are not kept.  Proofs are made from the top down: each subtree adds its part to
what its own node has got from above.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RUN = 3
SPAN = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest() -> Column:
    """The digest of a document: each field as its UTF-8 length, a colon and its value, or ``-`` if null."""
    values = [F.col(c).cast("string") for c in FIELDS]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]))


def numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` (from 0) and the tree's ``size``.

    Rows are dealt and sorted by range, so a tree may spread over many tasks;
    what precedes a task's share of a tree is summed from one count per share.
    """
    by = ["tree", *order]
    ranged = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("row", F.monotonically_increasing_id())
    ranged.write.parquet(path)
    placed = rows.sparkSession.read.parquet(path).withColumn("share", F.shiftright("row", 33))
    shares = placed.groupBy("tree", "share").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.expr("sum(n) over (partition by tree order by share) - n")
    shares = shares.select("tree", "share", (before - F.col("first")).alias("shift"), F.expr("sum(n) over (partition by tree)").alias("size"))
    return placed.join(shares, ["tree", "share"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "share", "shift")


def subtrees(nodes: DataFrame, *kept: str) -> DataFrame:
    """Aligned subtrees of stored nodes: their members in order, all ``layers`` below their top, and the top's ``digest``."""
    members = F.sort_array(F.collect_list(F.struct("place", "digest", *kept)))
    width = RUN**SPAN
    groups = nodes.groupBy("tree", F.expr(f"place div {width}").alias("above"), "size").agg(members.alias("members"))
    # a tree's last subtree ends at its root, which may lie below the next stored level
    levels = reduce(lambda rest, k: F.when(F.col("size") <= RUN**k, k).otherwise(rest), reversed(range(SPAN)), F.lit(SPAN))
    groups = groups.withColumn("levels", levels).withColumn("layer0", F.col("members.digest"))
    for k in range(SPAN):
        layer = F.col(f"layer{k}")
        runs = F.sequence(F.lit(0), F.expr(f"(size(layer{k}) - 1) div {RUN}").cast("int"))
        joined = F.transform(runs, lambda r: digest(F.array_join(F.slice(layer, r * RUN + 1, RUN), "")))
        groups = groups.withColumn(f"layer{k + 1}", F.when(F.col("levels") > k, joined).otherwise(layer))
    return groups.withColumn("digest", F.col(f"layer{SPAN}")[0])


def grow(nodes: DataFrame, path: str) -> int:
    """Store every ``SPAN``-th level above ``nodes`` until each tree has one node; returns the number of stored levels."""
    spark, stored = nodes.sparkSession, 0
    nodes.write.parquet(f"{path}/0")
    while True:
        level = spark.read.parquet(f"{path}/{stored}")
        if (level.agg(F.max("size")).first()[0] or 0) <= 1:
            return stored + 1
        size = F.expr(f"(size + {RUN**SPAN - 1}) div {RUN**SPAN}").alias("size")
        stored += 1
        subtrees(level).select("tree", F.col("above").alias("place"), size, "digest").write.parquet(f"{path}/{stored}")


def with_steps(spark: SparkSession, path: str, stored: int, top: DataFrame, *kept: str) -> DataFrame:
    """The nodes of the lowest stored level with the ``steps`` from each to its tree's root and on through ``top``'s."""
    steps = top
    for k in reversed(range(stored)):
        nodes = spark.read.parquet(f"{path}/{k}")
        if k == stored - 1:  # one node a tree
            steps = nodes.join(steps, "tree")
            continue
        own = () if k else kept
        inner = subtrees(nodes, *own).join(steps.select("tree", F.col("place").alias("above"), "root", "subroot", "steps"), ["tree", "above"])
        inner = inner.select("*", F.posexplode("members").alias("i", "member"))
        parts = []
        for j in range(SPAN):
            layer, at = F.col(f"layer{j}"), F.expr(f"i div {RUN**j}").cast("int")
            first = at - at % RUN
            before = F.array_join(F.slice(layer, first + 1, at % RUN), "")
            parts.append(F.struct(before.alias("before"), F.array_join(F.slice(layer, at + 2, RUN - 1 - at % RUN), "").alias("after")))
        own_steps = F.slice(F.array(*parts), F.lit(1), F.col("levels"))
        steps = inner.select("tree", "member.*", "root", "subroot", F.concat(own_steps, "steps").alias("steps"))
    return steps


def document_proofs(docs: DataFrame, path: str) -> DataFrame:
    """Build the manifest of ``docs`` in the new folder ``path`` and prove every row.

    Returns ``doc_id``, ``source``, ``leaf``, ``subroot`` (the root of the
    source's tree), ``root`` and ``steps``: for each level from the leaf up, the
    digests of the node's neighbours ``before`` and ``after`` it in its run.

    Nulls are values of their own, first in order.  Rows with equal ids in one
    source are ordered by digest, and each is a leaf.  An empty table has no
    root and gives no rows.  Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    # a tree's name orders like its source, the null one first
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), "doc_id", "source", leaf_digest().alias("digest"))
    stored = grow(numbered(leaves, ["doc_id", "digest"], f"{path}/order"), f"{path}/leaves")
    roots = spark.read.parquet(f"{path}/leaves/{stored - 1}").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    sources = grow(numbered(roots, ["name"], f"{path}/source-order"), f"{path}/sources")
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    root = spark.read.parquet(f"{path}/sources/{sources - 1}").select("tree", F.col("digest").alias("root"), F.lit("").alias("subroot"), no_steps.alias("steps"))
    proved = with_steps(spark, f"{path}/sources", sources, root, "name")
    top = proved.select(F.col("name").alias("tree"), "root", F.col("digest").alias("subroot"), "steps")
    leaf = with_steps(spark, f"{path}/leaves", stored, top, "doc_id", "source")
    return leaf.select("doc_id", "source", F.col("digest").alias("leaf"), "subroot", "root", "steps")


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to with the neighbours that a proof gives."""
    return F.aggregate(steps, leaf, lambda below, step: digest(F.concat(step["before"], below, step["after"])))


def proof_digest(steps: Column) -> Column:
    """The digest of all neighbours of a proof, level by level, left to right."""
    return digest(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""))


def verify_documents(received: DataFrame, proofs: DataFrame) -> DataFrame:
    """Check received documents against the proofs of a manifest.

    Returns ``doc_id``, ``source``, all columns of the proof, ``folded_root``
    and ``verified`` for every received row.  A row whose id and source are not
    in the manifest is not verified and has nulls.  If several leaves have one id
    and source, a row is held against the first of them by digest.
    """
    claimed = received.select("doc_id", "source", leaf_digest().alias("claimed"))
    first = proofs.groupBy("doc_id", "source").agg(F.min_by(F.struct("leaf", "subroot", "root", "steps"), "leaf").alias("proof"))
    same = claimed["doc_id"].eqNullSafe(first["doc_id"]) & claimed["source"].eqNullSafe(first["source"])
    both = claimed.join(first, same, "left").select(claimed["doc_id"], claimed["source"], "claimed", "proof.*")
    both = both.withColumn("folded_root", fold(F.col("claimed"), F.col("steps"))).drop("claimed")
    return both.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
