"""The Merkle manifest against trees built in plain Python.  All rows are made up for these tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from slackline.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, place int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][k : k + 3]) for k in range(0, len(levels[-1]), 3)])
    return levels


def neighbours(levels: list[list[str]], k: int) -> list[tuple[str, str]]:
    out = []
    for level in levels[:-1]:
        first = k // 3 * 3
        out.append(("".join(level[first:k]), "".join(level[k + 1 : first + 3])))
        k //= 3
    return out


def leaf(row) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def odd_rows() -> list[tuple]:
    rows = [(k, "big", "en", k, f"text {k}\n") for k in range(95)]
    rows += [(k, f"s{k}", None, None, "é漢🙂" * k) for k in range(200, 231)]
    rows += [(300 + k, "27", "en", None, None) for k in range(27)] + [(400 + k, "28", "", 0, "") for k in range(28)]
    rows += [(500, None, None, None, None), (None, None, None, None, None), (None, "", "x", 1, "a" * 100_000)]
    rows += [(7, "big", "en", 7, "text 7\n"), (8, "big", "en", 8, "another text of this id")]
    return [(*r, "clash", -1) for r in rows]


def test_proofs_equal_those_of_plain_trees(spark, tmp_path):
    rows = odd_rows()
    sources: dict = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        sources.setdefault(r[1], []).append(r)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels_of([leaf(r) for r in sources[s]]) for s in names}
    top = levels_of([trees[s][-1][0] for s in names])
    want = [
        (r[0], s, leaf(r), trees[s][-1][0], top[-1][0], neighbours(trees[s], k) + neighbours(top, j))
        for j, s in enumerate(names)
        for k, r in enumerate(sources[s])
    ]
    proofs = manifest.document_proofs(spark.createDataFrame(rows, SCHEMA).repartition(5), str(tmp_path / "m"))
    got = [(*r[:5], [tuple(s) for s in r.steps]) for r in proofs.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_altered_moved_and_unknown_rows_do_not_verify(spark, tmp_path):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    path = str(tmp_path / "m")
    proofs = manifest.document_proofs(docs, path)
    received = [r for r in rows if r[0] != 8]
    altered = [(*r[:4], r[4] + " ", *r[5:]) for r in received[:3]] + [(10, "27", *received[10][2:]), (999, "new", None, None, "", "", 0)]
    kept = received[3:10] + received[11:]
    checked = manifest.verify_documents(spark.createDataFrame(altered + kept, SCHEMA), proofs)
    assert checked.where("verified").count() == len(kept)
    wrong = checked.where("not verified").collect()
    assert {r.doc_id for r in wrong} == {0, 1, 2, 10, 999}
    assert {r.doc_id for r in wrong if r.folded_root is None} == {10, 999}


def test_an_empty_table_has_no_proofs(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    proofs = manifest.document_proofs(docs, str(tmp_path / "m"))
    assert proofs.count() == 0 and manifest.verify_documents(docs, proofs).count() == 0
    one = spark.createDataFrame(odd_rows()[:1], SCHEMA)
    only = manifest.document_proofs(one, str(tmp_path / "one")).withColumn("p", manifest.proof_digest(F.col("steps"))).first()
    assert only.leaf == only.subroot == only.root and only.p == sha()
