"""Repeated passages against a plain count of all windows.  All texts are made up for these tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from slackline.llm import repeated_passages
from slackline.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, spans string, row_key string, place int"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def without_repeats(texts: list[str | None], width: int) -> list[tuple]:
    every = [words_of(t) for t in texts]
    seen = Counter(tuple(w[k : k + width]) for w in every for k in range(len(w) - width + 1))
    out = []
    for words in every:
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - width + 1):
            if seen[tuple(words[k : k + width])] > 1:
                gone[k : k + width] = True
        out.append((" ".join(w for w, g in zip(words, gone) if not g), len(words), int(gone.sum())))
    return out


def odd_texts() -> list[str | None]:
    rng = np.random.default_rng(11)
    prose = lambda n, kinds=5000: [f"w{k}" for k in rng.integers(0, kinds, n)]
    passages = [prose(n) for n in (34, 35, 36, 37, 50, 300)]
    texts = [None, "", " \n\t ", "word", "é漢🙂 " * 60, "a" * 50_000, "same " * 34, "same " * 35, "same " * 36, "same " * 200]
    texts += ["x y " * 100, "x y z " * 40, "x x y " * 30, "p " + "x y " * 18]
    for p in passages:  # each with other words around it, some in odd white space
        texts += [" ".join([*prose(rng.integers(0, 60)), *p, *prose(rng.integers(0, 60))]) for _ in range(4)]
        texts += ["\v\f".join(p), "\n".join([*prose(40), *p[1:], *p[:-1]])]
    base = prose(400)
    for _ in range(60):  # near copies with changed words
        own = list(base)
        for k in rng.integers(0, 400, 8):
            own[k] = f"new{rng.integers(0, 9)}"
        texts.append(" ".join(own))
    texts += [" ".join(prose(300, 2)) for _ in range(10)]  # two words only, so that runs and pairs abound
    return [*texts, texts[-1], " ".join(base), " ".join(base)]


@pytest.mark.parametrize("width", [35, 14, 64])
def test_removed_words_equal_those_of_a_plain_count(spark, width):
    texts = odd_texts()
    rows = [(k, t, "clash", "clash", 0) for k, t in enumerate(texts)]
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(7), width).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == without_repeats(texts, width)


def test_equal_rows_and_null_ids_are_copies(spark):
    text = " ".join(f"w{k}" for k in range(40))
    rows = [(1, text, "", "", 0), (1, text, "", "", 0), (None, f"{text} end", "", "", 0), (None, None, "", "", 0)]
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == [(1, "", 40, 40), (1, "", 40, 40), (None, "", 0, 0), (None, "end", 41, 40)]
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_windows_are_cut_into_equal_symbols():
    rng = np.random.default_rng(2)
    lost, width = repeated_passages.LOST, repeated_passages.WIDTH
    for kinds in (2, 3, 1000):
        names = rng.integers(1, 2**63, kinds).astype(np.uint64)
        middle = names[rng.integers(0, kinds, width)]
        cuts = set()
        for _ in range(200):
            before, after = (names[rng.integers(0, kinds, 20)] for _ in "ab")
            name, at = repeated_passages.symbols(np.concatenate([before, middle, after]), np.arange(40 + width) == 0)
            inside = (at >= 20 + lost) & (at < 20 + width - lost)
            cuts.add((tuple(at[inside]), tuple(name[inside])))
        assert len(cuts) == 1 and len(next(iter(cuts))[0]) > 0


def test_too_narrow_windows_are_refused(spark):
    with pytest.raises(ValueError):
        remove_repeated_passages(spark.createDataFrame([], SCHEMA), 13)
