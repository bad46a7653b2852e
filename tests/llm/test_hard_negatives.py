"""Hard-negative mining against a plain search over all pairs.  All vectors are made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from slackline.llm import hard_negatives
from slackline.llm.hard_negatives import Mining, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, is_anchor boolean, score string, vector int"


def plain_search(rows: list[tuple], mining: Mining) -> list[tuple]:
    usable = {}
    for vec_id, label, vector, is_anchor, *_ in rows:
        if None in (vec_id, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        own = (label, [math.floor(256 * float(np.float32(x))) for x in vector], bool(is_anchor))
        usable[vec_id] = min(own, usable.get(vec_id, own))
    found = []
    for anchor, (label, vector, is_anchor) in usable.items():
        if not is_anchor:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), k, other) for k, (other, v, _) in usable.items())
        for p, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][: mining.positives]:
            near = [r for r in ranked if r[2] != label and mining.low * -p <= 100 * -r[0] <= mining.high * -p]
            found += [(anchor, positive, k + 1, r[1], -p, -r[0]) for k, r in enumerate(near[: mining.negatives])]
    return sorted(found)


def made_up_rows(n: int = 400) -> list[tuple]:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 8))
    rows = [(k, k % 4, [float(x) for x in centres[(k + (k % 5 == 0)) % 4] + rng.normal(size=8) / 3], k % 9 == 0, "x", 0) for k in range(n)]
    rows += [(n + k, 1 + k % 2, rows[5][2], None, None, None) for k in range(150)]  # one very common vector
    rows += [(5000 + k, k % 2, [0.0] * 8, k < 2, None, None) for k in range(30)]  # every score is 0
    rows += [(6000, None, [1.0], True, "", 0), (6001, 1, None, True, "", 0), (None, 1, [1.0], True, "", 0)]
    rows += [(6002, 1, [1.0, None], True, "", 0), (6003, 1, [math.nan], True, "", 0), (6004, 1, [-math.inf], True, "", 0)]
    rows += [(6005, 2, [1.0, 2.0], True, "", 0), (6006, 2, [], True, "", 0), rows[0], rows[0], (0, 3, [9.0] * 8, True, "", 0)]
    return rows


@pytest.mark.parametrize("mining", [Mining(), Mining(positives=2, negatives=3, low=0, high=100)])
def test_negatives_equal_a_plain_search(spark, mining, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 20)  # several blocks on both sides
    rows = made_up_rows()
    mined = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), mining)
    assert sorted(map(tuple, mined.collect())) == plain_search(rows, mining)


def test_tables_without_rows_anchors_or_partners_give_nothing(spark):
    rows = made_up_rows(8)[:8]
    for few in ([], [(*r[:3], False, "", 0) for r in rows], [rows[0]]):
        assert mine_hard_negatives(spark.createDataFrame(few, SCHEMA)).count() == 0


def test_scores_are_exact_beyond_the_range_of_doubles():
    a = np.array([[2**27 + 1, 2**26 + 3]])
    assert hard_negatives._scores(a, a)[0, 0] == (2**27 + 1) ** 2 + (2**26 + 3) ** 2
    with pytest.raises(OverflowError):
        hard_negatives._scores(a * 2**10, a * 2**10)
