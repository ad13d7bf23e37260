"""Hard negatives against sorted inner products. Ids, labels and vectors are invented."""

import math

import numpy as np
from pyspark.sql import functions as F

from carteira.llm import hard_negatives
from carteira.llm.hard_negatives import packed_places, scores, subset_sums

SCHEMA = "vec_id long, label int, embedding array<float>, id string, score int"


def plain(rows):
    rows = {i: (label, [math.floor(256 * np.float32(x).item()) for x in v]) for i, label, v in rows}
    for anchor, (label, own) in rows.items():
        if anchor % 10:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(own, v, strict=False)), i, other) for i, (other, v) in rows.items() if i != anchor)
        for top, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and 80 * -top <= 100 * -r[0] <= 100 * -top][:5]
            yield from ((anchor, positive, k + 1, i, -top, -s) for k, (s, i, _) in enumerate(near))


def test_table_lookups_give_inner_products():
    random = np.random.default_rng(2)
    for largest in (0, 1, 200, 1 << 23):
        a, b = (random.integers(-largest, largest + 1, size=(n, 24)) for n in (5, 7))
        assert (scores(subset_sums(a), packed_places(b)) == b @ a.T).all()


def test_negatives_equal_brute_force(spark, monkeypatch):
    random = np.random.default_rng(4)
    base = random.normal(size=8)
    vectors = np.round(base + random.normal(scale=0.4, size=(300, 8)), 1)  # rounded, so that scores are equal now and then
    rows = [(i, int(random.integers(3)), [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(300, 1, [1.0, 2.0]), (301, 1, []), (302, 2, [0.5] * 11)]
    odd = [(None, 1, [1.0]), (400, None, [1.0]), (410, 1, None), (420, 1, [None, 1.0]), (430, 1, [math.nan]), (440, 2, [math.inf]), (450, 2, [1e30])]
    table = spark.createDataFrame([(*r, "own", 3) for r in rows + odd + rows[:9]], SCHEMA)
    want = sorted(plain(rows))
    search = lambda: sorted(map(tuple, hard_negatives.hard_negatives(table, F.col("id") % 10 == 0).collect()))
    assert len(want) > 300
    assert search() == want
    monkeypatch.setattr(hard_negatives, "GROUP_VALUES", 100)  # several groups of anchors
    assert search() == want


def test_tables_without_anchors(spark):
    table = spark.createDataFrame([(1, 1, [1.0], None, None)], SCHEMA)
    assert hard_negatives.hard_negatives(table, F.col("id") == 7).count() == 0
    assert hard_negatives.hard_negatives(table, F.col("id") == 1).count() == 0
    assert hard_negatives.hard_negatives(table.limit(0), F.col("id") == 1).count() == 0
