"""Hard negatives against a comparison of every anchor with every row."""

import numpy as np
from pyspark.sql import functions as F

from torbido.llm.hard_negatives import mine_hard_negatives, whole_numbers


def expected(rows, anchor):
    width = max((len(v) for _, _, v in rows), default=0)
    rows = [(i, label, [*v, *[0] * (width - len(v))]) for i, label, v in rows]
    found = set()
    for a, label, v in filter(lambda r: anchor(r[0]), rows):
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(i, -s) for s, i, other in scored if other != label and 20 * -s >= 10 * -p and 20 * -s <= 19 * -p]
            found |= {(a, positive, n, i, -p, s) for n, (i, s) in enumerate(near[:3], 1)}
    return found


def test_negatives_match_brute_force(spark):
    rng = np.random.default_rng(11)
    centres = rng.integers(-90, 90, (3, 20))
    rows = [(i, int(i % 3), (centres[i % 3] // 2 + rng.integers(-40, 40, 20)).tolist()) for i in range(240)]
    rows += [(i, int(i % 4), rows[i % 7][2]) for i in range(240, 300)]             # repeated vectors tie
    rows += [(300, 1, [5, 9]), (310, 2, []), (320, 9, rows[0][2]), (330, 0, [0] * 20)]
    rows += [(340 + i, i % 2, [3_000_000_000 + 7 * i, -i, 1]) for i in range(8)]   # scores beyond doubles
    unusable = [(None, 1, [1, 2]), (400, None, [1, 2]), (410, 1, None), (420, 1, [1, None])]
    schema = "vec_id long, label int, vector array<long>, id long, anchor string, place int"
    table = spark.createDataFrame([(*r, 1, "x", 2) for r in rows + unusable + rows[:9]], schema).repartition(5)
    for block in (4096, 9):
        found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, anchor_block=block)
        assert {tuple(r) for r in found.collect()} == expected(rows, lambda i: i % 10 == 0)
    assert found.count() == len(expected(rows, lambda i: i % 10 == 0))
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_components_are_rounded_down(spark):
    rows = [([0.5, -0.001],), ([float("nan"), 1.0],), ([float("inf")],), ([None, 1.0],), (None,), ([],)]
    frame = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in frame.select(whole_numbers(F.col("v"))).collect()] == [[128, -1], None, None, None, None, []]
