"""Hard negatives against all pairs of small random vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import hard_negatives


def plain(rows: list[tuple]) -> set[tuple]:
    found = set()
    for anchor, label, vector, is_anchor in rows:
        if not is_anchor:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, of) for i, of, v, _ in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [(i, -n) for n, i, of in scored if of != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            found |= {(anchor, positive, rank, i, -p, n) for rank, (i, n) in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize("width,size,blocks", [(64, 90, (65_536, 16_384)), (13, 3, (40, 7)), (8, 60_000_000, (100, 3))])
def test_matches_all_pairs(spark, monkeypatch, width, size, blocks):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHORS", blocks[1])
    rng = np.random.default_rng(width)
    centre = rng.integers(-size, size, width)
    rows = [(i, int(rng.integers(0, 4)), (centre + rng.integers(-size, size, width) // 2).tolist(), i % 5 == 0) for i in range(150)]
    rows += [(200 + i, i % 2, centre.tolist(), i < 3) for i in range(12)]  # copies, which tie
    rows += [(300, 9, centre.tolist(), True)]  # an anchor alone with its label
    items = spark.createDataFrame(rows, "id long, label int, vector array<long>, anchor boolean").repartition(3)
    found = hard_negatives.mine(items.unionByName(items.where("id = 1"))).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain(rows)
    assert found


def test_unusable_rows_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.001]), (2, None), (3, [nan]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, []), (7, [1e30])]
    table = spark.createDataFrame(rows, "id long, v array<float>").select("id", hard_negatives.whole_numbers(F.col("v")).alias("vector"))
    assert {r["id"]: r["vector"] for r in table.collect()} == {1: [128, -1], 2: None, 3: None, 4: None, 5: None, 6: [], 7: None}
    items = table.select("id", F.lit(1).alias("label"), "vector", F.lit(True).alias("anchor"))
    assert hard_negatives.mine(items).count() == 0
    assert hard_negatives.mine(items.where("id > 9")).count() == 0
