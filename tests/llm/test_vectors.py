"""Vector searches against brute force, on small vectors made up for the tests: ties, copies, missing parts and several shards."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealcast.llm import ball_tree_search, hard_negatives, vectors

SCHEMA = "vec_id long, embedding array<double>, label int, id string, row string, score string, part string"


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    """Several shards, blocks and leaves also for few rows."""
    monkeypatch.setattr(vectors, "SHARD_ROWS", 90)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 9)
    monkeypatch.setattr(vectors, "BLOCKS_PER_TASK", 2)


def _rows(seed: int, n: int = 300) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 5))
    made = [(i, (centres[i % 6] + rng.normal(size=5) * rng.choice([0, 0.1, 1])).tolist(), int(rng.integers(3))) for i in range(n)]
    made += [(n + i, made[3][1], i % 3) for i in range(40)]  # copies
    made += [(1000, None, 1), (1001, [1.0, None, 2.0, 0.0, 1.0], 1), (1002, [float("nan")] * 5, 1), (1003, [float("inf")] * 5, 1), (1004, [1.0, 2.0], 1),
             (1005, [], 2), (1006, [1.0] * 5, None), (None, [1.0] * 5, 1), (7, made[7][1], 1), (7, made[7][1], 1), (20, [0.0] * 5, 2)]
    return [(*row, "a", "b", "c", "d") for row in made]


def _whole(v):
    if v is None or any(x is None or not np.isfinite(x) for x in v):
        return None
    return np.floor(np.array([*v, *[0.0] * (5 - len(v))]) * 256).astype(int)


def _known(rows, labelled: bool):
    return [(r[0], _whole(r[1]), r[2]) for r in rows if _whole(r[1]) is not None and (r[2] is not None or not labelled)]


def _in_order(entries):
    return sorted(entries, key=lambda e: (-e[0], float("-inf") if e[1] is None else e[1]))


@pytest.mark.parametrize("seed", [1, 2])
def test_neighbours_equal_brute_force(spark, seed):
    rows = _rows(seed)
    known, want = _known(rows, False), []
    for a, (query, v, _) in enumerate(known):
        if query is not None and query % 10 == 0:
            found = _in_order([(int(v @ w), i) for b, (i, w, _) in enumerate(known) if a != b])[:4]
            want += [(query, n + 1, i, s) for n, (s, i) in enumerate(found)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = ball_tree_search.top_k(table, F.col("vec_id") % 10 == 0, 4, "vec_id", vectors.whole_vector("embedding"), leaf_rows=8)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


@pytest.mark.parametrize("seed", [1, 2])
def test_hard_negatives_equal_brute_force(spark, seed):
    rows = _rows(seed)
    known, want = _known(rows, True), []
    for a, (anchor, v, label) in enumerate(known):
        if anchor is None or anchor % 10:
            continue
        scores = [(int(v @ w), i, other) for b, (i, w, other) in enumerate(known) if a != b]
        for positive in _in_order([s for s in scores if s[2] == label])[:5]:
            hard = [s for s in scores if s[2] != label and 50 * positive[0] <= 100 * s[0] <= 95 * positive[0]]
            want += [(anchor, positive[1], n + 1, s[1], positive[0], s[0]) for n, s in enumerate(_in_order(hard)[:3])]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, "vec_id", vectors.whole_vector("embedding"), F.col("label"))
    assert want and sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_bounds_hold_along_the_spanning_tree():
    rng = np.random.default_rng(3)
    def arrays(n): return {"vectors": rng.integers(-500, 500, (n, 6)), **{c: np.arange(n) for c in ("row", "id", "label")}}
    shard, anchors = hard_negatives.with_norms(arrays(200)), hard_negatives.with_spanning_tree(arrays(30))
    bounds, seen = hard_negatives.Bounds(shard, anchors), 0
    for at in bounds:
        scores = shard["vectors"] @ anchors["vectors"][at]
        assert (bounds.low <= scores).all() and (scores <= bounds.high).all()
        bounds.score(at, rng.integers(0, 200, 50))
        seen += 1
    assert seen == 30 and not bounds.open


def test_large_numbers_stay_exact():
    a = np.array([[2**30 + 1, 2**30 - 1]])
    assert vectors.inner_products(a, a)[0, 0] == (2**30 + 1) ** 2 + (2**30 - 1) ** 2


def test_empty_tables_and_no_queries(spark):
    table = spark.createDataFrame(_rows(1, 20), SCHEMA)
    for rows, asks in ((table.limit(0), F.lit(True)), (table, F.lit(False)), (table, F.lit(None).cast("boolean"))):
        assert ball_tree_search.top_k(rows, asks, 3, "vec_id", vectors.whole_vector("embedding")).count() == 0
        assert hard_negatives.mine(rows, asks, "vec_id", vectors.whole_vector("embedding"), F.col("label")).count() == 0
