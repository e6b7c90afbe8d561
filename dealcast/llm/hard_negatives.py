"""Hard negatives: rows of another label that score nearly as high as an anchor's own positives.

An anchor's scores need not all be computed. A block's anchors are joined by their shortest spanning tree. A
candidate's score at an anchor differs from that at the anchor's parent by at most the length of the edge between them times the candidate's
norm. So the parent's scores bound the child's, and only candidates whose bounds overlap the window that is
looked at are scored again. Candidates left out keep their bounds, a little wider with each edge.

The first pass finds each anchor's positives. Their scores set the windows of the second pass, in percent of the positive's score.

Defined cases: rows whose label is null, or whose vector is null or holds null or non-finite components, take no part; equal scores
go by smaller id, then by row; repeated rows are separate candidates; a null id is smaller than all others; anchors without positives
or without negatives in the window give no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.llm import vectors as vec


def with_norms(arrays: dict) -> dict:
    return {**arrays, "norms": np.sqrt((arrays["vectors"].astype(np.float64) ** 2).sum(axis=1))}


def with_spanning_tree(arrays: dict) -> dict:
    """Adds the anchors' order from the root on, and each one's parent and distance to it."""
    points = arrays["vectors"].astype(np.float64)
    parent, near = np.full(len(points), -1), np.full(len(points), np.inf)
    order, left = [0], np.arange(len(points)) > 0
    while left.any():
        distance = np.sqrt(((points - points[order[-1]]) ** 2).sum(axis=1))
        closer = left & (distance < near)
        near[closer], parent[closer] = distance[closer], order[-1]
        order.append(int(np.where(left, near, np.inf).argmin()))
        left[order[-1]] = False
    return with_norms({**arrays, "order": np.array(order), "parent": parent, "edge": near})


class Bounds:
    """Lower and upper bounds of all candidates' scores, anchor by anchor along the spanning tree."""

    def __init__(self, shard: dict, anchors: dict):
        self.shard, self.anchors, self.open = shard, anchors, {}
        self.children = np.bincount(anchors["parent"][anchors["parent"] >= 0], minlength=len(anchors["parent"]))

    def __iter__(self) -> Iterator[int]:
        for at in self.anchors["order"]:
            parent, norms = self.anchors["parent"][at], self.shard["norms"]
            if parent < 0:
                self.low, self.high = np.full(len(norms), -np.inf), np.full(len(norms), np.inf)
                self.score(at, np.arange(len(norms)))
            else:
                # The last two terms are for rounding errors.
                reach = norms * (self.anchors["edge"][at] * (1 + 1e-9) + 1e-9 * self.anchors["norms"][at]) + 1e-6
                low, high = self.open[parent]
                self.low, self.high = low - reach, high + reach
                self.children[parent] -= 1
                if not self.children[parent]:
                    del self.open[parent]
            yield int(at)
            if self.children[at]:
                self.open[at] = self.low, self.high

    def score(self, at: int, rows: np.ndarray) -> np.ndarray:
        exact = vec.inner_products(self.shard["vectors"][rows], self.anchors["vectors"][at : at + 1])[:, 0]
        self.low[rows] = self.high[rows] = exact
        return exact


def certain(low: np.ndarray, n: int) -> float:
    """A score that ``n`` rows reach for certain, whatever their exact scores."""
    return np.partition(low, -n)[-n] if len(low) >= n else -np.inf


def _found(shard: dict, found: list) -> dict:
    """(anchor, rank of its positive, rows, scores) entries as columns."""
    sizes = [len(rows) for *_, rows, _ in found]
    rows = np.concatenate([np.zeros(0, np.int64), *[rows for *_, rows, _ in found]])
    return {"at": np.repeat([f[0] for f in found], sizes), "rank": np.repeat([f[1] for f in found], sizes),
            "score": np.concatenate([np.zeros(0, np.int64), *[scores for *_, scores in found]]), "id": shard["id"][rows], "row": shard["row"][rows]}


def _first(shard: dict, rows: np.ndarray, scores: np.ndarray, n: int):
    kept = vec.first_rows(np.zeros(len(rows)), scores, shard["id"][rows], shard["row"][rows], n)
    return rows[kept], scores[kept]


def find_positives(shard: dict, anchors: dict, n: int) -> dict:
    bounds, found = Bounds(shard, anchors), []
    for at in bounds:
        same = np.flatnonzero((shard["label"] == anchors["label"][at]) & (shard["row"] != anchors["row"][at]))
        rows = same[bounds.high[same] >= certain(bounds.low[same], n)]
        found.append((at, 0, *_first(shard, rows, bounds.score(at, rows), n)))
    return _found(shard, found)


def find_negatives(shard: dict, anchors: dict, positives: list, n: int, low: int, high: int) -> dict:
    """``positives`` holds the place of an anchor, and the rank and score of one of its positives."""
    bounds, found, windows = Bounds(shard, anchors), [], {}
    for p in positives:
        windows.setdefault(p["at"], []).append((p["rank"], p["score"]))
    for at in bounds:
        other = np.flatnonzero(shard["label"] != anchors["label"][at])
        for rank, score in windows.get(at, ()):
            least, most = -(-low * score // 100), high * score // 100
            inside = (bounds.low[other] >= least) & (bounds.high[other] <= most)
            floor = max(least, certain(bounds.low[other][inside], n))
            rows = other[(bounds.high[other] >= floor) & (bounds.low[other] <= most)]
            scores = bounds.score(at, rows)
            within = (scores >= least) & (scores <= most)
            found.append((at, rank, *_first(shard, rows[within], scores[within], n)))
    return _found(shard, found)


def mine(rows: DataFrame, asks: Column, id: str, vector: Column, label: Column, n_positives: int = 5, n_negatives: int = 3,
         low: int = 50, high: int = 95) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``; anchors are the rows that ``asks`` holds for.

    Positives are an anchor's first ``n_positives`` other rows of its label; negatives the first ``n_negatives`` rows of other labels with a
    score from ``low`` to ``high`` percent of the positive's. ``vector`` holds whole numbers."""
    stored = vec.numbered(rows, id, vector, asks, label)
    shards, n_shards = vec.packed(stored, vec.SHARD_ROWS, with_norms)
    blocks, n_blocks = vec.packed(stored.filter("asks"), vec.BLOCK_ROWS, with_spanning_tree)
    everywhere = blocks.withColumn("shards", F.sequence(F.lit(0), F.lit(n_shards - 1)))

    same = vec.meet(shards, everywhere.withColumn("known", F.lit(None).cast(vec.KNOWN)), n_blocks, n_shards,
                    lambda shard, anchors, _: find_positives(shard, anchors, n_positives))
    positives = vec.first_found(same, n_positives, ["block", "at"]).withColumn("rank", F.col("place")).checkpoint()
    windows = positives.groupBy(F.col("block").alias("part")).agg(F.collect_list(F.struct("at", "rank", "score")).alias("known"))
    other = vec.meet(shards, everywhere.join(windows, "part"), n_blocks, n_shards,
                     lambda shard, anchors, known: find_negatives(shard, anchors, known, n_negatives, low, high))
    negatives = vec.first_found(other, n_negatives, ["block", "at", "rank"]).select(
        "block", "at", "rank", "place", vec.real_id("id").alias("negative_id"), F.col("score").alias("negative_score"))
    pairs = positives.select("block", "at", "rank", vec.real_id("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(pairs, ["block", "at", "rank"]).join(vec.asked_ids(blocks, "anchor_id"), ["block", "at"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), "negative_id", "positive_score", "negative_score")
