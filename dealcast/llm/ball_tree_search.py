"""Exact search for the vectors with the highest inner products, by branch and bound over ball trees.

The rows are dealt into shards, each with a tree of balls around its vectors. No vector of a ball has a higher
inner product with a query than its centre has, plus the query's length times the radius. A query visits the leaves in the order of
these bounds and stops when no ball left can reach its current k-th score. Each query first searches one shard; its
k-th score there is shared with all others, which mostly need to look at a few leaves.

Defined cases: vectors that are null or hold null or non-finite components take no part; a shorter vector counts as
if it ended in zeros; equal scores go by smaller id, then by row; repeated rows are separate candidates; a null id is smaller than all
others; an empty table, or one without queries, gives no rows; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.llm import vectors as vec
from dealcast.sources.tables import table_path

LEAF_ROWS = 512


def build_tree(arrays: dict, leaf_rows: int) -> dict:
    """The rows in the order of the leaves, and every level's balls. Each ball is halved by the middle row along the line from its centre to its
    farthest vector, so the tree is balanced."""
    points = arrays["vectors"].astype(np.float64)
    order, edges, depth = np.arange(len(points)), np.array([0, len(points)]), 0
    tree = {}
    while True:
        centres = np.stack([points[order[a:b]].mean(axis=0) for a, b in zip(edges, edges[1:])])
        away = [points[order[a:b]] - c for a, b, c in zip(edges, edges[1:], centres)]
        lengths = [np.sqrt((d**2).sum(axis=1)) for d in away]
        tree[f"centres{depth}"], tree[f"radii{depth}"] = centres, np.array([x.max() for x in lengths])
        if len(points) <= leaf_rows << depth:
            break
        middles = []
        for a, b, directions, length in zip(edges, edges[1:], away, lengths):
            middle = (b - a) // 2
            order[a:b] = order[a:b][np.argpartition(directions @ directions[length.argmax()], middle)]
            middles.append(a + middle)
        edges = np.sort(np.concatenate([edges, middles]))
        depth += 1
    return {**{name: values[order] for name, values in arrays.items()}, **tree, "edges": edges}


def search(tree: dict, queries: dict, known: list, k: int) -> dict:
    """The best ``k`` rows of one shard for each query, without those below the k-th scores that are known."""
    q = queries["vectors"].astype(np.float64)
    length = np.sqrt((q**2).sum(axis=1))[:, None]
    kth = np.full(len(q), -(2**63), np.int64)
    for entry in known:
        kth[entry["at"]] = entry["score"]
    reach = None
    for depth in range((len(tree["edges"]) - 1).bit_length()):
        centres, width = tree[f"centres{depth}"], min(q.shape[1], tree["vectors"].shape[1])
        bound = q[:, :width] @ centres[:, :width].T + length * tree[f"radii{depth}"]
        bound += 1e-9 * length * (np.sqrt((centres**2).sum(axis=1)) + tree[f"radii{depth}"]) + 1e-6  # rounding errors
        if reach is not None:  # a ball is out of reach with the one around it
            bound = np.minimum(bound, np.repeat(reach, 2, axis=1))
        reach = np.where(bound >= kth[:, None], bound, -np.inf)
    leaves = np.argsort(-reach, axis=1, kind="stable")
    best = {name: np.zeros(0, np.int64) for name in ("at", "score", "id", "row")}
    everyone = np.arange(len(q))
    for step in range(leaves.shape[1]):
        leaf = leaves[:, step]
        ahead = reach[everyone, leaf]
        going = (ahead >= kth) & (ahead > -np.inf)
        if not going.any():
            break
        new = [best]
        for node in np.unique(leaf[going]):
            asking = np.flatnonzero(going & (leaf == node))
            rows = slice(tree["edges"][node], tree["edges"][node + 1])
            scores = vec.inner_products(queries["vectors"][asking], tree["vectors"][rows])
            floor = kth[asking]
            if scores.shape[1] > k + 1:  # one more than k, since the query itself may be among them
                floor = np.maximum(floor, np.partition(scores, -k - 1, axis=1)[:, -k - 1])
            who, which = np.nonzero(scores >= floor[:, None])
            other = tree["row"][rows][which] != queries["row"][asking[who]]
            who, which = who[other], which[other]
            new.append({"at": asking[who], "score": scores[who, which], "id": tree["id"][rows][which], "row": tree["row"][rows][which]})
        best = {name: np.concatenate([part[name] for part in new]) for name in best}
        kept = vec.first_rows(best["at"], best["score"], best["id"], best["row"], k)
        best = {name: values[kept] for name, values in best.items()}
        full = np.flatnonzero(np.bincount(best["at"], minlength=len(q)) == k)
        last = np.searchsorted(best["at"], full, side="right") - 1
        kth[full] = np.maximum(kth[full], best["score"][last])
    return {**best, "rank": np.zeros(len(best["at"]), np.int64)}


def top_k(rows: DataFrame, asks: Column, k: int, id: str, vector: Column, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """For each row that ``asks``: its ``k`` other rows with the highest inner products (all, if fewer), as ``query_id``, ``rank``
    from 1, ``id`` and ``score``. ``vector`` holds whole numbers."""
    stored = vec.numbered(rows, id, vector, asks)
    shards, n_shards = vec.packed(stored, vec.SHARD_ROWS, lambda arrays: build_tree(arrays, leaf_rows))
    blocks, n_blocks = vec.packed(stored.filter("asks"), vec.BLOCK_ROWS, dict)

    def compare(tree, queries, known):
        return search(tree, queries, known, k)

    home = F.pmod("part", F.lit(n_shards))
    first = blocks.select("*", F.array(home).alias("shards"), F.lit(None).cast(vec.KNOWN).alias("known"))
    first = vec.meet(shards, first, n_blocks, n_shards, compare).checkpoint()
    kth = vec.first_found(first, k, ["block", "at"]).filter(F.col("place") == k)
    shared = kth.groupBy(F.col("block").alias("part")).agg(F.collect_list(F.struct("at", "rank", "score")).alias("known"))
    others = F.array_remove(F.sequence(F.lit(0), F.lit(n_shards - 1)), home)
    rest = vec.meet(shards, blocks.join(shared, "part", "left").select("*", others.alias("shards")), n_blocks, n_shards, compare)
    best = vec.first_found(first.unionByName(rest), k, ["block", "at"])
    return best.join(vec.asked_ids(blocks, "query_id"), ["block", "at"]).select("query_id", F.col("place").alias("rank"), vec.real_id("id").alias("id"), "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five rows of ``embeddings`` closest to every fiftieth one."""
    rows = spark.read.parquet(table_path(tables_dir, "embeddings"))
    found = top_k(rows, F.col("vec_id") % 50 == 0, 5, "vec_id", vec.whole_vector("embedding"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
