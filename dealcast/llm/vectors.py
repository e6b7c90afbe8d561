"""Vectors in blocks: every block of queries meets every shard of the other rows, and each task holds one of both.

Vectors hold whole numbers, so that inner products are exact and don't depend on the order of additions (while they
stay below 2^63). Rows are numbered when they are stored and dealt by that number, so equal vectors, labels or ids spread evenly.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
BLOCK_ROWS = 256
BLOCKS_PER_TASK = 8
NO_ID = -(2**63)
FOUND = "block int, at int, rank int, score long, id long, row long"
KNOWN = "array<struct<at: int, rank: int, score: long>>"


def whole_vector(vector: str, scale: int = 256) -> Column:
    """The vector times ``scale``, rounded down; null where it or a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def numbered(rows: DataFrame, id: str, vector: Column, asks: Column, label: Column | None = None) -> DataFrame:
    """``row``, ``id``, ``label``, ``asks`` and ``vector`` of rows that have a vector and a label; stored, so that the numbers last."""
    kept = rows.select(F.coalesce(F.col(id).cast("long"), F.lit(NO_ID)).alias("id"), (F.lit(0) if label is None else label).cast("long").alias("label"),
                       F.coalesce(asks, F.lit(False)).alias("asks"), vector.alias("vector"))
    return kept.filter(F.col("vector").isNotNull() & F.col("label").isNotNull()).withColumn("row", F.monotonically_increasing_id()).checkpoint()


def dump(arrays: dict[str, np.ndarray]) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def load(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as stored:
        return {name: stored[name] for name in stored.files}


def packed(rows: DataFrame, size: int, prepare: Callable[[dict], dict]) -> tuple[DataFrame, int]:
    """Numbered rows in parts of about ``size``: (``part``, its ``ids`` and its arrays as one value, the number of parts).
    Vectors shorter than others of their part end in zeros, which leaves inner products as they are."""
    parts = max(1, -(-rows.count() // size))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.zeros((len(group), max(map(len, group["vector"]))), np.int64)
        for at, v in enumerate(group["vector"]):
            vectors[at, : len(v)] = v
        arrays = {"vectors": vectors, **{c: group[c].to_numpy(np.int64) for c in ("row", "id", "label")}}
        return pd.DataFrame({"part": group["part"].iloc[:1], "ids": [arrays["id"]], "data": [dump(prepare(arrays))]})

    part = F.pmod("row", F.lit(parts)).cast("int").alias("part")
    return rows.select("*", part).groupBy("part").applyInPandas(pack, "part int, ids array<long>, data binary").checkpoint(), parts


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of two sets of whole vectors, by floating point where that is exact."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def first_rows(group: np.ndarray, score: np.ndarray, id: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """Places of the first ``n`` entries of each group: higher scores, then smaller ids, then earlier rows."""
    order = np.lexsort((row, id, -score, group))
    ordered = group[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(order) else np.zeros(0, np.int64)
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < n]


def meet(shards: DataFrame, blocks: DataFrame, n_blocks: int, n_shards: int, compare: Callable[[dict, dict, list], dict]) -> DataFrame:
    """What ``compare`` finds for each block in each of the shards that its ``shards`` column names.

    ``known`` is handed on to it: what earlier steps found for the block's queries. A shard is sent once for every few blocks,
    ahead of them; the task holds the shard and one block at a time."""
    groups = -(-n_blocks // BLOCKS_PER_TASK)
    sent = shards.select(F.col("part").alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(-1).alias("block"), "data",
                         F.lit(None).cast(KNOWN).alias("known"))
    queries = blocks.select(F.explode("shards").alias("shard"), (F.col("part") % groups).alias("group"), F.col("part").alias("block"), "data", "known")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for at in range(len(batch)):
                block, arrays = batch["block"][at].as_py(), load(batch["data"][at].as_py())
                if block < 0:
                    shard = arrays
                    continue
                found = compare(shard, arrays, batch["known"][at].as_py() or [])
                columns = [pa.array(np.full(len(found["at"]), block), pa.int32()), *[pa.array(found[c], pa.int32()) for c in ("at", "rank")],
                           *[pa.array(found[c], pa.int64()) for c in ("score", "id", "row")]]
                yield pa.RecordBatch.from_arrays(columns, ["block", "at", "rank", "score", "id", "row"])

    place = F.col("shard") * groups + F.col("group")
    return sent.unionByName(queries).repartitionById(n_shards * groups, place.cast("int")).sortWithinPartitions("shard", "group", "block").mapInArrow(run, FOUND)


def first_found(found: DataFrame, n: int, by: list[str]) -> DataFrame:
    """The first ``n`` rows for each query over all shards, with their ``place`` from 1."""
    order = Window.partitionBy(by).orderBy(F.desc("score"), "id", "row")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= n)


def asked_ids(blocks: DataFrame, name: str) -> DataFrame:
    """The id behind each place of a block."""
    return blocks.select(F.col("part").alias("block"), F.posexplode("ids").alias("at", name)).withColumn(name, real_id(name))


def real_id(column: str) -> Column:
    return F.nullif(F.col(column), F.lit(NO_ID))
