"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints that differ in at most ``max_bits`` bits agree in at least ``8 - max_bits`` of
their eight bytes. The index lists fingerprints by the values of a few bytes at fixed
positions; the position sets are chosen so that every pair with the guaranteed number of equal
bytes meets in at least one list. For each pair that meets, the equal bytes are tallied, pairs
below the guarantee are dropped, and the others are verified by their bit distance.

Only distinct fingerprints are indexed, each named by the smallest id that has it, so exact and
near copies that share a fingerprint cost one entry however many there are. Lists are joined, not
collected, and only verified links leave the join.

Defined cases: a null text counts as empty; texts without words have fingerprint 0 and link like any other;
shorter texts than a shingle are one shingle; repeated rows get the same component; rows without an id
keep their fingerprint and get no component of their own; an empty table stays empty.
"""

from __future__ import annotations

import uuid
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.llm.components import connected_components
from dealcast.sources import store
from dealcast.sources.tables import table_path

BLOCK = 1 << 16


def simhash(text: bytes, shingle: int) -> int:
    """Fingerprint over all word shingles of a text, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    set_bits = np.zeros(64, np.int64)
    for begin in range(0, n, BLOCK):
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for _, (a, b) in zip(range(min(BLOCK, n - begin)), spans)), np.uint64)
        set_bits += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), "big", signed=True)


def position_sets(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``8 - max_bits`` positions contain one of them.

    The sets leave out one position of the guarantee (but keep one at least): fewer, longer
    lists than with all of them. Chosen greedily by how many position combinations each covers.
    """
    shared = 8 - max_bits
    if shared < 1:
        raise ValueError("max_bits must be below 8: no byte is sure to be equal otherwise")
    left = set(combinations(range(8), shared))
    sets = []
    while left:
        best = max(combinations(range(8), max(1, shared - 1)), key=lambda s: sum(set(s) <= set(c) for c in left))
        sets.append(best)
        left = {c for c in left if not set(best) <= set(c)}
    return sets


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (``a``, ``b``) of ``node`` whose ``fp`` differ in at most ``max_bits`` bits."""
    masks = [int.from_bytes(bytes(255 * (i in s) for i in range(8)), "big", signed=True) for s in position_sets(max_bits)]
    keys = F.array(*(F.struct(F.lit(i).alias("list"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)))
    index = prints.select("node", "fp", F.explode(keys).alias("k")).select("node", "fp", "k.*")
    a, b = index.alias("a"), index.alias("b")
    differing = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    equal_bytes = sum((differing.bitwiseAND(F.lit(int.from_bytes(bytes(255 * (i == j) for j in range(8)), "big", signed=True))) == 0).cast("int")
                      for i in range(8))
    near = (equal_bytes >= 8 - max_bits) & (F.bit_count(differing) <= max_bits)
    met = (F.col("a.list") == F.col("b.list")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.node") > F.col("b.node"))
    return a.join(b, met & near).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the smallest id reachable over links."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t or b"", shingle) for t in texts.to_pylist()], pa.int64())

    rows = docs.select(F.col(key).alias("doc_id"), fingerprint(F.col(text).cast("binary")).alias("fp")).checkpoint()
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("node"))
    groups = connected_components(fingerprint_links(prints.filter("node is not null"), max_bits))
    named = prints.join(groups, "node", "left").select(F.col("fp").alias("print"), F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, rows["fp"] == named["print"]).select("doc_id", "fp", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    rows = near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
    return rows.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group, with all its columns: that with the smallest id, and one without an id only if no other has any.

    Ids can be missing or repeated, so rows are told apart by a number that is stored with them.
    """
    spark = docs.sparkSession
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    rows = store.write_and_reload(spark, numbered, f"numbered_documents/{uuid.uuid4().hex}")
    ids = rows.select("row", F.col("doc")[key].alias("id"), F.col("doc")[text].alias("body"))
    groups = near_duplicates(ids, "row", "body", shingle, max_bits).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row"))
    kept = ids.select("row", "id").join(groups, "row").groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")
