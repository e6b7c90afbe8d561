"""Removal of lines that many documents share, such as menus, notices and footers.

A line's key is the line without ASCII blanks at its ends and with A-Z in lower case. Keys of
at least ``min_chars`` code points found in at least ``min_docs`` documents lose all their lines
except in the document with the largest id that holds them.

Lines never travel. Documents send 96-bit hashes of their keys; hashes that recur often enough
are split into shards, and each shard is numbered by a minimal perfect hash that indexes compact
arrays: a fingerprint, the document count and the keeper. Documents then send their hashes
past the arrays of the right shard. Each shard's arrays are sent to ``SALTS`` tasks, so a line that a
third of all documents hold is probed by many tasks. A task holds one shard's arrays
(``SHARD_KEYS`` entries at most) and one batch of hashes.

Defined cases: a null or empty text is one empty line; repeated rows count as documents of their
own and are treated alike; a null id is smaller than all others; an empty table stays empty;
other columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.llm.perfect_hash import PerfectHash
from dealcast.sources.tables import table_path

SALTS = 16
SHARD_KEYS = 50_000


def line_hash(line: bytes, min_chars: int) -> tuple[int, int] | None:
    """Hash and fingerprint of a line's key; None for short keys."""
    key = line.strip().lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    both = xxhash.xxh3_128_intdigest(key)
    return (both >> 64) - 2**63, (both & 0xFFFFFFFF) - 2**31


def _hashes(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes, prints = [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                for h, fp in {line_hash(line, min_chars) for line in (text or b"").split(b"\n")} - {None}:
                    ids.append(doc_id)
                    hashes.append(h)
                    prints.append(fp)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes, pa.int64()), pa.array(prints, pa.int32()), pa.array(ids, pa.int64())], ["h", "fp", "doc_id"])

    return run


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    keys = rows["h"].to_numpy().view(np.uint64)
    hashed = PerfectHash.build(keys)
    at = np.argsort(hashed.numbers(keys))
    arrays = {"fp": rows["fp"].to_numpy()[at], "n_docs": rows["n_docs"].to_numpy()[at], "keeper": rows["keeper"].to_numpy()[at]}
    return pd.DataFrame({"shard": rows["shard"].iloc[:1], "arrays": [hashed.dump(**arrays)]})


def _probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come by shard and salt, the arrays before the hashes that probe them."""
    shard, hashed, arrays = None, None, {}
    for batch in batches:
        edges = np.flatnonzero(batch["arrays"].notna().to_numpy())
        for begin, end in zip([0, *edges], [*edges, len(batch)], strict=True):
            part = batch.iloc[begin:end]
            if len(part) and part["arrays"].iloc[0] is not None:
                shard = part["shard"].iloc[0]
                hashed, arrays = PerfectHash.load(part["arrays"].iloc[0])
                part = part.iloc[1:]
            part = part[part["shard"] == shard]
            if not len(part):
                continue
            at = hashed.numbers(part["h"].to_numpy(dtype=np.int64).view(np.uint64))
            hit = (at >= 0) & (arrays["fp"][at] == part["fp"].to_numpy(dtype=np.int32))
            hit &= arrays["keeper"][at] != part["doc_id"].to_numpy(dtype=np.int64)
            yield part.loc[hit, ["doc_id", "h"]]


def shared_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """Hashes found in ``min_docs`` documents or more, with the largest id that holds them.

    Two keys with one hash and different fingerprints would share a number; the more frequent
    one is kept, so the other keeps its lines.
    """
    counts = lines.groupBy("h", "fp").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
    often = counts.filter(F.col("n_docs") >= min_docs)
    return often.groupBy("h").agg(F.max(F.struct("n_docs", "fp", "keeper")).alias("x")).select("h", "x.*")


def dropped_lines(docs: DataFrame, key: str, text: str, min_chars: int, min_docs: int) -> DataFrame:
    """``doc_id`` and the hashes of the lines that it loses."""
    no_id = -(2**63)
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(no_id)).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    lines = rows.mapInArrow(_hashes(min_chars), "h long, fp int, doc_id long")
    often = shared_lines(lines, min_docs).checkpoint()
    shards = max(4, -(-often.count() // SHARD_KEYS))
    shard = F.pmod(F.xxhash64("h"), F.lit(shards)).cast("int").alias("shard")
    arrays = often.select("*", shard).groupBy("shard").applyInPandas(_build, "shard int, arrays binary")
    sent = arrays.select(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), "arrays",
        F.lit(0).cast("long").alias("h"), F.lit(0).alias("fp"), F.lit(0).cast("long").alias("doc_id"))  # nulls would turn integers into floats
    probes = lines.select(
        shard, F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"), F.lit(None).cast("binary").alias("arrays"), "h", "fp", "doc_id")
    hits = (sent.unionByName(probes).repartition("shard", "salt")
            .sortWithinPartitions("shard", "salt", F.col("arrays").isNull())
            .mapInPandas(_probe, "doc_id long, h long"))
    return hits.groupBy("doc_id").agg(F.collect_set("h").alias("dropped")).withColumn("doc_id", F.nullif("doc_id", F.lit(no_id)))


def dedup_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """One row per document: ``row`` (its columns), ``kept`` (binary), ``n_lines``, ``n_dropped``."""

    @F.arrow_udf("struct<kept: binary, n_lines: long, n_dropped: long>")
    def rebuild(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        out = []
        for body, gone in zip(texts.to_pylist(), dropped.to_pylist(), strict=True):
            lines = (body or b"").split(b"\n")
            kept = lines
            if gone:
                gone = set(gone)
                kept = [line for line in lines if (line_hash(line, min_chars) or (None,))[0] not in gone]
            out.append({"kept": b"\n".join(kept), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

    gone = dropped_lines(docs, key, text, min_chars, min_docs)
    rows = docs.select(F.struct("*").alias("row"), F.col(key).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("body"))
    joined = rows.join(gone, rows["doc_id"].eqNullSafe(gone["doc_id"]), "left")
    return joined.select("row", rebuild("body", "dropped").alias("new")).select("row", "new.*")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` after the removal: line counts and a digest of what stays."""
    rows = dedup_lines(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"))
    return rows.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
