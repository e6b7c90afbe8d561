"""Removal of passages that occur earlier in a corpus, judged byte by byte.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier: in a document with a
smaller id, or before it in the same one. A full suffix array would sort every position of every text.
Here the suffixes to sort are sampled by content instead: of each ``LENGTH``-byte string, the
position of its least ``SEED``-byte hash. Equal strings have that position in common, wherever
they stand, so every repeat shows up among a few per cent of the suffixes.

1. Sampled suffixes are sorted by the hash of their leading ``SEED`` bytes, by a hash of all bytes
   within reach, and by place. The sort is range-partitioned by sampled splitters over all of these, so
   a suffix with very many copies spreads over several partitions. Neighbours with equal
   surroundings are copies: all but the first lose everything within reach.
2. Suffixes that start alike in different surroundings stand at the edge of a repeat. Only
   these bring along the bytes within reach, and each string through them is compared. So are the
   suffixes at the boundaries of partitions, whose neighbours are elsewhere.
3. The removed ranges go back to their documents.

Documents are shuffled by id once; both steps that need texts read that exchange. Hashes have 64 bits.

Defined cases: a null text counts as empty; shorter texts than ``LENGTH`` stay whole; a null id is smaller than
all others; rows that share an id are taken as copies of one document and treated alike; an empty table
stays empty; other columns are neither read nor returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.sources.tables import table_path

LENGTH = 100
SEED = 24
BEFORE = LENGTH - SEED
REACH = BEFORE + LENGTH
SLICE = 1 << 20
GROUP_ROWS = 50_000
NO_ID = -(2**63)
ODD = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = (np.arange(1, 257, dtype=np.uint64) * ODD) ^ (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(17))


def window_hashes(data: bytes, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on, eight bytes at a time."""
    n = len(data) - size + 1
    h = np.zeros(max(n, 0), np.uint64)
    for at in [*range(0, size - 8, 8), size - 8] if n > 0 else []:
        h = (h ^ (h >> np.uint64(31))) * ODD + np.ndarray((n,), "<u8", data, at, (1,)) * np.uint64(0xBF58476D1CE4E5B9)
    return (h ^ (h >> np.uint64(29))) * ODD


def _extreme(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over each run of ``size`` values."""
    span, whole = 1, len(values) - size + 1
    while span * 2 <= size:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:whole], values[size - span : size - span + whole])


def sampled(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the sampled suffixes and the hashes of their leading bytes."""
    places, seeds, run = [], [], LENGTH - SEED + 1
    for begin in range(0, max(0, len(data) - LENGTH + 1), SLICE):
        h = window_hashes(data[begin : begin + SLICE + LENGTH - 1], SEED)
        least = _extreme(h, run, np.minimum)
        edge = np.zeros(run - 1, np.uint64)
        at = np.flatnonzero(h == _extreme(np.concatenate((edge, least, edge)), run, np.maximum))
        if places:
            at = at[at + begin > places[-1][-1]]
        if len(at):
            places.append(at + begin)
            seeds.append(h[at])
    return (np.concatenate(places), np.concatenate(seeds)) if places else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def surroundings(data: bytes, places: np.ndarray) -> np.ndarray:
    """The bytes within reach of each place, a row each; zeros where the text ends."""
    padded = np.frombuffer(b"\0" * BEFORE + data + b"\0" * LENGTH, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, REACH)[places]


def _sizes(length: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes there are before each place and from it on, as far as it reaches."""
    return np.minimum(places, BEFORE), np.minimum(length - places, LENGTH)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text in zip(batch["id"].to_pylist(), batch["body"], strict=True):
            data = text.as_py()
            places, seeds = sampled(data)
            for begin in range(0, len(places), SLICE // 8):
                at, seed = places[begin : begin + SLICE // 8], seeds[begin : begin + SLICE // 8]
                words = surroundings(data, at).view("<u8")
                before, behind = _sizes(len(data), at)
                around = (before * 128 + behind).astype(np.uint64)
                for k in range(words.shape[1]):
                    around = (around ^ (around >> np.uint64(31))) * ODD + words[:, k]
                around = (around ^ (around >> np.uint64(29))) * ODD
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed.view(np.int64)), pa.array(around.view(np.int64)), pa.array(np.full(len(at), doc_id)), pa.array(at)],
                    ["seed", "around", "id", "at"])


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted suffixes: copies to remove (``edge`` false), and the first of each of several surroundings (true).

    The first suffix of the partition, and that of the seed at its end, count as edges too.
    """
    last, waiting = None, None  # the last row, and the first of its seed while that has one surrounding
    for batch in batches:
        seed, around, ids, at = (batch[name].to_numpy() for name in ("seed", "around", "id", "at"))
        if not len(seed):
            continue
        before = last or (~seed[0], 0, 0, 0)
        new_seed = seed != np.concatenate(([before[0]], seed[:-1]))
        new = new_seed | (around != np.concatenate(([before[1]], around[:-1])))
        copy = ~new & ((ids != np.concatenate(([before[2]], ids[:-1]))) | (at != np.concatenate(([before[3]], at[:-1]))))
        edge = new & ~new_seed
        starts = np.flatnonzero(new_seed)
        # a first row is an edge if its seed comes with another surrounding before the next seed
        others = np.add.reduceat(edge, np.concatenate(([0], starts))) if len(starts) and starts[0] else np.add.reduceat(edge, starts) if len(starts) else [edge.sum()]
        if len(starts) == 0 or starts[0]:
            if waiting and others[0]:
                yield _found(True, [waiting])
                waiting = None
            others = others[1:]
        edge[starts[np.asarray(others, bool)]] = True
        edge[0] |= last is None
        if len(starts):
            k = starts[-1]
            waiting = None if edge[k] else (int(seed[k]), int(ids[k]), int(at[k]))
        for kind, rows in ((False, copy), (True, edge)):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(rows.sum(), kind)), pa.array(seed[rows]), pa.array(ids[rows]), pa.array(at[rows])], FOUND)
        last = (seed[-1], around[-1], ids[-1], at[-1])
    if waiting:
        yield _found(True, [waiting])


FOUND = ["edge", "seed", "id", "at"]


def _found(kind: bool, rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(FOUND, (kind, *row), strict=True)) for row in rows])


def _with_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text, edges in zip(batch["id"].to_pylist(), batch["body"], batch["edges"], strict=True):
            data = text.as_py()
            at, seeds = (edges.values.field(name).to_numpy() for name in ("at", "seed"))
            inside = at <= len(data) - SEED
            at, seeds = at[inside], seeds[inside]
            for begin in range(0, len(at), GROUP_ROWS):
                some = at[begin : begin + GROUP_ROWS]
                before, behind = _sizes(len(data), some)
                near = pa.array([row.tobytes() for row in surroundings(data, some)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds[begin : begin + GROUP_ROWS]), pa.array(np.full(len(some), doc_id)), pa.array(some),
                     pa.array(before.astype(np.int32)), pa.array(behind.astype(np.int32)), near],
                    ["seed", "id", "at", "before", "behind", "near"])


def repeated_strings(seed: np.ndarray, near: np.ndarray, before: np.ndarray, behind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes in order of place: rows and offsets of the strings through them that an earlier one has too.

    The string at offset ``o`` starts ``o`` bytes before its suffix.
    """
    rows, offsets = [], []
    values = BYTE_VALUES[near]
    rolling, drop = np.zeros(len(near), np.uint64), np.uint64(pow(int(ODD), LENGTH, 2**64))
    for k in range(REACH):
        rolling = rolling * ODD + values[:, k]
        if k >= LENGTH:
            rolling = rolling - values[:, k - LENGTH] * drop
        offset = BEFORE - (k - LENGTH + 1)
        if offset > BEFORE or offset < 0:
            continue
        whole = np.flatnonzero((before >= offset) & (behind >= LENGTH - offset))
        keys = (rolling[whole] ^ (rolling[whole] >> np.uint64(32))) * ODD ^ seed[whole].view(np.uint64)
        order = np.argsort(keys, kind="stable")
        again = order[1:][keys[order[1:]] == keys[order[:-1]]]
        rows.append(whole[again])
        offsets.append(np.full(len(again), offset))
    return np.concatenate(rows), np.concatenate(offsets)


def _compare_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges to remove around suffixes that come sorted by seed and place."""

    def compared(table: pa.Table) -> pa.RecordBatch:
        columns = {name: table[name].to_numpy() for name in ("seed", "id", "at", "before", "behind")}
        near = np.frombuffer(b"".join(table["near"].to_pylist()), np.uint8).reshape(-1, REACH)
        rows, offsets = repeated_strings(columns["seed"], near, columns["before"], columns["behind"])
        order = np.lexsort((-offsets, rows))
        rows, offsets = rows[order], offsets[order]
        apart = np.flatnonzero((rows[1:] != rows[:-1]) | (offsets[1:] != offsets[:-1] - 1)) + 1  # runs of neighbouring strings are one range
        first, last = np.concatenate(([0], apart))[: len(rows)], np.concatenate((apart, [len(rows)]))[: max(len(rows), 0)] - 1
        if not len(rows):
            first = last = np.zeros(0, np.int64)
        at = columns["at"][rows]
        return pa.RecordBatch.from_arrays(
            [pa.array(columns["id"][rows[first]]), pa.array(at[first] - offsets[first]), pa.array(at[last] - offsets[last] + LENGTH)], ["id", "start", "end"])

    waiting, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if size >= GROUP_ROWS:
            seed, before = batch["seed"].to_numpy(), waiting[-1]["seed"][-1].as_py()
            new = np.flatnonzero(seed != before)
            if len(new):
                yield compared(pa.Table.from_batches([*waiting, batch.slice(0, new[0])]))
                waiting, size, batch = [], 0, batch.slice(new[0])
        waiting.append(batch)
        size += batch.num_rows
    if waiting:
        yield compared(pa.Table.from_batches(waiting))


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """``id`` and the byte ranges of ``texts`` (``id``, ``body``) that occur earlier, overlapping."""
    suffixes = texts.select("id", "body").filter(F.octet_length("body") >= LENGTH).mapInArrow(_suffixes, "seed long, around long, id long, at long")
    order = ["seed", "around", "id", "at"]
    found = suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare_neighbours, "edge boolean, seed long, id long, at long")
    found = found.checkpoint()
    copies = found.filter("not edge").select("id", F.greatest(F.col("at") - BEFORE, F.lit(0)).alias("start"), (F.col("at") + LENGTH).alias("end"))
    edges = found.filter("edge").groupBy("id").agg(F.collect_list(F.struct("at", "seed")).alias("edges"))
    near = texts.join(edges, "id").select("id", "body", "edges").mapInArrow(
        _with_bytes, "seed long, id long, at long, before int, behind int, near binary")
    strings = near.repartition("seed").sortWithinPartitions("seed", "id", "at").mapInArrow(_compare_edges, "id long, start long, end long")
    return copies.union(strings)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``kept`` (binary), ``n_bytes``, ``n_removed``, ``n_spans``."""
    kind = pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])

    @F.arrow_udf("struct<kept: binary, n_bytes: long, n_removed: long, n_spans: long>")
    def cut(bodies: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for body, gone in zip(bodies, ranges, strict=True):
            data, kept, at, spans = body.as_py(), [], 0, 0
            if gone.is_valid:
                start, end = (gone.values.field(name).to_numpy() for name in ("start", "end"))
                order = np.argsort(start)
                start, end = start[order], np.minimum(np.maximum.accumulate(end[order]), len(data))
                apart = np.flatnonzero(start[1:] > end[:-1])
                for a, b in zip(start[np.concatenate(([0], apart + 1))].tolist(), end[np.concatenate((apart, [len(end) - 1]))].tolist(), strict=True):
                    kept.append(data[at:a])
                    at, spans = b, spans + 1
            left = b"".join([*kept, data[at:]])
            rows.append({"kept": left, "n_bytes": len(data), "n_removed": len(data) - len(left), "n_spans": spans})
        return pa.array(rows, kind)

    # no nulls and no other columns: both joins by id can then read one exchange
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"),
                        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("body"))
    ranges = repeated_ranges(texts).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    doc_id = F.nullif("id", F.lit(NO_ID)).alias("doc_id")
    return texts.join(ranges, "id", "left").select(doc_id, cut("body", "ranges").alias("new")).select("doc_id", "new.*")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What ``documents`` lose to earlier ones, with a digest of what stays."""
    rows = remove_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
