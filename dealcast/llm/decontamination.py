"""Benchmark passages in documents, whole or with a few edits.

Benchmark items are cut into overlapping passages. A passage of ``m`` characters within ``e`` edits of
a text shares at least ``m + 1 - q - q * e`` of its q-grams with it, on nearby diagonals (text
position minus passage position). So q-grams are looked up for every position of every text,
shared ones are counted per passage in bands of diagonals that overlap by half, bands
below that bound are dropped, and the rest are verified by an edit distance within the band.

Documents are read once per block of benchmark items and never shuffled. A block holds at most
``BLOCK_CHARS`` characters; that bounds what is broadcast, whatever the benchmark's size. Texts
are searched in slices, so memory doesn't depend on their length.

Characters are compared with A-Z in lower case and every ASCII blank as a space.

Items of fewer than ``EDITED_CHARS`` characters match only letter by letter. Those of fewer than ``min_chars`` are
too common to tell a leak; ``short_items`` lists them.

Defined cases: null and empty texts match nothing; null and short items match nothing; repeated rows give repeated
results; an empty benchmark matches nothing; other columns of the documents stay as they are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.sources.tables import table_path

Q = 8
PASSAGE = 100
EDITED_CHARS = 40
MIN_CHARS = 20
BLOCK_CHARS = 4_000_000
SLICE = 1_000_000
HASH_BITS = 22
MATCHES = "array<struct<item_id: long, edits: int, ends_at: long>>"


def code_points(text: str) -> np.ndarray:
    """Comparable code points of a text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    return np.where((codes >= 9) & (codes <= 13), 32, codes).astype(np.uint32)


def qgrams(codes: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` characters from each position on; equal q-grams have equal hashes.

    Of each character the low byte counts, so that a q-gram is one 64-bit word.
    """
    n = max(0, len(codes) - Q + 1)
    low = codes.astype(np.uint8).tobytes()
    return np.ndarray((n,), "<u8", low, 0, (1,)) * np.uint64(0x9E3779B97F4A7C15) if n else np.zeros(0, np.uint64)


class Passages:
    """Passages of some benchmark items with an index of their q-grams."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        self.items, self.codes, self.edits = [], [], []
        for item_id, text in items:
            codes = code_points(text)
            last = max(0, len(codes) - PASSAGE)
            for at in sorted({*range(0, last, PASSAGE // 2), last}):
                piece = codes[at : at + PASSAGE]
                self.items.append(item_id)
                self.codes.append(piece)
                self.edits.append(min(int(edit_rate * len(piece)), (len(piece) - Q) // Q) if len(piece) >= EDITED_CHARS else 0)
        grams = [qgrams(codes) for codes in self.codes]
        self.shared = np.array([len(g) - Q * e for g, e in zip(grams, self.edits, strict=True)])
        self.band = max(self.edits, default=0) + 1
        joined = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(joined, kind="stable")
        self.passage = np.repeat(np.arange(len(grams), dtype=np.int32), [len(g) for g in grams])[order]
        self.offset = np.concatenate([np.arange(len(g), dtype=np.uint8) for g in grams])[order] if grams else order
        self.grams, first, times = np.unique(joined[order], return_index=True, return_counts=True)
        self.first, self.times = first.astype(np.int32), times.astype(np.int32)
        self.seen = np.zeros(1 << HASH_BITS, bool)
        self.seen[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams >> np.uint64(64 - HASH_BITS)).astype(np.int64)

    def regions(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and first diagonals of the bands that reach the bound."""
        grams = qgrams(codes)
        at = np.flatnonzero(self.seen[self._slot(grams)])
        which = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        hit = self.grams[which] == grams[at]
        at, which = at[hit], which[hit]
        times = self.times[which]
        entry = np.repeat(self.first[which] - np.cumsum(times) + times, times) + np.arange(times.sum())
        passage = self.passage[entry]
        band = (np.repeat(at, times) - self.offset[entry] + PASSAGE) // self.band
        bands = np.int64(len(codes) // self.band + PASSAGE + 2)
        keys = passage * bands + band
        found, counts = np.unique(np.concatenate((keys, keys - 1)), return_counts=True)
        passage = found // bands
        enough = counts >= self.shared[np.minimum(passage, len(self.shared) - 1)]
        return passage[enough], found[enough] % bands * self.band - PASSAGE

    def verified(self, codes: np.ndarray, passage: np.ndarray, diagonal: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(passage, edits, end in the text) of the regions that hold their passage."""
        lengths = np.array([len(c) for c in self.codes])[passage]
        for m in np.unique(lengths):
            chosen = np.flatnonzero(lengths == m)
            reach = int((m - Q) // Q)
            width = 2 * self.band + 2 * reach
            start = diagonal[chosen] - reach
            cells = start[:, None] + np.arange(m + width)
            inside = (cells >= 0) & (cells < len(codes))
            text = np.where(inside, codes[np.clip(cells, 0, len(codes) - 1)], np.uint32(0xFFFFFFFF))
            wanted = np.stack([self.codes[p] for p in passage[chosen]])
            steps = np.arange(width)
            cost = np.zeros((len(chosen), width), np.int64)
            for i in range(m):
                kept = cost + (text[:, i : i + width] != wanted[:, i : i + 1])
                kept[:, :-1] = np.minimum(kept[:, :-1], cost[:, 1:] + 1)
                cost = np.minimum.accumulate(kept - steps, axis=1) + steps
            best = cost.argmin(axis=1)
            for row, k in enumerate(best):
                p = int(passage[chosen[row]])
                if cost[row, k] <= self.edits[p]:
                    yield p, int(cost[row, k]), int(start[row] + m + k)

    def find(self, texts: list[str | None]) -> list[list[dict]]:
        """Matches by text: the best one for each item."""
        best: list[dict] = [{} for _ in texts]
        gap = np.zeros(2 * PASSAGE, np.uint32)  # keeps the diagonals of different texts apart

        def search(parts: list[tuple[int, int, np.ndarray]]) -> None:
            codes = np.concatenate([x for _, _, part in parts for x in (part, gap)])
            starts = np.cumsum([0, *(len(part) + len(gap) for _, _, part in parts)])
            passage, diagonal = self.regions(codes)
            owner = np.searchsorted(starts, diagonal + PASSAGE // 2, "right") - 1
            regions = defaultdict(list)
            for k, part in enumerate(np.clip(owner, 0, len(parts) - 1)):
                regions[part].append(k)
            for part, ks in regions.items():
                text, begin, body = parts[part]
                for p, edits, end in self.verified(body, passage[ks], diagonal[ks] - starts[part]):
                    item = self.items[p]
                    best[text][item] = min(best[text].get(item, (edits, begin + end)), (edits, begin + end))

        waiting, size = [], 0
        if len(self.grams):
            for i, text in enumerate(texts):
                for begin in range(0, len(text or ""), SLICE):
                    codes = code_points(text[begin : begin + SLICE + 2 * PASSAGE])
                    waiting.append((i, begin, codes))
                    size += len(codes)
                    if size >= SLICE:
                        search(waiting)
                        waiting, size = [], 0
            if waiting:
                search(waiting)
        return [[{"item_id": item, "edits": e, "ends_at": end} for item, (e, end) in sorted(found.items())] for found in best]


def short_items(benchmark: DataFrame, text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """The benchmark items that are null or too short to be looked for."""
    return benchmark.filter(F.coalesce(F.char_length(text), F.lit(0)) < min_chars)


def passage_blocks(benchmark: DataFrame, key: str, text: str, edit_rate: float, min_chars: int) -> Iterator[Passages]:
    if min_chars < Q:
        raise ValueError(f"items are found by {Q} characters in a row, so min_chars can't be less")
    block, size = [], 0
    for item_id, body in benchmark.filter(F.char_length(text) >= min_chars).select(F.col(key).cast("long"), text).toLocalIterator():
        block.append((item_id, body))
        size += len(body)
        if size >= BLOCK_CHARS:
            yield Passages(block, edit_rate)
            block, size = [], 0
    if block:
        yield Passages(block, edit_rate)


def leaks(spark: SparkSession, passages: Passages, text: str) -> Column:
    """The matches of one block of passages in a text column."""
    shared = spark.sparkContext.broadcast(passages)

    @F.arrow_udf(MATCHES)
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("ends_at", pa.int64())]))
        return pa.array(shared.value.find(texts.to_pylist()), kind)

    return found(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text", edit_rate: float = 0.1, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per document and benchmark item found in it, with the edits of the closest passage."""
    found = None
    for passages in passage_blocks(benchmark, item_key, item_text, edit_rate, min_chars):
        rows = docs.select(F.col(key).alias("doc_id"), F.inline(leaks(docs.sparkSession, passages, text)))
        found = rows if found is None else found.union(rows)
    if found is None:
        found = docs.limit(0).select(F.col(key).alias("doc_id"), F.inline(F.array().cast(MATCHES)))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                  item_key: str = "item_id", item_text: str = "text", edit_rate: float = 0.1, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for passages in passage_blocks(benchmark, item_key, item_text, edit_rate, min_chars):
        docs = docs.filter(F.size(leaks(docs.sparkSession, passages, text)) == 0)
    return docs


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of ``benchmark`` found in ``documents``."""
    return find_leaks(spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "benchmark")))
