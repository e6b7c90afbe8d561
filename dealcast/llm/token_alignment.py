"""How two tokenizers cut the same texts: their tokens side by side, and how often two of them end together.

Both tokenizers read a space and the text. Where a token of each ends at the same byte, the two are linked and a
group ends. The number of times a pair is linked in the whole corpus tells usual partners from chance ones.

Of two tokens that end together, one ends with all of the other. So the vocabularies alone bound the distinct pairs, to a few
for each token. A minimal perfect hash numbers them. The first pass aligns all texts and counts links in dense vectors by that
number, which are summed along a tree; keys stored by number verify each lookup. The second pass aligns the texts again and
looks the sums up.

Neither tokenizer joins a space to a character before it that isn't blank. Texts are cut there, and each worker remembers the
alignment of some ``REMEMBERED`` such stretches, mostly single words.

Defined cases: null and empty texts, and texts that either tokenizer doesn't give back byte by byte (such as those with U+2581), have no tokens: zeros
and an empty ``groups``. The strings of special tokens are plain text. Repeated rows count again. An empty table stays empty. The result is
one column, which replaces a column of its name; all others stay as they are.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dealcast.llm.perfect_hash import PerfectHash
from dealcast.sources.tables import table_path

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
REMEMBERED = 400_000
CHUNK = 32_768
FAN_IN = 64
FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
CUT = re.compile(r"(?s)(?<=\S)(?= .)")  # SentencePiece adds no space to an empty text, so a last one stays with its word


# The settings and the split pattern of byte-level vocabularies.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level(entry: str) -> bytes:
    """A byte-level vocabulary writes printable bytes as themselves and numbers the others from U+0100 on."""
    return bytes(_bytes_by_character()[c] for c in entry)


@lru_cache(maxsize=1)
def _bytes_by_character() -> dict[str, int]:
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers, and the bytes of their tokens by id."""

    def __init__(self, first: bytes, second: bytes):
        spec = json.loads(first)
        vocabulary, special = spec["model"]["vocab"], {token["id"] for token in spec["added_tokens"]}
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if spec["normalizer"] or spec["pre_tokenizer"] != BYTE_LEVEL or merged != sorted(merged):
            raise ValueError("only byte-level vocabularies in the order of their merges, without a normaliser, are supported")
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for entry, i in vocabulary.items():
            self.first_bytes[i] = entry.encode() if i in special else byte_level(entry)
        ranks = {token: i for i, token in enumerate(self.first_bytes) if i not in special}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=second)
        model = self.second
        self.second_bytes = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
                             for i in range(model.get_piece_size())]
        self.lengths = [np.array([len(t) for t in tokens]) for tokens in (self.first_bytes, self.second_bytes)]
        # Ids as text behind the sign before them: a first token follows a stretch, a group or a token, a second one a first one or a token.
        self.written = [f"{sign}{i}" for sign, tokens in zip("\n;,|,", [self.first_bytes] * 3 + [self.second_bytes] * 2, strict=True) for i in range(len(tokens))]

    def possible_pairs(self) -> np.ndarray:
        """Keys of all pairs of which one token ends with the other."""
        by_bytes: tuple[dict, dict] = {}, {}
        for ids, tokens in zip(by_bytes, (self.first_bytes, self.second_bytes), strict=True):
            for i, token in enumerate(tokens):
                ids.setdefault(token, []).append(i)
        pairs = {(a << 32) | b for token, ids in by_bytes[0].items() for at in range(len(token)) for b in by_bytes[1].get(token[at:], ()) for a in ids}
        pairs |= {(a << 32) | b for token, ids in by_bytes[1].items() for at in range(len(token)) for a in by_bytes[0].get(token[at:], ()) for b in ids}
        return np.array(sorted(pairs), np.uint64)

    def align(self, stretches: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Aligns stretches that begin with a space, which the second tokenizer adds itself.

        Returns which of them both tokenizers give back byte by byte, and for these: the groups as text, the numbers of tokens, and each
        link's stretch and key."""
        first = [*map(self.first.encode_ordinary, stretches)]
        second = self.second.encode([s[1:] for s in stretches], num_threads=1)
        data = [s.encode() for s in stretches]
        same = np.ones(len(stretches), bool)
        if any(b"".join(map(tokens.__getitem__, chain.from_iterable(ids))) != b"".join(data) for tokens, ids in ((self.first_bytes, first), (self.second_bytes, second))):
            same = np.array([b"".join(map(self.first_bytes.__getitem__, a)) == d == b"".join(map(self.second_bytes.__getitem__, b))
                             for a, b, d in zip(first, second, data, strict=True)])
            first, second = ([ids for ids, ok in zip(rows, same, strict=True) if ok] for rows in (first, second))
        sizes = np.array([[len(ids) for ids in rows] for rows in (first, second)], np.int64).reshape(2, -1)
        a, b = (np.fromiter(chain.from_iterable(rows), np.int64, n) for rows, n in zip((first, second), sizes.sum(axis=1), strict=True))
        end_a, end_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        in_a, in_b = np.zeros((2, (end_a[-1] if len(a) else 0) + 1), bool)
        in_a[end_a] = in_b[end_b] = True
        last_a, last_b = in_b[end_a], in_a[end_b]
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        # Write each group's first tokens, then its second ones.
        n_a, n_b = np.bincount(group_a), np.bincount(group_b)
        sign_a = np.where(np.r_[True, last_a[:-1]][: len(a)], 1, 2)
        sign_a[np.cumsum(sizes[0]) - sizes[0]] = 0
        sign_b = np.where(np.r_[True, last_b[:-1]][: len(b)], 0, 1)
        text = np.zeros(len(a) + len(b), np.int64)
        text[np.arange(len(a)) + (np.cumsum(n_b) - n_b)[group_a]] = sign_a * len(self.first_bytes) + a
        text[np.arange(len(b)) + np.cumsum(n_a)[group_b]] = 3 * len(self.first_bytes) + sign_b * len(self.second_bytes) + b
        groups = "".join(map(self.written.__getitem__, text.tolist())).split("\n")[1:]
        links = (a[last_a] << 32 | b[last_b]).astype(np.uint64)
        return same, groups, sizes.T, np.repeat(np.arange(len(first)), sizes[0])[last_a], links


@lru_cache(maxsize=1)
def tokenizers(first: bytes, second: bytes) -> Tokenizers:
    """Both tokenizers, once per worker."""
    return Tokenizers(first, second)


class Stretches:
    """Aligned stretches by number: aligned when they are first met, and forgotten when there are too many."""

    def __init__(self, tokens: Tokenizers, hashed: PerfectHash, keys: np.ndarray):
        self.tokens, self.hashed, self.keys = tokens, hashed, keys
        self.clear()

    def clear(self) -> None:
        self.numbers, self.groups, self.links = {}, [], []

    def read(self, texts: list[str | None]) -> tuple[list[list[int]], np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of each text's stretches (none for texts without tokens). For the stretches that are new: the numbers of their tokens,
        and each link's stretch, counted from the first new one, and pair."""
        cut = [CUT.split(" " + text) if text else [] for text in texts]
        new = list(set(chain.from_iterable(cut)).difference(self.numbers))
        same, groups, sizes, of, keys = self.tokens.align(new)
        pairs = self.hashed.numbers(keys)
        if (self.keys[pairs] != keys).any():
            raise ValueError("a pair is linked that the vocabularies rule out")
        self.numbers.update(zip(new, np.where(same, len(self.groups) + np.cumsum(same) - 1, -1).tolist(), strict=True))
        self.links.append((of + len(self.groups), pairs))
        self.groups += groups
        rows = [[*map(self.numbers.__getitem__, stretches)] for stretches in cut]
        return [[] if -1 in row else row for row in rows], sizes, of, pairs


def _parts(texts: list[str | None], size: int = 1_000_000) -> Iterator[list[str | None]]:
    """The texts in order, some ``size`` characters at a time."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text or "")
        if held >= size:
            yield part
            part, held = [], 0
    yield part


def link_counts(docs: DataFrame, text: str, shared, n_pairs: int, remembered: int) -> np.ndarray:
    """How often each numbered pair is linked in all texts. Every task sums its links in one vector; pieces of these
    are added ``FAN_IN`` at a time until one is left of each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second, data = shared.value
        hashed, arrays = PerfectHash.load(data)
        known, total = Stretches(tokenizers(first, second), hashed, arrays["keys"]), np.zeros(n_pairs, np.int64)
        met: list[int] = []

        def add_up() -> None:
            times = np.bincount(np.array(met, np.int64), minlength=len(known.groups))
            for of, pairs in known.links:
                np.add.at(total, pairs, times[of])
            met.clear()
            known.clear()

        for batch in batches:
            for part in _parts(batch.column(0).to_pylist()):
                met.extend(chain.from_iterable(known.read(part)[0]))
                if len(known.numbers) > remembered or len(met) > 20 * remembered:
                    add_up()
        add_up()
        pieces = [total[at : at + CHUNK].tobytes() for at in range(0, n_pairs, CHUNK)]
        node = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays([pa.array([node] * len(pieces), pa.int64()), pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.binary())],
                                         ["node", "piece", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        summed = np.sum([np.frombuffer(c, np.int64) for c in rows["counts"]], axis=0)
        return pd.DataFrame({"node": rows["node"].iloc[:1], "piece": rows["piece"].iloc[:1], "counts": [summed.tobytes()]})

    sums = docs.select(text).mapInArrow(count, "node long, piece int, counts binary").checkpoint()
    while (sums.agg(F.max("node")).first()[0] or 0) > 0:
        above = sums.withColumn("node", F.floor(F.col("node") / FAN_IN))
        sums = above.groupBy("node", "piece").applyInPandas(add, "node long, piece int, counts binary").checkpoint()
    pieces = {r["piece"]: np.frombuffer(r["counts"], np.int64) for r in sums.collect()}
    return np.concatenate([pieces[i] for i in sorted(pieces)]) if pieces else np.zeros(n_pairs, np.int64)


def with_alignment(docs: DataFrame, first: bytes, second: bytes, text: str = "text", out: str = "alignment", remembered: int = REMEMBERED) -> DataFrame:
    """Adds the struct ``out``: the tokens of each tokenizer, groups and links in the text (``n_a``, ``n_b``, ``n_groups``, ``n_links``), the
    links whose pair is the most frequent one of its second token (``n_best``), the sum of the links' counts in the corpus
    (``count_sum``), and ``groups``: ids of both tokenizers, as in ``12,7|30;5|8,9``.

    ``first`` is a byte-level tokenizer file, ``second`` a SentencePiece model."""
    sc = docs.sparkSession.sparkContext
    keys = tokenizers(first, second).possible_pairs()
    hashed = PerfectHash.build(keys)
    by_number = np.zeros_like(keys)
    by_number[hashed.numbers(keys)] = keys
    counts = link_counts(docs, text, sc.broadcast((first, second, hashed.dump(keys=by_number))), len(keys), remembered)
    partner = (by_number & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(partner.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, partner, counts)
    summed = sc.broadcast((first, second, hashed.dump(keys=by_number, counts=counts, best=counts == highest[partner])))
    kind = pa.struct([*[(name, pa.int64()) for name in FIGURES], ("groups", pa.string())])

    @F.arrow_udf(f"struct<{' long, '.join(FIGURES)} long, groups string>")
    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first, second, data = summed.value
        hashed, arrays = PerfectHash.load(data)
        known, figures = Stretches(tokenizers(first, second), hashed, arrays["keys"]), np.zeros((0, len(FIGURES)), np.int64)
        for batch in batches:
            sums, groups = [np.zeros((0, len(FIGURES)), np.int64)], []
            for part in _parts(batch.to_pylist()):
                rows, sizes, of, pairs = known.read(part)
                known.links.clear()  # their figures are all that is needed from here on
                links = [np.bincount(of, w, len(sizes)).astype(np.int64) for w in (None, None, arrays["best"][pairs], arrays["counts"][pairs])]
                figures = np.concatenate([figures, np.column_stack([sizes, *links])])
                ends = np.cumsum([0, *map(len, rows)])
                running = np.zeros((ends[-1] + 1, len(FIGURES)), np.int64)
                np.cumsum(figures[np.fromiter(chain.from_iterable(rows), np.int64, ends[-1])], axis=0, out=running[1:])
                sums.append(running[ends[1:]] - running[ends[:-1]])
                groups.append(pa.array([";".join([known.groups[n] for n in row]) for row in rows], pa.string()))
                if len(known.numbers) > remembered:
                    known.clear()
                    figures = figures[:0]
            columns = np.concatenate(sums).T
            yield pa.StructArray.from_arrays([*[pa.array(c) for c in columns], pa.concat_arrays(groups)], fields=list(kind))

    return docs.withColumn(out, look_up(text))


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """A file of a tokenizer folder, ``TOKENIZER_DIR`` by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` as a byte-level and a SentencePiece tokenizer cut them: figures per text and a digest of its groups."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    rows = with_alignment(docs, read_tokenizer(BYTE_LEVEL_FILE), read_tokenizer(PIECE_FILE))
    digest = F.when(F.col("alignment.groups") == "", "").otherwise(F.sha2("alignment.groups", 256))
    return rows.select("doc_id", *[f"alignment.{name}" for name in FIGURES], digest.alias("groups_sha256"))
