"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The model's normaliser is compiled into a transducer that rewrites characters, its pieces and the
fallback to single bytes into a second one from characters to piece ids. Encoding composes both with a
text and takes the path of least weight in the tropical semiring.

For a unigram model a piece weighs its negative log probability. A byte-pair model ranks merges,
not pieces, so no weights of single pieces reproduce it. It has an exact description by
neighbours instead: a sequence of pieces is the model's encoding just if each pair of adjacent
pieces is the encoding of their joined text. Arcs that would form another pair are left out,
and exactly one path remains. Its arcs weigh nothing, so the search takes the furthest arcs first and stops at the end.

No piece of the usual models crosses the start of a word, so words are composed on their own and
each worker remembers the paths of up to ``REMEMBERED`` short words.

Defined cases: null and empty texts have no ids and decode to the empty text; U+2581 stands for a space in
these models and comes back as one; repeated rows are encoded alike; other columns stay as they are, and a new
column whose name is taken gets an underscore more. Models with user-defined pieces are rejected.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as formats

from dealcast.sources.tables import table_path

BLANK = "▁"
REMEMBERED = 800_000
MODEL_FILE = "piece_bpe_32k.model"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, BYTE = 1, 2, 6


class Words(dict):
    """Packed ids by word, composed when first asked for.

    When full, the words become the older half of the memory; those asked for again move back.
    """

    def __init__(self, compose):
        super().__init__()
        self.compose, self.older = compose, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.compose(word)
        if len(word) <= 64:
            if len(self) >= REMEMBERED // 2:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


def character_map(data: bytes) -> dict[str, str]:
    """What a model's normaliser replaces, and by what.

    The keys are UTF-8 bytes in a double-array trie of 32-bit units; the replacements follow it, each ended by a zero byte.
    """
    size = int.from_bytes(data[:4], "little")
    units, texts = np.frombuffer(data, "<u4", size // 4, 4), data[4 + size :]
    labels = np.arange(1, 256)

    def below(at: int) -> int:
        unit = int(units[at])
        return at ^ (unit >> 10 << (8 if unit & 512 else 0))

    found, waiting = {}, [(b"", below(0))]
    while waiting:
        start, at = waiting.pop()
        for label in labels[units[(at ^ labels) % len(units)] & 0x800000FF == labels].tolist():
            key, node = start + bytes([label]), at ^ label
            if units[node] & 256:
                begin = int(units[below(node)]) & 0x7FFFFFFF
                found[key.decode()] = texts[begin : texts.index(0, begin)].decode()
            waiting.append((key, below(node)))
    return found


class Rewriter:
    """A transducer that replaces the longest key at each place and copies all other characters."""

    def __init__(self, replacements: dict[str, str]):
        self.arcs: dict = {}  # by character: the next state and what to write if the key ends here
        for key in sorted(replacements):
            state = self.arcs
            for character in key[:-1]:
                state = state.setdefault(character, ({}, None))[0]
            state[key[-1]] = ({}, replacements[key])
        self.first = re.compile(f"[{re.escape(''.join(self.arcs))}]")

    def __call__(self, text: str) -> str:
        parts, at = [], 0
        while begins := self.first.search(text, at):
            begin = end = begins.start()
            parts.append(text[at:begin])
            state, written = self.arcs, None
            for i in range(begin, len(text)):
                arc = state.get(text[i])
                if arc is None:
                    break
                state = arc[0]
                if arc[1] is not None:
                    end, written = i + 1, arc[1]
            at = max(end, begin + 1)
            parts.append(text[begin] if written is None else written)
        return "".join([*parts, text[at:]])


class PieceTransducer:
    def __init__(self, model: bytes):
        spec = formats.ModelProto.FromString(model)
        rules, kind = spec.normalizer_spec, spec.trainer_spec.model_type
        pieces = [(p.piece, p.score, p.type) for p in spec.pieces]
        if kind not in (UNIGRAM, BPE) or any(t == 4 for _, _, t in pieces):
            raise ValueError("only unigram and byte-pair models without user-defined pieces are supported")
        self.rewrite = Rewriter(character_map(rules.precompiled_charsmap)) if rules.precompiled_charsmap else str
        self.dummy_prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.scores = {p: s for p, s, t in pieces if t == NORMAL}
        self.ids = {p: i for i, (p, _, t) in enumerate(pieces) if t == NORMAL}
        self.by_pairs = kind == BPE
        self.bytes = {int(p[1:-1], 16): i for i, (p, _, t) in enumerate(pieces) if t == BYTE}
        self.unknown = next(i for i, (_, _, t) in enumerate(pieces) if t == UNKNOWN)
        self.fallback_weight = 10 - min(self.scores.values())
        self.arcs: dict = {}  # by character: the next state, the piece that ends here or None, its weight
        for piece in sorted(self.ids):
            state = self.arcs
            for character in piece[:-1]:
                state = state.setdefault(character, ({}, None, 0.0))[0]
            following = state[piece[-1]][0] if piece[-1] in state else {}
            state[piece[-1]] = (following, piece, 0.0 if self.by_pairs else -self.scores[piece])
        self.output = [bytes([int(p[1:-1], 16)]) if t == BYTE else p.replace(BLANK, " ").encode() if t == NORMAL
                       else b" \xe2\x81\x87 " if t == UNKNOWN else b"" for p, _, t in pieces]
        crossing = any(BLANK in p.lstrip(BLANK) for p in self.ids)
        alone = "".join({chr(c) for c in range(32)} - set("".join(self.ids)))  # control characters in no piece
        self.word = re.compile("(?s).+" if crossing else f"{BLANK}+[^{BLANK}{alone}]*|[^{BLANK}{alone}]+|[{alone or BLANK}]")
        self.words = Words(self.compose)
        self.pairs: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self.n_pairs = 0
        self.merges: dict[str, tuple[list[float], list[str], list[str]] | None] = {}

    def merged(self, piece: str) -> tuple[list[float], list[str], list[str]] | None:
        """How merging pairs by rank builds a piece: the rank of each merge, and the first and the last part before it.

        The piece itself comes last, with no merge to follow. None if merging ends otherwise.
        """
        parts, ranks, firsts, lasts = [*piece], [], [], []
        while True:
            best, at = -np.inf, -1
            for i in range(len(parts) - 1):
                rank = self.scores.get(parts[i] + parts[i + 1])
                if rank is not None and rank > best:
                    best, at = rank, i
            ranks.append(best)
            firsts.append(parts[0])
            lasts.append(parts[-1])
            if at < 0:
                return (ranks, firsts, lasts) if len(parts) == 1 else None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def neighbours(self, left: str, right: str) -> bool:
        """Whether merging pairs by rank, from single characters on, ends in just these pieces."""
        for piece in (left, right):
            if piece not in self.merges:
                self.merges[piece] = self.merged(piece)
        if self.merges[left] is None or self.merges[right] is None:
            return False
        (left_ranks, _, lasts), (right_ranks, firsts, _) = self.merges[left], self.merges[right]
        i, j, none, score = 0, 0, -np.inf, self.scores.get
        while True:
            across, in_left, in_right = score(lasts[i] + firsts[j], none), left_ranks[i], right_ranks[j]
            if across > in_left and across >= in_right:
                return False
            if in_left < in_right:
                j += 1
            elif in_left > none:
                i += 1
            else:
                return True

    def fits(self, before: str, piece: str) -> bool:
        allowed = self.pairs[before]
        known = allowed.get(piece)
        if known is None:
            known = allowed[piece] = self.neighbours(before, piece)
            self.n_pairs += 1
        return known

    def weightless_path(self, text: str) -> list[str]:
        """The pieces of a byte-pair model for characters that are all pieces themselves; no place is entered twice."""
        path, waiting, entered, at = [], [], set(), 0
        while at < len(text):
            entered.add(at)
            state = self.arcs
            for i in range(at, len(text)):
                arc = state.get(text[i])
                if arc is None:
                    break
                state, piece, _ = arc
                if piece is not None:
                    waiting.append((len(path), i + 1, piece))
            while True:
                depth, at, piece = waiting.pop()
                if at not in entered and (depth == 0 or self.fits(path[depth - 1], piece)):
                    break
            path[depth:] = [piece]
        return path

    def lightest_path(self, text: str) -> list[str]:
        """The pieces, and characters without one, on the path of least weight."""
        n = len(text)
        weight, last = [0.0] + [np.inf] * n, [""] * (n + 1)
        for i in range(n):
            here, before, state = weight[i], last[i], self.arcs
            check = before and self.by_pairs
            for j in range(i + 1, n + 1):
                arc = state.get(text[j - 1])
                if arc is None:
                    break
                state, piece, more = arc
                if piece is not None and here + more < weight[j]:
                    if check and not self.fits(before, piece):
                        continue
                    weight[j], last[j] = here + more, piece
            if text[i] not in self.ids and here + self.fallback_weight < weight[i + 1]:
                weight[i + 1], last[i + 1] = here + self.fallback_weight, text[i]
        path = []
        while n:
            path.append(last[n])
            n -= len(last[n])
        return path[::-1]

    def compose(self, text: str) -> bytes:
        """Ids on the path of least weight through normalised text, as packed 32-bit integers."""
        if self.by_pairs and self.ids.keys() >= set(text):
            ids = list(map(self.ids.__getitem__, self.weightless_path(text)))
        else:
            ids = [i for piece in self.lightest_path(text) for i in self._ids(piece)]
        if not self.bytes:  # neighbouring unknown characters share one id
            ids = [i for k, i in enumerate(ids) if i != self.unknown or k == 0 or ids[k - 1] != i]
        if self.n_pairs > REMEMBERED:
            self.pairs.clear()
            self.n_pairs = 0
        return array("i", ids).tobytes()

    def _ids(self, piece: str) -> list[int]:
        known = self.ids.get(piece)
        if known is not None:
            return [known]
        return [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown]

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        blank = not text
        text = self.rewrite(text)
        if self.squeeze:
            text = re.sub(" +", " ", text.lstrip(" "))
            blank = not text
        if blank:
            return np.zeros(0, np.int32)
        text = (BLANK if self.dummy_prefix else "") + text.replace(" ", BLANK)
        if self.squeeze:
            text = text.rstrip(BLANK)
        return np.frombuffer(b"".join(map(self.words.__getitem__, self.word.findall(text))), np.int32)

    def decode(self, ids: list[int] | None) -> str:
        joined = b"".join(map(self.output.__getitem__, ids or []))
        return joined[self.dummy_prefix and joined[:1] == b" " :].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def transducer(model: bytes) -> PieceTransducer:
    """The compiled model, once per worker."""
    return PieceTransducer(model)


def with_pieces(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Adds the piece ids of a text and the text that they decode to."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        compiled = transducer(shared.value)
        rows = [compiled.encode(t) for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.zeros(0, np.int32)])))

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        compiled = transducer(shared.value)
        return pa.array([compiled.decode(r.values.to_numpy().tolist()) for r in rows], pa.string())

    taken = {name.lower() for name in docs.columns}
    while ids.lower() in taken:
        ids += "_"
    while decoded.lower() in taken | {ids.lower()}:
        decoded += "_"
    return docs.withColumn(ids, encode(text)).withColumn(decoded, decode(ids))


def read_model(folder: str | None = None) -> bytes:
    """The model file of a tokenizer folder, ``TOKENIZER_DIR`` by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every text of ``documents`` and what they decode to."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return with_pieces(docs, read_model()).select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "decoded")
