"""The alignment of two tokenizers against one that encodes whole texts and counts pair by pair. The texts are made up for the test."""

import collections
import os
import random

import pytest

from dealcast.llm import token_alignment as ta

TEXTS = [None, "", " ", "  two  spaces ", "a\n b\t c\r\n\r\n  d", "x▁y", "ends in spaces   ", "<|endoftext|> </s><s>[INST]", "don't I'll 123abc 4,5",
         "é🙂🙂 日本語のテキスト ñandú", "\x00\x1c \x85 \xa0a 　b", "word " * 3000, "x" * 5000, "the same text", "the same text", "﻿mark", "é combined"]


def _texts(seed: int, n: int = 150) -> list[str | None]:
    rng = random.Random(seed)
    bits = ["the", "The", " ", " ", "  ", "\n", "\t", "token", "izer", "ing", "é", "日本", "🙂", "'s", "12", ".", ",", "\xa0", "</s>", "привет", "ß", " ", "_", "-"]
    return TEXTS + ["".join(rng.choice(bits) for _ in range(rng.randrange(40))) for _ in range(n)]


@pytest.fixture(scope="module")
def files():
    return ta.read_tokenizer(ta.BYTE_LEVEL_FILE), ta.read_tokenizer(ta.PIECE_FILE)


def _ends(tokens: list[bytes]) -> list[int]:
    out = []
    for token in tokens:
        out.append((out[-1] if out else 0) + len(token))
    return out


def _expected(texts, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second, tokens = Tokenizer.from_buffer(files[0]), SentencePieceProcessor(model_proto=files[1]), ta.Tokenizers(*files)
    first.encode_special_tokens = True
    found, counts = [], collections.Counter()
    for text in texts:
        data = (" " + (text or "")).encode()
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        bytes_a, bytes_b = [tokens.first_bytes[i] for i in a], [tokens.second_bytes[i] for i in b]
        if b"".join(bytes_a) != data or b"".join(bytes_b) != data:
            found.append(([], [], [], []))
            continue
        ends_a, ends_b = _ends(bytes_a), _ends(bytes_b)
        links = [(x, y) for x, e in zip(a, ends_a) for y in ([b[ends_b.index(e)]] if e in set(ends_b) else [])]
        cuts = sorted(set(ends_a) & set(ends_b))
        groups = ["|".join(",".join(str(i) for i, e in zip(ids, ends) if low < e <= high) for ids, ends in ((a, ends_a), (b, ends_b)))
                  for low, high in zip([0, *cuts], cuts)]
        counts.update(links)
        found.append((a, b, groups, links))
    best = collections.Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), ";".join(groups))
            for a, b, groups, links in found]


def test_equals_whole_texts(spark, files, monkeypatch):
    monkeypatch.setattr(ta, "FAN_IN", 2)
    texts = _texts(1)
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, n_a string").repartition(5)
    got = sorted(ta.with_alignment(docs, *files, remembered=50).collect())
    assert [tuple(r.alignment) for r in got] == _expected(texts, files)
    assert {(r.groups, r.n_a) for r in got} == {("x", "y")}


def test_given_documents(spark, tiny_dir, files):
    import hashlib

    docs = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet")).orderBy("doc_id").collect()
    got = {r.doc_id: tuple(r)[1:] for r in ta.document_alignment(spark, tiny_dir).collect()}
    for doc, want in zip(docs, _expected([d.text for d in docs], files), strict=True):
        assert got[doc.doc_id] == (*want[:-1], want[-1] and hashlib.sha256(want[-1].encode()).hexdigest())


def test_empty_table(spark, files):
    assert ta.with_alignment(spark.createDataFrame([], "text string"), *files).count() == 0
