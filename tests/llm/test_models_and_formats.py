"""Round trips of encodings and archives, chat reconstruction, and held-out accuracy of the scorer."""

import collections
import math
import random

import numpy as np
import pytest
import sentencepiece

from dealcast.llm import chat_events, piece_transducer, warc_zstd
from dealcast.llm.perfect_hash import PerfectHash


def test_pieces_equal_the_library(spark):
    model = piece_transducer.read_model()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), piece_transducer.PieceTransducer(model)
    rng = random.Random(3)
    texts = ["".join(rng.choice("aaabcdeintherstion  \n\t▁ééß日本語\x00🙂Zq09.,") for _ in range(rng.randrange(0, 60))) for _ in range(1500)]
    for t in [*texts, *("a" * n for n in range(30)), *(" " * n + "x" + " " * n for n in range(20))]:
        assert own.encode(t).tolist() == library.encode(t)
        assert own.decode(own.encode(t).tolist()) == library.decode(library.encode(t))
    docs = spark.createDataFrame([(1, "hello\nworld"), (2, None), (3, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in piece_transducer.with_pieces(docs, model).collect()}
    assert rows[1].ids == library.encode("hello\nworld") and rows[1].decoded == "hello\nworld"
    assert rows[2].ids == rows[3].ids == [] and rows[2].decoded == ""


def test_unigram_pieces_equal_the_library():
    model = piece_transducer.formats.ModelProto()
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), ("▁", -3.1, 1), ("a", -2.2, 1), ("b", -2.7, 1), ("ab", -3.3, 1),
                               ("▁a", -3.9, 1), ("ba", -4.5, 1), ("bab", -5.01, 1)]:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type = 1
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", False
    data = model.SerializeToString()
    library, own, rng = sentencepiece.SentencePieceProcessor(model_proto=data), piece_transducer.PieceTransducer(data), random.Random(1)
    for _ in range(500):
        t = "".join(rng.choice("aabbb  c") for _ in range(rng.randrange(0, 20)))
        assert own.encode(t).tolist() == library.encode(t)


@pytest.mark.parametrize("squeeze", [True, False])
def test_character_maps_equal_the_library(squeeze):
    model = piece_transducer.formats.ModelProto.FromString(piece_transducer.read_model())
    rules = piece_transducer.formats.ModelProto.FromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    data = model.SerializeToString()
    library, own, rng = sentencepiece.SentencePieceProcessor(model_proto=data), piece_transducer.PieceTransducer(data), random.Random(4)
    for _ in range(3000):
        t = "".join(rng.choice("aﬁ①カ゛ガfi  \n\t▁é\u0301e\u200b\x01Ａ\u3000㍿") for _ in range(rng.randrange(0, 14)))
        assert own.encode(t).tolist() == library.encode(t)


def test_pieces_leave_other_columns_as_they_are(spark):
    model = piece_transducer.read_model()
    row = piece_transducer.with_pieces(spark.createDataFrame([("one", "x", "y")], "text string, IDS string, decoded string"), model).first()
    assert row.asDict() == {"text": "one", "IDS": "x", "decoded": "y", "ids_": piece_transducer.transducer(model).encode("one").tolist(), "decoded_": "one"}


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    hashed, arrays = PerfectHash.load(PerfectHash.build(keys).dump(n=np.arange(3)))
    assert sorted(hashed.numbers(keys)) == list(range(5000)) and arrays["n"].tolist() == [0, 1, 2]


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/x y", "same"), (2, None, "same"), (3, "http://b.example", None), (4, "http://c.example", ""), (5, "u\r\nv", "é" * 70000), (None, "n", "last")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    warc_zstd.write_archives(frame, str(tmp_path / "a"))
    rows = {r.page_id: r for r in warc_zstd.read_archives(spark, str(tmp_path / "a")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None), None: ("response", None)}
    assert bytes(rows[5].payload).decode() == "é" * 70000 and rows[2].payload_bytes == 4
    warc_zstd.write_archives(frame, str(tmp_path / "b"), min_bytes=5)
    assert {r.record_type for r in warc_zstd.read_archives(spark, str(tmp_path / "b")).filter("page_id < 5").collect()} == {"response"}
    assert warc_zstd.read_archives(spark, str(tmp_path / "a")).filter("page_id > 9").count() == 0


def test_damaged_archives_are_rejected():
    record = warc_zstd.pack_record(1, "u", b"body", 1, "2020-01-01T00:00:00Z")
    archive = warc_zstd.pack_archive([record] * 3)
    assert list(warc_zstd.unpack_archive(archive)) == [record] * 3
    with pytest.raises(warc_zstd.BadArchive):
        list(warc_zstd.unpack_archive(archive[:-5]))
    for wrong in (record.replace(b"body", b"bodY"), record[:-1], record.replace(b"Content-Length: 4", b"Content-Length: 5")):
        with pytest.raises(warc_zstd.BadArchive):
            warc_zstd.unpack_record(wrong)


def test_chats_are_folded_and_read_back(spark):
    """The chat turns are made up for the test."""
    odd = "a&c1;<|im_end|>&amp;<|im_start|>x</s>&nl;[INST]é\n"
    events = [(1, 1, 5, "open", "us\ner", None), (1, 2, 5, "delta", None, odd), (1, 9, 7, "open", "assistant", None), (1, 10, 7, "delta", None, "draft"),
              (1, 11, 7, "edit", None, "B"), (1, 12, 7, "delta", None, odd), (1, 20, 8, "open", "assistant", None), (1, 21, 8, "delta", None, "wrong"),
              (1, 22, 8, "regenerate", None, None), (1, 23, 8, "delta", None, "right"), (2, 1, 1, "delta", None, "no opening"), (2, 5, 2, "open", None, None)]
    frame = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    rows = {r.conv_id: r for r in chat_events.format_conversations(frame).withColumn("turns", chat_events.read_turns(chat_events.F.col("formatted"))).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("us\ner", odd), ("assistant", "B" + odd), ("assistant", "right")]
    assert [tuple(t) for t in rows[2].turns] == [("", "no opening"), ("", "")]
    assert "".join(p.text for p in rows[1].parts) == rows[1].formatted
    assert [p.trained for p in rows[1].parts] == [False] * 4 + [True] + [False] * 2 + [True, False]
    assert chat_events.format_digests(frame.limit(0)).count() == 0
