"""Text operators against brute force, on small rows made up for the tests."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from dealcast.llm import decontamination, line_dedup, quality_rules, secret_scan, simhash_dedup, suffix_dedup

SHARED = "This made-up footer line stands in many of the documents."
EDGE_TEXTS = [None, "", " ", "\n\n", "a", "é🙂 ñ", "word " * 3000, SHARED]
SCHEMA = "doc_id long, text string, source string, n_words string, row string, h string, id string"


def _texts(seed: int, n: int = 150) -> list[str | None]:
    rng = random.Random(seed)
    base = ["".join(rng.choice("ab cde") for _ in range(size)) for size in (90, 100, 101, 150, 230)] + ["ab" * 90, "x" * 130, SHARED, SHARED.upper() + " \t"]
    made = ["\n".join(rng.choice(base)[rng.randrange(0, 9):] if rng.random() < 0.6 else "".join(rng.choice("abcdefé #!") for _ in range(rng.randrange(60)))
                      for _ in range(rng.randrange(0, 6))) for _ in range(n)]
    return EDGE_TEXTS + made


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with repeated and empty ones, and columns whose names clash with the operators' own."""
    rows = [(i, t, f"owner{i % 5}/r{i % 7}", "x", "y", "z", "w") for i, t in enumerate(_texts(1))]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _plain(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_quality_measurements(docs):
    got = {r.doc_id: r for r in quality_rules.ledger(docs).collect()}
    for i, t in _plain(docs).items():
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        seen = collections.Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        covered = {k + j for k in range(len(w) - 4) if seen[tuple(w[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)))
        assert (r.n_repeat_words, r.n_dup_lines) == (len(covered), len(lines) - len(set(lines)))
        assert (r.failed_rules & 1 == 1) == (len(w) < 10)


def test_quality_policies_and_ablation(docs):
    rows = quality_rules.ledger(docs)
    masks = [r.failed_rules for r in rows.collect()]
    for r in quality_rules.ablation(rows, [quality_rules.STRICT]).collect():
        bit = 1 << [name for name, _ in quality_rules.RULES].index(r.rule)
        assert (r.n_failed, r.n_only) == (sum(m & bit > 0 for m in masks), sum(m == bit for m in masks))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == sum(m == 0 for m in masks)


def test_shared_lines_go_except_in_the_last_document(docs):
    plain = _plain(docs)
    lower = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
    def key(line): return line.strip(" \t\n\x0b\x0c\r").translate(lower)
    holders = collections.defaultdict(set)
    for i, t in plain.items():
        for line in t.split("\n"):
            holders[key(line)].add(i)
    got = {r.row.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    for i, t in plain.items():
        kept = [x for x in t.split("\n") if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert bytes(got[i].kept).decode() == "\n".join(kept)
        assert got[i].n_dropped == len(t.split("\n")) - len(kept)
    assert sum(r.n_dropped for r in got.values()) > 0


def test_repeated_bytes_go_except_where_they_come_first(docs):
    seen, plain = set(), _plain(docs)
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs).collect()}
    for i in sorted(plain):
        data = plain[i].encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        assert bytes(got[i].kept) == bytes(c for c, x in zip(data, gone, strict=True) if not x)
        assert got[i].n_spans == len(re.findall(b"\1+", bytes(gone)))


def test_near_copies_share_a_component(docs):
    rows = simhash_dedup.near_duplicates(docs).collect()
    prints = np.array([r.fp for r in rows], np.int64).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    group = np.array([r.doc_id for r in rows])
    for _ in rows:
        group = np.where(near, group[None, :], len(rows)).min(axis=1)
    assert [r.component_id for r in rows] == group.tolist()
    assert simhash_dedup.keep_one(docs).count() == len(set(group.tolist()))


def test_fingerprints_count_every_shingle(monkeypatch):
    """Also those at the edges of the blocks that a long text is hashed in."""
    monkeypatch.setattr(simhash_dedup, "BLOCK", 7)
    rng = random.Random(6)
    for size in (0, 1, 3, 4, 10, 11, 17, 24, 200):
        words = [rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(size)]
        shingles = [" ".join(words[at : at + 4]) for at in range(max(1, size - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash_dedup.simhash(" ".join(words).encode(), 4) % 2**64 == want


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    def words(start): return " ".join(f"{start}{n}" for n in range(40))
    rows = [(None, words("a")), (None, words("b")), (None, words("b")), (7, words("c")), (7, words("c")), (7, words("d")), (None, words("e")), (9, words("e")), (8, words("e"))]
    kept = simhash_dedup.keep_one(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(words("a"), None), (words("b"), None), (words("c"), 7), (words("d"), 7), (words("e"), 8)]


@pytest.mark.parametrize("max_bits", [0, 3, 4, 6, 7])
def test_index_positions_cover_every_guaranteed_match(max_bits):
    from itertools import combinations

    sets = simhash_dedup.position_sets(max_bits)
    assert all(any(set(s) <= set(c) for s in sets) for c in combinations(range(8), 8 - max_bits))


def _distance(passage: str, text: str) -> int:
    """Least edits between a passage and any part of a text."""
    before = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        now = [i]
        for j, b in enumerate(text, 1):
            now.append(min(before[j - 1] + (a != b), before[j] + 1, now[-1] + 1))
        before = now
    return min(before)


def test_leaks_with_edits_are_found(spark):
    rng = random.Random(4)
    def noise(n): return "".join(rng.choice("abcdefg hijk ") for _ in range(n))
    items = [(1, noise(60)), (2, noise(100)), (3, noise(100)), (4, "too short"), (5, None)]
    texts = []
    for _ in range(80):
        passage = list(rng.choice(items[:3])[1])
        for _ in range(rng.choice([0, 3, 8, 12])):
            passage[rng.randrange(len(passage))] = rng.choice(["", "x", "yz"])
        texts.append(noise(rng.choice([0, 90])) + "".join(passage).upper() + noise(30))
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = {(d, i) for d, t in enumerate(texts) for i, p in items[:3] if _distance(p, t.lower()) <= min(len(p) // 10, (len(p) - 8) // 8)}
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()} == want and want
    clean = decontamination.without_leaks(docs, bench)
    assert {r.doc_id for r in clean.collect()} == {*range(80), 900, 901} - {d for d, _ in want}
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0


def test_short_benchmark_items_match_letter_by_letter(spark):
    items = [(1, "what is two plus three"), (2, "seventeen letters"), (3, None)]
    texts = ["He asked WHAT IS\ttwo plus three, again", "what is two plvs three", "seventeen letters", "what is two plus three", ""]
    docs, bench = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    def found(**how): return sorted((r.doc_id, r.item_id, r.edits) for r in decontamination.find_leaks(docs, bench, **how).collect())
    assert found() == [(0, 1, 0), (3, 1, 0)]
    assert found(min_chars=8) == [(0, 1, 0), (2, 2, 0), (3, 1, 0)]
    assert {r.item_id for r in decontamination.short_items(bench).collect()} == {2, 3}
    with pytest.raises(ValueError):
        found(min_chars=7)


def test_secret_spans_and_owners(spark):
    """The credentials are made up for the test."""
    rng = random.Random(5)
    bits = ["token=", "Secret : '", 'api_key="', "PASSWORD=", "AKIA", "ABCDEFGH12345678", " ", "\n", "é🙂", "deadbeef0123456789abcdef", "x", "=", "tok", "en:", "Ab1"]
    rows = [(i, "".join(rng.choice(bits) for _ in range(rng.randrange(0, 25))), f"o{i % 4}/r") for i in range(200)] + [(999, None, None)]
    own = "Zx81Kd92Lm03Qw74Er55"
    rows += [(1000, f"one {own} here", "solo/a")] + [(1001 + i, "copied Ab12Cd34Ef56Gh78Ij90 example", f"p{i}/x") for i in range(4)]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    got = {r.doc_id: r for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    for i, t, _ in rows:
        t = t or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(t) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24]
        assert sorted((s.start, s.kind, s.end) for s in got[i].base) == sorted(spans)
    assert [s.value for s in got[1000].reported] == [own]
    assert got[1001].reported == []


def test_empty_table(spark, docs):
    none = docs.filter("doc_id < 0")
    assert quality_rules.ledger(none).count() == 0
    assert line_dedup.dedup_lines(none).count() == 0
    assert suffix_dedup.remove_repeats(none).count() == 0
    assert simhash_dedup.near_duplicates(none).count() == 0
    assert secret_scan.find_secrets(none).count() == 0


def test_repeated_rows_and_missing_ids(spark, docs):
    twice = docs.union(docs.limit(3)).union(spark.createDataFrame([(None, SHARED, None, None, None, None, None)] * 2, SCHEMA))
    n = twice.count()
    assert quality_rules.ledger(twice).count() == n
    assert line_dedup.dedup_lines(twice).count() == n
    assert suffix_dedup.remove_repeats(twice).count() == n
    assert simhash_dedup.near_duplicates(twice).count() == n
    assert secret_scan.find_secrets(twice).count() == n
