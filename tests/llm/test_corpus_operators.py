"""Corpus operators on small made-up rows, against brute-force versions and exact round trips."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from wasteline.llm.binpacking import best_fit_decreasing, fewest_bins
from wasteline.llm.chat_examples import conversation_digests, training_examples, turns_of
from wasteline.llm.contamination import benchmark_passages, item_words
from wasteline.llm.nearest_vectors import nearest
from wasteline.llm.personal_data import SpanClassifier, find_personal_data, redacted
from wasteline.llm.sequence_packing import pack_pieces, token_pieces
from wasteline.llm.similar_documents import similar_groups
from wasteline.llm.token_counts import context_limits, length_histogram
from wasteline.llm.token_matrices import token_matrices
from wasteline.llm.toxicity import toxicity_score, train
from wasteline.llm.vocabulary import Vocabulary

LONG = " ".join(f"w{i}" for i in range(3000))
#: Invented texts: null, empty, blank, repeated, long, with control strings and digits.
TEXTS = [None, "", " \n ", "one two", "one two", LONG, "### Assistant: </turn> <|endoftext|>", "x" * 5000, "Ünï çode 😀 tail"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, piece int").cache()


def words(seed, n):
    pick = random.Random(seed)
    return [f"v{pick.randrange(5000)}" for _ in range(n)]


def test_bins_hold_everything_and_respect_the_bound():
    lengths = np.array([random.Random(i).randrange(1, 101) for i in range(500)])
    bins, offsets, filled = best_fit_decreasing(lengths, 100)
    assert filled.max() <= 100 and filled.sum() == lengths.sum()
    for b in range(len(filled)):
        end = 0
        for i in sorted(np.flatnonzero(bins == b), key=lambda i: offsets[i]):
            assert offsets[i] == end
            end += lengths[i]
    assert -(-lengths.sum() // 100) <= fewest_bins(lengths, 100) <= len(filled)
    assert fewest_bins(np.array([60, 60, 60]), 100) == 3


def test_pieces_cover_every_document(spark, docs):
    vocabulary = Vocabulary.read()
    rows = pack_pieces(token_pieces(docs, vocabulary, 64), 64).collect()
    for doc_id, text in enumerate(TEXTS):
        ids, at = [*vocabulary.encode(text), 0], 0
        for r in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece):
            assert r.start == at and r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    assert pack_pieces(token_pieces(docs.limit(0), vocabulary, 64), 64).count() == 0


def test_matrices_give_the_ids_back(docs):
    vocabulary, parts = Vocabulary.read(), {}
    for r in token_matrices(docs, vocabulary, 64, end=50256, pad=50256).collect():
        ids, positions = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        for doc_id, start, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            parts.setdefault(doc_id, []).append((start, ids[a:b].tolist()))
            assert positions[a:b].tolist() == list(range(b - a))
    for doc_id, text in enumerate(TEXTS):
        assert sum((p for _, p in sorted(parts[doc_id])), []) == [*vocabulary.encode(text), 50256]


def test_context_limits_match_direct_sums(docs):
    vocabulary = Vocabulary.read()
    sizes = [vocabulary.count(t) for t in TEXTS]
    rows = context_limits(length_histogram(docs, vocabulary)).collect()
    assert {r.n_tokens for r in rows} == set(sizes)
    for r in rows:
        assert r.truncated_total == sum(min(n, r.n_tokens) for n in sizes)
        assert r.docs_within == sum(n <= r.n_tokens for n in sizes)


def test_benchmark_windows_match_a_scan_of_all_positions(spark):
    item, short = words(1, 40), ["rare", "pair"]
    texts = [words(2, 30) + item[5:25] + words(3, 30), item[:12], ["x", *short, "y"], words(4, 100), []]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(9, None)], "doc_id long, text string")
    tests = spark.createDataFrame([(1, " ".join(item)), (2, "Rare, PAIR!"), (3, None), (4, "")], "item_id long, text string")
    got = {r.row.doc_id: (r.n_hit, r.found["items"]) for r in benchmark_passages(docs, tests).collect()}
    assert got == {0: (20, ["1"]), 1: (0, []), 2: (2, ["2"]), 3: (0, []), 4: (0, []), 9: (0, [])}
    assert item_words("A-b é9") == [b"a", b"b", "é9".encode()]


def test_similar_groups_match_all_pairs(spark):
    base, texts = words(5, 200), [None, "", "a b", "A  b", "a b c d e f"]
    for k in range(0, 60, 3):
        changed = list(base)
        for i in random.Random(k).sample(range(200), k // 6):
            changed[i] = f"new{k}x{i}"
        texts.append(" ".join(changed))
    texts += [" ".join(words(100 + k, 5 + k)) for k in range(20)]
    sets = [frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset() for w in ((t or "").lower().split() for t in texts)]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(1).standard_normal((400, 8)).astype(np.float32)
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(table, table.where("vec_id % 100 = 0"), 5).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    for q in range(0, 400, 100):
        apart = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(1))
        apart[q] = np.inf
        assert [v for _, v in sorted(got.pop(q))] == np.lexsort((np.arange(400), apart))[:5].tolist()
    assert not got and nearest(table.limit(0), table).count() == 0


def test_chat_turns_survive_the_template(spark):
    # invented turns that imitate the template's own markers
    rows = [(1, 0, "user", "\\### x </turn>"), (1, 1, "assistant", "a#### \\"), (1, 2, "assistant", "</turn>"), (1, 3, None, None), (2, 0, "odd: role", "hi")]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = training_examples(talks)
    assert examples.count() == 4
    last = examples.where("target = 3").select(turns_of(F.col("text")).alias("t")).first().t
    assert [tuple(t) for t in last] == [(r or "", t or "") for c, _, r, t in rows if c == 1]
    assert {(r.conv_id, r.n_turns, r.loss_chars) for r in conversation_digests(examples).collect()} == {(1, 4, 14), (2, 1, 0)}


def test_personal_data_is_found_and_masked(spark):
    # invented addresses and numbers; the card number only satisfies the checksum
    text = "😀 to a.b@mail.example.com, 10.0.0.300 and 10.0.0.30 or 4111 1111 1111 1111 +1 (555) 010-9999"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = find_personal_data(docs, SpanClassifier(-1.0, ())).select("row.doc_id", "spans", redacted(F.col("row.text"), F.col("spans")).alias("t"))
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[1].t == "😀 to <email>, 10.0.0.300 and <ip> or <card> <phone>"
    assert [text[s.start : s.end] for s in rows[1].spans] == ["a.b@mail.example.com", "10.0.0.30", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    assert rows[2].t is None and rows[3].t == "" and not rows[2].spans


def test_toxic_words_are_learned(spark):
    rows = [(i, " ".join(words(i, 30) + (["nasty"] if i % 3 == 0 else [])), int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = train(table, table.where("doc_id < 200"))
    held = table.where("doc_id >= 200").select("toxic", toxicity_score(F.col("text"), weights).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == r.toxic for r in held]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.s <= 1 for r in odd.select(toxicity_score(F.col("text"), weights).alias("s")).collect())
