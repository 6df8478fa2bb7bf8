"""Token groups and links against a scan of all pairs of tokens, whole and in many short stretches."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from wasteline.llm.token_alignment import Tokenizers, align_tokens, with_link_counts

#: Invented texts: odd white space, control strings, bytes that no piece covers, and one that pieces misspell.
TEXTS = [
    None, "", " ", "a", "one two  three\n\nfour", "one two  three\n\nfour", "tail  ", "<|endoftext|> </s> <0x0A>", "Ünï çode 😀 ,;x 12,345.67",
    "low ▁ line", "\n \n", "x" * 300, " ".join(f"word{i}, {i * i}\nunbelievable  misalignments" for i in range(150)), "\x00\x1c \x1c",
]


def brute_force(text):
    """Groups as text, and all pairs of ids whose tokens overlap, from the tokenizers' own offsets."""
    folder = os.environ["TOKENIZER_DIR"]
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte_level = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    data = (" " + (text or "")).encode()
    if not text:
        return "", Counter()
    a_ids = byte_level.encode(" " + text, add_special_tokens=False).ids
    b_ids = pieces.encode(text)
    spelt = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b_ids for p in [pieces.id_to_piece(i)]]
    if b"".join(spelt) != data:
        return "", Counter()
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    spans = []
    for sizes in ([len(bytes(byte_of[c] for c in byte_level.id_to_token(i))) for i in a_ids], [len(s) for s in spelt]):
        ends = [sum(sizes[: k + 1]) for k in range(len(sizes))]
        spans.append(list(zip([0, *ends], ends)))
    links = Counter((a, b) for a, (s, e) in zip(a_ids, spans[0]) for b, (t, f) in zip(b_ids, spans[1]) if s < f and t < e)
    groups, start = [], 0
    for end in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
        groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, span) if start <= s and e <= end) for ids, span in zip((a_ids, b_ids), spans)))
        start = end
    return ";".join(groups), links


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i // 2, t, "clash", i) for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string, row long")


@pytest.fixture(scope="module")
def expected():
    return [brute_force(t) for t in TEXTS]


@pytest.mark.parametrize("stretch", [1 << 20, 40, 3])
def test_groups_and_links_match_all_pairs(docs, expected, stretch):
    rows = align_tokens(docs, Tokenizers.read(), stretch).collect()
    got = [(r.doc_id, r.groups, sorted((x.a, x.b, x.n) for x in r.links)) for r in rows]
    assert sorted(got) == sorted((i // 2, g, sorted((*pair, n) for pair, n in links.items())) for i, (g, links) in enumerate(expected))
    for r in rows:
        sides = [part.split("|") for part in r.groups.split(";") if part]
        assert (r.n_groups, r.n_a, r.n_b) == (len(sides), *(sum(len(s[k].split(",")) for s in sides) for k in (0, 1)))


def test_counts_cover_the_corpus(docs, expected):
    corpus = Counter(pair for _, links in expected for pair in links)
    most = {a: max(n for (x, _), n in corpus.items() if x == a) for a, _ in corpus}
    want = [
        (i // 2, links.total(), sum(n for pair, n in links.items() if corpus[pair] == most[pair[0]]), sum(n * corpus[pair] for pair, n in links.items()))
        for i, (_, links) in enumerate(expected)
    ]
    rows = with_link_counts(align_tokens(docs, Tokenizers.read())).collect()
    assert sorted((r.doc_id, r.n_links, r.n_best, r.count_sum) for r in rows) == sorted(want)
    assert with_link_counts(align_tokens(docs.limit(0), Tokenizers.read())).count() == 0
