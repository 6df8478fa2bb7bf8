"""Alignment of two tokenizers by fragments that can be joined in any order.

Both tokenizers cut the same bytes. Where tokens of both end at one byte, the text falls apart into groups
of tokens that cover each other. A stretch of text yields a fragment: the tokens up to its first common
end, the groups that it closes after that, and the tokens behind its last common end. Joining is
associative, so a very long document is encoded in stretches by many tasks, whose fragments are joined by
a tree of Spark groupings.
"""

from __future__ import annotations

import base64
import os
import pickle
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteline.llm.tables import stored
from wasteline.llm.vocabulary import Vocabulary

PIECE_FILE = "piece_bpe_32k.model"
#: Characters per stretch, and fragments of a document that one task joins at a time. As a text has under
#: 2**31 characters, three levels of joining are enough for any.
STRETCH, FAN_IN, LEVELS = 1 << 20, 16, 3
#: Counts of linked ids that are sent to all tasks at once; where there are more, they go in several turns.
COUNTS_AT_ONCE = 1 << 21

#: Where the byte-level tokenizer begins anew, and where the piece tokenizer does: no piece has a space
#: behind another character.
BYTE_BREAK = re.compile(r"(?<=[^\s\x1c-\x1f])[ \n]")
PIECE_BREAK = re.compile(r"(?<=\S) (?=\S)")

LINKS = "array<struct<a:int,b:int,n:int>>"
SCHEMA = f"doc_id long, n_groups long, n_a long, n_b long, groups string, links {LINKS}"
_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])


class Run(NamedTuple):
    """Ids of consecutive tokens of both tokenizers, and the byte of the document at which each ends."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def then(self, other: Run) -> Run:
        return Run(*(np.concatenate(pair) for pair in zip(self, other)))

    def split(self, end: int) -> tuple[Run, Run]:
        """The tokens that end by a byte, and the others."""
        i, j = np.searchsorted(self.a_ends, end, "right"), np.searchsorted(self.b_ends, end, "right")
        return Run(self.a[:i], self.a_ends[:i], self.b[:j], self.b_ends[:j]), Run(self.a[i:], self.a_ends[i:], self.b[j:], self.b_ends[j:])

    def common_ends(self) -> np.ndarray:
        return np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)


NO_TOKENS = Run(*(np.zeros(0, np.int64) for _ in range(4)))


class Groups(NamedTuple):
    """Closed groups as text (`a1,a2|b1;a3|b2`); numbers of groups, a and b; how often ids a and b overlap."""

    text: str
    sizes: np.ndarray
    a: np.ndarray
    b: np.ndarray
    n: np.ndarray

    def then(self, other: Groups) -> Groups:
        text = f"{self.text};{other.text}" if self.text and other.text else self.text + other.text
        return Groups(text, self.sizes + other.sizes, *_summed(*(np.concatenate(pair) for pair in zip(self[2:], other[2:]))))


def _summed(a: np.ndarray, b: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair of ids once, with the sum of its n, or its frequency."""
    pairs = a << 32 | b
    if n is None:
        pairs.sort()
    else:
        order = pairs.argsort()
        pairs, n = pairs[order], n[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    n = np.diff(first, append=len(pairs)) if n is None else np.add.reduceat(n, first) if len(n) else n
    return pairs[first] >> 32, pairs[first] & 0xFFFFFFFF, n


@lru_cache(maxsize=None)
def _numerals(bits: int) -> list[str]:
    return [f"{i}{mark}" for i in range(1 << bits) for mark in ",|;"]


def closed_groups(run: Run) -> Groups:
    """The groups of a run that begins behind a common end and ends at one."""
    if not len(run.a):
        return Groups("", np.zeros(3, np.int64), *NO_TOKENS[:3])
    # one entry per byte at which a token ends: 1 for a, 2 for b, 3 for both; a token of each lies before it
    start = min(run.a_ends[0], run.b_ends[0])
    marks = np.zeros(run.a_ends[-1] - start + 1, np.uint8)
    marks[run.a_ends - start] = 1
    marks[run.b_ends - start] += 2
    marks = marks[marks > 0]
    ends_a, ends_b, closes = (marks & 1).astype(bool), marks > 1, marks == 3
    at_a, at_b, group = (ends.cumsum() - ends for ends in (ends_a, ends_b, closes))
    # within each group the ids of a come first; each id is followed by a comma or by what ends its row of ids
    before_b, through_a = np.append(0, at_b[closes] + 1), at_a[closes] + 1
    order = np.empty(len(run.a) + len(run.b), np.int64)
    order[at_a[ends_a] + before_b[group[ends_a]]] = run.a * 3 + closes[ends_a]
    order[at_b[ends_b] + through_a[group[ends_b]]] = run.b * 3 + closes[ends_b] * 2
    numerals = _numerals(int(order.max() // 3).bit_length())
    text = "".join(map(numerals.__getitem__, order.tolist()))[:-1]
    return Groups(text, np.array([len(through_a), len(run.a), len(run.b)]), *_summed(run.a[at_a], run.b[at_b]))


class Fragment(NamedTuple):
    """A stretch of a document: `groups` is None where no end is common, and `head` then has all tokens."""

    head: Run
    groups: Groups | None
    tail: Run

    @classmethod
    def of(cls, run: Run) -> Fragment:
        ends = run.common_ends()
        if not len(ends):
            return cls(run, None, NO_TOKENS)
        head, rest = run.split(ends[0])
        closed, tail = rest.split(ends[-1])
        return cls(head, closed_groups(closed), tail)

    def then(self, other: Fragment) -> Fragment:
        """Both fragments as one. Their seam may close groups, as the tokenizers part the text at different places."""
        if self.groups is None:
            seam = Fragment.of(self.head.then(other.head))
            return seam if other.groups is None else Fragment(seam.head, seam.groups.then(other.groups), other.tail)
        seam = self.tail.then(other.head)
        closed, rest = seam.split(seam.common_ends().max(initial=-1))
        groups = self.groups.then(closed_groups(closed))
        return Fragment(self.head, groups, rest) if other.groups is None else Fragment(self.head, groups.then(other.groups), other.tail)


@lru_cache(maxsize=2)
def _byte_sizes(rank_lines: bytes) -> np.ndarray:
    """Bytes per id of a rank file."""
    sizes = {int(rank): len(base64.b64decode(token)) for token, rank in (line.split() for line in rank_lines.splitlines() if line)}
    return np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)])


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes], np.ndarray]:
    """A piece model with the bytes that each id stands for and their number."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    spelt = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    return pieces, spelt, np.array([len(s) for s in spelt])


class Tokenizers:
    """A byte-level vocabulary (a) and a piece model (b), read where the job starts and shipped with its code."""

    def __init__(self, vocabulary: Vocabulary, model: bytes):
        self.vocabulary, self.model = vocabulary, model

    @classmethod
    def read(cls, folder: str | None = None) -> Tokenizers:
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as file:
            return cls(Vocabulary.read(folder), file.read())

    def run(self, a_text: str, b_text: str, a_start: int = 0, b_start: int = 0) -> Run | None:
        """Tokens of two stretches that begin with a space; None where the pieces do not spell the text."""
        pieces, spelt, sizes = _pieces(self.model)
        b = pieces.encode(b_text[1:]) if b_text else []
        if b"".join(map(spelt.__getitem__, b)) != b_text.encode():
            return None
        a, b = np.frombuffer(self.vocabulary.encode(a_text), np.uint32).astype(np.int64), np.array(b, np.int64)
        return Run(a, a_start + _byte_sizes(self.vocabulary.rank_lines)[a].cumsum(), b, b_start + sizes[b].cumsum())


def stretches(text: str, size: int) -> Iterator[tuple[str, str, int, int]]:
    """The text for either tokenizer, cut about every `size` characters where it begins anew, with byte offsets."""
    a = b = a_start = b_start = 0
    while a < len(text) or b < len(text):
        a_end, b_end = ((found.start() if (found := rule.search(text, b + size)) else len(text)) for rule in (BYTE_BREAK, PIECE_BREAK))
        a_text, b_text = text[a:a_end], text[b:b_end]
        yield a_text, b_text, a_start, b_start
        a, b, a_start, b_start = a_end, b_end, a_start + len(a_text.encode()), b_start + len(b_text.encode())


def _aligned(rows: Iterator[tuple[int, Groups | None]]) -> Iterator[pa.RecordBatch]:
    """Result rows in batches of some megabytes. Without groups a text counts as having no tokens."""
    waiting, size = [], 0

    def batch() -> pa.RecordBatch:
        ids, groups = zip(*waiting)
        links = pa.StructArray.from_arrays([pa.array(np.concatenate([g[k] for g in groups]).astype(np.int32)) for k in (2, 3, 4)], fields=list(_LINK))
        offsets = np.cumsum([0, *(len(g.a) for g in groups)]).astype(np.int32)
        sizes = np.array([g.sizes for g in groups])
        columns = [pa.array(ids, pa.int64()), *map(pa.array, sizes.T), pa.array([g.text for g in groups]), pa.ListArray.from_arrays(offsets, links)]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_groups", "n_a", "n_b", "groups", "links"])

    for doc_id, groups in rows:
        waiting.append((doc_id, groups or closed_groups(NO_TOKENS)))
        size += len(waiting[-1][1].text)
        if size > 1 << 23:
            yield batch()
            waiting, size = [], 0
    if waiting:
        yield batch()


def align_tokens(docs: DataFrame, tokenizers: Tokenizers, stretch: int = STRETCH) -> DataFrame:
    """How the tokens of both tokenizers cover each other in each of `docs` (doc_id, text):

    `doc_id, n_groups, n_a, n_b, groups, links`, where `groups` lists the ids of each group and `links`
    counts how often tokens of ids a and b overlap. Each text is read behind one space. Null and empty texts,
    and texts whose pieces spell other bytes than their own, count as having no tokens. Rows that are equal,
    or share a doc_id, stay apart. Texts of more than `stretch` characters are encoded by several tasks.
    """
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    is_long = F.coalesce(F.length("text") > stretch, F.lit(False))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[tuple[int, Groups | None]]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    text = text.as_py()
                    run = tokenizers.run(" " + text, " " + text) if text else None
                    yield doc_id, run and closed_groups(run)

        return _aligned(groups())

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc_id, text, row in frame.itertuples(index=False):
                for part, (a_text, b_text, a_start, b_start) in enumerate(stretches(" " + text, stretch)):
                    yield pd.DataFrame([(doc_id, row, part, a_text, b_text, a_start, b_start)])

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc_id, row, part, *texts in frame.itertuples(index=False):
                run = tokenizers.run(*texts)
                yield pd.DataFrame([(doc_id, row, part, pickle.dumps(run and Fragment.of(run)))])

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        parts = [pickle.loads(p) for p in frame.sort_values("part")["fragment"]]
        joined = None if None in parts else reduce(Fragment.then, parts)
        return pd.DataFrame([(*frame.iloc[0][["doc_id", "row"]], frame["part"].iloc[0] // FAN_IN, pickle.dumps(joined))])

    def finish(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments = ((i, pickle.loads(f)) for batch in frames for i, f in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        return _aligned((i, f and closed_groups(f.head).then(f.groups)) for i, f in fragments)

    key = "doc_id long, row long, part long"
    fragments = rows.where(is_long).mapInPandas(cut, f"{key}, a_text string, b_text string, a_start long, b_start long")
    fragments = fragments.repartition("row", "part").mapInPandas(encode, f"{key}, fragment binary")
    for _ in range(LEVELS):
        fragments = fragments.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInPandas(join, f"{key}, fragment binary")
    short = rows.where(~is_long).select("doc_id", "text").mapInArrow(whole, SCHEMA)
    return short.unionByName(fragments.select("doc_id", "fragment").mapInArrow(finish, SCHEMA))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """`aligned` with `n_links, n_best, count_sum` in place of `links`.

    The count of a pair of ids is the number of rows that link them. `n_best` counts the links whose pair has
    the highest count of all pairs with the same id a, ties included, and `count_sum` adds up the counts.
    """
    kept = [c for c in aligned.columns if c != "links"]
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()))
    counts = rows.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("docs"))
    counts = stored(counts.withColumn("turn", F.pmod(F.hash("a", "b"), F.lit(1 << 20))))
    best = counts.groupBy("a").agg(F.max("docs").alias("most"))
    counts = stored(counts.join(best, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"), "turn"))
    turns = -(-counts.count() // COUNTS_AT_ONCE)
    links = rows.select("row", F.inline("links"))
    sums = [
        links.join(F.broadcast(counts.where(F.col("turn") % turns == turn).drop("turn")), ["a", "b"])
        .groupBy("row")
        .agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.col("docs")).alias("count_sum"))
        for turn in range(turns)
    ]
    names = ["n_links", "n_best", "count_sum"]
    if not sums:
        return rows.select(*kept, *(F.lit(0).cast("long").alias(c) for c in names))
    total = reduce(DataFrame.unionByName, sums).groupBy("row").agg(*(F.sum(c).alias(c) for c in names))
    return rows.drop("links").join(total, "row", "left").select(*kept, *(F.coalesce(c, F.lit(0)).alias(c) for c in names))


def document_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Per document, how two tokenizers align on it and how common its links are in the corpus."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_tokens(docs, Tokenizers.read()).withColumn("groups_sha256", digest).drop("groups")
    return with_link_counts(aligned)
