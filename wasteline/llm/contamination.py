"""Finds benchmark passages in documents by multi-pattern search over words.

Every window of consecutive item words is a pattern. Shift tables over pairs of words tell how far
the search can jump without missing an occurrence; where they say 0, the patterns that end in that
pair are the only candidates, and comparing all their words confirms an occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteline.llm.tables import stored

WINDOW = 13
#: Characters of test items whose tables one search holds in memory; more items are searched in further passes.
BLOCK_CHARS = 8_000_000

#: Lower-cases A-Z and turns every other ASCII character but a-z and 0-9 into a space.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


def item_words(text: str | None) -> list[bytes]:
    """Runs of a-z, 0-9 and non-ASCII characters of the lower-cased text; null has none."""
    return text.encode().translate(_FOLD).split() if text else []


class Passages:
    """Search tables for the windows of a set of items."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int = WINDOW):
        patterns: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            words = item_words(text)
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                patterns[size][tuple(words[i : i + size])].add(item_id)
        self.tables = []
        for size, found in sorted(patterns.items()):
            block = min(2, size)
            shifts: dict[tuple, int] = {}
            ends: dict[tuple, dict[tuple, tuple]] = defaultdict(dict)
            for words, item_ids in found.items():
                for end in range(block, size + 1):
                    pair = words[end - block : end]
                    shifts[pair] = min(shifts.get(pair, size), size - end)
                ends[words[size - block :]][words] = tuple(item_ids)
            self.tables.append((size, block, shifts, dict(ends)))

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """(start, end) of every occurrence, and the items that occur."""
        spans, items = [], set()
        for size, block, shifts, ends in self.tables:
            far, at = size - block + 1, size
            while at <= len(words):
                pair = tuple(words[at - block : at])
                jump = shifts.get(pair, far)
                if not jump:
                    if item_ids := ends[pair].get(tuple(words[at - size : at])):
                        spans.append((at - size, at))
                        items.update(item_ids)
                    jump = 1
                at += jump
        return spans, items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


FOUND = "struct<n_words: long, spans: array<struct<start: long, end: long>>, items: array<string>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", _SPANS), ("items", pa.list_(pa.string()))])


def _search(text: Column, earlier: Column, passages: Passages) -> Column:
    @F.arrow_udf(FOUND)
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, before in batches:
            rows = []
            for value, old in zip(texts, before):
                words, old = item_words(value.as_py()), old.as_py()
                spans, items = passages.search(words)
                if old:
                    spans, items = spans + [(s["start"], s["end"]) for s in old["spans"]], items | set(old["items"])
                rows.append({"n_words": len(words), "spans": [{"start": a, "end": b} for a, b in _merged(spans)], "items": sorted(items)})
            yield pa.array(rows, _FOUND)

    return find(text, earlier)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """`row` (the document's columns as a struct) and `found`: the number of words, the word spans inside
    any occurrence of an item window, and the sorted ids (as text) of the items that occur.

    An item with fewer than `window` words is one window; one without words, text or id is left out.
    A null text has no words. Repeated documents are searched one by one, repeated items count once.
    Test items are collected in blocks of bounded size, each searched for in a pass of its own.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_CHARS) or 1
    rows = docs.select(F.struct("*").alias("row"), F.lit(None).cast(FOUND).alias("found"))
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k) if blocks > 1 else items
        rows = rows.select("row", _search(F.col("row.text"), F.col("found"), Passages(map(tuple, part.collect()), window)).alias("found"))
        if k + 1 < blocks:
            rows = stored(rows)
    hits = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return rows.withColumn("n_hit", hits)


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words lie in test passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Contamination of all `documents` with `benchmark` items."""
    docs, benchmark = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "benchmark"))
    found = benchmark_passages(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "row.doc_id",
        "found.n_words",
        "n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("found.n_words")).alias("contaminated"),
    )
