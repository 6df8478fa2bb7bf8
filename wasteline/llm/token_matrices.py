"""Packed token-id matrices: rows of fixed width with segment bounds and positions that restart.

Each task packs the documents it reads by best-fit decreasing, holding a bounded number of tokens at
a time, so nothing is shuffled. Sequences that are not full wait for the documents that follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from wasteline.llm.binpacking import best_fit_decreasing
from wasteline.llm.vocabulary import Vocabulary

#: Tokens a task holds before it packs them.
HELD_TOKENS = 4_000_000
#: Rows per Arrow batch that a task returns.
ROWS = 512

MATRIX = (
    "sequence_id long, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_starts array<long>"
)
TYPES = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
NAMES = ["sequence_id", "n_tokens", "input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_starts"]


def token_matrices(docs: DataFrame, vocabulary: Vocabulary, width: int, end: int, pad: int, held_tokens: int = HELD_TOKENS) -> DataFrame:
    """One row per sequence of `width` ids.

    `input_ids` and `position_ids` are little-endian unsigned 16-bit rows of the matrices; `pad` fills
    what is left behind `n_tokens`. Segment i spans `cu_seqlens[i]` to `cu_seqlens[i + 1]`, holds tokens
    of document `doc_ids[i]` from its token `doc_starts[i]` on, and its positions count from 0.
    Each document ends with the id `end`; longer ones continue in further segments, nothing is cut off.
    A null or empty text is the id `end` alone; an empty table has no rows; other columns are not read.
    """
    if width > 1 << 16:
        raise ValueError("positions are stored in 16 bits: width must be at most 65536")

    def write(segments: list, first_id: int, whole: bool) -> tuple[list, list]:
        """Rows of the packed segments, and the segments of sequences that can still take more."""
        bins, offsets, filled = best_fit_decreasing(np.array([len(s[2]) for s in segments], np.int64), width)
        order = np.lexsort((offsets, bins))
        # of sequences that could take more, the fullest are written all the same where too many tokens would wait
        fullest = np.argsort(-filled, kind="stable")
        waits = np.zeros(len(filled), bool)
        waits[fullest] = (filled[fullest] < 0.98 * width) & (filled[fullest][::-1].cumsum()[::-1] <= held_tokens // 2)
        rows, left = [], []
        for members in np.split(order, np.flatnonzero(np.diff(bins[order])) + 1):
            total = int(filled[bins[members[0]]])
            parts = [segments[i] for i in members]
            if not whole and waits[bins[members[0]]]:
                left += parts
                continue
            ids, positions = np.full(width, pad, "<u2"), np.zeros(width, "<u2")
            bounds = [0, *np.cumsum([len(s[2]) for s in parts]).tolist()]
            for (_, _, tokens), a, b in zip(parts, bounds, bounds[1:]):
                ids[a:b], positions[a:b] = tokens, np.arange(b - a)
            rows.append((first_id + len(rows), total, ids.tobytes(), positions.tobytes(), bounds, [s[0] for s in parts], [s[1] for s in parts]))
        return rows, left

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 40
        segments, held = [], 0

        def flush(whole: bool) -> Iterator[pa.RecordBatch]:
            nonlocal segments, held, next_id
            rows, segments = write(segments, next_id, whole)
            next_id += len(rows)
            held = sum(len(s[2]) for s in segments)
            for i in range(0, len(rows), ROWS):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i : i + ROWS]), TYPES)], names=NAMES)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = vocabulary.encode(text.as_py())
                ids.append(end)
                if max(ids) >= 1 << 16:
                    raise ValueError("ids are stored in 16 bits: the vocabulary is too large")
                ids = np.array(ids, "<u2")
                segments += [(doc_id, start, ids[start : start + width]) for start in range(0, len(ids), width)]
                held += len(ids)
                if held >= held_tokens:
                    yield from flush(False)
        if segments:
            yield from flush(True)

    return docs.select("doc_id", "text").mapInArrow(pack, MATRIX)


def document_matrices(spark: SparkSession, base: str) -> DataFrame:
    """All `documents` as matrices of 2048 ids a row; id 50256 ends a document and pads."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return token_matrices(docs, Vocabulary.read(), width=2048, end=50256, pad=50256)
