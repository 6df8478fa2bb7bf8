"""Packs documents into as few fixed-length training sequences as lower bounds allow.

Documents are packed in groups by best-fit decreasing. A lower bound from dual-feasible functions
certifies the sequence count of each group. Groups that miss their bound keep only their completely
full sequences; the rest of their pieces are dealt anew among fewer groups and packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteline.llm.binpacking import best_fit_decreasing, fewest_bins
from wasteline.llm.tables import stored
from wasteline.llm.vocabulary import END_OF_TEXT, Vocabulary

#: Pieces that one task packs together, on average.
GROUP = 50_000
#: Times that groups with a gap may exchange pieces.
EXCHANGES = 3

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, settled boolean"


def cut(n_tokens: int, limit: int) -> list[tuple[int, int]]:
    """(start, end) of the pieces of a document: whole, or full pieces behind a first that may be shorter."""
    first = n_tokens % limit or limit
    return [(max(0, end - limit), end) for end in range(first, n_tokens + 1, limit)]


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, limit: int, separator: int = 0) -> DataFrame:
    """Pieces of every document's ids, each document followed by `separator`: where they start, their
    length and the CRC-32 of their little-endian ids.

    A null or empty text is the separator alone. Rows with equal doc_id stay separate rows.
    Other columns of `docs` are not read.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = vocabulary.encode(text.as_py())
                ids.append(separator)
                for k, (start, end) in enumerate(cut(len(ids), limit)):
                    rows.append((doc_id, k, start, end - start, zlib.crc32(ids[start:end])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                if rows
                else [pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def _packer(turn: int, limit: int, last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="packing_group").sort_values(["doc_id", "piece", "length"], ignore_index=True)
        lengths = rows["length"].to_numpy()
        bins, offsets, filled = best_fit_decreasing(lengths, limit)
        certified = last or len(filled) == fewest_bins(lengths, limit)
        return rows.assign(
            sequence_id=(turn << 60) + (int(key[0]) << 24) + bins,
            offset=offsets,
            settled=certified | (filled[bins] == limit),
        )

    return pack


def pack_pieces(pieces: DataFrame, limit: int) -> DataFrame:
    """Adds `sequence_id` and `offset` to `pieces` (columns of PIECES, lengths 1 to `limit`).

    Sequences have no gaps and at most `limit` tokens. An empty table gives an empty table.
    The number of pieces a task holds does not grow with the table.
    """
    waiting, done = stored(pieces), None
    for turn in range(EXCHANGES + 1):
        n = waiting.count()
        if not n and done is not None:
            break
        groups = -(-n // GROUP) or 1
        last = turn == EXCHANGES or groups == 1

        dealt = waiting.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups)))
        packed = stored(dealt.groupBy("packing_group").applyInPandas(_packer(turn, limit, last), PLACES))
        settled = packed.where("settled").drop("settled")
        done = settled if done is None else done.unionByName(settled)
        if last:
            break
        waiting = packed.where("not settled").select(*pieces.columns)
    return done


def document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All `documents` in sequences of at most 2048 tokens."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return pack_pieces(token_pieces(docs, Vocabulary.read(special=(END_OF_TEXT,)), 2048), 2048)
