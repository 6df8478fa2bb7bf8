"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal steps: every weight has its own learning rate, and an L1 term
keeps all but the telling weights at zero, so what is shipped to the tasks that score is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted to at most; those with the smallest hashes are taken.
TRAINING_ROWS = 20_000
BITS = 20
_SPACES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_MIX = np.uint32(0x9E3779B1)


def text_features(text: str | None) -> np.ndarray:
    """Hashed words, neighbouring pairs and pairs around one skipped word, in text order with repeats."""
    words = text.lower().encode().translate(_SPACES).split() if text else []
    one = np.fromiter(map(crc32, words), np.uint32, len(words))
    mixed = one * _MIX
    pairs = [(mixed[:-gap] ^ (one[gap:] + np.uint32(gap))) * _MIX for gap in (1, 2) if len(one) > gap]
    return np.concatenate([mixed, *pairs]) >> np.uint32(32 - BITS)


@dataclass(frozen=True)
class FtrlSettings:
    """Step size, its start-up damping, L1 and L2 strength, and passes over the training rows."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.0
    passes: int = 3


@dataclass(frozen=True)
class Weights:
    bias: float
    features: np.ndarray
    values: np.ndarray

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << BITS, np.float32)
        table[self.features] = self.values
        return table


def fit(rows: list[tuple[np.ndarray, int]], settings: FtrlSettings = FtrlSettings()) -> Weights:
    """Weights after FTRL-proximal steps over (distinct features, label) rows in the given order."""
    last = 1 << BITS  # the bias, which is not thinned out
    z, n = np.zeros(last + 1), np.zeros(last + 1)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - settings.l1, 0)
        return -shrunk / ((settings.beta + np.sqrt(n[i])) / settings.alpha + settings.l2)

    bias = 0.0
    for _ in range(settings.passes):
        for features, label in rows:
            w = weights(features)
            slope = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - label
            seen = n[features]
            grown = seen + slope * slope
            z[features] += slope - (np.sqrt(grown) - np.sqrt(seen)) / settings.alpha * w
            n[features] = grown
            n[last] += slope * slope
            bias -= settings.alpha * slope / (settings.beta + np.sqrt(n[last]))
    table = weights(slice(0, last))
    kept = np.flatnonzero(table)
    return Weights(float(bias), kept.astype(np.int32), table[kept].astype(np.float32))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, settings: FtrlSettings = FtrlSettings()) -> Weights:
    """Fits to at most `rows` labelled documents (columns `doc_id, text` and `doc_id, toxic`).

    Null labels are left out. Without any label all scores are 0.5. One task learns from the sampled rows,
    whose features it holds; the sample does not grow with the corpus.
    """
    order = F.xxhash64("doc_id")
    sample = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(order, "doc_id", "toxic").limit(rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(text_features(t.as_py())).astype("<i4").tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())], names=["doc_id", "toxic", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [(np.frombuffer(f.as_py(), "<i4"), y.as_py()) for b in batches for y, f in zip(b.column(1), b.column(2))]
        w = fit(seen, settings)
        yield pa.RecordBatch.from_arrays(
            [pa.array([w.bias]), pa.array([w.features.tobytes()], pa.binary()), pa.array([w.values.tobytes()], pa.binary())],
            names=["bias", "features", "values"],
        )

    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", F.col("toxic").cast("int"), "text")
    found = labelled.mapInArrow(features, "doc_id long, toxic int, features binary")
    one_task = found.repartition(1).sortWithinPartitions(order, "doc_id", "toxic")
    row = one_task.mapInArrow(learn, "bias double, features binary, values binary").first()
    if row is None:
        return Weights(0.0, np.zeros(0, np.int32), np.zeros(0, np.float32))
    return Weights(row.bias, np.frombuffer(row.features, np.int32), np.frombuffer(row["values"], np.float32))


def toxicity_score(text: Column, weights: Weights) -> Column:
    """Probability that a text is toxic; a null or empty text has the score that the bias gives."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = weights.dense()

        def total(value: str | None) -> float:
            features = text_features(value)
            return weights.bias + float(table[np.unique(features[table[features] != 0])].sum(dtype=np.float64))

        for texts in batches:
            totals = np.array([total(t.as_py()) for t in texts], np.float64)
            yield pa.array(1 / (1 + np.exp(-np.clip(totals, -30, 30))))

    return score(text)


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the CRC-32 of the id's digits; no label of theirs is learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_weights(docs: DataFrame, labels: DataFrame) -> Weights:
    return train(docs, labels.where(~is_held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all `documents`, learned from `labels`."""
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), toxicity_weights(docs, labels)).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))
