"""Cleans a corpus and packs it for training: each stage works on all documents that the one before kept.

Stages take (spark, docs, folder of the tables) and return documents with the columns they came with;
the last returns the pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteline.llm.contamination import benchmark_passages, is_contaminated
from wasteline.llm.personal_data import find_personal_data, redacted
from wasteline.llm.sequence_packing import pack_pieces, token_pieces
from wasteline.llm.similar_documents import similar_groups
from wasteline.llm.tables import shared_folder
from wasteline.llm.toxicity import toxicity_score, toxicity_weights
from wasteline.llm.vocabulary import END_OF_TEXT, Vocabulary

SEQUENCE = 2048


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier does not call toxic."""
    weights = toxicity_weights(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity_score(F.col("text"), weights) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    copies = similar_groups(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    found = benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(~is_contaminated(F.col("n_hit"), F.col("found.n_words"))).select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the kind of every personal or secret span in its place."""
    text = redacted(F.col("row.text"), F.col("spans"))
    columns = {"text": text, "n_chars": F.length(text).cast("long")}
    return find_personal_data(docs).select(*(columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return pack_pieces(token_pieces(docs, Vocabulary.read(special=(END_OF_TEXT,)), SEQUENCE), SEQUENCE)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to `documents`; each result is written to the shared folder and read again."""
    work = shared_folder(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{work}/{k}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
