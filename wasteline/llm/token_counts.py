"""Exact token-length histogram of a corpus, with suffix sums that answer any context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wasteline.llm.tables import stored
from wasteline.llm.vocabulary import Vocabulary

#: Lengths per block of the two-level running sums.
BLOCK = 1024


def token_count(text, vocabulary: Vocabulary):
    """Column with the number of tokens of a text column; null and empty texts have 0."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([vocabulary.count(t.as_py()) for t in texts], pa.int64())

    return count(text)


def length_histogram(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """One row per token length that occurs: `n_tokens, n_docs`. Only counts are shuffled."""
    return docs.select(token_count(F.col(text), vocabulary).alias("n_tokens")).groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What every context limit keeps, one row per length L that occurs.

    `n_docs` documents have L tokens, `docs_above` more than L, holding `tokens_above` tokens.
    `docs_within` and `tokens_within` are those of at most L; `share_within` is the quantile of L.
    `truncated_total` is the corpus' size when each document is cut to L tokens. Between two
    neighbouring lengths it grows by `docs_above` per token, so the rows answer every limit.
    An empty corpus gives no rows.

    Sums run over blocks of lengths first and then inside each block, so no task sorts all lengths.
    """
    rows = histogram.select(
        F.floor(F.col("n_tokens") / BLOCK).alias("block"),
        "n_tokens",
        "n_docs",
        (F.col("n_tokens") * F.col("n_docs")).alias("tokens"),
    )
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    blocks = (
        rows.groupBy("block")
        .agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t"))
        .select(
            "block",
            F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_docs"),
            F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
            F.sum("d").over(whole).alias("all_docs"),
            F.sum("t").over(whole).alias("all_tokens"),
        )
    )
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    above = rows.withColumns(
        {
            "docs_after": F.coalesce(F.sum("n_docs").over(inside), F.lit(0)),
            "tokens_after": F.coalesce(F.sum("tokens").over(inside), F.lit(0)),
        }
    ).join(blocks, "block")
    docs_above = F.col("docs_after") + F.col("later_docs")
    tokens_above = F.col("tokens_after") + F.col("later_tokens")
    return above.select(
        "n_tokens",
        "n_docs",
        docs_above.alias("docs_above"),
        tokens_above.alias("tokens_above"),
        (F.col("all_docs") - docs_above).alias("docs_within"),
        (F.col("all_tokens") - tokens_above).alias("tokens_within"),
        ((F.col("all_docs") - docs_above) / F.col("all_docs")).alias("share_within"),
        (F.col("all_tokens") - tokens_above + F.col("n_tokens") * docs_above).alias("truncated_total"),
    )


def document_context_limits(spark: SparkSession, base: str) -> DataFrame:
    """Context limits of all `documents`."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return context_limits(stored(length_histogram(docs, Vocabulary.read())))
