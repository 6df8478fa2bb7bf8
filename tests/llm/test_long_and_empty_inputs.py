"""Corpus operators on empty tables, on control strings, and on more input than they hold at once."""

from __future__ import annotations

import os
import re
import time

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wasteline.llm.personal_data import BLOCK, spans_of
from wasteline.llm.token_matrices import token_matrices
from wasteline.llm.toxicity import toxicity_score, toxicity_weights
from wasteline.llm.vocabulary import END_OF_TEXT, Vocabulary


def test_without_labels_all_scores_are_even(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    weights = toxicity_weights(docs, labels)
    assert [r.s for r in docs.select(toxicity_score(F.col("text"), weights).alias("s")).collect()] == [0.5, 0.5]
    assert docs.limit(0).select(toxicity_score(F.col("text"), toxicity_weights(docs.limit(0), labels))).count() == 0


def test_matches_are_located_in_long_lists_in_linear_time(spark):
    texts = [None, "", "no match", *("é x" + " 12 3" * (n // 2) + "4" * (n % 2) for n in (1, BLOCK, BLOCK + 1, 3 * BLOCK))]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", spans_of(F.col("text"), "[0-9]+").alias("s"))
    for r in rows.collect():
        assert [(s.start, s.end, s.value) for s in r.s] == [(*m.span(), m.group()) for m in re.finditer("[0-9]+", texts[r.id] or "")]

    def seconds(n):
        start = time.perf_counter()
        many = spark.range(1).select(F.repeat(F.lit("call 5 "), n).alias("text"))
        assert many.select(F.size(spans_of(F.col("text"), "[0-9]+")).alias("n")).first().n == n
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(64000) < 4 * seconds(16000) * 2 + 2


def test_tasks_write_rows_before_too_many_tokens_wait(spark):
    # no two of these documents fill a row to 98 per cent
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.repeat(F.lit(" a"), 59).alias("text")).coalesce(1)
    rows = token_matrices(docs, Vocabulary.read(), width=100, end=50256, pad=50256, held_tokens=1200).collect()
    assert sorted(i for r in rows for i in r.doc_ids) == list(range(600))
    # written as they come: a row holds documents that were read shortly after one another
    assert all(max(r.doc_ids) - min(r.doc_ids) <= 20 for r in rows) and len({r.sequence_id for r in rows}) == len(rows)
    assert [r.doc_ids[0] for r in sorted(rows, key=lambda r: r.sequence_id)][0] < 25


def test_special_tokens_are_read_on_demand():
    # invented text with the name of a control token in it
    text = "one <|endoftext|> two<|endoftext|>"
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert Vocabulary.read(special=(END_OF_TEXT,)).encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert 50256 not in np.array(Vocabulary.read().encode(text))
