"""Approximate nearest neighbours by lists of near vectors that are scanned a few dimensions at a time.

After a random rotation every block of columns tells about the same about a distance. A candidate is
abandoned as soon as the part of its distance seen so far makes it implausible, by a hypothesis test,
that it comes closer than the nearest ones known. What survives is measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors that rotation, lists and first distance bounds are fitted to at most.
SAMPLE = 4096
#: Vectors and queries that one task compares, on average.
CHUNK, QUERIES = 20_000, 2_000
#: Dimensions per step of a scan, and how sure a test must be before it abandons a candidate.
STEP, CAUTION = 16, 3.0


def usable(vector: Column, size: int) -> Column:
    """A vector of the given size with finite components that are not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) == size) & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


@dataclass(frozen=True)
class Lists:
    """A rotation, the centres of the lists in rotated space, and sampled vectors that bound distances."""

    rotation: np.ndarray
    centres: np.ndarray
    sample_ids: np.ndarray
    sample: np.ndarray

    @classmethod
    def fit(cls, ids: np.ndarray, vectors: np.ndarray, lists: int, rounds: int = 10) -> Lists:
        random = np.random.default_rng(7)
        rotation = np.linalg.qr(random.standard_normal((vectors.shape[1],) * 2))[0]
        turned = vectors @ rotation
        centres = turned[random.permutation(len(turned))[:lists]]
        for _ in range(rounds):
            home = squares(turned, centres).argmin(1)
            centres = np.stack([turned[home == i].mean(0) if (home == i).any() else c for i, c in enumerate(centres)])
        return cls(rotation, centres, ids, turned)


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of `a` from all rows of `b`."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(column, pa.Array):
        return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return np.stack(column.to_numpy()).astype(np.float64)


def scan(query: np.ndarray, vectors: np.ndarray, bound: float, k: int) -> np.ndarray:
    """Rows of `vectors` that may be among the k nearest and within `bound` (a squared distance)."""
    alive, seen = np.arange(len(vectors)), np.zeros(len(vectors))
    size = vectors.shape[1]
    for start in range(0, size, STEP):
        part = vectors[alive, start : start + STEP] - query[start : start + STEP]
        seen = seen + (part * part).sum(1)
        done = min(start + STEP, size)
        slack = (1 + CAUTION / np.sqrt(done)) ** 2 * done / size if done < size else 1 + 1e-9
        keep = seen <= bound * slack + 1e-12
        alive, seen = alive[keep], seen[keep]
    if len(alive) > k:
        alive = alive[seen <= np.partition(seen, k - 1)[k - 1] * (1 + 1e-9) + 1e-12]
    return alive


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest rows of `vectors` for each row of `queries` (both `vec_id, embedding`):
    `query_id, rank, vec_id, score`, by Euclidean distance on the given vectors, ties to the smaller id.

    A row is no neighbour of a query with its own vec_id. Unusable vectors (null, zero, with null or
    non-finite components, or of another size than most of a sample) take no part. Every vector is in a
    list; a list is skipped only where no vector of it can be near enough. Fewer than k usable
    candidates are all returned; without any there are no rows.
    """
    spark = vectors.sparkSession
    order = F.xxhash64("vec_id")
    sizes = vectors.where(F.size("embedding") > 0).select("vec_id", F.size("embedding").alias("n")).orderBy(order).limit(SAMPLE).groupBy("n").count()
    size = next((r.n for r in sizes.orderBy(F.desc("count"), "n").limit(1).collect()), 1)
    rows = vectors.where(usable(F.col("embedding"), size)).select("vec_id", "embedding")
    sample = rows.orderBy(order, "vec_id").limit(SAMPLE).collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    total = rows.count()
    fitted = Lists.fit(np.array([r.vec_id for r in sample]), np.array([r.embedding for r in sample], float), min(256, -(-total // 2000)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            apart = squares(_matrix(batch.column(1)) @ fitted.rotation, fitted.centres)
            home = apart.argmin(1)
            far = np.sqrt(apart[np.arange(len(home)), home])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(home, pa.int32()), pa.array(far)], names=["vec_id", "embedding", "list", "far"])

    placed = rows.mapInArrow(assign, "vec_id long, embedding array<float>, list int, far double")
    shape = {r["list"]: (r["count"], r.far) for r in placed.groupBy("list").agg(F.count("*").alias("count"), F.max("far").alias("far")).collect()}
    chunks = {i: -(-n // CHUNK) for i, (n, _) in shape.items()}
    asked = queries.where(usable(F.col("embedding"), size)).select("vec_id", "embedding")
    shares = -(-asked.count() // QUERIES) or 1

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query for every list that may hold a near vector, with a bound from the sampled vectors."""
        for batch in (b for b in batches if b.num_rows):
            ids, turned = batch.column(0).to_numpy(), _matrix(batch.column(1)) @ fitted.rotation
            known = squares(turned, fitted.sample)
            known[ids[:, None] == fitted.sample_ids] = np.inf
            bound = np.partition(known, k - 1, 1)[:, k - 1] if known.shape[1] >= k else np.full(len(ids), np.inf)
            near = np.sqrt(squares(turned, fitted.centres))
            for i, (_, radius) in shape.items():
                at = np.flatnonzero(near[:, i] - radius <= np.sqrt(bound) * (1 + 1e-9) + 1e-9)
                for chunk in range(chunks[i]) if len(at) else ():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[at]), batch.column(1).take(pa.array(at)), pa.array(bound[at]), pa.array(np.full(len(at), i, np.int32)), pa.array(np.full(len(at), chunk, np.int32))],
                        names=["query_id", "query", "bound", "list", "chunk"],
                    )

    probes = asked.mapInArrow(probe, "query_id long, query array<float>, bound double, list int, chunk int").withColumn(
        "share", F.pmod(F.xxhash64("query_id"), F.lit(shares)).cast("int")
    )
    n_chunks = F.create_map(*(F.lit(x) for pair in chunks.items() for x in pair))
    lists = placed.select("vec_id", "embedding", "list", F.pmod(order, n_chunks[F.col("list")]).cast("int").alias("chunk"))
    lists = lists.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            right = right.sort_values("vec_id")
            ids, exact = right["vec_id"].to_numpy(), _matrix(right["embedding"])
            turned, asked = exact @ fitted.rotation, _matrix(left["query"])
            for query_id, bound, plain, query in zip(left["query_id"], left["bound"], asked, asked @ fitted.rotation):
                at = scan(query, turned, bound, k + 1)
                at = at[ids[at] != query_id]
                score = np.sqrt(((exact[at] - plain) ** 2).sum(1))
                first = np.lexsort((ids[at], score))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at][first], "score": score[first]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["list", "chunk", "share"]
    found = probes.groupBy(*keys).cogroup(lists.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 10 nearest `embeddings` of every hundredth one."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
