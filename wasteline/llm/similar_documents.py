"""Joins documents whose sets of five-word shingles are similar, by parity sketches.

Per band of set sizes, shingles are dealt to blocks, and each block keeps the XOR of its shingles'
hashes. Two similar sets differ in so few shingles that some blocks stay untouched and equal, so equal
blocks propose pairs. A bit sketch, in which every shingle flips one bit, then bounds the difference of
a proposed pair from below, and the sets of what is left are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteline.llm.components import connected_components
from wasteline.llm.shingles import mix, shingle_hashes
from wasteline.llm.tables import stored

#: Pairs link at an intersection of at least SHARE percent of the union.
SHARE = 75
#: Blocks per band. At the smallest linking similarity over 12 of them are expected to stay equal.
BLOCKS = 48
#: Shingles that a set at the lower end of a band contributes; larger sets contribute all whose hash is small enough.
SAMPLED = 2 * BLOCKS
#: Bytes of a bit sketch, and the shingles it is made of in sets that are larger.
SKETCH_BYTES, SKETCHED = 256, 1024


@lru_cache
def bands() -> list[tuple[int, int]]:
    """(least, one above most) set size per band. Sizes that can link lie in one band or in neighbouring ones."""
    out, low = [], 1
    while low < 1 << 40:
        high = low * 16 // 9 + 1
        out.append((low, high))
        low = high
    return out


def _sampled(hashes: np.ndarray, size: int, low: int) -> np.ndarray:
    """The hashes that every set of a band keeps: all if the band begins at `size` or less, else a share that
    leaves `size` of its smallest sets."""
    return hashes if low <= size else hashes[mix(hashes + np.uint64(1)) <= np.uint64(int(size / low * (2**64 - 1)))]


def sketches(hashes: np.ndarray) -> list[tuple[int, np.ndarray, bytes]]:
    """Band number, block keys and bit sketch of a set of distinct shingle hashes, for its own band and for
    the next one if that has sizes it can link to."""
    n, out = len(hashes), []
    for band, (low, high) in enumerate(bands()):
        if not (low <= n < high or n < low and 4 * n >= 3 * low):
            continue
        part = _sampled(hashes, SAMPLED, low)
        blocks = min(BLOCKS, 2 * (high - 1) * (100 - SHARE) // (100 + SHARE) + 1)
        keys = []
        for seed in range(BLOCKS // blocks if blocks > 1 else 1):
            place = mix(part ^ np.uint64((band << 16) + seed + 2))
            block = (place >> np.uint64(32)) % np.uint64(blocks)
            held = np.zeros(blocks, np.uint64)
            np.bitwise_xor.at(held, block.astype(np.int64), part)
            full = np.flatnonzero(held)
            keys.append(mix(held[full] ^ mix(full.astype(np.uint64) + np.uint64((band << 32) + (seed << 16) + 1))))
        flips = _sampled(hashes, SKETCHED, low)
        bits = np.bincount((mix(flips + np.uint64(7)) % np.uint64(8 * SKETCH_BYTES)).astype(np.int64), minlength=8 * SKETCH_BYTES) & 1
        out.append((band, np.concatenate(keys), np.packbits(bits.astype(np.uint8)).tobytes()))
    return out


def shingle_sets(docs: DataFrame) -> DataFrame:
    """`doc_id, n_shingles, digest, sketches` of every document; equal sets have equal digests."""
    kind = pa.list_(pa.struct([("band", pa.int32()), ("keys", pa.list_(pa.int64())), ("bits", pa.binary())]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, found = [], [], []
            for text in batch.column(1):
                hashes = np.unique(shingle_hashes(text.as_py()))
                sizes.append(len(hashes))
                digests.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                found.append([{"band": b, "keys": k.view(np.int64), "bits": s} for b, k, s in sketches(hashes)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(found, kind)],
                names=["doc_id", "n_shingles", "digest", "sketches"],
            )

    schema = "doc_id long, n_shingles long, digest binary, sketches array<struct<band: int, keys: array<long>, bits: binary>>"
    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def _may_link(bits: np.ndarray, other: np.ndarray, sizes: np.ndarray, band: np.ndarray) -> np.ndarray:
    """Whether pairs can link: their sketches differ in at most as many bits as shingles may differ.

    Where a sketch samples shingles, the allowance is the expected difference plus six standard deviations.
    """
    differ = np.bitwise_count(bits ^ other).sum(-1, dtype=np.int64)
    most = sizes * ((100 - SHARE) / (100 + SHARE))
    low = np.array([low for low, _ in bands()], float)[band]
    expected = most * np.minimum(1, SKETCHED / low)
    return differ <= np.where(low <= SKETCHED, most, expected + 6 * np.sqrt(expected))


def _sketched(pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """The pairs (a, b, band) whose bit sketches allow a link."""
    side = lambda name: sketched.select(F.col("doc_id").alias(name), "band", F.col("bits").alias(f"{name}_bits"), F.col("n_shingles").alias(f"{name}_n"))

    @F.arrow_udf("boolean")
    def near(a: pa.Array, b: pa.Array, sizes: pa.Array, band: pa.Array) -> pa.Array:
        left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint64).reshape(len(x), -1) for x in (a, b))
        return pa.array(_may_link(left, right, sizes.to_numpy(), band.to_numpy()))

    both = pairs.join(side("a"), ["a", "band"]).join(side("b"), ["b", "band"])
    return both.where(near("a_bits", "b_bits", F.col("a_n") + F.col("b_n"), "band")).select("a", "b").distinct()


#: Bits of the filter that keeps texts out of a shuffle; its size does not depend on the data.
FILTER_BITS = 1 << 23


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """`doc_id, text` of the documents in `ids`. A bitmap of hashed ids drops most others before the join."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    maps = ids.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in maps.collect():
        size = len(row.bits)
        table[(row.n - 1) * size : row.n * size] = np.frombuffer(row.bits, np.uint8)

    @F.arrow_udf("boolean")
    def listed(places: pa.Array) -> pa.Array:
        at = places.to_numpy() - 1
        return pa.array((table[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return docs.select("doc_id", "text").where(listed(place)).join(ids, "doc_id")


def linked(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets link."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(shingle_hashes(t.as_py())).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = (np.frombuffer(s.as_py(), np.uint64) for s in (x, y))
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= SHARE * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = stored(texts_of(docs, ids).dropDuplicates(["doc_id"]).mapInArrow(hashed, "doc_id long, shingles binary"))
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(similar("a_set", "b_set")).select("a", "b")


#: Every block has the document that comes first in each of these orders (of doc_id XOR the number) as a centre.
#: Orders do not depend on the block, so a group of near copies has the same few centres in all its blocks.
ORDERS = (0, -1)
#: Documents of one shared block that a task compares with as many others.
PART = 2_000
#: Rows of shared blocks that a task compares, on average.
TASK_ROWS = 20_000


def _across_components(shared: DataFrame, sketched: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs (a, b) that share a block (rows key, band, doc_id, members), may link by their sketches, and are
    not in one component yet. Blocks that many documents share are compared part by part."""
    known = shared.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    open_keys = known.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
    parts = F.ceil(F.col("members") / PART).cast("int")
    rows = (
        known.join(open_keys, "key")
        .join(sketched, ["doc_id", "band"])
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("key", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "part", "band", "doc_id", "component", "n_shingles", "bits")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """All pairs of each block: every row with the row `step` places on, for growing steps."""
        group = group.sort_values(["key", "p", "q", "doc_id"], ignore_index=True)
        bits = np.frombuffer(b"".join(group["bits"]), np.uint64).reshape(len(group), -1)
        ids, sizes, part, component, band = (group[c].to_numpy() for c in ("doc_id", "n_shingles", "part", "component", "band"))
        within = (group["p"] == group["q"]).to_numpy()
        block = group.groupby(["key", "p", "q"], sort=False).ngroup().to_numpy()
        end = np.searchsorted(block, block, side="right")
        rows, step, found = np.arange(len(group)), 0, []
        while len(rows):
            step += 1
            rows = rows[rows + step < end[rows]]
            i = rows[(component[rows] != component[rows + step]) & (within[rows] | (part[rows] != part[rows + step]))]
            i = i[_may_link(bits[i], bits[i + step], sizes[i] + sizes[i + step], band[i])]
            found.append(np.stack([ids[i], ids[i + step]], 1))
        return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])

    tasks = -(-rows.count() // TASK_ROWS) or 1
    dealt = rows.withColumn("task", F.pmod(F.xxhash64("key", "p", "q"), F.lit(tasks)))
    return dealt.groupBy("task").applyInPandas(compare, "a long, b long").distinct()


def similar_groups(docs: DataFrame) -> DataFrame:
    """`doc_id, n_shingles, component_id` of every document: the size of its shingle set and the smallest
    doc_id that links lead to, its own included.

    Texts without words, null or empty ones, link with nothing. Equal sets are one set from the start, so
    groups of copies are never paired up. Rows with equal doc_id count as one document in links. An
    empty table has no groups; other columns are not read.

    Each set is first compared with the few documents that are the centres of the blocks it is in. Where a
    block then still holds several components, all pairs across them are tested, so no link is missed.
    """
    described = stored(shingle_sets(docs))
    sets = stored(described.where("n_shingles > 0").groupBy("digest", "n_shingles", "sketches").agg(F.min("doc_id").alias("doc_id")))
    each = sets.select("doc_id", "n_shingles", F.inline("sketches"))
    keys = each.select("doc_id", "band", F.explode("keys").alias("key"))
    first = [F.min(F.col("doc_id").bitwiseXOR(F.lit(order))).bitwiseXOR(F.lit(order)) for order in ORDERS]
    blocks = keys.groupBy("key").agg(F.array_distinct(F.array(*first)).alias("centres"), F.count("*").alias("members"))
    shared = stored(keys.join(blocks.where(F.size("centres") > 1), "key"))
    sketched = each.select("doc_id", "band", "n_shingles", "bits")
    near = shared.select(F.explode("centres").alias("centre"), "doc_id", "band").where("centre != doc_id")
    proposed = near.select(F.least("centre", "doc_id").alias("a"), F.greatest("centre", "doc_id").alias("b"), "band").distinct()
    links = stored(linked(docs, stored(_sketched(proposed, sketched))))
    components = connected_components(links)
    rest = stored(_across_components(shared, sketched, components))
    if not rest.isEmpty():
        components = connected_components(links.unionByName(linked(docs, rest)))
    named = sets.select("digest", F.col("doc_id").alias("node")).join(components, "node", "left")
    named = named.select("digest", F.coalesce("component", "node").alias("component"))
    return described.join(named, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near copies among all `documents`."""
    return similar_groups(spark.read.parquet(f"{base}/documents.parquet"))
