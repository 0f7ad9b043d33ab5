"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are cut into blocks. Two that differ in at most ``k`` bits agree on all but ``k`` blocks,
so each travels to one bucket per choice of agreeing blocks, and every link is found in some bucket.
Within a bucket, fingerprints are sorted by their rank in the Gray sequence, which puts those with few
differing bits side by side, and indexed as a tree: a node keeps the bits on which all fingerprints
below it agree, without those its parent already covers. A search adds up differences on the way down
and drops a whole subtree once they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calorix.llm.components import connected_components
from calorix.llm.stages import stored

BITS = 64
HASH_SEED = 42
FAN_OUT = 16
#: Queries searched at a time, which bounds the memory of one search.
SEARCH_ROWS = 4096
#: A bucket with more fingerprints than this is dealt again by longer keys.
CROWDED = 50_000
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text's word shingles, each counted as often as it occurs; zero without words."""
    import xxhash

    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, a hash of the text and ``fingerprint`` (a long holding the 64 bits) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found.view(np.int64))], ["doc_id", "text_key", "fingerprint"]
            )

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, text_key long, fingerprint long"
    )


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the sequence in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Tree over distinct fingerprints in Gray order; ``levels[0]`` is just below the root."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes))]
        agreed, pattern = np.full(len(codes), ~np.uint64(0)), self.codes
        tiers = [(agreed, pattern)]
        while len(pattern) > FAN_OUT:
            starts = np.arange(0, len(pattern), FAN_OUT)
            ones = np.bitwise_and.reduceat(agreed & pattern, starts)
            zeros = np.bitwise_and.reduceat(agreed & ~pattern, starts)
            agreed, pattern = ones | zeros, ones
            tiers.append((agreed, pattern))
        self.levels = []
        above = np.zeros(1, np.uint64)
        for agreed, pattern in reversed(tiers):
            parent = np.arange(len(pattern)) // FAN_OUT if self.levels else np.zeros(len(pattern), int)
            self.levels.append((agreed & ~above[parent], pattern))
            above = agreed

    def links(self, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all pairs (first below second) that differ in at most ``limit`` bits."""
        found = []
        for start in range(0, len(self.codes), SEARCH_ROWS):
            query = np.arange(start, min(start + SEARCH_ROWS, len(self.codes)))
            width = len(self.levels[0][1])
            node, query, spent = np.tile(np.arange(width), len(query)), np.repeat(query, width), 0
            for depth, (mask, pattern) in enumerate(self.levels):
                if depth:
                    node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                    query, spent = np.repeat(query, FAN_OUT), np.repeat(spent, FAN_OUT)
                    inside = node < len(pattern)
                    node, query, spent = node[inside], query[inside], spent[inside]
                spent = spent + np.bitwise_count((self.codes[query] ^ pattern[node]) & mask[node])
                near = spent <= limit
                node, query, spent = node[near], query[near], spent[near]
            later = node > query
            found.append((query[later], node[later]))
        return tuple(np.concatenate(side) for side in zip(*found))


def bucket_links(codes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect a bucket's fingerprints as all pairs within ``limit`` bits would: one per member at most."""
    index = GrayIndex(codes)
    one, other = index.links(limit)
    root = np.arange(len(codes))
    while True:
        least = np.minimum(root[one], root[other])
        lower = root.copy()
        np.minimum.at(lower, one, least)
        np.minimum.at(lower, other, least)
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    tied = np.flatnonzero(root != np.arange(len(codes)))
    return index.codes[tied], index.codes[root[tied]]


def agreeing_blocks(code: Column, blocks: int, limit: int) -> Column:
    """Bucket keys of a fingerprint: its bits on each choice of ``blocks - limit`` of ``blocks`` blocks."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for n, chosen in enumerate(combinations(masks, blocks - limit)):
        mask = sum(chosen)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(n).alias("choice"), code.bitwiseAND(F.lit(signed).cast("long")).alias("bits")))
    return F.explode(F.array(*keys))


def fingerprint_links(codes: DataFrame, limit: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints (column ``fingerprint``) within ``limit`` bits.

    Buckets share about half of their bits. Those with more than ``crowded`` fingerprints are dealt
    again on twice as many blocks, where a bucket's members differ in so few places (16 bits for a
    limit of 2) that its size is bounded whatever the data.
    """
    keyed = codes.select("fingerprint", agreeing_blocks(F.col("fingerprint"), limit + 2, limit).alias("key"))
    sizes = keyed.groupBy("key").count()
    shared = sizes.where(F.col("count").between(2, crowded)).select("key")
    full = keyed.join(sizes.where(F.col("count") > crowded).select("key"), "key").select("fingerprint").distinct()
    again = full.select("fingerprint", agreeing_blocks(F.col("fingerprint"), max(4 * limit, 1), limit).alias("key"))
    buckets = [
        part.groupBy("key").agg(F.collect_list("fingerprint").alias("codes")).where(F.size("codes") > 1).select("codes")
        for part in (keyed.join(shared, "key"), again)
    ]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [bucket_links(np.array(c.as_py(), np.int64).view(np.uint64), limit) for c in batch.column(0)]
            if pairs:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*pairs))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return buckets[0].union(buckets[1]).mapInArrow(search, "a long, b long").distinct()


def grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``fingerprint``, ``component`` (its smallest fingerprint) and ``component_id``."""
    marked = stored(with_fingerprints(docs, shingle), "fingerprints")
    codes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    classes = connected_components(fingerprint_links(codes, max_bits))
    classed = codes.join(classes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    least = classed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classed.join(least, "component").select("fingerprint", "component", "component_id")
    return marked.join(named, "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    Two documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links lead to, the document's own included. Null and
    blank texts have fingerprint zero and link like any other. Null ids never name a component: one
    whose rows all lack an id has a null ``component_id``. Other columns are ignored.
    """
    code = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return grouped(docs, shingle, max_bits).select("doc_id", code, "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row for each group of near duplicates: the one with the smallest ``doc_id``.

    Rows without an id stay only if no other row of their group has one.
    """
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")
    chosen = grouped(docs, shingle, max_bits).groupBy("component").agg(F.min(place).alias("_kept")).select("_kept")
    same = F.col("_id").eqNullSafe(F.col("_kept.doc_id")) & (F.col("_key") == F.col("_kept.text_key"))
    keyed = docs.select(F.struct(*docs.columns).alias("_row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"))
    return keyed.join(chosen, same).dropDuplicates(["_id", "_key"]).select("_row.*")


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and the group of near duplicates it is in."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
