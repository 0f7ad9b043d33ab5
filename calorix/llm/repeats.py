"""Removal of long passages that an earlier document already has.

A window is a fixed number of consecutive words. Windows are compared in buckets named by their
minimiser, the smallest hash among the short word groups inside: equal windows have equal minimisers.
Consecutive windows share one, so they travel as one packed string, the run, and not one by one.

Three steps keep the traffic low. Minimisers that only one document has are dropped. Runs that are
equal as a whole are settled by a digest. Only runs that share a minimiser but differ as a whole are
cut from the texts and sent to their bucket, where sorting brings equal windows together. The runs of a
minimiser that very many documents have are never gathered in one task.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calorix.llm.stages import discard, join_counted, stored, stored_at

WINDOW_WORDS = 50
GROUP_WORDS = 5
#: A bucket with more different runs than this is compared window by window across tasks.
CROWDED = 2000
WORD = re.compile(rb"[^\x20\x09-\x0D]+")

RUNS = "doc_id long, text_key long, minimiser long, digest binary, start int, windows int"
PACKED = "minimiser long, digest binary, doc_id long, crowded boolean, packed binary"
REPEATS = "minimiser long, digest binary, repeated array<int>"


def minimiser_runs(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and number of windows of each run of a text."""
    group = min(GROUP_WORDS, window)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - group + 1, np.uint64)
    for i in range(group):
        mixed = (mixed + hashes[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    inside = np.lib.stride_tricks.sliding_window_view(mixed, window - group + 1)
    place = inside.argmin(axis=1) + np.arange(len(inside))
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    return mixed[place[starts]].view(np.int64), starts, np.diff(starts, append=len(inside))


def text_runs(texts: DataFrame, window: int) -> DataFrame:
    """All runs of ``texts`` (``doc_id``, ``text_key``, binary ``text``), each with a digest of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            owner, found, digests = [], [], []
            for i, text in enumerate(batch.column(2)):
                words = text.as_py().split()
                if len(words) < window:
                    continue
                keys, starts, counts = minimiser_runs(words, window)
                joined = b" ".join(words)
                edges = np.zeros(len(words) + 1, np.int64)
                np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=edges[1:])
                ends = edges[starts + counts + window - 1] - 1
                digests += [xxh3_128_digest(joined[a:b]) for a, b in zip(edges[starts].tolist(), ends.tolist())]
                owner.append(np.full(len(keys), i))
                found.append((keys, starts, counts))
            if found:
                rows = pa.array(np.concatenate(owner))
                keys, starts, counts = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(keys),
                     pa.array(digests, pa.binary()), pa.array(starts, pa.int32()), pa.array(counts, pa.int32())],
                    names=["doc_id", "text_key", "minimiser", "digest", "start", "windows"],
                )

    return texts.mapInArrow(run, RUNS)


def cut_runs(texts: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """The packed strings of the ``wanted`` runs, cut from their texts."""
    lists = wanted.groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("start", "windows", "minimiser", "digest", "crowded")).alias("runs")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                words = text.as_py().split()
                for r in runs.as_py():
                    packed = b" ".join(words[r["start"] : r["start"] + r["windows"] + window - 1])
                    out.append((r["minimiser"], r["digest"], doc_id, r["crowded"], packed))
            if out:
                kinds = [pa.int64(), pa.binary(), pa.int64(), pa.bool_(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                    names=["minimiser", "digest", "doc_id", "crowded", "packed"],
                )

    return texts.join(lists, ["doc_id", "text_key"]).select("doc_id", "text", "runs").mapInArrow(cut, PACKED)


def windows_of(packed: bytes, window: int) -> list[bytes]:
    words = packed.split(b" ")
    return [b" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]


def repeats_in_buckets(packed: DataFrame, window: int) -> DataFrame:
    """For each run, the windows that another run of its bucket has in an earlier document."""
    buckets = packed.groupBy("minimiser").agg(F.collect_list(F.struct("digest", "doc_id", "packed")).alias("runs"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[tuple[int, bytes], list[int]] = {}
            for minimiser, runs in zip(batch.column(0).to_pylist(), batch.column(1)):
                members = runs.as_py()
                windows = sorted(
                    (words, r["doc_id"], i, r["digest"]) for r in members for i, words in enumerate(windows_of(r["packed"], window))
                )
                for _, same in groupby(windows, key=lambda w: w[0]):
                    (_, first, _, _), *others = same
                    for _, doc_id, i, digest in others:
                        if doc_id > first:
                            out.setdefault((minimiser, digest), []).append(i)
            if out:
                keys = list(out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.binary()),
                     pa.array(list(out.values()), pa.list_(pa.int32()))],
                    names=["minimiser", "digest", "repeated"],
                )

    return buckets.mapInArrow(compare, REPEATS)


def repeats_across_tasks(packed: DataFrame, window: int) -> DataFrame:
    """The same as ``repeats_in_buckets`` for crowded buckets: every window is a row of its own."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            windows = [windows_of(p.as_py(), window) for p in batch.column(3)]
            rows = pa.array(np.repeat(np.arange(len(windows)), [len(w) for w in windows]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(rows) for i in range(3)),
                 pa.array([i for w in windows for i in range(len(w))], pa.int32()),
                 pa.array([xxh3_128_digest(x) for w in windows for x in w], pa.binary())],
                names=["minimiser", "digest", "doc_id", "at", "words"],
            )

    schema = "minimiser long, digest binary, doc_id long, at int, words binary"
    windows = packed.select("minimiser", "digest", "doc_id", "packed").mapInArrow(unpack, schema)
    windows = stored(windows, "single-windows")
    owners = windows.groupBy("words").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("uses"))
    late = join_counted(windows, stored(owners.where("first < last"), "window-owners"), ["words"], "uses").where("doc_id > first")
    return late.groupBy("minimiser", "digest").agg(F.collect_list("at").alias("repeated"))


def repeated_runs(texts: DataFrame, window: int = WINDOW_WORDS, crowded: int = CROWDED) -> DataFrame:
    """``doc_id``, ``text_key`` and ``spans`` of the texts that repeat windows of an earlier document.

    A span has the first window (``start``), the number of ``windows`` and which of them are
    ``repeated`` (null: all).
    """
    runs, folder = stored_at(text_runs(texts, window), "window-runs", "lz4")
    owners = runs.groupBy("minimiser").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("uses"))
    owners = stored(owners.where("low < high").select("minimiser", "uses"), "shared-minimisers")
    shared = stored(join_counted(runs, owners, ["minimiser"], "uses").select(*runs.columns), "shared-runs")
    discard(texts.sparkSession, folder)
    place = F.struct("doc_id", "text_key", "start", "windows")
    firsts = shared.groupBy("minimiser", "digest").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    firsts = stored(firsts, "first-runs")
    mixed = stored(firsts.groupBy("minimiser").agg(F.count("*").alias("members")).where("members > 1"), "mixed-minimisers")
    wanted = join_counted(firsts, mixed, ["minimiser"], "members").select(
        "minimiser", "digest", "first.*", (F.col("members") > crowded).alias("crowded")
    )
    packed = stored(cut_runs(texts, wanted, window), "packed-runs")
    late = repeats_in_buckets(packed.where("not crowded"), window).union(
        repeats_across_tasks(packed.where("crowded"), window)
    )
    settled = firsts.select("minimiser", "digest", F.col("first.doc_id").alias("first"), "copies").join(
        stored(late, "late-windows"), ["minimiser", "digest"], "left"
    )
    found = join_counted(shared, settled, ["minimiser", "digest"], "copies").where("doc_id > first or repeated is not null")
    repeated = F.when(F.col("doc_id") == F.col("first"), F.col("repeated"))
    return found.groupBy("doc_id", "text_key").agg(
        # A set, since a repeated row brings each of its runs again.
        F.collect_set(F.struct("start", "windows", repeated.alias("repeated"))).alias("spans")
    )


def without_spans(text: bytes, spans: list[dict], window: int) -> tuple[bytes, int, int]:
    """The text without the words that repeated windows cover, its number of words, and of those removed."""
    places = [m.span() for m in WORD.finditer(text)]
    change = np.zeros(len(places) + 1, np.int64)
    for s in spans:
        begins = range(s["windows"]) if s["repeated"] is None else s["repeated"]
        at = s["start"] + np.array(begins, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + window, -1)
    removed = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(removed, prepend=True, append=True))
    keep = [text[places[a][0] : places[b][0] if b < len(places) else len(text)] for a, b in zip(edges[::2], edges[1::2])]
    return b"".join(keep), len(places), int(removed.sum())


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, crowded: int = CROWDED) -> DataFrame:
    """``docs`` without the words covered by a window that also starts in a document with a smaller ``doc_id``.

    Windows are judged on the input. All columns of ``docs`` are kept; ``n_words`` (of the input) and
    ``n_removed`` are added, or replaced if there. Kept words keep the white space after them. Null
    and short texts stay as they are. A row without ``doc_id`` neither loses words nor takes any from
    others, and rows that share an id don't either.
    """
    names = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    keyed = docs.select(
        F.struct(*names).alias("rest"), F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_key"),
        F.col("text").cast("binary").alias("text"),
    )
    texts = keyed.where("doc_id is not null and text is not null").select("doc_id", "text_key", "text")
    marked = keyed.join(repeated_runs(texts, window, crowded), ["doc_id", "text_key"], "left")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                raw, found = text.as_py(), spans.as_py()
                rows.append((raw, len((raw or b"").split()), 0) if not found else without_spans(raw, found, window))
            texts_, words, removed = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([t and t.decode() if t is not None else None for t in texts_], pa.string()),
                 pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
                names=["rest", "text", "n_words", "n_removed"],
            )

    none = F.lit(None)
    schema = marked.select("rest", none.cast("string").alias("text"), none.cast("long").alias("n_words"),
                           none.cast("long").alias("n_removed")).schema
    cleaned = marked.select("rest", "text", "spans").mapInArrow(clean, schema)
    order = [F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns
             if c not in ("n_words", "n_removed")]
    return cleaned.select(*order, "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many of them repeat 50-word passages of earlier ones, and what is left."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256")
    )
