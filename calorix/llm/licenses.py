"""Licence notices in documents, found by patience alignment with known wordings.

Words that occur once in the text and once in the wording are anchors. The longest run of anchors that
are in the same order on both sides is kept, and the gaps between them are aligned in the same way. The
share of the wording's words that find a partner is its coverage.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calorix.llm.license_texts import NOTICES

WORD = re.compile(r"\w+(?:\.\w+)*")
#: Versions are compared without a leading v and a closing .0.
VERSION = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)?")
LEAST_COVERAGE = 0.8
#: Wordings with fewer words must have all words that name the licence, which are those not in ``PLAIN_WORDS``.
LONG_WORDING = 20
PLAIN_WORDS = frozenset("this work is released licensed under the a license version international".split())

FOUND = "doc_id long, notices array<struct<license: string, coverage: double, start: int, length: int>>"


def rising(positions: Sequence[int]) -> list[int]:
    """Indexes of a longest strictly rising subsequence."""
    tails: list[int] = []
    ends: list[int] = []
    before = [-1] * len(positions)
    for i, p in enumerate(positions):
        at = bisect_left(tails, p)
        before[i] = ends[at - 1] if at else -1
        tails[at : at + 1] = [p]
        ends[at : at + 1] = [i]
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def align(text: Sequence[str], wording: Sequence[str]) -> list[tuple[int, int]]:
    """Pairs of positions in ``text`` and ``wording`` that patience alignment matches, in order."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(wording))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == wording[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == wording[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(wording[c:d])
        place = {w: i for i, w in enumerate(text[a:b], a) if here[w] == 1}
        shared = [(place[w], j) for j, w in enumerate(wording[c:d], c) if there[w] == 1 and w in place]
        anchors = [shared[i] for i in rising([p for p, _ in shared])]
        if anchors:
            pairs += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(pairs)


def edits(pairs: Sequence[tuple[int, int]], size: int) -> int:
    """Words to insert, drop or replace in the matched stretch to get the whole wording of ``size`` words."""
    between = [max(b[0] - a[0], b[1] - a[1]) - 1 for a, b in zip(pairs, pairs[1:])]
    return pairs[0][1] + sum(between) + size - 1 - pairs[-1][1]


def split_words(text: str) -> list[str]:
    words = WORD.findall(text.lower())
    versions = {w: m[1] for w in set(words) if w[-1].isdigit() and (m := VERSION.fullmatch(w))}
    return [versions.get(w, w) for w in words] if versions else words


@dataclass(frozen=True)
class Wording:
    license: str
    words: tuple[str, ...]
    distinct: frozenset[str]
    least: int
    """Number of words that must find a partner."""
    names: frozenset[int]
    """Positions of words that must be among them."""
    anchors: tuple[int, ...]
    """Positions of which every notice has one at least; places to align are found by them."""


def wordings(notices: Sequence[tuple[str, str]], least: float) -> list[Wording]:
    known = []
    for name, text in notices:
        words = tuple(split_words(text))
        enough = max(1, math.ceil(least * len(words) - 1e-9))
        rarest = sorted(range(len(words)), key=lambda i: (words.count(words[i]), -len(words[i]), i))
        names = [i for i in rarest if words[i] not in PLAIN_WORDS] if len(words) < LONG_WORDING else []
        anchors = names[:1] or rarest[: len(words) - enough + 1]
        known.append(Wording(name, words, frozenset(words), enough, frozenset(names), tuple(anchors)))
    return known


def find_notices(text: str, known: Sequence[Wording]) -> list[tuple[str, float, int, int]]:
    """Licence, coverage, first word and length of each notice; overlapping finds keep the longest match."""
    words = split_words(text)
    present = set(words)
    likely = [
        k for k in known
        if (not k.names or k.words[k.anchors[0]] in present) and len(k.distinct - present) <= len(k.words) - k.least
    ]
    if not likely:
        return []
    sought = {k.words[j] for k in likely for j in k.anchors}
    places = defaultdict(list)
    for i, word in enumerate(words):
        if word in sought:
            places[word].append(i)
    found = []
    for k in likely:
        size = len(k.words)
        slack = size // 4 + 2
        # Where the wording would start, and the last word that speaks for it.
        starts = dict(sorted((i - j, i) for j in k.anchors for i in places[k.words[j]]))
        done = -1
        for begin, place in starts.items():
            if place <= done:
                continue
            start = max(0, begin - slack)
            pairs = align(words[start : begin + size + slack], k.words)
            if len(pairs) >= k.least and k.names <= {j for _, j in pairs}:
                first, last = start + pairs[0][0], start + pairs[-1][0]
                # Words that lie scattered over a longer stretch are no notice.
                if last - first >= size + size // 4 or (k.names and edits(pairs, size) > size - k.least):
                    continue
                found.append((len(pairs), k.license, len(pairs) / size, first, last - first + 1))
                if len(pairs) == size:
                    done = last
    kept: list[tuple[str, float, int, int]] = []
    for _, name, coverage, first, length in sorted(found, key=lambda f: (-f[0], -f[2], f[1], f[3])):
        if all(first + length <= k[2] or k[2] + k[3] <= first for k in kept):
            kept.append((name, coverage, first, length))
    return sorted(kept, key=lambda k: k[2])


def scan_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, least: float = LEAST_COVERAGE) -> DataFrame:
    """``doc_id`` and the ``notices`` in each row's whole text, in text order.

    A notice counts when at least the share ``least`` of its wording is there, on a stretch at most a quarter longer than
    the wording; in short wordings, inserted words count like missing ones. ``start`` and ``length`` count words. Null and empty texts have no notices, and an empty table has no rows. Repeated rows and null ids are handled row by row; other columns
    are ignored.
    """
    known = wordings(notices, least)
    kind = pa.list_(pa.struct([
        ("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("length", pa.int32())
    ]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("license", "coverage", "start", "length")
        for batch in batches:
            found = [
                [dict(zip(names, notice)) for notice in find_notices(text.as_py() or "", known)]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["doc_id", "notices"])

    return docs.select("doc_id", "text").mapInArrow(scan, FOUND)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licences it names and where it names them."""
    found = scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", F.array_distinct("notices.license").alias("licenses"), "notices")
