"""Near duplicates and repeated passages against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import xxhash
from odd_rows import no_docs, odd_docs  # fixtures
from pyspark.sql import functions as F

from calorix.llm.components import connected_components
from calorix.llm.repeats import remove_repeats
from calorix.llm.simhash import GrayIndex, drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates
from calorix.llm.stages import join_counted

WORD = r"[^\x20\x09-\x0D]+"


def plain_fingerprint(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def groups(codes, limit=2):
    root = {c: c for c in codes}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    for a, b in combinations(codes, 2):
        if (a ^ b).bit_count() <= limit:
            root[max(find(a), find(b))] = min(find(a), find(b))
    return {c: find(c) for c in codes}


def near_codes(seed, centres, size):
    rng = np.random.default_rng(seed)
    base = rng.integers(0, 2**63, centres, dtype=np.uint64)[rng.integers(0, centres, size)]
    for _ in range(2):
        base ^= np.uint64(1) << rng.integers(0, 64, size, dtype=np.uint64)
    return np.unique(base)


def test_index_finds_all_pairs():
    for size in (1, 2, 17, 900):
        index = GrayIndex(near_codes(size, max(1, size // 40), size))
        found = set(zip(*(side.tolist() for side in index.links(2))))
        apart = np.bitwise_count(index.codes[:, None] ^ index.codes[None, :])
        assert found == set(zip(*(side.tolist() for side in np.nonzero(np.triu(apart <= 2, 1)))))


def test_links_connect_the_same_groups_in_crowded_buckets(spark):
    codes = near_codes(5, 4, 300)
    table = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "fingerprint long")
    expected = len(set(groups(codes.tolist()).values()))
    for crowded in (50_000, 3):
        classes = connected_components(fingerprint_links(table, 2, crowded)).collect()
        alone = len(codes) - len(classes)
        assert alone + len({r.component for r in classes}) == expected


def test_a_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100), (7, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(61), 0), 100: 100}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = odd_docs.collect()
    codes = [plain_fingerprint(r.text) for r in rows]
    assert codes == [fingerprint(None if r.text is None else r.text.encode(), 3) for r in rows]
    root, least = groups(sorted(set(codes))), {}
    for r, c in zip(rows, codes):
        if r.doc_id is not None:
            least[root[c]] = min(r.doc_id, least.get(root[c], r.doc_id))
    expected = sorted((str(r.doc_id), f"{c:016x}", str(least.get(root[c]))) for r, c in zip(rows, codes))
    assert sorted((str(a), b, str(c)) for a, b, c in near_duplicates(odd_docs).collect()) == expected
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(set(root.values()))
    assert near_duplicates(no_docs).count() == 0 and drop_near_duplicates(no_docs).count() == 0


def plain_removal(rows, size):
    words = [(d, re.findall(WORD, t or "")) for d, t in rows]
    first = {}
    for d, w in words:
        for i in range(len(w) - size + 1 if d is not None else 0):
            key = tuple(w[i : i + size])
            first[key] = min(first.get(key, d), d)
    out = []
    for d, w in words:
        gone = set()
        for i in range(len(w) - size + 1 if d is not None else 0):
            if first[tuple(w[i : i + size])] < d:
                gone.update(range(i, i + size))
        out.append((str(d), len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out)


def test_repeated_passages(spark, odd_docs, no_docs):
    pick = random.Random(5)
    texts = [(i, " ".join(pick.choice("abc") for _ in range(pick.randint(0, 40)))) for i in range(200)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    for docs, rows, crowded in (
        (table, texts, 2000), (table, texts, 3), (odd_docs, [(r.doc_id, r.text) for r in odd_docs.collect()], 2000)
    ):
        found = remove_repeats(docs, 8, crowded).collect()
        got = sorted((str(r.doc_id), r.n_words, r.n_removed, " ".join(re.findall(WORD, r.text or ""))) for r in found)
        assert got == plain_removal(rows, 8)
    assert remove_repeats(no_docs).count() == 0


def test_a_passage_that_a_third_of_all_documents_share(spark):
    pick = random.Random(9)
    passage = " ".join(f"shared{i}" for i in range(12))
    own = [" ".join(pick.choice("abcdefgh") for _ in range(pick.randint(5, 30))) for _ in range(600)]
    rows = [(i, f"{t} {passage} {t}" if i % 3 == 0 else t) for i, t in enumerate(own)]
    for crowded in (2000, 20):
        found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 8, crowded).collect()
        got = sorted((str(r.doc_id), r.n_words, r.n_removed, " ".join(r.text.split())) for r in found)
        assert got == plain_removal(rows, 8)


def test_rows_of_a_common_key_stay_spread(spark):
    rows = spark.range(0, 9000, 1, 8).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    facts = rows.groupBy("key").count().where("key % 2 = 0").withColumnRenamed("count", "uses")
    joined = join_counted(rows, facts, ["key"], "uses")
    assert joined.count() == rows.where("key % 2 = 0").count()
    tasks = joined.where("key = 0").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 8 and max(r["count"] for r in tasks) < 400
