"""Quality rules and classifier, licences, URL lists and neighbour search."""

import datetime as dt
import random
import re
from collections import Counter

import numpy as np
from conftest import data_dir
from odd_rows import no_docs, odd_docs  # fixtures

from calorix.llm.license_texts import NOTICES
from calorix.llm.licenses import align, scan_licenses, split_words
from calorix.llm.neighbours import nearest_neighbours
from calorix.llm.quality_classifier import classify, train_classifier
from calorix.llm.quality_rules import judge_documents
from calorix.llm.url_filters import filter_pages


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


def test_measures_of_odd_rows(odd_docs, no_docs):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    for row in judge_documents(odd_docs).collect():
        assert tuple(row[c] for c in columns) == measures(row.text)
        assert not (row.kept and row.base_failed)
    assert judge_documents(no_docs).count() == 0


def test_bad_lines_go_and_a_document_of_them_is_rejected(spark):
    # Invented page text with menus, symbols and shouting around it.
    good = "\n".join(f"Line {i} says {' '.join(f'thing{i}of{j}' for j in range(12))}." for i in range(8))
    junk = "Home | News | Sport | Money | Help\nSubscribe to our newsletter\nBUY!! NOW!! CHEAP!! THINGS!!"
    docs = spark.createDataFrame([(1, good + "\n" + junk), (2, junk * 9)], "doc_id long, text string")
    rows = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert rows[1].clean_text == good and rows[1].kept and not rows[2].kept


def test_markdown_and_sentences_stay_while_menus_go(spark):
    # Invented page text.
    good = [
        "### Usage", "### Usage ###", "**Note:** keep it dry.", "**Some *very* bold words**", "| Home | 5 | 7 |", "|---|:-:|---|",
        "Home is where the heart is.", "Menu prices rose by a tenth last year.", "Log in to the server and start the job.",
        "Privacy policy changes take effect in May.", "Subscribe rates fell.",
    ]
    table = ["Name | Size | Colour | Price", "--- | --- | --- | ---", "Shed | large | red | 900"]
    bad = [
        "Home", "Menu", "Home | News | Sport | Money", "Home News Contact us", "Home > Garden > Hose pipes", "Log in | Sign up",
        "Privacy policy - Terms of use", "Log in to comment", "Subscribe to our newsletter", "$$$ ### money &&& now",
        "News | Sport | Money | Help", "*** buy *** now ***", "Back to top", "Read more",
    ]
    texts = ["\n".join(good + bad), "\n".join(table), "\n".join(["## Part", "**One:** two three."] * 2 + [f"**Item {i}:** it is {i}." for i in range(9)])]
    rows = judge_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    # The first text has a table rule, so its plain bars count as a table's.
    assert rows[0].clean_text.split("\n") == good + ["News | Sport | Money | Help"]
    assert rows[1].clean_text == texts[1]
    assert rows[2].clean_text == texts[2] and rows[2].kept


def test_a_clean_document_outweighs_a_large_source_of_bad_ones(spark):
    # Invented texts: words for good documents, signs for bad ones.
    good = "the river runs past the old mill and on to the sea where boats wait for the morning tide " * 5
    bad = "x%%% q### z$$$ &&& k*** ### w%%% $$$ j&&& " * 10
    rows = [(i, f"{good} {i}", "fair", "en") for i in range(860)] + [(i, f"{bad} {i}", "foul", "en") for i in range(1000, 1140)]
    docs = spark.createDataFrame([*rows, (5000, f"{good} 7", "foul", "en")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(r[0], int(r[0] < 1000)) for r in rows], "doc_id long, quality int")
    judged = {r.doc_id: r for r in classify(docs, train_classifier(docs, labels), "source", "lang").collect()}
    assert judged[5000].site_quality < 0.05 and judged[5000].kept
    assert not any(judged[i].kept for i in range(1000, 1140))


def test_classifier_on_held_out_documents(spark, odd_docs, no_docs):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet").where("quality is not null")
    model = train_classifier(docs, labels.where("doc_id % 2 = 0"))
    held_out = classify(docs, model, "source", "lang").select("doc_id", "kept").join(labels.where("doc_id % 2 = 1"), "doc_id")
    right = held_out.where("kept = (quality = 1)").count()
    assert right > 0.95 * held_out.count()
    odd = classify(odd_docs, model, "source", "lang")
    assert odd.count() == odd_docs.count() and odd.where("quality is null or isnan(quality)").count() == 0
    empty = train_classifier(no_docs, labels)
    assert classify(no_docs, empty, "source", "lang").count() == 0


def test_alignment_and_licences(odd_docs, spark):
    assert align("a x b c y d".split(), "a b z c d".split()) == [(0, 0), (2, 1), (3, 3), (5, 4)]
    texts = [
        "Some words.\nReleased under the MIT License.\nMore. Licensed under the Apache License, Version 2.0.",
        "Licensed under CC BY-NC 4.0", "The license was under the table in version 2.0 of the story", None,
    ]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    names = {r.doc_id: [n.license for n in r.notices] for r in found}
    assert names == {0: ["MIT", "Apache-2.0"], 1: ["CC-BY-NC-4.0"], 2: [], 3: []}
    assert scan_licenses(odd_docs).count() == odd_docs.count()


def test_notices_with_any_word_changed_are_found(spark):
    wording = {n: t for n, t in NOTICES if n in ("MIT", "Apache-2.0", "BSD-3-Clause") and len(t) > 150}
    texts, names = ["This work is licensed under the GNU General Public License, version 3.0"], ["GPL-3.0"]
    for name, text in wording.items():
        words = text.split()
        for i in range(len(words)):
            texts.append("Before it. " + " ".join([*words[:i], "changed", *words[i + 1 :]]) + " After it.")
            names.append(name)
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [n.license for n in r.notices] for r in found} == {i: [name] for i, name in enumerate(names)}


def test_each_licence_is_told_from_its_relatives(spark):
    gnu = (
        "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} Public License as "
        "published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version."
    )
    texts = [
        ("LGPL-2.1-or-later", gnu.format("library", "Lesser General", "2.1")), ("LGPL-3.0-or-later", gnu.format("library", "Lesser General", "3")),
        ("LGPL-2.0-or-later", gnu.format("library", "Library General", "2")), ("AGPL-3.0-or-later", gnu.format("program", "Affero General", "3")),
        ("GPL-2.0-or-later", gnu.format("file", "General", "2")), ("GPL-3.0-or-later", gnu.format("file", "General", "3")),
        ("GPL-2.0", "Licensed under the GNU General Public License, version 2."), ("GPL-3.0", "Licensed under the GNU GPL v3."),
        ("GPL-2.0-or-later", "Licensed under the GNU General Public License, version 2 or later."),
        ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
        ("CC-BY-SA-3.0", "Licensed under the Creative Commons Attribution-Share Alike 3.0 Unported license."),
        ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"), ("CC-BY-3.0", "Licensed under CC BY 3.0"),
        *((name, text) for name, text in NOTICES),
    ]
    rows = [(i, f"Some words. {text} More words.") for i, (_, text) in enumerate(texts)]
    found = {r.doc_id: [n.license for n in r.notices] for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: [name] for i, (name, _) in enumerate(texts)} == found


def test_pages_are_judged_by_the_list_of_their_day(spark):
    day = lambda n: dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)
    changes = [
        ("bad.org", day(2), "block", "spam"), ("bad.org", day(5), "remove", "spam"), ("Bad.org/ok/", day(3), "allow", "spam"),
        ("org", day(9), "block", None), (None, day(1), "block", "x"), ("bad.org", day(2), "remove", "spam"),
    ]
    pages = [
        (1, "http://bad.org/a", day(1)), (2, "http://www.bad.org:80/a?b#c", day(2)), (3, "https://bad.org/ok/x", day(4)),
        (4, "http://bad.org/a", day(5)), (5, "http://bad.org/okay", day(4)), (6, "http://notbad.org/", day(4)),
        (7, None, day(4)), (8, "no address", day(4)), (9, "http://bad.org/a", None), (10, "http://x.org", day(9)),
        (2, "http://www.bad.org:80/a?b#c", day(2)),
    ]
    rows = filter_pages(
        spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "entry string, changed_at timestamp, action string, category string"),
    ).collect()
    assert len(rows) == 10 and {r.page_id for r in rows if r.blocked} == {2, 5, 10}
    assert {r.page_id: r.entry for r in rows if r.entry} == {2: "bad.org", 3: "bad.org/ok", 5: "bad.org", 10: "org"}


def listed(url, at, changes):
    """The entry that decides about an address, and whether it blocks, by trying every entry in turn."""
    host, _, path = url.removeprefix("http://").partition("/")
    best = None
    for entry in {c[0] for c in changes}:
        domain, _, folder = entry.partition("/")
        if not f".{host}".endswith(f".{domain}") or not f"{path}/".startswith(f"{folder}/" if folder else ""):
            continue
        past = [(when, ["remove", "block", "allow"].index(action)) for e, when, action, _ in changes if e == entry and when <= at]
        if past and max(past)[1]:
            best = max(best or (), (len(domain), len(entry), entry, max(past)[1] == 1))
    return best[2:] if best else (None, False)


def test_every_page_equals_a_search_through_the_whole_list(spark):
    pick, start = random.Random(3), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    day = lambda: start + dt.timedelta(days=pick.randint(0, 30))
    hosts = [f"{a}.site{b}.{top}" for a in ("www", "m") for b in range(40) for top in ("com", "com", "org")]
    entries = ["com", "site1.com/en", *(h.split(".", pick.randint(0, 1))[-1] + pick.choice(["", "/en", "/en/x"]) for h in hosts)]
    changes = [(e, day(), pick.choice(["block", "allow", "remove"]), "spam") for e in entries for _ in range(3)]
    pages = [(i, f"http://{pick.choice(hosts)}/{pick.choice(['', 'en', 'en/x', 'en/x/y', 'de'])}", day()) for i in range(4000)]
    found = filter_pages(
        spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "entry string, changed_at timestamp, action string, category string"),
    ).collect()
    assert {r.page_id: (r.entry, r.blocked) for r in found} == {i: listed(url, at, changes) for i, url, at in pages}
    assert len(found) == len(pages)


def test_neighbours(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 32)).astype(np.float32).astype(float)
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 32), (5003, [float("nan")] * 32), (None, [1.0] * 32), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    hits = 0
    for blocks in (8192, 5):
        found = nearest_neighbours(table.where("vec_id % 50 = 0"), table, k=10, block_rows=blocks, block_queries=blocks).collect()
        got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
        hits = 0
        for q in range(0, 1500, 50):
            score = vectors @ vectors[q]
            score[q] = -np.inf
            best = np.lexsort((np.arange(1500), -score.round(9)))[:10]
            mine = [got[q, n][0] for n in range(1, 11)]
            assert np.allclose([got[q, n][1] for n in range(1, 11)], score[mine])
            hits += len(set(best.tolist()) & set(mine))
        assert hits >= 0.9 * 300
    few = table.where("vec_id < 8")
    assert nearest_neighbours(few.where("vec_id = 0"), few, k=20).count() == 7


def test_neighbours_of_empty_tables(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 1.0])], "vec_id long, embedding array<float>")
    none = rows.limit(0)
    assert nearest_neighbours(none, rows).count() == nearest_neighbours(rows, none).count() == nearest_neighbours(none, none).count() == 0


def test_entries_of_hosts_with_very_many_labels_apply(spark):
    host = ".".join(f"l{i}" for i in range(100)) + ".bad.org"
    day = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    pages = spark.createDataFrame([(1, f"http://{host}/a", day)], "page_id long, url string, fetched_at timestamp")
    changes = spark.createDataFrame([(host[3:], day, "block", "spam")], "entry string, changed_at timestamp, action string, category string")
    assert [r.entry for r in filter_pages(pages, changes).collect()] == [host[3:]]
    assert filter_pages(pages.limit(0), changes).count() == 0
    assert not filter_pages(pages, changes.limit(0)).first().blocked


def test_tags_and_short_names_are_notices_and_scattered_words_are_not(spark, no_docs):
    # Sentences made up for the test.
    texts = {
        "// SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0-or-later",
        "/* SPDX-License-Identifier: Apache-2.0 */": "Apache-2.0", "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "It is licensed under GPL-3.0.": "GPL-3.0", "The tool was released under the GNU AGPL v3 in May.": "AGPL-3.0",
        "Photo: CC BY 4.0, by the author": "CC-BY-4.0", "Pictures (CC BY-NC-SA 3.0) are free": "CC-BY-NC-SA-3.0",
        "The album was released in May under the label MIT, license pending.": None,
        "He sent a CC to everyone by the 4th of May.": None, "Under the bridge there is a GNU, says the GPL of 3 others.": None,
    }
    rows = [(i, f"Some words. {t} More words.") for i, t in enumerate(texts)]
    found = {r.doc_id: [n.license for n in r.notices] for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: [name] if name else [] for i, name in enumerate(texts.values())}
    assert scan_licenses(no_docs).count() == 0


def longest_common(a, b):
    best = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, best[j] = best[j], before + 1 if x == y else max(best[j], best[j - 1])
    return best[-1]


def test_coverage_is_that_of_the_best_alignment():
    rng = np.random.default_rng(1)
    for name, text in NOTICES:
        wording = split_words(text)
        if len(wording) < 30:
            continue
        for _ in range(3):
            changed = [w if rng.random() > 0.08 else "changed" for w in wording]
            pairs = align(["before", "it", *changed, "after"], wording)
            assert all(["before", "it", *changed, "after"][i] == wording[j] for i, j in pairs)
            assert len(pairs) >= 0.97 * longest_common(changed, wording)


def test_words_count_where_letters_do_not_and_unseen_scripts_stay_undecided(spark):
    # Made-up texts: both classes use the same letters, in other words.
    rng = np.random.default_rng(2)
    fine, poor = "stone later bread earth least night".split(), "notes alter beard heart stale thing".split()
    text = lambda words: " ".join(rng.choice(words, 60))
    rows = [(i, text(fine if i % 5 else poor), "s", "en") for i in range(600)]
    rows += [(1000, text(fine), "s", "en"), (1001, text(poor), "s", "en"), (1002, "河水流过旧磨坊，一直流到大海，船只在那里等待早潮。" * 9, "s", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(600)] + [(i, 1) for i in range(9000, 12000)], "doc_id long, quality int")
    model = train_classifier(docs, labels, rows=600)
    judged = {r.doc_id: r for r in classify(docs, model, "source", "lang").collect()}
    assert judged[1000].kept and not judged[1001].kept
    scrambled = " ".join("".join(rng.permutation(list("stoneearth"))) for _ in range(60))
    # Nothing may speak for a text of unknown words, whatever its letters.
    assert model.judge(scrambled.encode()) - model.usual < 0.1 * (judged[1000].evidence - model.usual)
    assert abs(judged[1002].evidence - np.log(480.5 / 120.5)) < 0.2 and judged[1002].kept


def plain_agreement(groups):
    groups = [g for g in groups if g[0] > 1]
    seen = sum(n * (good / n - mean) ** 2 for n, good, mean in groups)
    chance = sum(mean * (1 - mean) for _, _, mean in groups)
    if seen <= chance:
        return 1000.0
    return min(1000.0, max(2.0, sum(n * mean * (1 - mean) for n, _, mean in groups) / (seen - chance)))


def test_site_and_path_records_equal_plain_python(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text", "source", "lang")
    docs = docs.selectExpr("doc_id", "text", "nullif(source, 'x') AS source", "nullif(lang, 'de') AS lang")
    labels = spark.read.parquet(f"{data_dir('sf0.001')}/labels.parquet")
    rows = classify(docs, train_classifier(docs, labels), "source", "lang").collect()
    chance = [1 / (1 + np.exp(-np.clip(r.evidence, -6, 6))) for r in rows]
    hosts, paths = {}, {}
    for r, p in zip(rows, chance):
        for table, key in ((hosts, r.source), (paths, (r.source, r.lang))):
            n, good = table.get(key, (0, 0.0))
            table[key] = n + 1, good + p
    overall = (sum(chance) + 1) / (len(rows) + 2)
    host_weight = plain_agreement([(n, good, overall) for n, good in hosts.values()])
    means = {h: (good + host_weight * overall) / (n + host_weight) for h, (n, good) in hosts.items()}
    path_weight = plain_agreement([(n, good, means[h]) for (h, _), (n, good) in paths.items()])
    for r, p in zip(rows, chance):
        n, good = hosts[r.source]
        host = (good - p + host_weight * overall) / (n - 1 + host_weight)
        n, good = paths[r.source, r.lang]
        site = min(0.99, max(0.01, (good - p + path_weight * host) / (n - 1 + path_weight)))
        odds = r.evidence + np.log(site / (1 - site)) - np.log(overall / (1 - overall))
        assert abs(r.site_quality - site) < 1e-9 and abs(r.quality - 1 / (1 + np.exp(-odds))) < 1e-9 and r.kept == (r.quality >= 0.5)
