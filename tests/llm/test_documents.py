"""Operators on documents, pages and vectors against brute force, labels and built cases."""

import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from chainloom.llm import language, licenses, main_text, neighbours, outliers, quality, simhash

from .conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_brute_force(make_docs, sample_docs):
    texts = ODD_TEXTS + [r.text for r in sample_docs.collect()]
    prints = np.array([_fingerprint(t) for t in texts], np.uint64)
    root = list(range(len(texts)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(texts)):
        for b in np.flatnonzero(np.bitwise_count(prints[a + 1 :] ^ prints[a]) <= 3) + a + 1:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(make_docs(texts)).collect()}
    for k in range(len(texts)):
        assert (found[k].fingerprint, found[k].component_id) == (f"{prints[k]:016x}", find(k))
    kept = {r.doc_id for r in simhash.drop_near_duplicates(make_docs(texts)).collect()}
    assert kept == {find(k) for k in range(len(texts))}
    assert simhash.near_duplicate_groups(make_docs([])).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(None, "only text of its kind"), (None, "shared words here"), (7, "shared words here"), (3, "quite another text")]
    rows += [(5, "row that came again")] * 4 + [(None, "nameless row that came again")] * 3 + [(3, "same id but different words")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(kept.collect(), key=str) == sorted(set(rows) - {(None, "shared words here")}, key=str)


def test_spanning_links_connect_divided_tiles():
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    values = np.unique(np.repeat(centres, 40) ^ (np.uint64(1) << rng.integers(0, 63, 1600).astype(np.uint64)))
    u, v = simhash.spanning_links(values, values, 3)
    root = {x: x for x in values.tolist()}
    for a, b in zip(u.tolist(), v.tolist()):
        while root[a] != a:
            a = root[a]
        while root[b] != b:
            b = root[b]
        root[max(a, b)] = min(a, b)
    assert len(u) <= 2 * len(values)
    assert sum(k == v for k, v in root.items()) == 40


def _counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + s for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for s in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(covered)


def test_outlier_counts_equal_brute_force_and_good_texts_stay(make_docs, sample_docs, spark, data_root):
    texts = ODD_TEXTS + [r.text for r in sample_docs.limit(200).collect()]
    for r in outliers.reject_outliers(make_docs(texts, lang=None)).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    judged = outliers.reject_outliers(sample_docs).join(labels, "doc_id").filter("not base_failed")
    share = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.99 and share[0] < 0.5
    assert outliers.reject_outliers(make_docs([])).count() == 0


def test_outliers_of_small_groups_are_judged_by_wider_ones(spark, sample_docs):
    # Invented poor text: long words full of symbols.
    poor = " ".join(f"{'#$%&' * 5}{k}" for k in range(80))
    good = sample_docs.filter("lang = 'en'").limit(60).select("doc_id", "text", "lang", F.lit("large").alias("source"))
    rows = [(-1, poor, "en", "small"), (-2, poor, "xx", None), (-3, poor, None, "large")]
    small = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    judged = outliers.reject_outliers(good.unionByName(small))
    found = {r.doc_id: r for r in judged.filter("doc_id < 0").collect()}
    assert [(found[k].base_failed, found[k].kept) for k in (-1, -2, -3)] == [(False, False)] * 3


def test_outlier_run_has_no_python(make_docs):
    plan = outliers.text_counts(make_docs(["a"]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_languages_held_out_accuracy(make_docs, sample_docs):
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_languages(sample_docs.filter(~held))
    judged = language.predict_languages(sample_docs.filter(held), model)
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = language.predict_languages(make_docs([None, "", "12 !"]), model).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    nothing = language.fit_languages(make_docs(["abc"], lang=None))
    assert nothing.predict("abc") == ("und", 0.0)


def test_quality_agrees_with_labels(make_docs, sample_docs, spark, data_root):
    model = quality.fit_quality(sample_docs)
    judged = quality.score_quality(sample_docs, model).join(spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "doc_id")
    share = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.99 and share[0] < 0.4
    odd = quality.score_quality(make_docs(ODD_TEXTS), model).orderBy("doc_id").collect()
    assert len(odd) == len(ODD_TEXTS) and not any(r.kept for r in odd[:4])
    assert quality.score_quality(make_docs([]), quality.fit_quality(make_docs([]))).count() == 0


def test_license_notices(make_docs):
    texts = [f"Invented text. {wording.upper()}.\nmore; {wording} end" for _, wording in licenses.TEMPLATES]
    found = licenses.scan_licenses(make_docs(texts + ODD_TEXTS)).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license, r.coverage) for r in found] == [
        (k, name, 1.0) for k, (name, _) in enumerate(licenses.TEMPLATES) for _ in range(2)
    ]
    assert all(texts[r.doc_id][r.start : r.end] == r.notice for r in found)


def test_versions_and_variants_of_licenses_are_told_apart():
    ready = [licenses.Template(name, wording, licenses.LEAST_COVERAGE) for name, wording in licenses.TEMPLATES]
    gnu = (
        "This {} is free software; you can redistribute it and/or\n modify it under the terms of the GNU {} Public License\n"
        " as published by the Free Software Foundation; either\n version {} of the License, or (at your option) any later version."
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
        "following conditions are met:\n\n* Redistributions of source code must retain the above copyright notice, this\n list "
        "of conditions and the following disclaimer.\n\n* Redistributions in binary form must reproduce the above copyright "
        "notice,\n this list of conditions and the following disclaimer in the documentation\n and/or other materials provided "
        "with the distribution.\n\n{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
    )
    third = (
        "* Neither the name of Example nor the names of its\n contributors may be used to endorse or promote products derived "
        "from\n this software without specific prior written permission.\n\n"
    )
    cases = {
        gnu.format("program", "General", 3): ["GPL-3.0"],
        gnu.format("program", "General", 2): ["GPL-2.0"],
        gnu.format("library", "Lesser General", "2.1"): ["LGPL-2.1"],
        gnu.format("program", "Affero General", 3): ["AGPL-3.0"],
        gnu.format("program", "General", 9): [],
        bsd.format(""): ["BSD-2-Clause"],
        bsd.format(third): ["BSD-3-Clause"],
        "Licensed under the Apache License, Version 1.1": ["Apache-1.1"],
        "Licensed under the Apache License, Version 7.0": [],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "This article is licensed under a Creative Commons Attribution 3.0 Unported License.": ["CC-BY-3.0"],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
    }
    for text, names in cases.items():
        assert [n[0] for n in licenses.find_notices(f"Some words before. {text} Some words after.", ready)] == names, text


def test_patience_alignment_keeps_order():
    text, template = "x a b q c d a".split(), "a b c d".split()
    assert licenses.align(text, template) == [(1, 0), (2, 1), (4, 2), (5, 3)]


def test_main_text():
    # An invented page with unclosed elements, as pages have them.
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><div class="site-header">menu</div>
    <div id=content><h1>Head &amp; line</h1><div><p>First, <b>bo</b>ld&nbsp; text,<br>goes on<p>Second, longer, and so on.
    <ul><li>one<li>two</ul></div></div><div class="comments"><p>reader, says, much, here, and, there</div>
    <form><p>sign, up</p></form><aside>ad</aside><footer>foot</footer></body>"""
    assert main_text.main_text(page) == "Head & line First, bold text, goes on Second, longer, and so on. one two"
    assert [main_text.main_text(x) for x in (None, "", "<", "<!--", "<script>x", "1 < 2")] == ["", "", "<", "", "", "1 < 2"]


def test_main_text_keeps_what_wraps_the_article():
    text = "<p>First, longer, paragraph, of it.</p><p>Second, and, last, one.</p>"
    want = "First, longer, paragraph, of it. Second, and, last, one."
    around = '<nav><a href="/">menu</a></nav>{}<div class="comments">' + "<p>reader, says, much, here</p>" * 30 + "</div><p>(c) 2020</p>"
    for opening in ("div class='content has-sidebar'", "div class='post no-comments'", "form action='/'", "div id=menu-page"):
        inner = f"<article>{text}</article>" if "menu" in opening else f"<div>{text}</div>"
        page = around.format(f"<{opening}>{inner}<div class='related'><p>other, things</p></div></{opening.split()[0]}>")
        assert main_text.main_text(page).removesuffix(" (c) 2020") == want, opening
    assert main_text.main_text(f"<article><div class='entry-header'><h1>Head</h1></div>{text}</article>") == f"Head {want}"


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    data[100:160] = data[100]  # copies
    rows = [(k, x.tolist()) for k, x in enumerate(data)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [None] * 16), (5003, [float("nan")] * 16), (5020, [float("inf")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=10).collect()
    assert len(found) == 150 * 10
    hits = 0
    for q in range(0, 3000, 20):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        scores = data @ data[q]
        scores[q] = -np.inf
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(3000), -scores))[:10].tolist()))
        assert np.allclose([r.score for r in own], [scores[r.vec_id] for r in own])
        assert own == sorted(own, key=lambda r: (-r.score, r.vec_id))
    assert hits > 0.9 * 1500
    few = spark.createDataFrame(rows[:3], vectors.schema)
    assert neighbours.nearest_neighbours(few, few).count() == 6
    assert neighbours.nearest_neighbours(few.limit(0), few.limit(0)).count() == 0


def test_neighbours_are_found_beside_one_very_long_vector(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(3000, 16))
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    data[1234] *= 10_000
    vectors = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(data)], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=10).collect()
    hits = 0
    for q in range(0, 3000, 20):
        scores = data @ data[q]
        scores[q] = -np.inf
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(-scores)[:10].tolist()))
    assert hits > 0.9 * 1500
