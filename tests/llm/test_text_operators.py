"""Corpus operators that work row by row, against brute-force models on small made-up texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from postgraph.llm.decontamination import benchmark_matches, edit_distance_within, without_benchmark
from postgraph.llm.license_scan import BASE_PHRASES, scan_licenses, signature_rules
from postgraph.llm.mixing import mix_to_targets
from postgraph.llm.quality_rules import quality_rules
from postgraph.llm.revisits import canonical_url, resolve_revisits

#: Made-up texts with the odd cases: null, empty, blank, repeats, other white space, non-ASCII.
ODD = [None, "", " \n\t ", "one", "a b a b a b a b", "é\x0bß 漢字 é\x0bß", "x\n\nx\nx \n y", "#tag $5 <b> | % & * " * 9, "word " * 400]


def odd_docs(spark, texts=ODD):
    rows = [(i, t, "en" if i % 2 else None, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, lang string, measures string").withColumnRenamed("measures", "note")


def test_quality_counts(spark):
    found = {r.doc_id: r.quality for r in quality_rules(odd_docs(spark)).collect()}
    for i, text in enumerate(ODD):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        # Lines are compared as they stand, so "x" and "x " differ.
        repeats = sum(x in lines[:k] for k, x in enumerate(lines))
        q = found[i]
        assert (q.n_words, q.word_chars, q.n_dup_lines, q.n_repeat_words) == (len(words), sum(map(len, words)), repeats, len(again)), text
        assert q.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert q.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_quality_rules_reject_symbol_noise_and_keep_prose(spark):
    r = random.Random(4)
    prose = lambda n: " ".join(r.choice(["the", "of", "and", "river", "stone", "walks", "slow", "green", "to", "a"]) + r.choice(["", "", "", "."]) for _ in range(n))
    texts = [prose(120) for _ in range(40)] + [re.sub(" ", "%%% ", prose(120))]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in quality_rules(docs).where("not quality.kept").collect()] == [40]


def test_a_small_language_is_judged_by_its_own_words(spark):
    r = random.Random(6)
    prose = lambda: " ".join(r.choice(["de", "og", "en", "til", "hus", "vand"]) for _ in range(100))
    texts = [(i, prose(), "da") for i in range(20)] + [(20, " ".join(f"ord{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(100)), "da")]
    large = [(30 + i, " ".join(r.choice(["the", "of", "and", "a"]) for _ in range(6000)), "en") for i in range(40)]
    verdicts = []
    for rows in (texts, texts + large):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        verdicts.append({x.doc_id: x.quality for x in quality_rules(docs).where("lang = 'da'").collect()})
    assert verdicts[0] == verdicts[1] and verdicts[0][20].word_distance > 0.5 and not verdicts[0][20].kept


def test_license_phrases(spark):
    texts = ODD + ["Released under the MIT License. See MIT\nlicense; CC-BY 4.0", "GNU General Public License, version 3", "summit license", "Apache License" * 2]
    found = {r.doc_id: r.license for r in scan_licenses(odd_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(k, label) for k in range(len(words)) for p, label in BASE_PHRASES.items() if words[k:k + len(p.split())] == p.split()]
        f = found[i]
        assert (f.n_words, f.n_base) == (len(words), len(at)), text
        assert (f.first_word, f.last_word) == ((at[0][0], at[-1][0]) if at else (None, None))
        assert f.base_labels == sorted({label for _, label in at}) and set(f.base_labels) <= set(f.labels)
        assert 0 <= f.score <= 1
    # The longer name suppresses the shorter one that lies inside it.
    assert found[len(ODD) + 1].labels == ["gpl", "gpl-3.0"]


def matching_texts(pattern):
    """Texts that match a signature, one for each choice of its alternatives and optional parts."""
    if group := re.search(r"\(\?:([^()]*)\)(\??)", pattern):
        choices = group[1].split("|") + [""] * bool(group[2])
    elif group := re.search(r"(.)\?", pattern):
        choices = [group[1], ""]
    else:
        return [pattern.replace("[cs]", "s").replace(r"\d", "1")]
    return [x for c in choices for x in matching_texts(pattern[:group.start()] + c + pattern[group.end():])]


def test_every_license_signature_holds_its_keyword():
    for label, keyword, pattern, _ in signature_rules():
        # The wording of a grant stands before the name and holds no keyword.
        for text in matching_texts(re.sub(r"^\(\?:licen\[cs\]ed.*?under (\(\?:[^()]*\)\?)*", "", pattern)):
            assert re.search(pattern, f"licensed under {text}") and f" {keyword} " in f" {text} ", (label, text)


def test_license_names_in_all_their_forms(spark):
    names = {
        "GNU Library General Public License": "lgpl", "FreeBSD License": "bsd-2-clause", "Simplified BSD License": "bsd-2-clause",
        "Creative Commons BY-SA 4.0": "cc-by-sa-4.0", "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "SPDX-License-Identifier: ISC": "isc", "SPDX-License-Identifier: GPL-2.0-only": "gpl-2.0",
        "Permission to use, copy, modify, and/or distribute this software for any purpose": "isc",
    }
    docs = spark.createDataFrame([(x,) for x in names], "text string")
    assert {x.text: x.license.labels for x in scan_licenses(docs).collect()} == {k: [v] for k, v in names.items()}


def test_license_headers_and_short_names(spark):
    gnu = "under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    comply = '(the "License"); you may not use this file except in compliance with the License.'
    texts = {
        "either version 2 of the License, or (at your option) any later version": ["gpl"],
        gnu.format("General Public License", 2): ["gpl", "gpl-2.0"],
        gnu.format("General Public License", 3): ["gpl", "gpl-3.0"],
        gnu.format("Lesser General Public License", "2.1"): ["lgpl-2.1"],
        gnu.format("Affero General Public License", 3): ["agpl-3.0"],
        "you may not use this file except in\n * compliance with the License": ["apache-2.0"],
        "Licensed under the Apache License, Version 2.0 " + comply: ["apache", "apache-2.0"],
        "The contents of this file are subject to the Mozilla Public License Version 1.1 " + comply: ["mpl-1.1"],
        "subject to the terms of the Common Development and Distribution License " + comply: ["cddl"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["mpl-2.0"],
        "made available under the terms of the Eclipse Public License v1.0": ["epl-1.0"],
        "Distributed under the Boost Software License, Version 1.0.": ["bsl-1.0"],
        "Copyright (c) 2020 A. All rights reserved.\nRedistribution and use in source and binary forms, with or without modification,": ["bsd", "copyright"],
        "nor the names of its contributors may be used to endorse or promote products derived from this software": ["bsd-3-clause"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy": ["mit"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "In no event will the authors be held liable for any damages arising from the use of this software.": ["zlib"],
        "Licensed under GPLv3": ["gpl-3.0"], "GPL-2.0": ["gpl-2.0"], "LGPLv2.1+": ["lgpl-2.1"], "Apache-2.0": ["apache-2.0"], "MPL 2.0": ["mpl-2.0"],
        "EPLv2": ["epl-2.0"], "BSD-3-Clause": ["bsd-3-clause"], "released under MIT": ["mit"],
        "Copyright 2020 A. All rights reserved.": ["copyright", "proprietary"],
        "Apache 2.4 is a web server; it went to MIT for a simple reply": [],
    }
    docs = spark.createDataFrame([(x,) for x in texts], "text string")
    assert {x.text: x.license.labels for x in scan_licenses(docs).collect()} == texts


def test_every_license_signature_passes_the_prefilter(spark):
    grant = r"^\(\?:licen\[cs\]ed.*?under (\(\?:[^()]*\)\?)*"
    texts = {"released under " * bool(re.match(grant, pattern)) + text
             for _, _, pattern, _ in signature_rules() for text in matching_texts(re.sub(grant, "", pattern))[:4]}
    docs = spark.createDataFrame([(x,) for x in sorted(texts)], "text string")
    assert [x.text for x in scan_licenses(docs).where("size(license.labels) = 0").collect()] == []


def test_edit_distance_against_the_full_matrix():
    r = random.Random(3)
    for _ in range(500):
        a, b = ("".join(r.choice("abc") for _ in range(r.randint(lo, 14))) for lo in (1, 0))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        found = edit_distance_within(a, b, 4)
        assert (found[0] if found else None) == (min(row) if min(row) <= 4 else None)


def test_benchmark_items_are_found_with_edits(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards box near the old quiet harbour wall"
    texts = ODD + [f"intro {item.upper()}! end", item.replace("lazy", "lzy").replace("seven", "sevem"), item[:50], "harmless text about a dog and a fox"]
    docs, items = odd_docs(spark, texts), spark.createDataFrame([(7, item), (8, item), (9, None), (10, "too short")], "item_id long, text string")
    hits = {(r.doc_id, r.item_id, r.distance) for r in benchmark_matches(docs, items).collect()}
    assert hits == {(len(ODD), 7, 0), (len(ODD) + 1, 7, 2)}
    clean = without_benchmark(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 2
    assert benchmark_matches(docs, items.limit(0)).count() == 0 and without_benchmark(docs.limit(0), items).count() == 0


def test_benchmark_items_without_spaces_are_found(spark):
    items = spark.createDataFrame([(1, "中国的首都是哪个城市"), (2, "ประเทศไทยมีกี่จังหวัด"), (3, "城市"), (4, "is it a or b")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "问题：中国的首都是哪个城市？"), (2, "ถาม ประเทศไทยมีกี่จังหวัด"), (3, "这个城市很大"), (4, "Is it A or B?")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, items).collect()} == {(1, 1), (2, 2), (4, 4)}
    assert [r.doc_id for r in without_benchmark(docs, items).collect()] == [3]


def test_mixing_reaches_the_targets(spark):
    r = random.Random(2)
    words = {"en": ["the", "and", "of", "house"], "fr": ["le", "et", "de", "maison"]}
    docs = [(i, " ".join(r.choice(words["fr" if i % 4 == 0 else "en"]) for _ in range(40)), "fr" if i % 4 == 0 else "en") for i in range(80)]
    docs += [(80, None, None), (81, "", "en"), (None, "the and", None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    rows = mix_to_targets(table, table, {"en": 0.5, "fr": 0.5}).collect()
    assert len(rows) == len(docs) and all(x.rate >= 0 and x.copies >= 0 for x in rows)
    tokens = {d: sum(x.rate * x.tokens * (x.posterior or {}).get(d, 0) for x in rows) for d in words}
    assert tokens["fr"] / sum(tokens.values()) == pytest.approx(0.5, abs=0.01)
    assert mix_to_targets(table, table.limit(0), {"en": 1.0}).where("rate = 1").count() == len(docs)


def test_mixing_counts_words_between_any_white_space(spark):
    docs = spark.createDataFrame([(1, "the\nand\tof  house\r\n", "en"), (2, " \n\t", "en")], "doc_id long, text string, lang string")
    assert {x.doc_id: x.tokens for x in mix_to_targets(docs, docs, {"en": 1.0}).collect()} == {1: 4, 2: 0}


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://Ex.org/a/", "2026-01-01 10:00:00", 200, {"ETag": '"1"', "Content-Length": "9", "Age": "1"}),
        (2, "https://www.ex.org:443/a#top", "2026-01-03 10:00:00", 304, {"etag": 'W/"1"', "Content-Length": "0", "age": "2"}),
        (3, "http://ex.org/a", "2026-01-03 11:00:00", 200, {"ETag": '"2"'}),
        (4, "http://ex.org/a", "2026-01-03 12:00:00", 304, {"ETag": '"1"'}),
        (5, "http://ex.org/b", "2026-01-03 12:00:00", 304, {"ETag": '"1"'}),
        (6, "http://ex.org/a", "2026-01-04 12:00:00", 304, None),
        (7, None, "2026-01-04 12:00:00", 304, {}),
    ]
    records = spark.createDataFrame(rows, "record_id long, url string, t string, status int, headers map<string,string>").withColumn("captured_at", F.to_timestamp("t"))
    found = {r.record_id: r for r in resolve_revisits(records).collect()}
    assert {k: (r.outcome, r.response_id) for k, r in found.items()} == {
        2: ("resolved", 1), 4: ("changed", None), 5: ("no response", None), 6: ("no validator", None), 7: ("no response", None)}
    assert found[2].headers == {"etag": 'W/"1"', "content-length": "9", "age": "2"}
    url = spark.range(1).select(canonical_url(F.lit("HTTP://u@EX.org:80/p/?b=2&a=1#f"))).first()[0]
    assert url == "ex.org/p?a=1&b=2"
