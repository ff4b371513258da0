"""License scan: ordered signature rules over the words of a text.

A text is reduced to its words, lower-cased and joined by single spaces, so that line
breaks and punctuation do not hide a phrase.  Rules are regular expressions with a keyword;
only rules whose keyword occurs in the text are tried.  Where detections overlap, one that
lies inside another is suppressed, and of equal spans the rule listed first wins.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postgraph.functions.columns import with_once
from postgraph.llm.columns import let, renamed, restored

#: Phrases that always count, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: License families: label, a word that every match holds, name as a pattern over joined words, known versions.
FAMILIES = [
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", ("1.0", "3.0")),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[cs]e", ("2.0", "2.1", "3.0")),
    ("lgpl", "library", r"(?:gnu )?library general public licen[cs]e", ("2.0", "2.1", "3.0")),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[cs]e", ("1.1", "1.2", "1.3")),
    ("gpl", "general", r"(?:gnu )?general public licen[cs]e", ("1.0", "2.0", "3.0")),
    ("gpl", "gpl", r"gnu gpl", ("1.0", "2.0", "3.0")),
    ("apache", "apache", r"apache (?:software )?licen[cs]e", ("1.0", "1.1", "2.0")),
    ("mit", "mit", r"mit licen[cs]e", ()),
    ("isc", "isc", r"isc licen[cs]e", ()),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd) licen[cs]e", ()),
    ("bsd-2-clause", "clause", r"(?:bsd 2 clause|2 clause bsd)", ()),
    ("bsd-3-clause", "clause", r"(?:bsd 3 clause|3 clause bsd)", ()),
    ("bsd-2-clause", "freebsd", r"freebsd licen[cs]e", ()),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd) licen[cs]e", ()),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e", ()),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", ("1.0", "1.1", "2.0")),
    ("epl", "eclipse", r"eclipse public licen[cs]e", ("1.0", "2.0")),
    ("cddl", "distribution", r"common development and distribution licen[cs]e", ("1.0", "1.1")),
    ("eupl", "european", r"european union public licen[cs]e", ("1.0", "1.1", "1.2")),
    ("artistic", "artistic", r"artistic licen[cs]e", ("1.0", "2.0")),
    ("bsl", "boost", r"boost software licen[cs]e", ("1.0",)),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e", ()),
    ("unlicense", "unlicense", r"the unlicense", ()),
    ("wtfpl", "what", r"do what the fuck you want to public licen[cs]e", ("1.0", "2.0")),
    ("ofl", "font", r"(?:sil )?open font licen[cs]e", ("1.0", "1.1")),
    ("psf", "python", r"python software foundation licen[cs]e", ("2.0",)),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", ()),
    ("odbl", "database", r"open database licen[cs]e", ("1.0",)),
    ("odc-by", "data", r"open data commons attribution licen[cs]e", ("1.0",)),
    ("ogl", "government", r"open government licen[cs]e", ("1.0", "2.0", "3.0")),
    ("cc0", "cc0", r"cc0", ("1.0",)),
    ("cc0", "creative", r"creative commons zero", ("1.0",)),
]

#: Short names as in "GPLv3", "LGPL-2.1" or "MPL 2.0", with their versions.  Alone they count only with a version or after a grant.
SHORT_NAMES = {
    "agpl": ("1.0", "3.0"), "lgpl": ("2.0", "2.1", "3.0"), "gfdl": ("1.1", "1.2", "1.3"), "gpl": ("1.0", "2.0", "3.0"), "apache": ("1.1", "2.0"),
    "mpl": ("1.0", "1.1", "2.0"), "epl": ("1.0", "2.0"), "cddl": ("1.0", "1.1"), "eupl": ("1.0", "1.1", "1.2"), "mit": (), "isc": (), "bsd": (),
}

#: Licenses whose file header goes on "as published by the Free Software Foundation, either version …".
FOUNDATION = ("agpl", "lgpl", "gfdl", "gpl")

#: The end of a file header that several licenses share.
COMPLIANCE = r"you may not use this file except in compliance with the licen[cs]e"

#: Creative Commons terms: label, short name and full name over joined words.
CREATIVE_COMMONS = [
    ("cc-by-nc-nd", r"by nc nd", r"attribution non ?commercial no ?derivat(?:ive|e)s"),
    ("cc-by-nc-sa", r"by nc sa", r"attribution non ?commercial share ?alike"),
    ("cc-by-nc", r"by nc", r"attribution non ?commercial"),
    ("cc-by-nd", r"by nd", r"attribution no ?derivat(?:ive|e)s"),
    ("cc-by-sa", r"by sa", r"attribution share ?alike"),
    ("cc-by", r"by", r"attribution"),
]

#: "All rights reserved" stands in many open licenses too, so it counts as proprietary only where no license is found.
RESERVED = "reserved"

#: Sentences of headers, license texts and notices that name no license: label, a word that every match holds, pattern.
STATEMENTS = [
    (RESERVED, "reserved", r"all rights reserved"),
    ("proprietary", "confidential", r"(?:proprietary and confidential|confidential and proprietary)"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("public-domain", "domain", r"(?:released|dedicated|placed) (?:in|into|to) the public domain"),
    ("bsl-1.0", "hereby", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("ofl", "font", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose"),
    ("postgresql", "documentation", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("bsd-3-clause", "endorse", r"contributors may be used to endorse or promote products derived from this software"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification"),
    ("zlib", "liable", r"in no event will the authors be held liable for any damages arising from the use of this software"),
    ("cc0", "waived", r"waived all copyright and related or neighbou?ring rights"),
    ("gpl", "later", r"version \d of the licen[cs]e or at your option any later version"),
    ("apache-2.0", "compliance", COMPLIANCE),
    ("copyright", "copyright", r"copyright (?:c )?(?:19|20)\d\d"),
]


def signature_rules() -> list[tuple[str, str, str, float]]:
    """All rules in order of priority: label, keyword, pattern, confidence.

    Each family and version gives three signatures: a grant that names it, its name with the
    version, and its identifier tag; each family also gives the same three without a version.
    Where a family has a customary file header, a further signature covers it whole, so that the
    sentences it shares with other licenses lie inside and are suppressed.
    """
    named = [(label, key, name, versions) for label, key, name, versions in FAMILIES]
    for label, short, full in CREATIVE_COMMONS:
        versions = ("1.0", "2.0", "2.5", "3.0", "4.0")
        named += [(label, "cc", f"cc {short}", versions), (label, "creative", f"creative commons (?:{short}|{full})", versions)]
    grant = r"(?:licen[cs]ed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?"
    tag = lambda name: "spdx license identifier " + name.replace("-", " ").replace(".", " ")
    exact, plain = [], []
    for label, key, name, versions in named:
        for v in versions:
            number = v.replace(".0", "(?: 0)?").replace(".", " ")
            versioned = rf"{name}(?: international)? (?:version |v ?)?{number}"
            exact += [(f"{label}-{v}", key, grant + versioned, 1.0), (f"{label}-{v}", key, versioned, 0.9)]
            exact.append((f"{label}-{v}", "spdx", tag(f"{label}-{v}") + "(?: only| or later)?", 1.0))
            if label in FOUNDATION:
                header = rf"{name} as published by the free software foundation(?: either)? version {number}"
                exact.append((f"{label}-{v}", key, header + "(?: of the licen[cs]e)?(?: or at your option any later version)?", 1.0))
            else:
                exact.append((f"{label}-{v}", key, rf"{versioned}(?: the licen[cs]e)? {COMPLIANCE}", 1.0))
        if label not in FOUNDATION:
            plain.append((label, key, rf"{name}(?: the licen[cs]e)? {COMPLIANCE}", 0.8))
        plain += [(label, key, grant + name, 0.8), (label, key, name, 0.6), (label, "spdx", tag(label), 1.0)]
    for short, versions in SHORT_NAMES.items():
        for v in versions:
            major, minor = v.split(".")
            # "Apache 2" may be a web server, so its version must be whole.
            minor = f" {minor}" if short == "apache" or minor != "0" else "(?: 0)?"
            exact.append((f"{short}-{v}", short, rf"{short} (?:version |v ?)?{major}{minor}", 0.9))
            exact.append((f"{short}-{v}", f"{short}v{major}", rf"{short}v{major}{minor if short != 'apache' else '(?: 0)?'}", 0.9))
        plain.append((short, short, grant + short, 0.7))
    # Families with several names give the same tags again.
    return list(dict.fromkeys(exact + plain + [(label, key, rx, 0.5) for label, key, rx in STATEMENTS]))


#: Every signature and base phrase holds one of these, or one of ``WORDS`` as a word of its own.
STEMS = ("licen", "gpl", "gfdl", "apache", "cddl", "eupl", "creative", "reserved", "confidential", "domain", "permission", "redistribution",
         "copyright", "to endorse or", "held liable", "clause")
#: Short words, common inside others: as they stand in the text, and the pattern that finds them as words.
WORDS = {"cc": "cc0?", "mpl": "mpl(?:v[12])?", "epl": "epl(?:v[12])?", "under": "under[^0-9a-z]+(?:the[^0-9a-z]+)?(?:terms[^0-9a-z]+of[^0-9a-z]+)?(?:the[^0-9a-z]+)?(?:mit|isc|bsd)"}


def _may_match(lowered: Column) -> Column:
    """False only for texts without any detection, whose words are just counted."""
    found = F.lit(False)
    for word, pattern in WORDS.items():
        found = (F.contains(lowered, F.lit(word)) & lowered.rlike(rf"(?<![0-9a-z]){pattern}(?![0-9a-z])")) | found
    for stem in STEMS:
        found = F.contains(lowered, F.lit(stem)) | found
    return found


def _rule_table() -> Column:
    """The rules as one array literal."""
    rows = [{"rank": i, "label": label, "keyword": f" {key} ", "pattern": rx, "confidence": c}
            for i, (label, key, rx, c) in enumerate(signature_rules())]
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<rank:int,label:string,keyword:string,pattern:string,confidence:double>>")


def _spans(joined: Column, rule: Column) -> Column:
    """Character spans of every match of a rule, as ``start, end`` (negated), ``rank, label, confidence``."""
    pattern = F.concat(F.lit("(?<= )"), rule["pattern"], F.lit("(?= )"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,back:int>>").alias("found"))

    def place(found: Column) -> Column:
        between = F.split(joined, pattern)
        steps = F.zip_with(between, found, lambda b, m: F.struct(F.length(b).alias("b"), F.length(m).alias("m")))
        return F.aggregate(
            F.filter(steps, lambda x: x["m"].isNotNull()), start,
            lambda acc, x: F.struct(
                (acc["at"] + x["b"] + x["m"]).alias("at"),
                F.concat(acc["found"], F.array(F.struct((acc["at"] + x["b"]).alias("start"), (-(acc["at"] + x["b"] + x["m"])).alias("back")))).alias("found"),
            ),
        )["found"]

    return F.transform(
        let(F.regexp_extract_all(joined, pattern, F.lit(0)), place),
        lambda s: F.struct(s["start"].alias("start"), s["back"].alias("back"), rule["rank"].alias("rank"),
                           rule["label"].alias("label"), rule["confidence"].alias("confidence")),
    )


def _resolve(spans: Column) -> Column:
    """Labels and best confidence of the spans that lie inside no other span."""
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))

    def judged(found: Column) -> Column:
        licenses = F.array_except(found["labels"], F.array(F.lit(RESERVED), F.lit("copyright")))
        closed = F.array_distinct(F.transform(found["labels"], lambda x: F.when(x == RESERVED, "proprietary").otherwise(x)))
        labels = F.when(F.size(licenses) > 0, F.array_remove(found["labels"], RESERVED)).otherwise(closed)
        return F.struct(labels.alias("labels"), found["score"].alias("score"))

    return let(F.aggregate(
        F.sort_array(spans), start,
        lambda acc, s: F.when(-s["back"] <= acc["end"], acc).otherwise(F.struct(
            (-s["back"]).alias("end"), F.array_union(acc["labels"], F.array(s["label"])).alias("labels"),
            F.greatest(acc["score"], s["confidence"]).alias("score"),
        )),
    ), judged)


def _base_places(words: Column) -> Column:
    """Where each base phrase stands: word position and label."""

    def label_at(i: Column) -> Column:
        found = F.lit(None).cast("string")
        for phrase, label in BASE_PHRASES.items():
            here = F.lit(True)
            for k, word in enumerate(phrase.split(" ")):
                here = here & (F.get(words, i + k) == word)
            found = F.when(here, F.lit(label)).otherwise(found)
        return found

    firsts = [phrase.split(" ")[0] for phrase in BASE_PHRASES]
    candidates = F.filter(F.transform(words, lambda w, i: F.when(w.isin(firsts), i)), lambda i: i.isNotNull())
    placed = F.transform(candidates, lambda i: F.struct(i.cast("long").alias("at"), label_at(i).alias("label")))
    return F.filter(placed, lambda p: p["label"].isNotNull())


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``license`` to ``docs``.

    Fields: ``n_words, n_base, first_word, last_word`` (long; positions from 0, null without
    a base phrase), ``base_labels, labels`` (arrays, distinct and sorted; ``labels`` has the
    base ones too) and ``score`` (0 to 1, the surest detection).  Null and empty texts have no
    words and no detection.  Rows are judged one by one and other columns pass through, but for
    one that is called ``license`` already, which is replaced.
    """
    rules = _rule_table()
    rows = with_once(renamed(docs, body=text).withColumn("_body", F.coalesce("body", F.lit(""))), F.lower("_body"), "_lower")
    joined = F.trim(F.regexp_replace("_lower", r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    rows = with_once(rows, F.when(_may_match(F.col("_lower")), joined), "_joined").drop("_lower")
    padded = F.concat(F.lit(" "), F.col("_joined"), F.lit(" "))

    def detections(t: Column) -> Column:
        tried = F.filter(rules, lambda r: F.contains(t, r["keyword"]))
        return _resolve(F.flatten(F.transform(tried, lambda r: _spans(t, r))))

    rows = with_once(rows, F.struct(
        F.when(F.col("_joined").isNotNull(), let(F.split("_joined", " "), _base_places)).alias("base"),
        F.when(F.col("_joined").isNotNull(), let(padded, detections)).alias("method"),
    ), "_found")
    base = F.coalesce(F.col("_found.base"), F.array().cast("array<struct<at:bigint,label:string>>"))
    base_labels = F.array_sort(F.array_distinct(base["label"]))
    method_labels = F.coalesce(F.col("_found.method.labels"), F.array().cast("array<string>"))
    return restored(rows.withColumn("license", F.struct(
        F.regexp_count("_body", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")).cast("long").alias("n_words"),
        F.size(base).cast("long").alias("n_base"), F.array_min(base["at"]).alias("first_word"), F.array_max(base["at"]).alias("last_word"),
        base_labels.alias("base_labels"), F.array_sort(F.array_union(base_labels, method_labels)).alias("labels"),
        F.greatest(F.coalesce(F.col("_found.method.score"), F.lit(0.0)), F.when(F.size(base) > 0, 0.5).otherwise(0.0)).alias("score"),
    )), docs, "license", body=text)
