"""Corpus operators that compare documents, against brute-force models on small made-up texts."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import remove_repeated_lines
from postgraph.llm import near_duplicates as N
from postgraph.llm import repeated_passages as R
from postgraph.llm.language_id import fit_languages, predict_languages
from postgraph.llm.line_dedup import drop_repeated_lines, repeated_lines
from postgraph.llm.quality_classifier import FEATURES, QualityModel, fit_quality, score_quality
from postgraph.llm.queries import held_out
from postgraph.llm.sampling import bounded_sample


def one_word_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_repeated_lines(spark):
    r = random.Random(1)
    line = lambda: " ".join(r.choice("abcd") for _ in range(r.randint(1, 7)))
    docs = [(i, "\n".join(line() for _ in range(r.randint(0, 5)))) for i in range(50)] + [(None, "a b c d"), (99, None)]
    seen, expected = [], set()
    for i, text in docs[:-2]:
        for pos, words in enumerate(x.split(" ") for x in text.split("\n")):
            if len(words) >= 2:
                if any(words == s or min(len(words), len(s)) >= 4 and one_word_apart(words, s) for s in seen):
                    expected.add((i, pos))
                seen.append(words)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert {tuple(x) for x in repeated_lines(table.withColumnRenamed("doc_id", "doc"), min_words=2, min_near_words=4).collect()} == expected
    cleaned = drop_repeated_lines(table, min_words=2, min_near_words=4).collect()
    assert len(cleaned) == len(docs) and sum(x.n_lines_removed for x in cleaned) == len(expected)
    assert drop_repeated_lines(table.limit(0)).count() == 0


def test_short_lines_and_lines_without_spaces_are_repeats_too(spark):
    cells = "\t".join("abcdefghijkl")
    text = f"Hello\n\nyou there\n今日は天気がいいので散歩に行きました\n{cells}"
    docs = spark.createDataFrame([(1, text), (2, text), (3, f"\n{cells.replace('c', 'x')}\nnew")], "doc_id long, text string")
    found = {x.doc_id: (x.text, x.n_lines_removed) for x in drop_repeated_lines(docs).collect()}
    assert found == {1: (text, 0), 2: ("", 4), 3: ("\nnew", 1)}
    kept = remove_repeated_lines(spark, docs.withColumn("n_chars", F.length("text")), "")
    assert [x.doc_id for x in kept.orderBy("doc_id").collect()] == [1, 3]


@pytest.mark.parametrize("crowd", [2, 32])
def test_near_duplicates_find_every_link(spark, monkeypatch, crowd):
    monkeypatch.setattr(N, "CROWD", crowd)
    r = random.Random(5)
    shared = [f"s{k}" for k in range(12)]
    texts = [None, "", "Solo", "solo"]
    for _ in range(12):
        base = shared + [f"w{r.randint(0, 400)}" for _ in range(40)]
        for edits in (0, 0, 1, 2, 4, 6):
            words = list(base)
            for _ in range(edits):
                words[r.randrange(len(words))] = f"e{r.randint(0, 9999)}"
            texts.append(" ".join(words))
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        sets[i] = set(zip(words, words[1:])) or {tuple(words)} - {()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = N.near_duplicates(docs, shingle_words=2).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in found} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_suffix_classes():
    codes = np.append(np.random.default_rng(1).integers(1, 3, 300), 0).astype(np.uint16)
    text = bytes(codes.astype(np.uint8))
    order, classes = R.prefix_classes(codes, 6)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    same = [text[a:a + 6] == text[b:b + 6] for a, b in zip(order[:-1], order[1:])]
    assert (np.diff(classes) == 0).tolist() == same


@pytest.mark.parametrize("group", [1, 2048])
def test_repeated_passages(spark, monkeypatch, group):
    monkeypatch.setattr(R, "GROUP", group)
    r = random.Random(7)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(2, 8)))
    passages = [" ".join(word() for _ in range(40)) for _ in range(6)]
    texts = [None, "", "short", "ab " * 90, "xyz " * 40 + word()]
    texts += [" ".join([word(), r.choice(passages)[r.randint(0, 30):], word(), r.choice(passages)]) for _ in range(40)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        expected[i] = (len(data), int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # Equal rows are one document, whether one task or several read them.
    for rows, times in ((docs.repartition(3), 1), (docs.union(docs).coalesce(1), 2), (docs.repartition(2).union(docs.repartition(3)), 2)):
        found = [(x.doc_id, (x.n_bytes, x.n_removed, bytes(x.kept))) for x in R.remove_repeated_passages(rows).collect()]
        assert len(found) == times * len(texts) and dict(found) == expected and len(set(found)) == len(texts)


def test_bounded_sample_ranks_large_groups_in_parts(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("kind"))
    found = bounded_sample(rows, "kind", "id", 1500)
    by_hash = rows.orderBy(F.xxhash64(F.col("id").cast("string")), "id").collect()
    expected = {x.id for kind in ("small", "large") for x in [x for x in by_hash if x.kind == kind][:1500]}
    assert found.columns == rows.columns and sorted(x.id for x in found.collect()) == sorted(expected)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [row_number()") == 2 and "_part" in plan, plan


def test_attention_gradient():
    r = np.random.default_rng(0)
    model, x, first = QualityModel(), r.normal(size=(9, FEATURES)), np.array([0, 2, 5, 9])
    y, w = np.array([0, 1, 1]), np.ones(3) / 3
    loss = lambda: -(w * np.log(np.where(y == 1, p := model._forward(x, first)["y"], 1 - p))).sum()
    for name, slope in model.gradient(x, first, y, w).items():
        value, at = model.p[name], (0,) * model.p[name].ndim
        before = float(value[at])
        value[at] = before + 1e-5
        high = loss()
        value[at] = before - 1e-5
        low = loss()
        value[at] = before
        assert (high - low) / 2e-5 == pytest.approx(float(np.asarray(slope)[at]), abs=1e-6)


def test_held_out_accuracy_of_both_classifiers(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet"))
    docs, labels, held = read("documents"), read("labels"), held_out(F.col("doc_id"))
    languages = predict_languages(docs, fit_languages(docs.where(~held))).join(docs, "doc_id").where(held & (F.length("text") > 40))
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    scores = score_quality(docs, fit_quality(docs, labels.where(~held))).join(labels, "doc_id").where(held)
    assert scores.agg(F.avg((F.col("quality") == F.col("predicted")).cast("double"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None), (2, "123 !"), (3, "ß")], "doc_id long, text string")
    assert [x.lang_pred for x in predict_languages(odd, fit_languages(docs)).orderBy("doc_id").collect()][:2] == ["und", "und"]
    assert score_quality(odd, None).where("score = 0.5").count() == 3


def test_bitmaps_never_differ_more_than_the_sets():
    r = np.random.default_rng(3)
    for size in (0, 1, 40, 5000):
        a = np.unique(r.integers(0, 1 << 63, size, dtype=np.uint64))
        b = np.unique(np.concatenate([a[size // 4:], r.integers(0, 1 << 63, 9, dtype=np.uint64)]))
        bits = (N.parity_bitmap(a) ^ N.parity_bitmap(b)).view(np.uint8)
        assert np.unpackbits(bits).sum() <= len(np.setxor1d(a, b))
        assert not (N.parity_bitmap(a) ^ N.parity_bitmap(a.copy())).any()
