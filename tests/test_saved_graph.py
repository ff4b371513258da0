"""Saved edge files, vertex lists and re-encoding."""

import collections
import os

import pytest

from postgraph.plans import graph_jobs as GJ
from postgraph.plans import queries as Q
from tests import model, tables


def _lists(base):
    authors = tables.rows(base, "author_list", "pos, name")
    words = tables.rows(base, "word_list", "pos, name")
    return authors, words


def test_load_and_merge_saved_edges(spark, odd_dir):
    lines = tables.rows(odd_dir, "saved_edges", "line_id, line")
    got = {r.line_id: (r.author, r.word, r.weight, r.reason) for r in Q.load_saved_edges(spark, odd_dir).collect()}
    want = {}
    for lid, line in lines:
        p = model.split_edge_line(line)
        want[lid] = (*p, None) if p else (None, None, None, "fields")
    assert got == want
    sums = collections.defaultdict(lambda: [0, 0])
    for _, a, w, n in model.saved_edge_rows(lines):
        if n != 0:
            sums[(a, w)][0] += n
            sums[(a, w)][1] += 1
    merged = {(r.author, r.word): [r.weight, r.n_lines] for r in Q.merge_saved_edges(spark, odd_dir).collect()}
    assert merged == dict(sums)


def test_refilter_keeps_terms_with_positive_weight(spark, odd_dir):
    stop = tables.stop(odd_dir)
    rows = model.saved_edge_rows(tables.rows(odd_dir, "saved_edges", "line_id, line"))
    want = {r for r in rows if model.TERM.fullmatch(r[2]) and r[2] not in stop and r[3] > 0}
    assert {tuple(r) for r in Q.refilter_graph(spark, odd_dir).collect()} == want


def test_translate_pairs_repeat_for_repeated_names(spark, odd_dir):
    authors, words = _lists(odd_dir)
    w = len(words)
    a_ids = collections.defaultdict(list)
    w_ids = collections.defaultdict(list)
    for p, n in authors:
        a_ids[n].append(w + p)
    for p, n in words:
        w_ids[n].append(p)
    rows = model.saved_edge_rows(tables.rows(odd_dir, "saved_edges", "line_id, line"))
    want = sorted((lid, s, d, n) for lid, a, wd, n in rows for s in a_ids.get(a, []) for d in w_ids.get(wd, []))
    assert sorted(tuple(r) for r in Q.translate_edge_pairs(spark, odd_dir).collect()) == want


def test_validate_saved_graph_lists_problems(spark, odd_dir):
    authors, words = _lists(odd_dir)
    a_names, w_names = {n for _, n in authors}, {n for _, n in words}
    want = set()
    for lid, line in tables.rows(odd_dir, "saved_edges", "line_id, line"):
        p = model.split_edge_line(line)
        if p is None:
            want.add((lid, "fields", line))
            continue
        a, wd, n = p
        if n == 0:
            want.add((lid, "zero_weight", line))
            continue
        if n < 0:
            want.add((lid, "negative_weight", line))
        if a not in a_names:
            want.add((lid, "unlisted_author", line))
        if wd not in w_names:
            want.add((lid, "unlisted_word", line))
    assert {tuple(r) for r in Q.validate_saved_graph(spark, odd_dir).collect()} == want


def test_bad_weight_fails_the_job(spark):
    lines = spark.createDataFrame([(0, "@a\tabc\t2"), (1, "@a\tabc\t 3")], "line_id long, line string")
    stop = spark.createDataFrame([("the",)], "word string")
    with pytest.raises(Exception, match="weight"):
        GJ.refilter_graph(lines, stop).collect()


def test_edge_line_edge_cases(spark):
    # Made-up saved edge lines covering each parse rule.
    lines = ["@ann\tspark\t2", "@ann\tspark\t2\t", "@ann\tspark\t0", "@ann\tspark\t-1", "@ann\tthe\t5",
             "ann\tspark\t1", "@ann\tspark", "@ann\tspark\t", "@ann\tspark\t1\tx", ""]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    stop = spark.createDataFrame([("the",)], "word string")
    kept = {r.line_id for r in GJ.refilter_graph(df, stop).collect()}
    assert kept == {0, 1, 5}


def test_filter_vocabulary(spark, odd_dir):
    stop = tables.stop(odd_dir)
    want = {(p, n) for p, n in tables.rows(odd_dir, "word_list", "pos, name") if model.TERM.fullmatch(n) and n not in stop}
    assert {tuple(r) for r in Q.filter_vocabulary(spark, odd_dir).collect()} == want
    entries = collections.Counter(w for (w,) in tables.rows(odd_dir, "stop_words", "word"))
    assert {r.word: r.n_lines for r in Q.stop_list(spark, odd_dir).collect()} == dict(entries)
