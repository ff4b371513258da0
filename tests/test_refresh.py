"""Refreshing, pruning and cleaning saved data, and the words and days of saved topics."""

import collections
import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from postgraph.plans import deletion_jobs as D
from postgraph.plans import delivery_jobs as V
from postgraph.plans import queries as Q
from postgraph.plans import refresh_jobs as R
from postgraph.sinks import text as K
from postgraph.sources.tables import Tables
from tests import model, tables


def _object(raw):
    try:
        o = json.loads(raw)
    except ValueError:
        return {}
    return o if isinstance(o, dict) else {}


def _id(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def _deleted(o):
    for key in ("delete", "status", "id"):
        o = o.get(key) if isinstance(o, dict) else None
    return _id(o)


def _merged(base):
    sums = collections.Counter()
    for _, author, word, n in model.saved_edge_rows(tables.rows(base, "saved_edges", "line_id, line")):
        sums[author, word] += n
    return sums


def _check_ids(rows):
    words, authors = {r.word: r.dst for r in rows}, {r.author: r.src for r in rows}
    assert all(words[r.word] == r.dst and authors[r.author] == r.src for r in rows)
    assert sorted(words.values()) == list(range(len(words)))
    assert sorted(authors.values()) == list(range(len(words), len(words) + len(authors)))


@pytest.fixture(params=["small_dir", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_refreshed_graph(spark, base):
    posts, seen = [], set()
    for line_id, raw in sorted(tables.rows(base, "post_lines", "line_id, raw")):
        post = _id(_object(raw).get("id"))
        if post is None or post not in seen:
            posts.append((line_id, raw))
        seen.add(post)
    stop = tables.stop(base)
    total = _merged(base)
    total.update(model.edges(model.terms(posts, tables.lexicon(base), stop)))
    expected = {(a, w, n) for (a, w), n in total.items() if n > 0 and a.startswith("@") and model.TERM.fullmatch(w) and w not in stop}
    rows = Q.refresh_graph(spark, base).collect()
    assert len(rows) == len(expected) and {(r.author, r.word, r.weight) for r in rows} == expected
    _check_ids(rows)


def test_stopped_refresh_leaves_the_old_files(spark, small_dir, tmp_path, monkeypatch):
    t, out = Tables(spark, small_dir), str(tmp_path / "graph")
    inputs = (t.saved_edges, t.post_lines, t.lexicon, t.stop_words)
    assert R.graph_folder(spark, out) is None
    stats = R.run_refresh_graph(spark, *inputs, out)
    first = R.graph_folder(spark, out)
    read = lambda folder, name: [r.value for r in spark.read.text(f"{folder}/{name}").collect()]
    users, words = read(first, "vidmap/users"), read(first, "vidmap/words")
    assert (len(users), len(words), len(read(first, "edges"))) == (stats["n_authors"], stats["n_words"], stats["n_edges"])
    names = words + users
    decoded = {f"{names[int(s)]}\t{names[int(d)]}\t{n}" for s, d, n in (x.split("\t") for x in read(first, "normalizedEdges"))}
    assert decoded == set(read(first, "edges"))
    assert {r.reason for r in spark.read.parquet(f"{first}/rejected_edges").collect()} == {"fields"}

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(K, "write_encoded_edges", stopped)
        with pytest.raises(RuntimeError):
            R.run_refresh_graph(spark, *inputs, out)
    assert R.graph_folder(spark, out) == first
    assert R.run_refresh_graph(spark, *inputs, out) == stats
    again = R.graph_folder(spark, out)
    assert again != first and sorted(read(again, "edges")) == sorted(read(first, "edges"))


@pytest.mark.parametrize("least", [(5, 5), (2, 9)])
def test_pruned_graph(spark, base, least):
    left = {(a, w): n for (a, w), n in _merged(base).items() if n > 0 and a.startswith("@")}
    while True:
        by_author, by_word = (collections.Counter(e[k] for e in left) for k in (0, 1))
        kept = {e: n for e, n in left.items() if by_author[e[0]] >= least[0] and by_word[e[1]] >= least[1]}
        if len(kept) == len(left):
            break
        left = kept
    rows = Q.prune_graph(spark, base, *least).collect()
    assert {(r.author, r.word): r.weight for r in rows} == left and len(rows) == len(left)
    _check_ids(rows)


def test_deleted_posts_leave_the_archive(spark, base, tmp_path):
    lines = tables.rows(base, "post_lines", "line_id, raw")
    deleted = {_deleted(_object(raw)) for _, raw in lines} - {None}
    expected = {line_id for line_id, raw in lines if _id(_object(raw).get("id")) not in deleted}
    result = Q.apply_deletions(spark, base)
    assert result.columns == ["line_id", "archive", "fetched_at", "raw"]
    assert {r.line_id for r in result.collect()} == expected
    assert D.apply_deletions(result).count() == len(expected)


def test_markers_hide_posts_until_the_archive_is_compacted(spark, tmp_path):
    post = lambda i: json.dumps({"id": i, "text": "made up for the test"})
    notice = lambda i: json.dumps({"delete": {"status": {"id": i}}})
    table = lambda rows: spark.createDataFrame([(k, "a", datetime(2026, 3, 2), raw) for k, raw in rows], "line_id long, archive string, fetched_at timestamp, raw string")
    folder = str(tmp_path / "archive")
    held = lambda: sorted(r.line_id for r in D.read_archive(spark, folder).collect())
    assert D.compact_archive(spark, folder, table([(1, post(11)), (2, post(12)), (3, notice(12)), (4, "no json"), (5, notice(99))])) == {"removed": 1, "unmatched": 1}
    assert held() == [1, 3, 4, 5]
    later = table([(6, notice(11)), (7, '{"delete": {"status": {"id": "11"}}}')])
    assert D.mark_deletions(spark, later, folder) == 1 and D.mark_deletions(spark, later, folder) == 0
    assert held() == [3, 4, 5]
    # The post comes once more; its marker still holds.
    again = table([(8, post(11)), (9, post(13))])
    assert D.compact_archive(spark, folder, again) == {"removed": 2, "unmatched": 2}
    assert held() == [3, 4, 5, 9]
    assert D.compact_archive(spark, folder, again)["removed"] == 1 and held() == [3, 4, 5, 9]


def test_one_archive_is_replaced_or_removed_and_no_other_file_changes(spark, small_dir, tmp_path):
    t, folder = Tables(spark, small_dir), str(tmp_path / "edges")
    expected = {tuple(r) for r in Q.author_word_edges_by_archive(spark, small_dir).collect()}
    read = lambda: {tuple(r) for r in V.read_edges_by_archive(spark, folder).collect()}
    files = lambda: {(p, f): os.stat(f"{p}/{f}").st_mtime_ns for p, _, names in os.walk(folder) for f in names if "archive=" in p}
    assert read() == set()
    archives = V.put_archives(spark, t.post_lines, t.lexicon, t.stop_words, folder)
    assert read() == expected
    before, one = files(), archives[1]
    part = t.post_lines.where(F.col("archive") == one)
    V.put_archives(spark, part, t.lexicon, t.stop_words, folder)
    assert read() == expected and before.items() <= files().items()
    assert all(f"archive={one}/" in p for p, _ in set(files()) - set(before))
    blank = part.selectExpr("line_id", "archive", "fetched_at", "'' as raw")
    V.put_archives(spark, blank, t.lexicon, t.stop_words, folder)
    V.remove_archive(spark, folder, archives[0])
    assert read() == {e for e in expected if e[0] not in archives[:2]}
    V.put_archives(spark, part, t.lexicon, t.stop_words, folder)
    assert read() == {e for e in expected if e[0] != archives[0]}


def _shares(base):
    words, authors = (tables.rows(base, f"{k}_list", "pos, name") for k in ("word", "author"))
    names = {len(words) + pos: name for pos, name in authors}
    sums = {}
    for _, i, topics in model.topic_rows(tables.rows(base, "topic_rows", "line_id, line")):
        if i in names:
            old = sums.get(names[i], [])
            n = max(len(old), len(topics))
            sums[names[i]] = [x + y for x, y in zip(old + [0] * (n - len(old)), topics + [0] * (n - len(topics)))]
    clipped = {a: [max(x, 0) for x in v] for a, v in sums.items()}
    return {a: [x / sum(v) for x in v] for a, v in clipped.items() if sum(v)}
