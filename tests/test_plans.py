"""Plan checks: no cartesian products, no Python evaluation, pruned scans."""

import contextlib
import importlib
import io
import math

import pytest

from postgraph.operators import components, joins, rank
from postgraph.plans import queries as Q
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_archive_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(Q.author_word_edges(spark, small_dir))
    assert "ReadSchema: struct<raw:string>" in plan
    assert "fetched_at" not in plan


def test_term_filter_runs_before_the_lexicon_join(spark, small_dir):
    plan = _plan(Q.content_terms(spark, small_dir))
    lexicon_join = plan.index("LeftAnti")
    letters_filter = plan.index("RLIKE(lower(token")
    assert letters_filter > lexicon_join  # deeper in the printed tree means earlier


@pytest.mark.parametrize("name", ["similar_authors_threshold"])
def test_pairs_that_do_not_count_are_never_rows(spark, small_dir, name):
    assert "Join" not in _plan(getattr(Q, name)(spark, small_dir))


def test_scores_are_not_broadcast(spark, monkeypatch):
    plans, write = [], rank.materialize
    monkeypatch.setattr(rank, "materialize", lambda df, label="table": plans.append(_plan(df)) or write(df, label))
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("b", "a", 1)], "src string, dst string, weight long")
    assert rank.pagerank(edges).count() == 3
    joins = [line for plan in plans for line in plan.splitlines() if "Join" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_component_rounds_read_few_links(spark, monkeypatch):
    read, label = [], components.component_labels
    monkeypatch.setattr(components, "component_labels", lambda links, *rest: read.append(links.count()) or label(links, *rest))
    pairs = [(f"@{part}{i}", f"{part}{j}") for part in "xy" for i in range(30) for j in range(30)]
    edges = spark.createDataFrame([*pairs, ("both", "x3"), ("@z", "both"), ("self", "self"), (None, "none")], "author string, word string")
    rows = {r.name: (r.component, r.size) for r in components.connected_components(edges).collect()}
    assert rows == {
        **{name: ("@x0", 62) for pair in pairs if "x" in pair[0] for name in pair}, "both": ("@x0", 62), "@z": ("@x0", 62),
        **{name: ("@y0", 60) for pair in pairs if "y" in pair[0] for name in pair}, "self": ("self", 1),
    }
    assert read[0] <= 2 * len(rows)
