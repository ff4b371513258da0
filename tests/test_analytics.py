"""Graph analytics and estimates against brute-force answers."""

import collections
import math

import numpy as np

from postgraph.plans import queries as Q
from tests import model, tables
from tests.test_features import _features


def _edges(base):
    rows = model.terms(tables.rows(base, "post_lines", "line_id, raw"), tables.lexicon(base), tables.stop(base))
    return model.edges(rows), rows


def test_components_match_union_find(spark, small_dir):
    edges, _ = _edges(small_dir)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, w in edges:
        ra, rw = find(a), find(w)
        if ra != rw:
            parent[max(ra, rw)] = min(ra, rw)
    groups = collections.defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.name: (r.component, r.size) for r in Q.graph_components(spark, small_dir).collect()}
    assert got == want


def test_repost_rank_solves_the_walk(spark, small_dir):
    posts = model.posts_by_line(tables.rows(small_dir, "post_lines", "line_id, raw"))
    edges = collections.Counter()
    for author, text, reason in posts.values():
        if reason is None:
            for h in model.repost_chain(text):
                edges[(author, h)] += 1
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = collections.Counter()
    for (a, _), c in edges.items():
        out[a] += c
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        for (a, b), c in edges.items():
            flow[idx[b]] += s[idx[a]] * c / out[a]
        dangling = sum(s[idx[v]] for v in nodes if out[v] == 0)
        s = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {r.handle: r.score for r in Q.repost_rank(spark, small_dir).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - s[idx[v]]) < 1e-9


def _author_vectors(base):
    sums = {}
    for a, _, t in _features(base).values():
        cur = sums.setdefault(a, [])
        if len(cur) < len(t):
            cur.extend([0] * (len(t) - len(cur)))
        for i, x in enumerate(t):
            cur[i] += x
    return {a: v for a, v in sums.items() if any(x > 0 for x in v)}


def _exact_neighbours(vectors, k=5):
    names = sorted(vectors)
    out = {}
    for a in names:
        va = vectors[a]
        scored = []
        for b in names:
            if b == a:
                continue
            vb = vectors[b]
            n = max(len(va), len(vb))
            x = va + [0] * (n - len(va))
            y = vb + [0] * (n - len(vb))
            cos = sum(p * q for p, q in zip(x, y)) / math.sqrt(sum(p * p for p in x) * sum(q * q for q in y))
            scored.append((-round(cos, 12), b, cos))
        out[a] = [(b, cos) for _, b, cos in sorted(scored)[:k]]
    return out


def test_estimates_are_within_their_bounds(spark, small_dir):
    edges, rows = _edges(small_dir)
    reach = collections.defaultdict(set)
    for _, _, a, t in rows:
        reach[t].add(a)
    for r in Q.approx_word_reach(spark, small_dir).collect():
        exact = len(reach[r.word])
        assert abs(r.est_authors - exact) <= (2 if exact < 40 else 0.05 * exact)
    weight = collections.Counter(t for *_, t in rows)
    total = sum(weight.values())
    hits = {r.word: r.est_weight for r in Q.heavy_hitter_words(spark, small_dir).collect()}
    for w, n in weight.items():
        if n >= 0.001 * total:
            assert w in hits
        if n < 0.0005 * total:
            assert w not in hits
    for w, est in hits.items():
        assert weight[w] <= est <= weight[w] + 0.0005 * total
    per_author = collections.Counter()
    for (a, _), n in edges.items():
        per_author[a] += n
    values = sorted(per_author.values())
    n = len(values)
    for r in Q.approx_author_degree_quantiles(spark, small_dir).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert any(abs(rank - r.q * n) <= 0.01 * n + 1 for rank in ranks)


def test_heavy_hitters_with_tiny_summaries(spark):
    from postgraph.operators.sketches import heavy_hitters

    words = ["hot"] * 500 + ["warm"] * 120 + [f"w{i}" for i in range(400)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    got = {r.word: r.est_weight for r in heavy_hitters(df, share=0.1).collect()}
    assert set(got) == {"hot", "warm"}
    assert 500 <= got["hot"] <= 500 + 0.05 * len(words)
