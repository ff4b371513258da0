"""Post counts, topic features and account re-keying."""

import collections

from postgraph.plans import queries as Q
from tests import model, tables


def _counts(base):
    posts = model.posts_by_line(tables.rows(base, "post_lines", "line_id, raw"))
    return collections.Counter(a for a, _, _ in posts.values() if a is not None)


def _features(base):
    authors = dict(tables.rows(base, "author_list", "pos, name"))
    w = len(tables.rows(base, "word_list", "pos"))
    counts = _counts(base)
    out = {}
    for lid, tid, topics in model.topic_rows(tables.rows(base, "topic_rows", "line_id, line")):
        author = authors[tid - w]
        n = counts[author] if counts[author] > 3 else 1
        out[lid] = (author, n, topics)
    return out


def test_post_counts_and_activity(spark, odd_dir):
    counts = _counts(odd_dir)
    got = {r.author: r.n_posts for r in Q.author_activity(spark, odd_dir).collect()}
    assert got == {a: n for a, n in counts.items() if n > 3}
    raw = dict(tables.rows(odd_dir, "post_lines", "line_id, raw"))
    posts = model.posts_by_line(raw.items())
    distinct = collections.defaultdict(set)
    for lid, (a, _, _) in posts.items():
        if a is not None:
            distinct[a].add(raw[lid])
    got = {r.author: (r.n_posts, r.n_distinct) for r in Q.post_counts(spark, odd_dir).collect()}
    assert got == {a: (counts[a], len(distinct[a])) for a in counts}


def test_author_and_account_features(spark, small_dir):
    features = _features(small_dir)
    got = {r.line_id: (r.author, r.n_posts, list(r.topics)) for r in Q.author_features(spark, small_dir).collect()}
    assert got == features
    winners = model.account_winners(tables.rows(small_dir, "account_ids", "line_id, line"))
    want = {lid: (winners[a], n, t) for lid, (a, n, t) in features.items() if a in winners}
    got = {r.line_id: (r.account_id, r.n_posts, list(r.topics)) for r in Q.account_features(spark, small_dir).collect()}
    assert got == want


def test_account_map_and_conflicts(spark, odd_dir):
    lines = tables.rows(odd_dir, "account_ids", "line_id, line")
    rows = model.account_rows(lines)
    winners = model.account_winners(lines)
    n_lines = collections.Counter(h for _, _, h in rows)
    got = {r.handle: (r.account_id, r.n_lines) for r in Q.account_map(spark, odd_dir).collect()}
    assert got == {h: (winners[h], n_lines[h]) for h in winners}
    ids = collections.defaultdict(set)
    for _, acc, h in rows:
        ids[h].add(acc)
    want = {(h, n_lines[h], len(ids[h]), winners[h], tuple(sorted(ids[h]))) for h in n_lines if n_lines[h] >= 2}
    got = {(r.handle, r.n_lines, r.n_ids, r.winner, tuple(r.ids)) for r in Q.account_conflicts(spark, odd_dir).collect()}
    assert got == want
    folded = collections.defaultdict(set)
    for h in winners:
        folded[h.lower()].add(h)
    want = {(f, tuple(sorted(hs)), tuple(winners[h] for h in sorted(hs))) for f, hs in folded.items() if len(hs) >= 2}
    got = {(r.folded, tuple(r.handles), tuple(r.account_ids)) for r in Q.handle_case_conflicts(spark, odd_dir).collect()}
    assert got == want


def test_decode_and_validate_topic_rows(spark, odd_dir):
    authors = dict(tables.rows(odd_dir, "author_list", "pos, name"))
    words = dict(tables.rows(odd_dir, "word_list", "pos, name"))
    w, u = len(words), len(authors)
    rows = model.topic_rows(tables.rows(odd_dir, "topic_rows", "line_id, line"))
    want = {}
    for lid, tid, _ in rows:
        if w <= tid < w + u:
            want[lid] = (tid, "author", authors[tid - w])
        elif 0 <= tid < w:
            want[lid] = (tid, "word", words[tid])
        else:
            want[lid] = (tid, "unknown", None)
    got = {r.line_id: (r.id, r.kind, r.name) for r in Q.decode_topic_authors(spark, odd_dir).collect()}
    assert got == want
    lengths = collections.Counter(len(t) for _, _, t in rows)
    usual = max(lengths, key=lambda n: (lengths[n], n))
    ids = collections.Counter(tid for _, tid, _ in rows)
    want = set()
    for lid, tid, t in rows:
        if not (w <= tid < w + u):
            want.add((lid, tid, "not_author_id", len(t)))
        if len(t) != usual:
            want.add((lid, tid, "length", len(t)))
        if ids[tid] > 1:
            want.add((lid, tid, "repeated_id", len(t)))
    assert {tuple(r) for r in Q.validate_topic_rows(spark, odd_dir).collect()} == want


def _edges(base):
    rows = model.terms(tables.rows(base, "post_lines", "line_id, raw"), tables.lexicon(base), tables.stop(base))
    return model.edges(rows)


def test_profiles_and_unmatched_authors(spark, small_dir):
    counts = _counts(small_dir)
    edges = _edges(small_dir)
    features = _features(small_dir)
    winners = model.account_winners(tables.rows(small_dir, "account_ids", "line_id, line"))
    degree = collections.defaultdict(lambda: [0, 0])
    for (a, _), n in edges.items():
        degree[a][0] += 1
        degree[a][1] += n
    rows = collections.Counter(a for a, _, _ in features.values())
    want = {a: (n, degree[a][0], degree[a][1], rows[a], winners.get(a)) for a, n in counts.items()}
    got = {r.author: (r.n_posts, r.n_words, r.total_weight, r.n_topic_rows, r.account_id)
           for r in Q.author_profiles(spark, small_dir).collect()}
    assert got == want
    folded = {h.lower() for h in winners}
    posts = {a: n for a, n, _ in features.values()}
    want = {a: (rows[a], posts[a], a.lower() in folded) for a in rows if a not in winners}
    got = {r.author: (r.n_rows, r.n_posts, r.has_case_variant) for r in Q.unmatched_authors(spark, small_dir).collect()}
    assert got == want
