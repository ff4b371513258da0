"""Graph building, ids and graph statistics."""

import collections

from postgraph.plans import queries as Q
from tests import model, tables


def _edges(base):
    rows = model.terms(tables.rows(base, "post_lines", "line_id, raw"), tables.lexicon(base), tables.stop(base))
    return model.edges(rows), rows


def _check_encoded(rows, edges):
    assert {(r.author, r.word): r.weight for r in rows} == edges
    words = {r.word: r.dst for r in rows}
    authors = {r.author: r.src for r in rows}
    w, u = len(words), len(authors)
    assert sorted(words.values()) == list(range(w))
    assert sorted(authors.values()) == list(range(w, w + u))
    for r in rows:
        assert words[r.word] == r.dst and authors[r.author] == r.src
    return words, authors


def test_build_graph_ids_are_dense_words_first(spark, small_dir):
    edges, _ = _edges(small_dir)
    _check_encoded(Q.build_graph(spark, small_dir).collect(), edges)


def test_shuffled_build_equals_broadcast_build(spark, odd_dir):
    edges, _ = _edges(odd_dir)
    a = Q.build_graph(spark, odd_dir).collect()
    b = Q.build_graph_shuffled(spark, odd_dir).collect()
    _check_encoded(a, edges)
    _check_encoded(b, edges)
    assert sorted(tuple(r) for r in a) == sorted(tuple(r) for r in b)


def test_ids_do_not_depend_on_partitioning(spark, small_dir):
    first = sorted(tuple(r) for r in Q.build_graph(spark, small_dir).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(tuple(r) for r in Q.build_graph(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert first == second


def test_graph_stats_and_degrees(spark, odd_dir):
    edges, _ = _edges(odd_dir)
    stats = Q.graph_stats(spark, odd_dir).first()
    names = {a for a, _ in edges} | {w for _, w in edges}
    assert stats.n_edges == len(edges) and stats.n_endpoints == 2 * len(edges)
    assert stats.n_authors == sum(1 for n in names if n.startswith("@"))
    assert stats.n_words == sum(1 for n in names if not n.startswith("@"))
    per = collections.defaultdict(list)
    for (a, _), n in edges.items():
        per[a].append(n)
    got = {r.author: (r.n_words, r.total_weight, r.max_weight) for r in Q.author_degrees(spark, odd_dir).collect()}
    assert got == {a: (len(v), sum(v), max(v)) for a, v in per.items()}


def test_word_statistics_and_top_lists(spark, odd_dir):
    edges, rows = _edges(odd_dir)
    weight = collections.Counter(t for *_, t in rows)
    authors = collections.defaultdict(set)
    posts = collections.defaultdict(set)
    for lid, _, a, t in rows:
        authors[t].add(a)
        posts[t].add(lid)
    got = {r.word: (r.weight, r.n_authors, r.n_posts) for r in Q.word_frequencies(spark, odd_dir).collect()}
    assert got == {w: (weight[w], len(authors[w]), len(posts[w])) for w in weight}
    top = [(r.rank, r.word, r.weight) for r in Q.top_words_overall(spark, odd_dir).orderBy("rank").collect()]
    want = sorted(weight.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert top == [(i + 1, w, n) for i, (w, n) in enumerate(want)]
    per_author = collections.defaultdict(list)
    for (a, w), n in edges.items():
        per_author[a].append((-n, w))
    want_top = {(a, i + 1, w, -n) for a, v in per_author.items() for i, (n, w) in enumerate(sorted(v)[:10])}
    got_top = {tuple(r) for r in Q.top_words_per_author(spark, odd_dir).collect()}
    assert got_top == want_top


def test_mentions_hashtags_and_reposts(spark, odd_dir):
    posts = model.posts_by_line(tables.rows(odd_dir, "post_lines", "line_id, raw"))
    mentions, tags, reposts = collections.Counter(), collections.defaultdict(lambda: [0, set(), set()]), collections.Counter()
    for lid, (author, text, reason) in posts.items():
        if reason is not None:
            continue
        for tok in model.tokens(text):
            if tok.startswith("@") and len(tok) > 1:
                mentions[(author, tok)] += 1
            if tok.startswith("#") and len(tok) > 1:
                entry = tags[tok.lower()]
                entry[0] += 1
                entry[1].add(author)
                entry[2].add(lid)
        for handle in model.repost_chain(text):
            reposts[(author, handle)] += 1
    assert {(r.author, r.mentioned): r.n for r in Q.mention_graph(spark, odd_dir).collect()} == dict(mentions)
    assert {r.tag: (r.n, r.n_authors, r.n_posts) for r in Q.hashtag_counts(spark, odd_dir).collect()} == {
        t: (v[0], len(v[1]), len(v[2])) for t, v in tags.items()
    }
    assert {(r.author, r.credited): r.n for r in Q.repost_graph(spark, odd_dir).collect()} == dict(reposts)


def test_active_author_edges_use_counting_rule(spark, small_dir):
    posts = model.posts_by_line(tables.rows(small_dir, "post_lines", "line_id, raw"))
    counts = collections.Counter(a for a, _, _ in posts.values() if a is not None)
    edges, _ = _edges(small_dir)
    want = {(a, w): (n, counts[a]) for (a, w), n in edges.items() if counts[a] > 3}
    got = {(r.author, r.word): (r.weight, r.n_posts) for r in Q.active_author_edges(spark, small_dir).collect()}
    assert got == want
