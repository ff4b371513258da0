"""Archive parsing and text jobs against the brute-force model, on real and odd tables."""

import collections

import pytest

from postgraph.plans import queries as Q
from tests import model, tables

SCALES = ["small_dir", "odd_dir"]


@pytest.fixture(params=SCALES)
def base(request):
    return request.getfixturevalue(request.param)


def _posts(base):
    return tables.rows(base, "post_lines", "line_id, raw")


def test_parse_post_archive_matches_model(spark, base):
    got = {r.line_id: (r.author, r.text, r.reason) for r in Q.parse_post_archive(spark, base).collect()}
    want = {lid: model.parse(raw) for lid, raw in _posts(base)}
    assert got == want


def test_reject_summary_counts_reasons(spark, base):
    want = collections.Counter(model.parse(raw)[2] for _, raw in _posts(base))
    got = {r.reason: r for r in Q.post_reject_summary(spark, base).collect()}
    assert set(got) == {k for k in want if k is not None}
    for reason, row in got.items():
        assert row.n_lines == want[reason] == row.graph_rejects
        assert row.counting_rejects == (row.n_lines if reason != "no_text" else 0)


def test_tokens_and_tags_match_model(spark, base):
    lex = tables.lexicon(base)
    want = {}
    for lid, raw in _posts(base):
        _, text, reason = model.parse(raw)
        if reason is None:
            for pos, tok in enumerate(model.tokens(text)):
                want[(lid, pos)] = (tok, model.tag(tok, lex))
    got = {(r.line_id, r.pos): (r.token, r.tag) for r in Q.tag_tokens(spark, base).collect()}
    assert got == want


def test_content_terms_and_edges_match_model(spark, base):
    rows = model.terms(_posts(base), tables.lexicon(base), tables.stop(base))
    got = sorted(tuple(r) for r in Q.content_terms(spark, base).collect())
    assert got == sorted(rows)
    edges = {(r.author, r.word): r.weight for r in Q.author_word_edges(spark, base).collect()}
    assert edges == model.edges(rows)


def test_literal_tags_keep_only_lexicon_matches(spark, base):
    rows = model.terms(_posts(base), tables.lexicon(base), tables.stop(base), tags=("n", "v", "^"))
    got = {(r.author, r.word): r.weight for r in Q.build_graph_literal_tags(spark, base).collect()}
    assert got == model.edges(rows)


def test_repost_chains_match_model(spark, base):
    want = {}
    for lid, raw in _posts(base):
        author, text, reason = model.parse(raw)
        if reason is None:
            want[lid] = (author, model.repost_chain(text))
    got = {r.line_id: (r.author, list(r.chain)) for r in Q.repost_chains(spark, base).collect()}
    assert got == want
