"""Related words, coherence of topics, topics of new authors, and the refreshed account file, against plain models."""

import collections
import glob
import itertools
import json
import math

import numpy as np
import pyarrow as pa
import pytest

from postgraph.operators.topic_inference import _whole_authors, best_shares
from postgraph.plans import queries as Q
from postgraph.sources.lines import parse_account_lines
from tests import model, tables


@pytest.fixture(params=["small_dir", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def _counts(posts):
    single = collections.Counter(w for words in posts.values() for w in words)
    return single, collections.Counter(p for words in posts.values() for p in itertools.combinations(sorted(words), 2))


def _slopes(amounts, chances, prior, shares):
    """At the maximum these are all equal."""
    return chances.T @ (amounts / (chances @ shares)) + prior / shares


@pytest.mark.parametrize("prior", [1e-3, 1.0, 50.0])
@pytest.mark.parametrize("scale", [1, 10**6])
def test_best_shares_are_a_maximum(prior, scale):
    rng = np.random.default_rng(3)
    for n_words, n_topics in ((1, 1), (1, 5), (3, 20), (400, 20)):
        chances = rng.random((n_words, n_topics)) ** 8 * (rng.random((n_words, n_topics)) < 0.5)
        chances[:, 0] += 1e-6
        amounts = rng.integers(1, 50, n_words) * float(scale)
        shares = best_shares(amounts, chances, prior)
        assert (shares > 0).all() and shares.sum() == pytest.approx(1)
        total = amounts.sum() + prior * n_topics
        assert np.allclose(_slopes(amounts, chances, prior, shares) * shares, total * shares, atol=total * 1e-9)
        assert np.allclose(best_shares(amounts * 7, chances, prior * 7), shares, atol=1e-9)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 20])
def test_authors_stay_whole_across_batches(size):
    names = [*"aabbbbbbbcdd", "e"]
    rows = pa.record_batch({"author": names, "n": range(len(names))})
    tables = list(_whole_authors(rows.slice(i, size) for i in range(0, len(names), size)))
    assert [n for table, _ in tables for n in table["n"].to_pylist()] == [*range(len(names))]
    authors = ["".join(part.tolist()) for table, ends in tables for part in np.split(table["author"].to_numpy(), ends[:-1])]
    assert authors == ["aa", "bbbbbbb", "c", "dd", "e"] and all(ends[-1] == len(table) for table, ends in tables)


def test_accounts_of_the_archive(spark, base):
    rows = {r.handle: r for r in Q.refresh_account_ids(spark, base).collect()}
    old = model.account_winners(tables.rows(base, "account_ids", "line_id, line"))
    fits = lambda handle: handle != "@" and not set(handle) & set(" \r\n")
    assert {h: r.old_id for h, r in rows.items() if r.old_id is not None} == {h: i for h, i in old.items() if fits(h)}
    assert all(fits(h) and r.account_id is not None for h, r in rows.items())
