"""Pairs of similar authors, the report on topic models, and features from a model fitted in the same run."""

import math

import pytest
from pyspark.sql import functions as F

from postgraph.operators import cosine_join as C
from postgraph.plans import feature_jobs as FJ
from postgraph.plans import queries as Q
from postgraph.sources.tables import Tables
from tests import model, tables


def _vectors(spark, folder):
    sums = {}
    for r in Q._topic_authors(Tables(spark, folder)).collect():
        old, new = sums.get(r.author, []), list(r.topics)
        n = max(len(old), len(new))
        sums[r.author] = [x + y for x, y in zip(old + [0] * (n - len(old)), new + [0] * (n - len(new)))]
    return {a: v for a, v in sums.items() if any(x > 0 for x in v)}


@pytest.mark.parametrize("threshold, cell", [(0.95, 256), (0.95, 4), (0.6, 8), (1.0, 4)])
def test_pairs_above_a_threshold(spark, data_root, monkeypatch, threshold, cell):
    monkeypatch.setattr(C, "CELL", cell)
    folder = f"{data_root}/sf0.01"
    vectors = sorted(_vectors(spark, folder).items())
    norm = {a: math.sqrt(sum(x * x for x in v)) for a, v in vectors}
    cosine = lambda a, v, b, w: sum(x * y for x, y in zip(v, w)) / norm[a] / norm[b]
    expected = {(a, b): c for i, (a, v) in enumerate(vectors) for b, w in vectors[i + 1:] if (c := cosine(a, v, b, w)) >= threshold - 1e-12}
    rows = Q.similar_authors_threshold(spark, folder, threshold).collect()
    found = {(r.author, r.other): r.cosine for r in rows}
    assert len(rows) == len(found) and found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(c, abs=1e-12) for k, c in expected.items())


def test_features_of_accounts_and_scoring_without_a_new_fit(spark, small_dir, tmp_path):
    t, out = Tables(spark, small_dir), str(tmp_path / "features")
    weights = {r.author: r.w for r in Q.author_word_edges(spark, small_dir).groupBy("author").agg(F.sum("weight").alias("w")).collect()}
    accounts = model.account_winners(tables.rows(small_dir, "account_ids", "line_id, line"))
    active = {r.author: r.n_posts for r in Q.author_activity(spark, small_dir).collect()}
    rows = {r.author: r for r in Q.fit_account_features(spark, small_dir, 6).collect()}
    assert rows.keys() == weights.keys() & accounts.keys()
    for a, r in rows.items():
        assert (r.account_id, r.n_posts, len(r.topics)) == (accounts[a], active.get(a, 1), 6)
        assert min(r.topics) >= 0 and abs(sum(r.topics) - weights[a]) < 6
    report = FJ.run_fit_account_features(spark, t.post_lines, t.lexicon, t.stop_words, t.account_ids, out, n_topics=6)
    assert report == {"authors": len(weights), "written": len(rows)}
    new = spark.createDataFrame([("@new", w, 3) for w in ("unheard", *[r.word for r in Q.word_frequencies(spark, small_dir).limit(5).collect()])], "author string, word string, weight long")
    scored = FJ.score_authors(spark, out, new).collect()
    assert [r.author for r in scored] == ["@new"] and abs(sum(scored[0].topics) - 15) < 6


def _two_subjects(spark):
    """Made-up encoded edges: even authors use words 0 to 19, odd ones words 20 to 39."""
    return spark.createDataFrame([(a, 20 * (a % 2) + w, 1 + (a * 7 + w * 3) % 5) for a in range(100, 180) for w in range(20) if (a + w) % 3], "src long, dst long, weight long")
