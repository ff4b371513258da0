"""Line readers, text sinks and the path-to-path jobs."""

import os
import tempfile

from pyspark.sql import functions as F

from postgraph.operators import posts as P
from postgraph.plans import feature_jobs as FJ
from postgraph.plans import graph_jobs as GJ
from postgraph.sinks import text as K
from postgraph.sources import lines as L
from postgraph.sources.tables import Tables


def _fresh():
    return tempfile.mkdtemp(prefix="postgraph-io-test-")


def test_read_lines_keeps_file_and_line_order(spark):
    root = _fresh()
    expected = []
    for f in range(3):
        lines = [f"file{f} line{i} " + "x" * (i % 7) for i in range(400)] + [""]
        with open(os.path.join(root, f"part-{f:05d}.txt"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        expected.extend(lines)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        got = L.read_lines(spark, root).orderBy("line_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [r.line_id for r in got] == list(range(len(expected)))
    assert [r.line for r in got] == expected


def test_edge_and_feature_lines_round_trip(spark):
    root = _fresh()
    edges = spark.createDataFrame([("@a", "spark", 2), ("@b", "graph", 7)], "author string, word string, weight bigint")
    K.write_edges(edges, os.path.join(root, "edges"))
    back = L.good_edges(L.parse_edge_lines(L.read_lines(spark, os.path.join(root, "edges"))))
    assert sorted(tuple(r)[1:] for r in back.collect()) == [("@a", "spark", 2), ("@b", "graph", 7)]
    feats = spark.createDataFrame([("@a", 1, []), ("@b", 4, [4, 2])], "author string, n_posts bigint, topics array<int>")
    K.write_author_features(feats, os.path.join(root, "features"))
    lines = sorted(r.value for r in spark.read.text(os.path.join(root, "features")).collect())
    assert lines == ["@a\t1\t", "@b\t4\t\t4\t2"]
    acc = spark.createDataFrame([("007", 4, [4, 2])], "account_id string, n_posts bigint, topics array<int>")
    K.write_account_features(acc, os.path.join(root, "accounts"))
    assert [r.value for r in spark.read.text(os.path.join(root, "accounts")).collect()] == ["007\t\t4\t\t4\t2"]
    keyed = L.parse_keyed_features(L.read_lines(spark, os.path.join(root, "accounts"))).first()
    assert keyed.key == "007" and list(keyed.tail) == ["", "4", "", "4", "2"]


def test_build_graph_job_writes_files_that_re_encode(spark, small_dir):
    t = Tables(spark, small_dir)
    out = os.path.join(_fresh(), "graph")
    stats = GJ.run_build_graph(t.post_lines.select("line_id", "raw"), t.lexicon, t.stop_words, out)
    edge_lines = L.read_lines(spark, os.path.join(out, "edges"))
    users = L.read_vertex_list(spark, os.path.join(out, "vidmap", "users"))
    words = L.read_vertex_list(spark, os.path.join(out, "vidmap", "words"))
    assert stats["n_edges"] == edge_lines.count()
    assert stats["n_authors"] == users.count() and stats["n_words"] == words.count()
    again = GJ.encode_saved_graph(edge_lines, users, words).select("src", "dst", "weight")
    written = spark.read.text(os.path.join(out, "normalizedEdges")).select(F.split("value", "\t").alias("f")).select(
        *[F.col("f")[i].cast("bigint").alias(c) for i, c in enumerate(["src", "dst", "weight"])]
    )
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in written.collect())
    assert spark.read.parquet(os.path.join(out, "rejects")).count() > 0


def test_refilter_is_idempotent_and_vocabulary_job_counts(spark, small_dir):
    t = Tables(spark, small_dir)
    out = os.path.join(_fresh(), "refilter")
    GJ.run_refilter_graph(t.saved_edges, t.stop_words, out)
    once = L.read_lines(spark, os.path.join(out, "new_edges"))
    twice = GJ.refilter_graph(once, t.stop_words)
    assert sorted(tuple(r)[1:] for r in twice.collect()) == sorted(tuple(r)[1:] for r in L.good_edges(L.parse_edge_lines(once)).collect())
    counts = GJ.run_filter_vocabulary(t.word_list, t.stop_words, os.path.join(out, "words"))
    assert counts["before"] == t.word_list.count()
    assert counts["after"] == spark.read.text(os.path.join(out, "words")).count()


def test_feature_jobs_chain_through_files(spark, small_dir):
    t = Tables(spark, small_dir)
    root = _fresh()
    FJ.run_author_activity(t.post_lines, os.path.join(root, "usertweetscount"))
    counts = L.parse_post_count_lines(L.read_lines(spark, os.path.join(root, "usertweetscount")))
    assert sorted((r.author, r.n_posts) for r in counts.collect()) == sorted(
        tuple(r) for r in FJ.author_activity(P.parse_posts(t.post_lines)).collect()
    )
    report = FJ.run_author_features(t.topic_rows, t.author_list, t.word_list, t.post_lines, os.path.join(root, "features"))
    assert report["loaded"] == report["written"] == t.topic_rows.count()
    features = FJ.author_features(L.parse_topic_lines(t.topic_rows), t.author_list, t.word_list, FJ.author_activity(P.parse_posts(t.post_lines)))
    report = FJ.run_account_features(features, t.account_ids, os.path.join(root, "accounts"))
    assert report["written"] == spark.read.text(os.path.join(root, "accounts")).count()


def test_typed_posts_and_rejected_lines_are_written_in_one_table(spark):
    # Made-up archive lines: a good post, one without text, and one with other text behind the object.
    good = '{"user": {"screen_name": "ann"}, "text": "hello", "lang": "en"}'
    rows = [(1, good + "\r"), (2, '{"user": {"screen_name": "bob"}}'), (3, good + " x"), (4, None)]
    out = os.path.join(_fresh(), "typed")
    counts = GJ.run_parse_posts(spark.createDataFrame(rows, "line_id long, raw string"), out)
    assert counts == {"accepted": 1, "rejected": 3}
    table = {r.line_id: (r.author, r.text, r.reason, r.raw, r.status) for r in spark.read.parquet(out).collect()}
    assert table == {
        1: ("@ann", "hello", None, None, "accepted"), 2: ("@bob", None, "no_text", rows[1][1], "rejected"),
        3: (None, None, "unparsable", rows[2][1], "rejected"), 4: (None, None, "unparsable", None, "rejected"),
    }


def test_edges_are_written_in_the_id_space_of_saved_lists(spark):
    edges = spark.createDataFrame([("@a", "one", 2), ("@a", "new", 1), ("@b", "two", 3)], "author string, word string, weight long")
    names = lambda *x: spark.createDataFrame(list(enumerate(x)), "pos long, name string")
    out = _fresh()
    assert GJ.run_encode_with_lists(edges, names("@b", "@a"), names("one", "two"), out) == {"kept": 2, "dropped": 1}
    assert sorted(r.value for r in spark.read.text(os.path.join(out, "normalizedEdges")).collect()) == ["2\t1\t3", "3\t0\t2"]


def test_repeated_saved_edges_are_merged_into_one_line(spark):
    lines = spark.createDataFrame(list(enumerate(["@a\tone\t2", "@a\tone\t3", "@b\tone\t0", "broken"])), "line_id long, line string")
    out = _fresh()
    assert GJ.run_merge_saved_edges(lines, out) == {"n_edges": 1}
    assert [r.value for r in spark.read.text(os.path.join(out, "edges")).collect()] == ["@a\tone\t5"]


def test_topic_rows_hold_each_authors_weight(spark):
    rows = [(4 + a, 2 * (a % 2) + w, 10) for a in range(6) for w in range(2)]
    out = os.path.join(_fresh(), "topics")
    FJ.run_author_topics(spark.createDataFrame(rows, "src long, dst long, weight long"), out, k=2, max_iter=5)
    found = {r.id: list(r.topics) for r in L.read_topic_vectors(spark, out).collect()}
    assert set(found) == set(range(4, 10)) and all(len(v) == 2 and abs(sum(v) - 20) <= 1 for v in found.values())
