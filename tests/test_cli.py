"""The command-line jobs chained through text files, as a pipeline would run them."""

import os
import tempfile

from postgraph import cli
from postgraph.plans import queries as Q
from tests import tables


def _write_lines(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-00000"), "w", encoding="utf-8", newline="\n") as fh:
        for line in lines:
            fh.write(line + "\n")


def test_jobs_chain_through_files(spark, small_dir):
    root = tempfile.mkdtemp(prefix="postgraph-cli-test-")
    raw = [r for _, r in sorted(tables.rows(small_dir, "post_lines", "line_id, raw")) if "\n" not in r and "\r" not in r]
    _write_lines(os.path.join(root, "posts"), raw)
    stop = [w for (_, w) in sorted(tables.rows(small_dir, "stop_words", "line_no, word"))]
    _write_lines(os.path.join(root, "stop"), stop)
    lexicon = os.path.join(small_dir, "lexicon.parquet")

    stats = cli.main(["build-graph", "--archive", f"{root}/posts", "--lexicon", lexicon, "--stopwords", f"{root}/stop", "--out", f"{root}/graph"])
    assert stats["n_endpoints"] == 2 * stats["n_edges"] > 0

    stats2 = cli.main(["refilter-graph", "--edges", f"{root}/graph/edges", "--stopwords", f"{root}/stop", "--out", f"{root}/clean"])
    assert stats2 == stats

    cli.main(["encode-saved-graph", "--edges", f"{root}/clean/new_edges", "--users", f"{root}/graph/vidmap/users",
              "--words", f"{root}/graph/vidmap/words", "--out", f"{root}/encoded"])
    a = sorted(r.value for r in spark.read.text(f"{root}/encoded/normalizedEdges").collect())
    b = sorted(r.value for r in spark.read.text(f"{root}/graph/normalizedEdges").collect())
    assert a == b

    cli.main(["author-activity", "--archive", f"{root}/posts", "--out", f"{root}/counts"])
    assert spark.read.text(f"{root}/counts").count() > 0

    topic_lines = [line for _, line in sorted(tables.rows(small_dir, "topic_rows", "line_id, line"))]
    _write_lines(os.path.join(root, "topics"), topic_lines)
    _write_lines(os.path.join(root, "users"), [n for _, n in sorted(tables.rows(small_dir, "author_list", "pos, name"))])
    _write_lines(os.path.join(root, "words"), [n for _, n in sorted(tables.rows(small_dir, "word_list", "pos, name"))])
    report = cli.main(["author-features", "--topics", f"{root}/topics", "--users", f"{root}/users", "--words", f"{root}/words",
                       "--archive", f"{root}/posts", "--out", f"{root}/features"])
    assert report["loaded"] == report["written"] == len(topic_lines)

    _write_lines(os.path.join(root, "accounts"), [line for _, line in sorted(tables.rows(small_dir, "account_ids", "line_id, line"))])
    report = cli.main(["account-features", "--features", f"{root}/features", "--accounts", f"{root}/accounts", "--out", f"{root}/by_account"])
    assert report["written"] == spark.read.text(f"{root}/by_account").count() > 0

    report = cli.main(["filter-vocabulary", "--words", f"{root}/words", "--stopwords", f"{root}/stop", "--out", f"{root}/vocab"])
    assert report["before"] == len(tables.rows(small_dir, "word_list", "pos"))
    assert report["after"] == Q.filter_vocabulary(spark, small_dir).count()
