"""Command-line entry for the path-to-path jobs.

    python -m postgraph.cli build-graph --archive posts/ --lexicon lexicon.parquet --out graph/
    python -m postgraph.cli parse-posts --archive posts/ --out typed/
    python -m postgraph.cli encode-archive --archive posts/ --users graph/vidmap/users --words graph/vidmap/words --out daily/
    python -m postgraph.cli merge-edges --edges edges/ --out merged/
    python -m postgraph.cli fit-topics --edges graph/normalizedEdges --out lda/userfeature
    python -m postgraph.cli refilter-graph --edges graph/edges --stopwords stop.txt --out clean/
    python -m postgraph.cli encode-saved-graph --edges clean/new_edges --users clean/vidmap/users \\
        --words clean/vidmap/words --out encoded/
    python -m postgraph.cli author-activity --archive posts/ --out usertweetscount/
    python -m postgraph.cli author-features --topics lda/userfeature --users graph/vidmap/users \\
        --words graph/vidmap/words --archive posts/ --out features/
    python -m postgraph.cli account-features --features features/ --accounts ids.txt --out by_account/
    python -m postgraph.cli filter-vocabulary --words wordlist.txt --stopwords stop.txt --out words/

Text inputs are read line by line, in file order; outputs are tab-separated text.  Each
job prints its counts as one JSON line.  Spark settings come from ``spark-submit`` or
the environment; the session's ``spark.checkpoint.dir`` should name a shared folder.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import functions as F

from postgraph.operators import posts as P
from postgraph.operators import text as X
from postgraph.plans import feature_jobs as FJ
from postgraph.plans import graph_jobs as GJ
from postgraph.session import get_session
from postgraph.sources import lines as L


def _lexicon(spark, path):
    if path is None:
        return spark.createDataFrame([], "word string, tag string")
    if path.endswith(".parquet"):
        return spark.read.parquet(path).select("word", "tag")
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(parts[0].alias("word"), parts[1].alias("tag")).dropDuplicates(["word"])


def main(argv=None) -> dict:
    ap = argparse.ArgumentParser(prog="postgraph")
    sub = ap.add_subparsers(dest="job", required=True)
    b = sub.add_parser("build-graph", help="archive -> edges, vertex lists and encoded edges")
    b.add_argument("--archive", required=True, help="folder or file of JSON post lines")
    b.add_argument("--lexicon", help="Parquet table or tab-separated file of word, tag (default: empty, every word is a noun)")
    b.add_argument("--stopwords", help="stop-list file, one entry per line (default: Spark stop lists plus twitter)")
    b.add_argument("--out", required=True, help="output folder")
    b.add_argument("--literal-tags", action="store_true", help="keep only tokens tagged exactly n, v or ^")
    b.add_argument("--shuffle-joins", action="store_true", help="turn names into ids by shuffle joins (for very large vocabularies)")
    p = sub.add_parser("parse-posts", help="archive -> typed posts and rejected lines")
    n = sub.add_parser("encode-archive", help="archive -> edges in the id space of saved vertex lists")
    m = sub.add_parser("merge-edges", help="sum repeated edges of saved edge files")
    t = sub.add_parser("fit-topics", help="encoded edges -> one topic vector per author id")
    for parser, names in ((p, ["--archive"]), (n, ["--archive", "--users", "--words"]), (m, ["--edges"]), (t, ["--edges"])):
        for name in (*names, "--out"):
            parser.add_argument(name, required=True)
    n.add_argument("--lexicon", help="Parquet table or tab-separated file of word, tag (default: empty, every word is a noun)")
    n.add_argument("--stopwords", help="stop-list file, one entry per line (default: Spark stop lists plus twitter)")
    r = sub.add_parser("refilter-graph", help="re-filter saved edges and rebuild vertex lists")
    r.add_argument("--edges", required=True, help="saved author-word-weight edge lines")
    r.add_argument("--stopwords", help="stop-list file, one entry per line (default: Spark stop lists plus twitter)")
    r.add_argument("--out", required=True, help="output folder")
    e = sub.add_parser("encode-saved-graph", help="encode saved edges with saved vertex lists")
    for name in ("--edges", "--users", "--words", "--out"):
        e.add_argument(name, required=True)
    a = sub.add_parser("author-activity", help="authors with more than three posts")
    a.add_argument("--archive", required=True, help="folder or file of JSON post lines")
    a.add_argument("--out", required=True, help="output folder")
    f = sub.add_parser("author-features", help="topic rows joined to author handles and post counts")
    for name in ("--topics", "--users", "--words", "--archive", "--out"):
        f.add_argument(name, required=True)
    c = sub.add_parser("account-features", help="author feature lines re-keyed by account id")
    for name in ("--features", "--accounts", "--out"):
        c.add_argument(name, required=True)
    v = sub.add_parser("filter-vocabulary", help="word list lines passing the term rule")
    v.add_argument("--words", required=True)
    v.add_argument("--stopwords", help="stop-list file, one entry per line (default: Spark stop lists plus twitter)")
    v.add_argument("--out", required=True, help="output folder")
    args = ap.parse_args(argv)

    spark = get_session()
    def stop():
        return L.read_stopwords(spark, getattr(args, "stopwords", None))

    if args.job == "build-graph":
        tags = X.LITERAL_TAGS if args.literal_tags else X.CONTENT_TAGS
        result = GJ.run_build_graph(L.read_archive(spark, args.archive), _lexicon(spark, args.lexicon), stop(), args.out,
                                    tags=tags, hint="merge" if args.shuffle_joins else None)
    elif args.job == "parse-posts":
        result = GJ.run_parse_posts(L.read_archive(spark, args.archive), args.out)
    elif args.job == "encode-archive":
        edges = GJ.author_word_edges(P.parse_posts(L.read_archive(spark, args.archive)), _lexicon(spark, args.lexicon), stop())
        result = GJ.run_encode_with_lists(edges, L.read_vertex_list(spark, args.users), L.read_vertex_list(spark, args.words), args.out)
    elif args.job == "merge-edges":
        result = GJ.run_merge_saved_edges(L.read_lines(spark, args.edges), args.out)
    elif args.job == "fit-topics":
        edges = L.good_edges(L.parse_edge_lines(L.read_lines(spark, args.edges)))
        ids = [F.col("author").cast("bigint").alias("src"), F.col("word").cast("bigint").alias("dst")]
        FJ.run_author_topics(edges.select(*ids, "weight"), args.out)
        result = {}
    elif args.job == "refilter-graph":
        result = GJ.run_refilter_graph(L.read_lines(spark, args.edges), stop(), args.out)
    elif args.job == "encode-saved-graph":
        result = GJ.run_encode_saved_graph(L.read_lines(spark, args.edges), L.read_vertex_list(spark, args.users),
                                           L.read_vertex_list(spark, args.words), args.out)
    elif args.job == "author-activity":
        FJ.run_author_activity(L.read_archive(spark, args.archive), args.out)
        result = {}
    elif args.job == "author-features":
        result = FJ.run_author_features(L.read_lines(spark, args.topics), L.read_vertex_list(spark, args.users),
                                        L.read_vertex_list(spark, args.words), L.read_archive(spark, args.archive), args.out)
    elif args.job == "account-features":
        result = FJ.run_account_features_from_lines(spark, args.features, args.accounts, args.out)
    else:
        result = GJ.run_filter_vocabulary(L.read_vertex_list(spark, args.words), stop(), args.out)
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main()
