"""Jobs that join topic-model output back to authors, post counts and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from postgraph.operators import joins as J
from postgraph.operators import posts as P
from postgraph.operators.topics import author_documents, fit_author_topics, fit_topics, topic_counts
from postgraph.plans.archive_jobs import current_folder, publish
from postgraph.plans.graph_jobs import build_graph
from postgraph.session import materialize
from postgraph.sinks import text as K
from postgraph.sources import lines as L

#: Authors need more than three posts to count as active.
MIN_ACTIVE_POSTS = 4
#: Post count reported for an author missing from the activity table.
DEFAULT_POST_COUNT = 1


def author_activity(posts: DataFrame, min_posts: int = MIN_ACTIVE_POSTS) -> DataFrame:
    """Authors with at least ``min_posts`` counted posts: ``author, n_posts``."""
    return P.filter_active_authors(P.count_posts(posts), min_posts)


def post_counts(posts: DataFrame) -> DataFrame:
    """Counted posts per author with no threshold: ``author, n_posts, n_distinct``.

    ``posts`` is :func:`postgraph.operators.posts.parse_posts` output that kept the
    ``raw`` line (``keep=("raw",)``).
    ``n_distinct`` counts distinct raw lines.  Lines are grouped per author by their
    SHA-256 digest (32 bytes shuffled instead of the whole line; a collision is not a
    practical concern), first per (author, digest) so repeated deliveries combine
    map-side, then per author, which needs no distinct aggregate.
    """
    counted = P.counted_posts(posts).select("author", F.unhex(F.sha2(F.col("raw"), 256)).alias("_d"))
    per_line = counted.groupBy("author", "_d").agg(F.count(F.lit(1)).alias("_n"))
    return per_line.groupBy("author").agg(
        F.sum("_n").cast("bigint").alias("n_posts"), F.count(F.lit(1)).alias("n_distinct")
    )


def author_features(
    topics: DataFrame,
    authors: DataFrame,
    words: DataFrame,
    activity: DataFrame,
    default_count: int = DEFAULT_POST_COUNT,
) -> DataFrame:
    """One row per topic row: ``line_id, author, n_posts, topics``.

    ``topics`` comes from :func:`postgraph.sources.lines.parse_topic_lines`, the lists
    have ``pos, name`` and ``activity`` has ``author, n_posts``.  An id outside the author
    range ``W..W+U-1`` fails the job.
    """
    named = J.decode_authors(topics, authors, words, on_missing="error")
    features = J.attach_post_counts(named.select("line_id", "author", "topics"), activity, default=default_count)
    return features.select("line_id", "author", "n_posts", "topics")


def account_features(features: DataFrame, accounts: DataFrame) -> DataFrame:
    """Feature rows re-keyed by account id: ``line_id, account_id, n_posts, topics``.

    ``accounts`` comes from :func:`postgraph.sources.lines.parse_account_lines`; the
    latest line of a handle wins, and authors without an equal handle are dropped.
    """
    out = J.rekey_by_account(features, L.account_map(accounts))
    return out.select("line_id", "account_id", "n_posts", "topics")


def run_author_activity(lines: DataFrame, out_path: str, mode: str = "errorifexists") -> None:
    """Write ``author⇥count`` lines of the active authors."""
    K.write_post_counts(author_activity(P.parse_posts(lines)), out_path, mode)


def run_author_features(topic_lines, authors, words, lines, out_path: str, mode: str = "errorifexists") -> dict:
    """Write ``author⇥count⇥⇥t0⇥t1…`` lines; return rows loaded and written."""
    loaded, written = Observation("loaded"), Observation("written")
    topics = L.parse_topic_lines(topic_lines).observe(loaded, F.count(F.lit(1)).alias("n"))
    activity = author_activity(P.parse_posts(lines))
    features = author_features(topics, authors, words, activity).observe(written, F.count(F.lit(1)).alias("n"))
    K.write_author_features(features, out_path, mode)
    return {"loaded": loaded.get["n"], "written": written.get["n"]}


def run_account_features(features: DataFrame, account_lines: DataFrame, out_path: str, mode: str = "errorifexists") -> dict:
    """Write ``account_id⇥⇥count⇥⇥t0⇥t1…`` lines; return rows read and written."""
    read, written = Observation("read"), Observation("written")
    source = features.observe(read, F.count(F.lit(1)).alias("n"))
    out = account_features(source, L.parse_account_lines(account_lines)).observe(written, F.count(F.lit(1)).alias("n"))
    K.write_account_features(out, out_path, mode)
    return {"read": read.get["n"], "written": written.get["n"]}


def run_account_features_from_lines(spark, feature_path: str, account_path: str, out_path: str, mode: str = "errorifexists") -> dict:
    """Author feature lines to ``account_id⇥⇥…`` lines, keeping each line's tail as written.

    The first field of a feature line is the author handle; the rest is carried opaquely,
    so any feature layout can be re-keyed.
    """
    read, written = Observation("read"), Observation("written")
    keyed = L.read_keyed_features(spark, feature_path).observe(read, F.count(F.lit(1)).alias("n"))
    accounts = L.account_map(L.read_account_ids(spark, account_path)).select(F.col("handle").alias("key"), "account_id")
    out = keyed.join(accounts, "key").observe(written, F.count(F.lit(1)).alias("n"))
    line = F.concat_ws("\t", F.col("account_id"), F.lit(""), F.col("tail"))
    out.select(line.alias("value")).write.mode(mode).text(out_path)
    return {"read": read.get["n"], "written": written.get["n"]}


def run_author_topics(encoded: DataFrame, out_path: str, mode: str = "errorifexists", **model) -> None:
    """Fit a topic model on encoded edges (``src, dst, weight``) and write one ``id⇥t0⇥t1…`` line per author id.

    ``model`` goes to :func:`postgraph.operators.topics.fit_author_topics`.
    """
    K.write_topic_rows(fit_author_topics(encoded, **model), out_path, mode)


def _named_topics(graph: DataFrame, topics: DataFrame, activity: DataFrame, accounts: DataFrame) -> DataFrame:
    """``author, account_id, n_posts, topics`` for the authors of ``graph`` that have an account."""
    named = topics.join(graph.select(F.col("src").alias("id"), "author").distinct(), "id")
    counted = J.attach_post_counts(named, activity, default=DEFAULT_POST_COUNT)
    return counted.join(L.account_map(accounts).withColumnRenamed("handle", "author"), "author").select("author", "account_id", "n_posts", "topics")


def fit_account_features(posts: DataFrame, lexicon: DataFrame, stopwords: DataFrame, accounts: DataFrame, n_topics: int = 20) -> DataFrame:
    """From posts to topic features by account id, with a topic model fitted on all of them: ``author, account_id, n_posts, topics``."""
    graph = materialize(build_graph(posts, lexicon, stopwords), "feature-graph")
    return _named_topics(graph, fit_author_topics(graph, k=n_topics), author_activity(posts), accounts)


def run_fit_account_features(spark, lines: DataFrame, lexicon: DataFrame, stopwords: DataFrame, account_lines: DataFrame, out_dir: str, n_topics: int = 20) -> dict:
    """Fit a topic model on archive lines and publish it under ``out_dir`` with all that follows from it.

    The new set holds ``normalizedEdges``, ``userfeature`` (``id⇥t0⇥t1…``), ``accounts`` (``account_id⇥⇥count⇥⇥t0⇥t1…``), the
    ``model`` and its ``words``; it becomes current in one step.  Returns how many authors the graph has and how many
    rows were written by account.
    """
    posts = P.parse_posts(lines)
    graph = materialize(build_graph(posts, lexicon, stopwords), "feature-graph")
    words = graph.select("word", "dst").distinct()
    docs = author_documents(graph)
    model = fit_topics(docs, (n_topics,))
    topics = materialize(topic_counts(model, docs), "author-topics")
    features = materialize(_named_topics(graph, topics, author_activity(posts), L.parse_account_lines(account_lines)), "account-topics")

    def write(folder: str) -> None:
        K.write_encoded_edges(graph, f"{folder}/normalizedEdges")
        K.write_topic_rows(topics, f"{folder}/userfeature")
        K.write_account_features(features, f"{folder}/accounts")
        words.write.parquet(f"{folder}/words")
        model.write.parquet(f"{folder}/model")

    publish(spark, out_dir, write)
    return {"authors": topics.count(), "written": features.count()}


def score_authors(spark, out_dir: str, edges: DataFrame) -> DataFrame:
    """``author, topics`` of new edges (``author, word, weight``) under the model that was last published, without a new fit.

    Words that the model doesn't know are left out, and so are authors with no others.
    """
    folder = current_folder(spark, out_dir)
    if folder is None:
        raise ValueError(f"no model was published under {out_dir}")
    model = spark.read.parquet(f"{folder}/model")
    known = edges.join(spark.read.parquet(f"{folder}/words"), "word").select(F.col("author").alias("src"), "dst", "weight")
    return topic_counts(model, author_documents(known)).withColumnRenamed("id", "author")
