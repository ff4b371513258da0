"""Jobs that build, clean and encode author-word graphs.

Each job has a DataFrame form, which returns its main result lazily so it can be
composed, and a ``run_*`` form that also writes the line files a topic model and the
other jobs exchange.  Where a result feeds several outputs it is written once to the
session's shared folder and read back (:func:`postgraph.session.materialize`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from postgraph.operators import graph as G
from postgraph.operators import ids as I
from postgraph.operators import joins as J
from postgraph.operators import posts as P
from postgraph.operators import text as X
from postgraph.sinks import text as K
from postgraph.session import materialize
from postgraph.sources import lines as L


def author_word_edges(posts: DataFrame, lexicon: DataFrame, stopwords: DataFrame, tags=X.CONTENT_TAGS) -> DataFrame:
    """Kept-term occurrences per author and word over all readable posts: ``author, word, weight``."""
    terms = X.content_terms(P.graph_posts(posts), lexicon, stopwords, tags=tags)
    return G.aggregate_edges(terms)


def build_graph(posts: DataFrame, lexicon: DataFrame, stopwords: DataFrame, tags=X.CONTENT_TAGS, hint: str | None = None) -> DataFrame:
    """The weighted author-word graph with dense ids: ``author, word, weight, src, dst``.

    The edges and the dictionary are each computed once into the shared folder: both
    feed several branches (vertex lists, bucket offsets, two id lookups) that would
    otherwise each tokenize the archive again.
    """
    edges = materialize(author_word_edges(posts, lexicon, stopwords, tags))
    dictionary = materialize(I.vertex_dictionary(G.vertices(edges)))
    encoded = J.encode_edges(edges, dictionary, on_missing="error", hint=hint)
    return encoded.select("author", "word", "weight", "src", "dst")


def build_graph_shuffled(posts: DataFrame, lexicon: DataFrame, stopwords: DataFrame, tags=X.CONTENT_TAGS) -> DataFrame:
    """As :func:`build_graph`, turning names into ids by shuffle joins only."""
    return build_graph(posts, lexicon, stopwords, tags, hint="merge")


def run_build_graph(
    lines: DataFrame,
    lexicon: DataFrame,
    stopwords: DataFrame,
    out_dir: str,
    tags=X.CONTENT_TAGS,
    hint: str | None = None,
    mode: str = "errorifexists",
) -> dict:
    """Archive lines (``line_id, raw``) to the graph files under ``out_dir``.

    Writes ``rejects`` (Parquet: line_id, reason, raw), ``edges`` (author⇥word⇥weight),
    ``vidmap/users`` and ``vidmap/words`` (names in id order) and ``normalizedEdges``
    (src⇥dst⇥weight).  Returns the graph statistics.
    """
    posts = P.parse_posts(lines, keep=("raw",))
    P.rejects(posts).write.mode(mode).parquet(os.path.join(out_dir, "rejects"))
    edges = materialize(author_word_edges(posts, lexicon, stopwords, tags))
    K.write_edges(edges, os.path.join(out_dir, "edges"), mode)
    dictionary = materialize(I.vertex_dictionary(G.vertices(edges)))
    K.write_vertex_list(dictionary.where(F.col("kind") == G.AUTHOR), os.path.join(out_dir, "vidmap", "users"), mode)
    K.write_vertex_list(dictionary.where(F.col("kind") == G.WORD), os.path.join(out_dir, "vidmap", "words"), mode)
    encoded = J.encode_edges(edges, dictionary, on_missing="error", hint=hint)
    K.write_encoded_edges(encoded, os.path.join(out_dir, "normalizedEdges"), mode)
    return G.graph_stats(edges).first().asDict()


def run_parse_posts(lines: DataFrame, out_dir: str, mode: str = "errorifexists") -> dict:
    """Write archive lines (``line_id, raw``) as one typed table and return how many were accepted and rejected.

    The Parquet table has the partition column ``status``.  ``accepted`` holds the posts
    (``line_id, author, text``), ``rejected`` also the ``reason`` and the ``raw`` line.  Both
    are written in one pass over the archive.
    """
    bad = F.col("reason").isNotNull()
    posts = P.parse_posts(lines, keep=("raw",)).select(
        "line_id", "author", "text", "reason", F.when(bad, F.col("raw")).alias("raw"),
        F.when(bad, F.lit("rejected")).otherwise(F.lit("accepted")).alias("status"),
    )
    seen = Observation("posts")
    counted = posts.observe(seen, F.count_if(~bad).alias("accepted"), F.count_if(bad).alias("rejected"))
    counted.write.mode(mode).partitionBy("status").parquet(out_dir)
    return seen.get


def refilter_graph(edge_lines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Kept lines of a saved edge file under the current term filter: ``line_id, author, word, weight``."""
    return G.filter_edges(L.good_edges(L.parse_edge_lines(edge_lines)), stopwords).select("line_id", "author", "word", "weight")


def run_refilter_graph(edge_lines: DataFrame, stopwords: DataFrame, out_dir: str, mode: str = "errorifexists") -> dict:
    """Write ``rejects``, ``new_edges`` and rebuilt ``vidmap/users`` and ``vidmap/words``; return statistics."""
    parsed = L.parse_edge_lines(edge_lines)
    parsed.where(F.col("reason").isNotNull()).select("line_id", "reason").write.mode(mode).parquet(os.path.join(out_dir, "rejects"))
    kept = materialize(G.filter_edges(L.good_edges(parsed), stopwords))
    K.write_edges(kept, os.path.join(out_dir, "new_edges"), mode)
    names = G.vertices(kept)
    K.write_names(names.where(F.col("kind") == G.AUTHOR), os.path.join(out_dir, "vidmap", "users"), mode=mode)
    K.write_names(names.where(F.col("kind") == G.WORD), os.path.join(out_dir, "vidmap", "words"), mode=mode)
    return G.graph_stats(kept).first().asDict()


def encode_saved_graph(edge_lines: DataFrame, authors: DataFrame, words: DataFrame) -> DataFrame:
    """Encode saved edges with the saved lists in their own order: ``line_id, src, dst, weight``.

    Zero weights are dropped; an unlisted author or word fails the job.
    """
    edges = G.drop_zero_edges(L.good_edges(L.parse_edge_lines(edge_lines)))
    encoded = J.encode_edges(edges, I.list_dictionary(authors, words), on_missing="error")
    return encoded.select("line_id", "src", "dst", "weight")


def run_encode_saved_graph(edge_lines: DataFrame, authors: DataFrame, words: DataFrame, out_dir: str, mode: str = "errorifexists") -> dict:
    """Write ``rejects`` and ``normalizedEdges``; nothing is written when a name is unlisted."""
    parsed = L.parse_edge_lines(edge_lines)
    encoded = J.encode_edges(G.drop_zero_edges(L.good_edges(parsed)), I.list_dictionary(authors, words), on_missing="error")
    encoded = materialize(encoded.select("line_id", "src", "dst", "weight"))
    parsed.where(F.col("reason").isNotNull()).select("line_id", "reason").write.mode(mode).parquet(os.path.join(out_dir, "rejects"))
    K.write_encoded_edges(encoded, os.path.join(out_dir, "normalizedEdges"), mode)
    return {"n_authors": authors.count(), "n_words": words.count()}


def run_encode_with_lists(edges: DataFrame, authors: DataFrame, words: DataFrame, out_dir: str, mode: str = "errorifexists") -> dict:
    """Write ``edges`` (``author, word, weight``) in the id space of saved lists as ``normalizedEdges``.

    Edges with an unlisted author or word are left out; returns how many were kept and dropped.
    """
    edges, kept = materialize(edges), Observation("kept")
    encoded = J.encode_edges(edges, I.list_dictionary(authors, words), on_missing="drop").observe(kept, F.count(F.lit(1)).alias("n"))
    K.write_encoded_edges(encoded, os.path.join(out_dir, "normalizedEdges"), mode)
    return {"kept": kept.get["n"], "dropped": edges.count() - kept.get["n"]}


def merge_saved_edges(edge_lines: DataFrame) -> DataFrame:
    """One summed weight per author and word of saved edge lines; zero weights are left out."""
    return G.sum_edges(G.drop_zero_edges(L.good_edges(L.parse_edge_lines(edge_lines))))


def run_merge_saved_edges(edge_lines: DataFrame, out_dir: str, mode: str = "errorifexists") -> dict:
    """Write the merged edges as ``edges`` and return their number."""
    merged = Observation("merged")
    K.write_edges(merge_saved_edges(edge_lines).observe(merged, F.count(F.lit(1)).alias("n_edges")), os.path.join(out_dir, "edges"), mode)
    return merged.get


def filter_vocabulary(words: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Word-list rows that are terms and not stop words, repeats kept: ``pos, name``."""
    kept = words.where(F.coalesce(F.col("name").rlike(r"\A[a-z]{3,}\z"), F.lit(False)))
    return X.drop_stopwords(kept, stopwords, col="name").select("pos", "name")


def run_filter_vocabulary(words: DataFrame, stopwords: DataFrame, out_path: str, mode: str = "errorifexists") -> dict:
    """Write the kept words one per line in list order; return the counts before and after.

    The kept rows are counted while they are written (an observation above the sort, so
    the sort's sampling pass does not count them again).
    """
    after = Observation("after")
    kept = filter_vocabulary(words, stopwords).orderBy("pos").observe(after, F.count(F.lit(1)).alias("n"))
    K.write_names(kept, out_path, mode=mode)
    return {"before": words.count(), "after": after.get["n"]}
