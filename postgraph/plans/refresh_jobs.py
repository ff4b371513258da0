"""The regular refresh of a saved graph: archive and saved edges in, one consistent set of files out.

A refresh has several outputs that only make sense together: an encoded edge means nothing beside
another run's word list.  They are written into one fresh folder, which becomes current at the
end in a single step (:func:`postgraph.plans.archive_jobs.publish`).  Readers see the old set or
the new one, and a run that was stopped leaves the old set current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgraph.functions.columns import is_term
from postgraph.operators import graph as G
from postgraph.operators import ids as I
from postgraph.operators import joins as J
from postgraph.operators import posts as P
from postgraph.operators.text import drop_stopwords
from postgraph.plans.archive_jobs import current_folder, deduplicate_archive, publish, upsert_edges
from postgraph.plans.graph_jobs import author_word_edges, merge_saved_edges
from postgraph.session import materialize
from postgraph.sinks import text as K
from postgraph.sources import lines as L


def refreshed_edges(edge_lines: DataFrame, post_lines: DataFrame, lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """``author, word, weight``: saved edges plus those of the archive, each post counted once, under the current term filter."""
    posts = P.parse_posts(deduplicate_archive(post_lines).select("line_id", "raw"))
    merged = upsert_edges(merge_saved_edges(edge_lines), author_word_edges(posts, lexicon, stopwords)).select("author", "word", "weight")
    kept = merged.where((F.col("weight") > 0) & F.col("author").startswith("@") & is_term(F.col("word")))
    return drop_stopwords(kept, stopwords, col="word")


def encoded(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``edges`` with dense ids ``src, dst``, and the dictionary of these ids; both read ``edges`` once."""
    edges = materialize(edges, "graph-edges")
    dictionary = materialize(I.vertex_dictionary(G.vertices(edges)), "graph-names")
    return J.encode_edges(edges, dictionary).select("author", "word", "weight", "src", "dst"), dictionary


def refresh_graph(edge_lines: DataFrame, post_lines: DataFrame, lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """The refreshed graph with new dense ids: ``author, word, weight, src, dst``."""
    return encoded(refreshed_edges(edge_lines, post_lines, lexicon, stopwords))[0]


def write_graph(edges: DataFrame, dictionary: DataFrame, folder: str) -> None:
    """Encoded edges and their names as ``edges``, ``vidmap/users``, ``vidmap/words`` and ``normalizedEdges``."""
    K.write_edges(edges, f"{folder}/edges")
    for kind, name in ((G.AUTHOR, "users"), (G.WORD, "words")):
        K.write_vertex_list(dictionary.where(F.col("kind") == kind), f"{folder}/vidmap/{name}")
    K.write_encoded_edges(edges, f"{folder}/normalizedEdges")


def run_refresh_graph(spark: SparkSession, edge_lines: DataFrame, post_lines: DataFrame, lexicon: DataFrame, stopwords: DataFrame, out_dir: str) -> dict:
    """Refresh the graph under ``out_dir`` and return its statistics.

    The new set holds the files of :func:`write_graph`, ``rejects`` (archive lines with the reason) and
    ``rejected_edges`` (saved lines that aren't edges).  :func:`graph_folder` gives its place.  The result depends on
    the inputs only, so a second run adds nothing twice.
    """
    edges, dictionary = encoded(refreshed_edges(edge_lines, post_lines, lexicon, stopwords))
    edges = materialize(edges, "graph-encoded")

    def write(folder: str) -> None:
        P.rejects(P.parse_posts(post_lines, keep=("raw",))).write.parquet(f"{folder}/rejects")
        L.parse_edge_lines(edge_lines, keep=("line",)).where("reason is not null").select("line_id", "line", "reason").write.parquet(f"{folder}/rejected_edges")
        write_graph(edges, dictionary, folder)

    publish(spark, out_dir, write)
    return G.graph_stats(edges).first().asDict()


def graph_folder(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the current set of graph files, or None before the first refresh."""
    return current_folder(spark, out_dir)


def run_prune_graph(spark: SparkSession, edge_lines: DataFrame, out_dir: str, min_words: int = 5, min_authors: int = 5) -> dict:
    """Publish the dense core of a saved graph under ``out_dir``; return statistics before and after."""
    whole = materialize(prunable_edges(edge_lines), "prunable-edges")
    edges, dictionary = encoded(G.dense_core(whole, min_words, min_authors))
    edges = materialize(edges, "graph-encoded")
    publish(spark, out_dir, lambda folder: write_graph(edges, dictionary, folder))
    return {"before": G.graph_stats(whole).first().asDict(), "after": G.graph_stats(edges).first().asDict()}


def prunable_edges(edge_lines: DataFrame) -> DataFrame:
    """Merged saved edges of real authors with a positive weight: ``author, word, weight``."""
    merged = merge_saved_edges(edge_lines).where((F.col("weight") > 0) & F.col("author").startswith("@"))
    return merged.select("author", "word", "weight")
