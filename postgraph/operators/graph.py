"""The author-word graph: edges, vertices and their statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postgraph.functions.columns import is_term
from postgraph.operators.text import drop_stopwords
from postgraph.session import materialize

AUTHOR = "author"
WORD = "word"


def vertex_kind(name: Column) -> Column:
    """``author`` for a name starting with ``@``, else ``word`` (the prefix decides, not the edge side)."""
    return F.when(name.startswith("@"), F.lit(AUTHOR)).otherwise(F.lit(WORD))


def classify_vertices(names: DataFrame, col: str = "name") -> DataFrame:
    """Add ``kind`` to a table of vertex names: ``author`` for an ``@`` prefix, else ``word``."""
    return names.withColumn("kind", vertex_kind(F.col(col)))


def distinct_vertices(names: DataFrame) -> DataFrame:
    """Remove exact duplicate names."""
    return names.distinct()


def stage_counts(frames: dict) -> DataFrame:
    """Rows of each named DataFrame, as ``stage, n_rows`` (for reporting what a filter or join kept)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows") for name, df in frames.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def aggregate_edges(terms: DataFrame) -> DataFrame:
    """Sum term occurrences per author and word: ``author, word, weight``.

    Grouping straight from term rows lets Spark combine map-side, so a prolific author
    is pre-aggregated inside each task before the shuffle.
    """
    return terms.groupBy("author", F.col("term").alias("word")).agg(F.count(F.lit(1)).alias("weight"))


def sum_edges(edges: DataFrame) -> DataFrame:
    """Merge weighted edges per author and word: ``author, word, weight, n_lines``."""
    return edges.groupBy("author", "word").agg(
        F.sum("weight").cast("bigint").alias("weight"), F.count(F.lit(1)).alias("n_lines")
    )


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Both ends of every edge, repeats kept: ``name``."""
    return edges.select(F.explode(F.array("author", "word")).alias("name"))


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct names at either end of the edges, classified by prefix: ``name, kind``."""
    names = edges.select(F.col("author").alias("name")).unionByName(edges.select(F.col("word").alias("name"))).distinct()
    return names.select("name", vertex_kind(F.col("name")).alias("kind"))


def graph_stats(edges: DataFrame) -> DataFrame:
    """One row: ``n_edges, n_endpoints, n_authors, n_words`` (zeros for an empty graph)."""
    ends = edge_endpoints(edges).withColumn("kind", vertex_kind(F.col("name")))
    return ends.agg(
        (F.count(F.lit(1)) / 2).cast("bigint").alias("n_edges"),
        F.count(F.lit(1)).cast("bigint").alias("n_endpoints"),
        F.count_distinct(F.when(F.col("kind") == AUTHOR, F.col("name"))).cast("bigint").alias("n_authors"),
        F.count_distinct(F.when(F.col("kind") == WORD, F.col("name"))).cast("bigint").alias("n_words"),
    )


def filter_edges(edges: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Keep edges whose word is a term, not a stop word, with a positive weight.

    Authors are not checked and repeated edges are not merged.
    """
    kept = edges.where(is_term(F.col("word")) & (F.col("weight") > 0))
    return drop_stopwords(kept, stopwords, col="word")


def drop_zero_edges(edges: DataFrame) -> DataFrame:
    """Keep edges with a weight other than zero; negative weights stay."""
    return edges.where(F.col("weight") != 0)


def author_degrees(edges: DataFrame) -> DataFrame:
    """Per author: ``n_words`` edges, ``total_weight`` and ``max_weight``."""
    return edges.groupBy("author").agg(
        F.count(F.lit(1)).alias("n_words"),
        F.sum("weight").cast("bigint").alias("total_weight"),
        F.max("weight").cast("bigint").alias("max_weight"),
    )


def dense_core(edges: DataFrame, min_words: int = 5, min_authors: int = 5) -> DataFrame:
    """The largest part of ``edges`` (one row per ``author, word``) where each author has ``min_words`` words and each word ``min_authors`` authors.

    Sparse names are removed round by round, as each removal can make others too sparse; the result
    doesn't depend on the order.  Every round is written out, so a lost executor costs one round.
    """
    edges = materialize(edges, "core-edges")
    left = edges.count()
    while left:
        for name, least in (("author", min_words), ("word", min_authors)):
            kept = edges.groupBy(name).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select(name)
            edges = edges.join(kept, name, "left_semi").select(*edges.columns)
        edges = materialize(edges, "core-edges")
        before, left = left, edges.count()
        if left == before:
            break
    return edges
