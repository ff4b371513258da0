"""Tab-separated text sinks.

``write.text`` is used instead of the CSV writer, which would quote or trim fields.
``concat_ws`` skips NULLs, which would shift fields, so rows with a NULL in a written
column fail the job instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postgraph.functions.columns import fail_when


def _write(df: DataFrame, line: Column, required: list[str], path: str, mode: str) -> None:
    null = F.lit(False)
    for c in required:
        null = null | F.col(c).isNull()
    out = df.where(fail_when(null, "cannot write a NULL field")).select(line.alias("value"))
    out.write.mode(mode).text(path)


def write_edges(edges: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``author⇥word⇥weight`` lines."""
    _write(edges, F.concat_ws("\t", "author", "word", F.col("weight").cast("string")), ["author", "word", "weight"], path, mode)


def write_vertex_list(vertices: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One name per line in id order (a range-partitioned sort keeps file order = id order)."""
    ordered = vertices.orderBy("id")
    _write(ordered, F.col("name"), ["name"], path, mode)


def write_encoded_edges(edges: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``src⇥dst⇥weight`` lines."""
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in ("src", "dst", "weight")])
    _write(edges, line, ["src", "dst", "weight"], path, mode)


def write_post_counts(counts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``author⇥count`` lines."""
    _write(counts, F.concat_ws("\t", "author", F.col("n_posts").cast("string")), ["author", "n_posts"], path, mode)


def author_feature_line(key: Column, n_posts: Column, topics: Column) -> Column:
    """``key⇥count⇥⇥t0⇥t1…``: an empty field separates the count from the vector."""
    return F.concat_ws("\t", key, n_posts.cast("string"), F.lit(""), F.transform(topics, lambda t: t.cast("string")))


def write_author_features(features: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``author⇥count⇥⇥t0⇥t1…`` lines."""
    _write(features, author_feature_line(F.col("author"), F.col("n_posts"), F.col("topics")), ["author", "n_posts", "topics"], path, mode)


def write_account_features(features: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``account_id⇥⇥count⇥⇥t0⇥t1…`` lines: the account id, an empty field, then the author feature tail."""
    line = F.concat_ws("\t", F.col("account_id"), F.lit(""), F.col("n_posts").cast("string"), F.lit(""),
                       F.transform(F.col("topics"), lambda t: t.cast("string")))
    _write(features, line, ["account_id", "n_posts", "topics"], path, mode)


def write_topic_rows(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``id⇥t0⇥t1…`` lines, the layout a topic model writes."""
    line = F.concat_ws("\t", F.col("id").cast("string"), F.transform(F.col("topics"), lambda t: t.cast("string")))
    _write(rows, line, ["id", "topics"], path, mode)


def write_names(names: DataFrame, path: str, col: str = "name", order_by: str | None = None, mode: str = "errorifexists") -> None:
    """One value per line, optionally in ``order_by`` order."""
    df = names.orderBy(order_by) if order_by else names
    _write(df, F.col(col), [col], path, mode)
