"""Line layouts of saved graphs, topic-model output, post counts and account ids.

Each ``parse_*`` function takes a DataFrame of lines with a key column, so the same code
serves text files (through :func:`read_lines`) and tables of lines.  Numbers are parsed
strictly: an optional ``-`` and digits, nothing else.  A malformed number fails the job,
because a silently dropped weight or id would corrupt every later step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgraph.functions.columns import fail_when, strict_int, strict_long, strip_trailing_tabs
from postgraph.operators.ids import assign_dense_ids

REASON_FIELDS = "fields"


def read_lines(spark: SparkSession, path: str, key_col: str = "line_id", value_col: str = "line") -> DataFrame:
    """Read text files into ``line_id, line`` with ``line_id`` the 0-based line position.

    Positions follow file name order and, inside a file, line order, however the files
    are split into tasks: each (file, split start) is a bucket whose lines keep their
    scan order, and buckets are numbered in file and offset order.  Blank lines are kept.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias(value_col),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    numbered = assign_dense_ids(
        raw, order_by=["_seq"], buckets=[F.col("_file"), F.col("_block")], id_col=key_col, bounded_buckets=False
    )
    return numbered.select(key_col, value_col)


def read_vertex_list(spark: SparkSession, path: str) -> DataFrame:
    """A saved vertex list: ``pos, name``, one name per line, position = line position."""
    return read_lines(spark, path, key_col="pos", value_col="name")


def _fields(line_col: str = "line"):
    return F.split(strip_trailing_tabs(F.col(line_col)), "\t", -1)


def parse_edge_lines(lines: DataFrame, line_col: str = "line", key_col: str = "line_id", keep: tuple = ()) -> DataFrame:
    """Saved edge lines ``author⇥word⇥weight`` into ``line_id, author, word, weight, reason``.

    Trailing tabs are removed before splitting.  A line without exactly three fields gets
    reason ``fields`` and NULL values; a third field that is not an integer fails the job.
    Columns named in ``keep`` are carried through unchanged.
    """
    f = lines.select(F.col(key_col).alias("line_id"), *keep, _fields(line_col).alias("_f"))
    ok = F.size("_f") == 3
    weight_text = F.when(ok, F.col("_f")[2])
    out = f.select(
        "line_id",
        *keep,
        F.when(ok, F.col("_f")[0]).alias("author"),
        F.when(ok, F.col("_f")[1]).alias("word"),
        weight_text.alias("_wt"),
        strict_long(weight_text).alias("weight"),
        F.when(~ok, F.lit(REASON_FIELDS)).alias("reason"),
    )
    out = out.where(fail_when(F.col("_wt").isNotNull() & F.col("weight").isNull(), "edge weight is not an integer"))
    return out.drop("_wt")


def good_edges(parsed: DataFrame) -> DataFrame:
    """Edge rows of :func:`parse_edge_lines` that have three fields."""
    return parsed.where(F.col("reason").isNull()).select("line_id", "author", "word", "weight")


def parse_topic_lines(lines: DataFrame, line_col: str = "line", key_col: str = "line_id") -> DataFrame:
    """Topic-model lines ``id⇥t0⇥t1…`` into ``line_id, id, topics, n_topics``.

    Every field must be an integer (the id 64-bit, topics 32-bit), else the job fails.
    Vectors may have any length, including zero.
    """
    f = lines.select(F.col(key_col).alias("line_id"), F.split(F.col(line_col), "\t", -1).alias("_f"))
    topics_text = F.slice("_f", 2, F.greatest(F.size("_f") - 1, F.lit(0)))
    out = f.select(
        "line_id",
        F.col("_f")[0].alias("_idt"),
        strict_long(F.col("_f")[0]).alias("id"),
        F.transform(topics_text, lambda t: strict_int(t)).alias("topics"),
    )
    bad = F.col("id").isNull() | F.exists("topics", lambda t: t.isNull())
    out = out.where(fail_when(bad, "topic row field is not an integer"))
    return out.select("line_id", "id", "topics", F.size("topics").alias("n_topics"))


def parse_post_count_lines(lines: DataFrame, line_col: str = "line", key_col: str = "line_id") -> DataFrame:
    """Post-count lines ``author⇥count`` into ``line_id, author, n_posts``; extra fields are ignored."""
    f = lines.select(F.col(key_col).alias("line_id"), _fields(line_col).alias("_f"))
    out = f.select("line_id", F.col("_f")[0].alias("author"), F.get(F.col("_f"), 1).alias("_nt"))
    out = out.withColumn("n_posts", strict_long(F.col("_nt")))
    out = out.where(fail_when(F.col("n_posts").isNull(), "post count line needs an integer second field"))
    return out.drop("_nt")


def parse_keyed_features(lines: DataFrame, line_col: str = "line", key_col: str = "line_id") -> DataFrame:
    """Feature lines ``key⇥…`` into ``line_id, key, tail`` (interior empty fields kept)."""
    f = lines.select(F.col(key_col).alias("line_id"), F.split(F.col(line_col), "\t", -1).alias("_f"))
    return f.select("line_id", F.col("_f")[0].alias("key"), F.slice("_f", 2, F.greatest(F.size("_f") - 1, F.lit(0))).alias("tail"))


def parse_account_lines(lines: DataFrame, line_col: str = "line", key_col: str = "line_id") -> DataFrame:
    """Account-id lines ``id name`` into ``line_id, account_id, handle``.

    Fields are split on single spaces; the handle is ``@`` plus the second field (just
    ``@`` when two spaces follow the id); further fields are ignored.  The id stays text,
    leading zeros included.  A line with one field fails the job.
    """
    f = lines.select(F.col(key_col).alias("line_id"), F.split(F.col(line_col), " ", -1).alias("_f"))
    f = f.where(fail_when(F.size("_f") < 2, "account line needs an id and a name"))
    return f.select("line_id", F.col("_f")[0].alias("account_id"), F.concat(F.lit("@"), F.col("_f")[1]).alias("handle"))


def account_map(accounts: DataFrame) -> DataFrame:
    """One account id per handle, the line with the largest ``line_id`` winning: ``handle, account_id, n_lines``."""
    return accounts.groupBy("handle").agg(
        F.max_by("account_id", "line_id").alias("account_id"), F.count(F.lit(1)).alias("n_lines")
    )


def stop_list(entries: DataFrame, col: str = "word") -> DataFrame:
    """Distinct stop-list entries exactly as written: ``word, n_lines``."""
    return entries.groupBy(F.col(col).alias("word")).agg(F.count(F.lit(1)).alias("n_lines"))


def read_stopwords(spark: SparkSession, path: str | None = None) -> DataFrame:
    """A stop list as a ``word`` table: a file read line by line, untrimmed, or Spark's lists.

    Without a path, the default is Spark's English, Spanish, Portuguese and German lists
    plus ``twitter``.
    """
    if path is not None:
        return spark.read.text(path).select(F.col("value").alias("word")).distinct()
    from pyspark.ml.feature import StopWordsRemover

    words = {"twitter"}
    for language in ("english", "spanish", "portuguese", "german"):
        words.update(StopWordsRemover.loadDefaultStopWords(language))
    return spark.createDataFrame([(w,) for w in sorted(words)], "word string")


# ---------------------------------------------------------------- path readers


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """A saved edge file: ``line_id, author, word, weight, reason`` (see :func:`parse_edge_lines`)."""
    return parse_edge_lines(read_lines(spark, path))


def read_topic_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Topic-model output: ``line_id, id, topics, n_topics`` (see :func:`parse_topic_lines`)."""
    return parse_topic_lines(read_lines(spark, path))


def read_post_counts(spark: SparkSession, path: str) -> DataFrame:
    """Post-count lines: ``line_id, author, n_posts`` (see :func:`parse_post_count_lines`)."""
    return parse_post_count_lines(read_lines(spark, path))


def read_keyed_features(spark: SparkSession, path: str) -> DataFrame:
    """Feature lines: ``line_id, key, tail`` (see :func:`parse_keyed_features`)."""
    return parse_keyed_features(read_lines(spark, path))


def read_account_ids(spark: SparkSession, path: str) -> DataFrame:
    """Account-id lines: ``line_id, account_id, handle`` (see :func:`parse_account_lines`)."""
    return parse_account_lines(read_lines(spark, path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """A post archive of JSON lines (plain or compressed text): ``line_id, raw``."""
    return read_lines(spark, path, value_col="raw")
