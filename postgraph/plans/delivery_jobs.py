"""Edge weights kept per archive file, so that one delivery can be added, replaced or removed.

Each writing of an archive has a folder of its own, ``archive=<name>/version=<run>``.  A small record
names the version that counts; archives without one are gone.  So writing or removing one archive
touches no file of another, a repeated run replaces its own edges, and a run that was stopped
leaves what was there.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgraph.operators import posts as P
from postgraph.operators import text as X

SCHEMA = "author string, word string, weight bigint, archive string, version string"
RECORD = "archive string, seq bigint, version string"


def edges_by_archive(lines: DataFrame, lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """``archive, author, word, weight`` of archive lines (``line_id, archive, raw``)."""
    posts = P.parse_posts(lines.select("line_id", "archive", "raw"), keep=("archive",))
    terms = X.content_terms(P.graph_posts(posts), lexicon, stopwords, carry=("archive",))
    return terms.groupBy("archive", "author", F.col("term").alias("word")).agg(F.count(F.lit(1)).alias("weight"))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _commit(spark: SparkSession, table_dir: str, archives: list[str], version: str | None) -> None:
    """Make ``version`` count for ``archives``; None removes them."""
    last = _read(spark, f"{table_dir}/commits", RECORD).agg(F.max("seq")).first()[0]
    rows = [(a, (last or 0) + 1, version) for a in archives]
    spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").parquet(f"{table_dir}/commits")


def put_archives(spark: SparkSession, lines: DataFrame, lexicon: DataFrame, stopwords: DataFrame, table_dir: str) -> list[str]:
    """Add or replace the edges of every archive in ``lines``, which hold these archives whole; return their names.

    An archive whose lines have no kept terms any more loses its old edges.
    """
    version = uuid.uuid4().hex[:12]
    archives = sorted(r.archive for r in lines.select("archive").distinct().collect())
    edges = edges_by_archive(lines, lexicon, stopwords).withColumn("version", F.lit(version))
    edges.write.mode("append").partitionBy("archive", "version").parquet(f"{table_dir}/data")
    _commit(spark, table_dir, archives, version)
    return archives


def remove_archive(spark: SparkSession, table_dir: str, archive: str) -> None:
    """Take one archive's edges out of the table."""
    _commit(spark, table_dir, [archive], None)


def read_edges_by_archive(spark: SparkSession, table_dir: str) -> DataFrame:
    """``archive, author, word, weight`` of all archives that the table holds."""
    latest = _read(spark, f"{table_dir}/commits", RECORD).groupBy("archive").agg(F.max(F.struct("seq", "version")).alias("last"))
    counted = latest.select("archive", F.col("last.version").alias("version")).where("version is not null")
    # One small row an archive file; the join prunes the folders of other versions.
    edges = _read(spark, f"{table_dir}/data", SCHEMA).join(counted, ["archive", "version"])
    return edges.select("archive", "author", "word", "weight")
