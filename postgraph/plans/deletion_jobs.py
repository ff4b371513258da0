"""Removal of posts that their authors have deleted.

Delete notices arrive all the time, and rewriting the archive for each would cost far more than the
notices are worth.  So a delivery's notices are only recorded as markers, which every reader of the
archive applies (:func:`read_archive`).  Now and then :func:`compact_archive` writes the archive without
the deleted posts.  Markers stay for good: a deleted post may be delivered again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgraph.operators.json_fields import deletion_ids, post_ids
from postgraph.plans.archive_jobs import read_versioned, write_versioned

COLUMNS = ["line_id", "archive", "fetched_at", "raw"]


def deleted_posts(lines: DataFrame) -> DataFrame:
    """``post_id`` of every post that a delete notice among ``lines`` names, once each."""
    return deletion_ids(lines.select("raw")).where("deleted_id is not null").select(F.col("deleted_id").alias("post_id")).distinct()


def without_posts(lines: DataFrame, deleted: DataFrame) -> DataFrame:
    """``lines`` but for the deliveries of ``deleted`` posts; lines without a post id all stay."""
    return post_ids(lines).join(deleted, "post_id", "left_anti").select(*lines.columns)


def apply_deletions(lines: DataFrame) -> DataFrame:
    """``lines`` without the posts that any notice among them names, whichever came first."""
    return without_posts(lines, deleted_posts(lines))


def _markers(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/_deleted"


def read_markers(spark: SparkSession, table_dir: str) -> DataFrame:
    """``post_id`` of all posts that were reported as deleted so far."""
    try:
        return spark.read.schema("post_id bigint").parquet(_markers(table_dir)).distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "post_id bigint")


def mark_deletions(spark: SparkSession, lines: DataFrame, table_dir: str) -> int:
    """Record the delete notices among newly delivered ``lines``; return how many posts are newly marked.

    Marking a post again changes nothing, so a run that was stopped can simply be repeated.
    """
    new = deleted_posts(lines).join(read_markers(spark, table_dir), "post_id", "left_anti")
    known = read_markers(spark, table_dir).count()
    new.write.mode("append").parquet(_markers(table_dir))
    return read_markers(spark, table_dir).count() - known


def read_archive(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The archive in ``table_dir`` without deleted posts, or None before the first compaction."""
    current = read_versioned(spark, table_dir)
    return current if current is None else without_posts(current, read_markers(spark, table_dir))


def compact_archive(spark: SparkSession, table_dir: str, delivered: DataFrame | None = None) -> dict:
    """Write the archive, with newly ``delivered`` lines if any, without deleted posts as its new version.

    Returns ``removed``, the lines left out, and ``unmatched``, the marked posts that the archive didn't
    hold.  The version changes in one step.  Lines that the archive holds already aren't added again.
    """
    lines = read_versioned(spark, table_dir)
    if delivered is not None:
        mark_deletions(spark, delivered, table_dir)
        delivered = delivered.select(*COLUMNS)
        lines = delivered if lines is None else lines.unionByName(delivered.join(lines.select("line_id"), "line_id", "left_anti"))
    if lines is None:
        raise ValueError("there is no archive yet: pass the delivered lines")
    markers = read_markers(spark, table_dir)
    held = post_ids(lines).where("post_id is not null").groupBy("post_id").agg(F.count(F.lit(1)).alias("n"))
    found = markers.join(held, "post_id", "left").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("removed"), F.count_if(F.col("n").isNull()).alias("unmatched")).first()
    write_versioned(spark, without_posts(lines, markers), table_dir, {})
    return found.asDict()
