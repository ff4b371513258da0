"""Keeping the follower-graph id file up to date with the accounts that post under each handle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgraph.functions.columns import parse_created_at
from postgraph.operators.json_fields import extract_typed
from postgraph.plans.archive_jobs import publish
from postgraph.session import materialize
from postgraph.sinks.text import write_names
from postgraph.sources.lines import account_map


def shown_accounts(post_lines: DataFrame) -> DataFrame:
    """``handle, shown_id``: the account that posted last under each handle, by creation time, then by line."""
    fields = {"name": ("$.user.screen_name", "string"), "id": ("$.user.id", "bigint"), "created_at": ("$.created_at", "string")}
    posts = extract_typed(post_lines, fields).withColumn("created", parse_created_at(F.col("created_at")))
    posts = posts.where("name is not null and id is not null and created is not null")
    return posts.groupBy(F.concat(F.lit("@"), "name").alias("handle")).agg(F.max_by("id", F.struct("created", "line_id")).alias("shown_id"))


def refresh_account_ids(accounts: DataFrame, post_lines: DataFrame) -> DataFrame:
    """``handle, old_id, account_id, change`` for every handle of the id file or the archive.

    ``accounts`` has ``line_id, account_id, handle``.  ``change`` is ``unseen`` (no post shows an account), ``same``,
    ``new`` or ``changed``; the first two keep the id as the file writes it, leading zeros included.  Handles that a line of the
    file can't hold, with an empty name, a space or a line break, are left out.
    """
    old = account_map(accounts).select("handle", F.col("account_id").alias("old_id"))
    both = old.join(shown_accounts(post_lines), "handle", "full_outer").where((F.col("handle") != "@") & ~F.col("handle").rlike(r"[ \r\n]"))
    shown = F.col("shown_id").cast("string")
    same = F.col("old_id").rlike(r"\A[0-9]+\z") & (F.regexp_replace("old_id", r"\A0+(?=[0-9])", "") == shown)
    change = F.when(shown.isNull(), "unseen").when(F.col("old_id").isNull(), "new").when(same, "same").otherwise("changed")
    both = both.withColumn("change", change)
    return both.select("handle", "old_id", F.when(F.col("change").isin("unseen", "same"), F.col("old_id")).otherwise(shown).alias("account_id"), "change")


def run_refresh_account_ids(spark: SparkSession, accounts: DataFrame, post_lines: DataFrame, out_dir: str) -> dict[str, int]:
    """Publish the new id file under ``out_dir`` as ``accounts`` (``id name`` lines) with the ``changes``; count handles by change.

    Both become current together (see :func:`postgraph.plans.archive_jobs.current_folder`).
    """
    rows = materialize(refresh_account_ids(accounts, post_lines), "account-ids")

    def write(folder: str) -> None:
        write_names(rows.select(F.concat_ws(" ", "account_id", F.substr("handle", F.lit(2))).alias("line")), f"{folder}/accounts", "line")
        rows.write.parquet(f"{folder}/changes")

    publish(spark, out_dir, write)
    return {r.change: r["count"] for r in rows.groupBy("change").count().collect()}
