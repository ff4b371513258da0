"""Joins between edges, dictionaries, features, counts and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postgraph.functions.columns import fail_when
from postgraph.operators.graph import AUTHOR, WORD

ON_MISSING = ("error", "drop")


def _ids(dictionary: DataFrame, kind: str, name_col: str, id_col: str, hint: str | None) -> DataFrame:
    ids = dictionary.where(F.col("kind") == kind).select(F.col("name").alias(name_col), F.col("id").alias(id_col))
    return ids.hint(hint) if hint else ids


def encode_edges(edges: DataFrame, dictionary: DataFrame, on_missing: str = "error", hint: str | None = None) -> DataFrame:
    """Add ``src`` (author id) and ``dst`` (word id) from a ``kind, name, id`` dictionary.

    The dictionary must hold one row per ``(kind, name)``.  With ``on_missing='error'``
    an unknown name fails the job; with ``'drop'`` the edge is dropped.  ``hint`` may
    force a join strategy (``'broadcast'`` or ``'merge'``); by default Catalyst and
    adaptive execution choose from the actual sizes.
    """
    if on_missing not in ON_MISSING:
        raise ValueError(f"on_missing must be one of {ON_MISSING}")
    how = "left" if on_missing == "error" else "inner"
    out = edges.join(_ids(dictionary, AUTHOR, "author", "src", hint), "author", how)
    out = out.join(_ids(dictionary, WORD, "word", "dst", hint), "word", how)
    if on_missing == "error":
        out = out.where(fail_when(F.col("src").isNull() | F.col("dst").isNull(), "edge endpoint missing from the dictionary"))
        # Ids made by a generator: later filters on them can't reach below the check, where
        # they would drop the unknown names before it sees them.
        return out.select(*edges.columns, F.inline(F.array(F.struct("src", "dst"))))
    return out.select(*edges.columns, "src", "dst")


def translate_edges(edges: DataFrame, src_ids: DataFrame, dst_ids: DataFrame) -> DataFrame:
    """Translate both ends by inner joins, carrying every other column.

    ``src_ids`` has ``author, src`` and ``dst_ids`` has ``word, dst``; an unknown name
    drops the edge and a name with several ids repeats it once per id.
    """
    return edges.join(src_ids, "author").join(dst_ids, "word")


def translate_pairs(pairs: DataFrame, src_ids: DataFrame, dst_ids: DataFrame) -> DataFrame:
    """As :func:`translate_edges` for unweighted pairs: ``src, dst``; repeated pairs stay."""
    return translate_edges(pairs.select("author", "word"), src_ids, dst_ids).select("src", "dst")


def decode_authors(rows: DataFrame, authors: DataFrame, words: DataFrame, on_missing: str = "error") -> DataFrame:
    """Add ``author``: the author-list name of each row's vertex ``id``.

    Author ids are ``W + pos`` where ``W`` is the word-list length.  With
    ``on_missing='error'`` an id that is a word id or out of range fails the job; with
    ``'drop'`` such rows are dropped.  The join sorts both sides: a name list is many times larger in memory
    than its compressed file, by which the planner might send it through the driver.
    """
    if on_missing not in ON_MISSING:
        raise ValueError(f"on_missing must be one of {ON_MISSING}")
    n_words = words.agg(F.count(F.lit(1))).scalar()
    n_authors = authors.agg(F.count(F.lit(1))).scalar()
    outside = (F.col("id") < n_words) | (F.col("id") >= n_words + n_authors)
    if on_missing == "error":
        ranged = rows.where(fail_when(outside, "vertex id is not an author id"))
    else:
        ranged = rows.where(~outside)
    keyed = ranged.withColumn("_pos", F.col("id") - n_words)
    names = authors.select(F.col("pos").alias("_pos"), F.col("name").alias("author")).hint("merge")
    named = keyed.join(names, "_pos", "left" if on_missing == "error" else "inner")
    if on_missing == "error":
        named = named.where(fail_when(F.col("author").isNull(), "vertex id has no author list line"))
    return named.drop("_pos")


def attach_post_counts(features: DataFrame, counts: DataFrame, default: int = 1) -> DataFrame:
    """Left join post counts by author; an author without a count gets ``default``."""
    joined = features.join(counts.select("author", F.col("n_posts").alias("_n")), "author", "left")
    return joined.withColumn("n_posts", F.coalesce(F.col("_n"), F.lit(default)).cast("bigint")).drop("_n")


def keep_known_accounts(features: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep rows whose author equals an account handle exactly (case-sensitive)."""
    return features.join(accounts.select(F.col("handle").alias("author")).distinct(), "author", "left_semi")


def rekey_by_account(features: DataFrame, account_map: DataFrame) -> DataFrame:
    """Replace ``author`` with the account id of the equal handle; rows without one are dropped.

    ``account_map`` must hold one row per handle (see ``sources.lines.account_map``).
    """
    ids = account_map.select(F.col("handle").alias("author"), "account_id")
    return features.join(ids, "author", "inner").drop("author")
