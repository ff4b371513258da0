"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postgraph.session import materialize

#: White space that separates words, as a pattern and as characters.
SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it.

    Inside a higher-order function a plain expression is computed again for every element;
    the variable of a one-element ``transform`` is not.
    """
    return F.get(F.transform(F.array(value), body), 0)


def words_of(text: Column) -> Column:
    """The words of ``text`` as an array; empty for null and blank texts."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def total(values: Column, kind: str = "bigint") -> Column:
    """The sum of an array's elements; 0 for an empty array."""
    return F.aggregate(values, F.lit(0).cast(kind), lambda a, x: a + x)


def shared_ids(docs: DataFrame, doc_id: str, text: str) -> DataFrame | None:
    """``id, same`` for every id that stands on several rows, with whether their texts are equal; None if there is none."""
    digest = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    groups = docs.where(F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("id")).agg(F.count(F.lit(1)).alias("n"), (F.min(digest) == F.max(digest)).alias("same"))
    found = materialize(groups.where("n > 1").select("id", "same"), "shared-ids")
    return None if found.isEmpty() else found


def _own_names(docs: DataFrame, needed: dict[str, str]) -> dict[str, str]:
    known = {column: name for name, column in needed.items()}
    return {c: known.get(c, f"row{i}") for i, c in enumerate(docs.columns)}


def renamed(docs: DataFrame, **needed: str) -> DataFrame:
    """``docs`` with the ``needed`` columns under the names given and neutral names for all others.

    Work done on this table can name its columns freely, whatever the caller's are called;
    :func:`restored` with the same arguments gives them their names back.
    """
    return docs.select(*[F.col(f"`{c}`").alias(name) for c, name in _own_names(docs, needed).items()])


def restored(rows: DataFrame, docs: DataFrame, *added: str, **needed: str) -> DataFrame:
    """``rows`` with the columns of ``docs`` under their own names, and the ``added`` ones, which replace columns of the same name."""
    return rows.select(*[F.col(name).alias(c) for c, name in _own_names(docs, needed).items() if c not in added], *added)
