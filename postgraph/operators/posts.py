"""Reading archive lines into typed posts.

A line is readable when it holds one JSON object.  Only two fields are read, so the JSON
parser converts nothing else: ``text`` and ``user.screen_name``.  A value that is not a
string is kept as its JSON text (``42`` gives ``"42"``; a fraction loses trailing zeros,
``1.10`` gives ``1.1``), and a repeated key keeps its last value that has the expected shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postgraph.functions.columns import author_handle, with_once

REASON_UNPARSABLE = "unparsable"
REASON_NO_AUTHOR = "no_author"
REASON_NO_TEXT = "no_text"

#: Reasons for which each family of jobs sets a line aside.
GRAPH_REJECTS = (REASON_UNPARSABLE, REASON_NO_AUTHOR, REASON_NO_TEXT)
COUNTING_REJECTS = (REASON_UNPARSABLE, REASON_NO_AUTHOR)

_CORRUPT = "_corrupt_record"

# Strict, standard JSON: no single quotes, no NaN, no leading zeros or control characters.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
}

POST_SCHEMA = T.StructType([
    T.StructField("user", T.StructType([T.StructField("screen_name", T.StringType())])),
    T.StructField("text", T.StringType()),
    T.StructField(_CORRUPT, T.StringType()),
])


def object_text(raw: Column) -> Column:
    """``raw`` when it may be a single JSON object, else NULL.

    The JSON reader stops at the end of the first object, so it would take a line with
    other text behind the object for a good one.  Such a line either doesn't end as an object
    does, or has an object that follows another without a comma, outside of strings.  Few lines
    hold a brace and a space or brace behind it, so only these are searched by pattern.
    """
    ends = F.rtrim(raw, F.lit(" \t\r\n")).endswith("}")
    suspect = F.contains(raw, F.lit("}{")) | F.contains(raw, F.lit("} ")) | F.contains(raw, F.lit("}\t"))
    without_strings = F.regexp_replace(raw, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "")
    return F.when(ends & F.when(suspect, ~F.rlike(without_strings, F.lit(r"\}[ \t]*\{"))).otherwise(True), raw)


def readable(parsed: Column) -> Column:
    """True when a ``from_json`` result under a schema with a corrupt-record field is an object.

    The reader also reports a line as corrupt when just one field has another shape than the
    schema says; it still fills the others.  So reported lines, which are few, are parsed once more
    without expecting any shape.
    """
    again = F.from_json(parsed[_CORRUPT], f"text string, {_CORRUPT} string", JSON_OPTIONS)
    return parsed.isNotNull() & again[_CORRUPT].isNull()


def parse_posts(lines: DataFrame, raw_col: str = "raw", key_col: str = "line_id", keep: tuple = (), fields: tuple = (), typed: tuple = ()) -> DataFrame:
    """One row per line: ``line_id, author, text, reason``.

    ``reason`` is ``unparsable`` for a line that is not one JSON object, else
    ``no_author`` when ``user.screen_name`` is missing or null, else ``no_text`` when
    ``text`` is missing or null, else NULL.  ``author`` and ``text`` are filled whenever
    the line is readable and the value exists.  Columns named in ``keep`` are carried
    through unchanged.  ``fields`` names further top-level fields to read in the same pass,
    each as text like ``text``; those in ``typed`` keep their JSON type, as VARIANT.
    """
    more = [*(T.StructField(f, T.StringType()) for f in fields), *(T.StructField(f, T.VariantType()) for f in typed)]
    schema = T.StructType([*more, *POST_SCHEMA.fields])
    post = F.from_json(object_text(F.col(raw_col)), schema, JSON_OPTIONS)
    carried = [c for c in keep if c != raw_col]
    parsed = with_once(lines.select(F.col(key_col).alias("line_id"), *carried, raw_col), post, "p")
    parsed = with_once(parsed, readable(F.col("p")), "_ok")
    ok = F.col("_ok")
    name = F.when(ok, F.col("p.user.screen_name"))
    text = F.when(ok, F.col("p.text"))
    out = parsed.select(
        "line_id",
        *keep,
        author_handle(name).alias("author"),
        text.alias("text"),
        "_ok",
        *[F.when(ok, F.col("p")[f]).alias(f) for f in (*fields, *typed)],
    )
    reason = (
        F.when(~F.col("_ok"), F.lit(REASON_UNPARSABLE))
        .when(F.col("author").isNull(), F.lit(REASON_NO_AUTHOR))
        .when(F.col("text").isNull(), F.lit(REASON_NO_TEXT))
    )
    return out.select("line_id", *keep, "author", "text", reason.alias("reason"), *fields, *typed)


def graph_posts(posts: DataFrame) -> DataFrame:
    """Posts usable by graph jobs: both author and text present."""
    return posts.where(F.col("reason").isNull())


def counted_posts(posts: DataFrame) -> DataFrame:
    """Posts usable by counting jobs: the author is present, text is not needed."""
    return posts.where(F.col("author").isNotNull())


def rejects(posts: DataFrame) -> DataFrame:
    """The quarantine: lines set aside by some job, with their reason and, where ``posts`` has it, the raw line."""
    return posts.where(F.col("reason").isNotNull()).select("line_id", "reason", *[c for c in posts.columns if c == "raw"])


def reject_summary(posts: DataFrame) -> DataFrame:
    """Lines per reason, and how many of them graph and counting jobs reject."""
    counts = posts.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("n_lines"))
    return counts.select(
        "reason",
        "n_lines",
        F.when(F.col("reason").isin(*GRAPH_REJECTS), F.col("n_lines")).otherwise(F.lit(0)).cast("bigint").alias("graph_rejects"),
        F.when(F.col("reason").isin(*COUNTING_REJECTS), F.col("n_lines")).otherwise(F.lit(0)).cast("bigint").alias("counting_rejects"),
    )


def count_posts(posts: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Counted posts per author: ``author, n_posts``; repeated lines count again."""
    return counted_posts(posts).groupBy("author").agg(F.count(F.lit(1)).alias("n_posts"))


def filter_active_authors(counts: DataFrame, min_posts: int = 4) -> DataFrame:
    """Keep authors with at least ``min_posts`` posts (by default: more than three)."""
    return counts.where(F.col("n_posts") >= min_posts)
