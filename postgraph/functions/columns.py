"""Column expressions used across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postgraph.functions.patterns import RX_TERM

#: Name given to posts whose screen name is the empty string.
EMPTY_NAME = "@EMPTYNAME"

_INT_TEXT = r"\A-?[0-9]+\z"


def with_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    The optimizer pushes filters below projections by substituting column definitions,
    which would copy an expensive expression such as ``from_json`` into the filter and
    evaluate it there again, outside generated code.  Producing the column with a
    one-element ``inline`` makes it generator output, which no filter can be pushed
    beneath.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def author_handle(name: Column) -> Column:
    """``@`` plus the screen name, case and white space kept; ``''`` becomes ``@EMPTYNAME``."""
    return F.when(name.isNull(), F.lit(None)).when(name == "", F.lit(EMPTY_NAME)).otherwise(F.concat(F.lit("@"), name))


def is_term(value: Column) -> Column:
    """True when the whole value is 3 or more ASCII lower-case letters (no case folding)."""
    return F.coalesce(value.rlike(RX_TERM), F.lit(False))


def strict_long(text: Column) -> Column:
    """Parse an optional ``-`` and digits into a 64-bit integer; anything else is NULL.

    Unlike ``CAST``, surrounding spaces, a ``+`` sign or a fraction are not accepted.
    """
    return F.when(text.rlike(_INT_TEXT), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """As :func:`strict_long`, for the 32-bit range."""
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def fail_when(condition: Column, message: str) -> Column:
    """A predicate for ``where``: raises ``message`` on rows where ``condition`` holds.

    The guard lives in a filter, not in a projected column, so column pruning cannot
    remove it.
    """
    return F.when(F.coalesce(condition, F.lit(False)), F.raise_error(F.lit(message))).otherwise(F.lit(True))


def strip_trailing_tabs(line: Column) -> Column:
    """Remove trailing tab characters, as a split that drops trailing empty fields would."""
    return F.regexp_replace(line, r"\t+\z", "")


# Creation times look like ``Mon Mar 02 00:00:10 +0000 2026``.  Spark parses no day
# names, so the day name is checked by the pattern and the rest is parsed.
_CREATED_AT_RX = (
    r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
    r" [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\z"
)


def parse_created_at(text: Column) -> Column:
    """Parse a post creation time (day name, month, day, time, offset, year) to a UTC timestamp.

    Values of any other shape give NULL.
    """
    return F.when(text.rlike(_CREATED_AT_RX), F.try_to_timestamp(F.substring(text, 5, 64), F.lit("MMM dd HH:mm:ss Z yyyy")))


def utc_hour(ts: Column) -> Column:
    """The UTC hour holding instant ``ts``, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of instant ``ts``, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
