"""Column expressions and patterns shared by the jobs."""

from postgraph.functions.patterns import RX_REPOST, RX_TERM, RX_TOKEN
from postgraph.functions.columns import (
    author_handle,
    is_term,
    parse_created_at,
    strict_long,
    strict_int,
    fail_when,
    strip_trailing_tabs,
    utc_date,
    utc_hour,
    with_once,
)

__all__ = [
    "RX_REPOST", "RX_TERM", "RX_TOKEN", "author_handle", "is_term", "parse_created_at",
    "strict_long", "strict_int", "fail_when", "strip_trailing_tabs", "utc_date", "utc_hour", "with_once",
]
