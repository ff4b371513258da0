"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each statement reads the tables as views named after them and is kept in its own file
under ``sql/``, named for what it computes.  Tests run both sides on the same tables.
"""

from __future__ import annotations

import os

_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")

#: Query name -> SQL file computing the same rows.
QUERY_SQL = {
    "stop_list": "stop_list_entries.sql",
    "load_saved_edges": "saved_edge_rows.sql",
    "merge_saved_edges": "merged_saved_edges.sql",
    "refilter_graph": "refiltered_saved_edges.sql",
    "filter_vocabulary": "kept_vocabulary.sql",
    "load_topic_vectors": "topic_vectors.sql",
    "decode_topic_authors": "decoded_topic_ids.sql",
    "account_map": "account_handles.sql",
    "account_conflicts": "repeated_account_handles.sql",
    "translate_edge_pairs": "translated_edge_pairs.sql",
    "author_activity": "active_authors.sql",
    "archive_quality": "archive_file_quality.sql",
    "validate_saved_graph": "saved_edge_problems.sql",
    "encode_saved_graph": "encoded_saved_edges.sql",
    "hashtag_counts": "hashtag_statistics.sql",
    "repost_graph": "repost_credit_counts.sql",
    "author_degrees": "author_word_degrees.sql",
    "account_features": "account_topic_features.sql",
    "handle_case_conflicts": "case_variant_handles.sql",
    "validate_topic_rows": "topic_row_problems.sql",
    "active_author_edges": "active_author_word_edges.sql",
    "tag_tokens": "tagged_tokens.sql",
    "author_profiles": "author_profile_rows.sql",
}


def sql_for(name: str) -> str:
    with open(os.path.join(_DIR, QUERY_SQL[name]), encoding="utf-8") as fh:
        return fh.read()


def all_sql() -> dict[str, str]:
    return {name: sql_for(name) for name in QUERY_SQL}
