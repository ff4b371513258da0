"""Queries whose result SQL can state, against DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from postgraph.plans import oracles
from postgraph.plans import queries as Q

TABLES = ["post_lines", "author_list", "word_list", "saved_edges", "topic_rows", "account_ids", "stop_words", "lexicon"]


def _duck(base):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    return v


@pytest.mark.parametrize("name", sorted(oracles.QUERY_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    df = getattr(Q, name)(spark, base)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    cur = _duck(base).execute(oracles.sql_for(name))
    cols = [d[0] for d in cur.description]
    assert cols == df.columns
    want = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=repr)
    assert got == want
