"""Reading test tables with DuckDB, independently of Spark."""

import os

import duckdb


def rows(base_dir: str, table: str, columns: str):
    path = os.path.join(base_dir, f"{table}.parquet")
    return duckdb.sql(f"select {columns} from '{path}'").fetchall()


def lexicon(base_dir):
    return dict(rows(base_dir, "lexicon", "word, tag"))


def stop(base_dir):
    return {w for (w,) in rows(base_dir, "stop_words", "word")}
