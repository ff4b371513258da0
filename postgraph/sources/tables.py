"""Parquet tables of raw lines, one file or folder per table under a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: Tables a full run reads, with the columns each job needs from them.
TABLE_COLUMNS = {
    "post_lines": ("line_id", "archive", "fetched_at", "raw"),
    "author_list": ("pos", "name"),
    "word_list": ("pos", "name"),
    "saved_edges": ("line_id", "line"),
    "topic_rows": ("line_id", "line"),
    "account_ids": ("line_id", "line"),
    "stop_words": ("line_no", "word"),
    "lexicon": ("word", "tag"),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def load(spark: SparkSession, base_dir: str, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read table ``name`` from ``base_dir``; selecting ``columns`` prunes the Parquet scan."""
    df = spark.read.parquet(table_path(base_dir, name))
    cols = columns if columns is not None else TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, base).post_lines``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_COLUMNS:
            raise AttributeError(name)
        return load(self.spark, self.base_dir, name)
