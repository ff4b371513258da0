"""Clean a corpus of documents for training, stage by stage.

Each stage takes the documents that the one before kept, and its result is written as Parquet
before the next one starts, so a lost executor never reaches back beyond the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgraph.llm.columns import SPACE_CHARS, renamed, restored
from postgraph.llm.decontamination import without_benchmark
from postgraph.llm.line_dedup import drop_repeated_lines
from postgraph.llm.mixing import mix_to_targets
from postgraph.llm.near_duplicates import near_duplicates
from postgraph.llm.quality_rules import passing
from postgraph.llm.queries import LANGUAGE_TARGETS
from postgraph.session import materialize
from postgraph.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return passing(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines seen earlier; those with nothing left go."""
    own = dict(doc_id="doc_id", text="text", n_chars="n_chars")
    cleaned = drop_repeated_lines(renamed(docs, **own))
    shortened = F.col("n_lines_removed") > 0
    kept = cleaned.where(~shortened | (F.btrim("text", F.lit(SPACE_CHARS)) != ""))
    return restored(kept.withColumn("n_chars", F.when(shortened, F.length("text")).otherwise(F.col("n_chars"))), docs, **own)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Documents belong together when they share 80% of their word pairs.  Longer shingles would miss
    copies with a changed word in every other sentence.
    """
    dropped = near_duplicates(docs, shingle_words=2).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_benchmark(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each with its rate and number of copies in the mixed corpus."""
    rates = mix_to_targets(docs, docs, LANGUAGE_TARGETS).select(F.col("doc_id").alias("rated"), "rate", "copies")
    return restored(renamed(docs, id="doc_id").join(rates, F.col("id").eqNullSafe(F.col("rated"))), docs, "rate", "copies", id="doc_id")


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("language mixing", mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
