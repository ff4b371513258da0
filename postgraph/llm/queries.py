"""Named queries over a folder of corpus tables: ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postgraph.llm.collocations import collocations
from postgraph.llm.decontamination import benchmark_matches
from postgraph.llm.language_id import fit_languages, predict_languages
from postgraph.llm.license_scan import scan_licenses
from postgraph.llm.line_dedup import drop_repeated_lines
from postgraph.llm.mixing import mix_to_targets
from postgraph.llm.near_duplicates import near_duplicates
from postgraph.llm.quality_classifier import fit_quality, score_quality
from postgraph.llm.quality_rules import quality_rules
from postgraph.llm.repeated_passages import remove_repeated_passages
from postgraph.sources.tables import table_path

#: Share of tokens that each language is to have in the mixed corpus.
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for tests: a third of all, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, base_dir, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = predict_languages(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    return near_duplicates(_table(spark, base_dir, "documents"), shingle_words=2)


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier line up to one word."""
    return drop_repeated_lines(_table(spark, base_dir, "documents")).select("doc_id", "text", "n_lines_removed")


def language_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to show each document so that the languages reach their target shares."""
    docs = _table(spark, base_dir, "documents")
    return mix_to_targets(docs, docs, LANGUAGE_TARGETS)


def license_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses that each document names, with the places of the base phrases."""
    found = scan_licenses(_table(spark, base_dir, "documents").select("doc_id", "text")).select("doc_id", "license.*")
    return found.withColumns({name: F.array_join(name, ",") for name in ("base_labels", "labels")})


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, base_dir, "documents")
    labels = _table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    found = score_quality(docs, fit_quality(docs, labels))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return benchmark_matches(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    return quality_rules(docs, keep_text=False).select("doc_id", "quality.*")


def passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    found = remove_repeated_passages(_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def frequent_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stick together most."""
    return collocations(_table(spark, base_dir, "documents"))
