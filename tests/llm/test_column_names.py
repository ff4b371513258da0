"""Operators and pipeline stages on tables whose extra columns are named like their own, with one very long text."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postgraph.llm.license_scan import scan_licenses
from postgraph.llm.line_dedup import drop_repeated_lines
from postgraph.llm.quality_rules import quality_rules
from postgraph.llm.repeated_passages import remove_repeated_passages

CLASHING = ["quality", "measures", "_words", "_found", "_lower", "_doc", "_gone", "_id", "id", "row", "doc", "rate", "copies", "license", "n_lines_removed", "body", "common", "reference"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    vocabulary = [f"{a}{b}" for a in ("tor", "mel", "ka", "vin") for b in ("dan", "lo", "ris", "pe", "gu")]
    text = lambda n: " ".join(rng.choice(vocabulary) + ("\n" if rng.random() < 0.1 else "") for _ in range(n))
    texts = [text(120) for _ in range(30)] + [None, "", text(400_000)]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, lang string, source string, n_chars long")
    return table.withColumns({c: F.lit(f"own {c}") for c in CLASHING}).persist()


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(1, "a question that no document holds, with words of its own")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_return_the_columns_of_their_documents(spark, docs, base_dir, name, stage):
    out = stage(spark, docs, base_dir)
    added = {"rate", "copies"} if name == "language mixing" else set()
    assert set(out.columns) == set(docs.columns) and len(out.columns) == len(docs.columns)
    rows = out.collect()
    assert rows and all(r[c] == f"own {c}" for r in rows for c in CLASHING if c not in added)


def test_operators_keep_other_columns_and_replace_their_own(docs):
    for operator, own in ((quality_rules, "quality"), (scan_licenses, "license"), (drop_repeated_lines, "n_lines_removed")):
        rows = operator(docs).collect()
        assert len(rows) == 36 and sorted(rows[0].asDict()) == sorted(docs.columns)
        assert all((r[c] == f"own {c}") == (c != own) for r in rows for c in CLASHING)
    assert remove_repeated_passages(docs).count() == 36


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark):
    rows = [(1, "x y\nfirst"), (2, "x y\nunique one"), (2, "other\nkeep me"), (2, "other\nkeep me"), (3, "other")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(1, "x y\nfirst"), (2, "other\nkeep me"), (2, "other\nkeep me"), (2, "unique one"), (3, "")]
