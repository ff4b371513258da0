"""Faults that must not lose data: unknown names, growing archives, stopped commits, split tables."""

import os

import pytest

from postgraph.operators.joins import encode_edges


@pytest.mark.parametrize("then", [
    lambda df: df,
    lambda df: df.where("src >= 0 and dst >= 0"),
    lambda df: df.join(df.sparkSession.range(9).withColumnRenamed("id", "dst"), "dst"),
])
def test_unlisted_name_fails_the_job_whatever_follows(spark, then):
    edges = spark.createDataFrame([("@a", "x", 1), ("@a", "unlisted", 1)], "author string, word string, weight int")
    names = spark.createDataFrame([("author", "@a", 1), ("word", "x", 0)], "kind string, name string, id long")
    with pytest.raises(Exception, match="missing from the dictionary"):
        then(encode_edges(edges, names)).collect()
