"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postgraph.session import materialize

#: Relative standard deviation asked of HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def approx_distinct(df: DataFrame, keys: list, col: str, alias: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` per ``keys`` group, as a DOUBLE."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).cast("double").alias(alias))


def approx_quantiles(df: DataFrame, col: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """``q, value`` rows from a Greenwald-Khanna sketch; the rank error is at most ``n / accuracy``."""
    est = df.agg(F.percentile_approx(F.col(col).cast("double"), F.array(*[F.lit(q) for q in qs]), accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), F.col("value").cast("double")
    )


def heavy_hitters(words: DataFrame, share: float = 0.001, k: int | None = None) -> DataFrame:
    """Words making up at least ``share`` of all rows of ``words``, in one pass: ``word, est_weight``.

    Each partition keeps at most ``k`` Misra-Gries counters (default ``ceil(1/(share/2))``),
    so memory is bounded whatever the vocabulary.  Summaries are summed per word by a
    small shuffle; the summaries are written once so the words are read once.  A counter undercounts by at most the summed cuts ``D <= T/(k+1)``;
    reporting ``c + D`` gives ``weight <= est <= weight + share/2 * T``, and keeping
    estimates ``>= share * T`` returns every word at ``share`` and none below ``share/2``.
    """
    if k is None:
        k = int(np.ceil(2.0 / share))

    # Defined here so that it is shipped to the Python workers by value.
    def _misra_gries(batches, k: int):
        """Per-partition Misra-Gries summary with at most ``k`` counters.

        Yields the surviving counters plus one row with the partition's total and the
        amount subtracted from every counter (the undercount bound).
        """
        counts = pd.Series(dtype="int64")
        total = 0
        cut = 0
        for batch in batches:
            words = batch["word"]
            total += len(words)
            counts = counts.add(words.value_counts(), fill_value=0)
            if len(counts) > k:
                theta = np.partition(counts.to_numpy(), len(counts) - k - 1)[len(counts) - k - 1]
                cut += int(theta)
                counts = counts - theta
                counts = counts[counts > 0]
        yield pd.DataFrame({
            "word": list(counts.index.astype(str)) + [None],
            "c": list(counts.to_numpy().astype("int64")) + [0],
            "total": [0] * len(counts) + [total],
            "cut": [0] * len(counts) + [cut],
        })

    summary = materialize(
        words.select("word").mapInPandas(lambda it: _misra_gries(it, k), "word string, c long, total long, cut long"),
        "heavy-hitter-summaries",
    )
    totals = summary.agg(F.sum("total").alias("t"), F.sum("cut").alias("d"))
    t = totals.select("t").scalar()
    d = totals.select("d").scalar()
    per_word = summary.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("c").alias("c"))
    est = per_word.select("word", (F.col("c") + d).cast("bigint").alias("est_weight"))
    return est.where(F.col("est_weight") >= F.lit(share) * t)
