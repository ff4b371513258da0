"""All pairs of authors whose topic vectors reach a cosine threshold.

Authors are dealt into groups, and each two groups meet once, in a task of their own.  There, vectors are
compared in blocks, and cells of vectors that lie too far from an author are left out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postgraph.operators.similarity import unit_vectors
from postgraph.operators.vector_search import matrices, within
from postgraph.session import materialize

#: Vectors compared at once.
CELL = 2048
#: Groups of authors, unless there are few authors or so many that groups would hold more than ``128 * CELL``.
GROUPS = 24


def similar_pairs(features: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``author, other, cosine``: every pair of authors whose summed topic vectors have that cosine or a higher one, once.

    ``author`` comes first in code-point order.  Values within 1e-12 of the threshold count as reaching
    it.  Authors without a positive value are left out.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    units = materialize(unit_vectors(features), "author-units")
    n, block = units.count(), CELL
    parts = max(min(GROUPS, -(-n // block)), -(-n // (128 * block)), 1)
    dealt = units.withColumn("g", F.pmod(F.xxhash64("author"), F.lit(parts)).cast("int"))
    first = dealt.select("author", "u", F.col("g").alias("i"), F.explode(F.sequence("g", F.lit(parts - 1))).alias("j"))
    # Named anew, as columns that both sides share would be pruned from one of them.
    second = dealt.select(F.col("author").alias("other"), F.col("u").alias("v"), F.explode(F.sequence(F.lit(0), "g")).alias("i"), F.col("g").alias("j"))

    def compare(key: tuple, a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({"author": [], "other": [], "cosine": []})
        row, col, cosine = within(*matrices(a["u"], b["v"]), threshold - 1e-12, block)
        x, y = a["author"].to_numpy()[row], b["other"].to_numpy()[col]
        ordered = x < y
        if key[0] == key[1]:
            x, y, cosine, ordered = x[ordered], y[ordered], cosine[ordered], True
        return pd.DataFrame({"author": np.where(ordered, x, y), "other": np.where(ordered, y, x), "cosine": np.minimum(cosine, 1.0)})

    return first.groupBy("i", "j").cogroup(second.groupBy("i", "j")).applyInPandas(compare, "author string, other string, cosine double")
