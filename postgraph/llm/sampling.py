"""Bounded samples for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Parts of a large group that are ranked side by side.
PARTS = 64


def bounded_sample(rows: DataFrame, by: str, key: str, most: int) -> DataFrame:
    """At most ``most`` rows for each value of ``by``, chosen by a hash of ``key``, the same in every run.

    The best rows of each part of a group are found first, so the task that ranks a whole
    group gets at most ``PARTS * most`` rows of it.
    """
    digest = F.xxhash64(F.col(key).cast("string"))

    def best(rows: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(digest, key)
        return rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most).drop("_rank")

    parts = rows.withColumn("_part", F.pmod(digest, F.lit(PARTS)))
    return best(best(parts, by, "_part").drop("_part"), by)
