"""Damped random-walk (PageRank) scores on a weighted directed graph.

Scores are a small per-vertex table updated by one join and one aggregation per round,
and written to the shared folder each round.  Mass of vertices without outgoing edges is spread evenly
over all vertices, so scores always sum to one.  Joins sort both sides, as a broadcast in each round would
send all scores through the driver again and again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postgraph.session import materialize


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-10,
    max_rounds: int = 500,
) -> DataFrame:
    """``vertex, score`` solving score = (1-d)/N + d * (walk along edges + dangling mass / N).

    Rounds stop when the total absolute change falls below ``tol``; the remaining error is
    then at most ``tol * damping / (1 - damping)`` in total.
    """
    spark = edges.sparkSession
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), F.col(weight).cast("double").alias("w"))
    e = materialize(e.groupBy("u", "v").agg(F.sum("w").alias("w")), "rank-links")
    out = e.groupBy("u").agg(F.sum("w").alias("out"))
    share = materialize(e.join(out.hint("merge"), "u").select("u", "v", (F.col("w") / F.col("out")).alias("p")), "rank-edges")
    verts = e.select(F.col("u").alias("x")).unionByName(e.select(F.col("v").alias("x"))).distinct()
    verts = verts.join(out.select(F.col("u").alias("x"), F.lit(False).alias("dangling")).hint("merge"), "x", "left")
    verts = materialize(verts.select("x", F.coalesce("dangling", F.lit(True)).alias("dangling")), "rank-vertices")
    n = verts.count()
    if n == 0:
        return spark.createDataFrame([], "vertex string, score double")
    scores = verts.select("x", "dangling", F.lit(1.0 / n).alias("s"))
    dangling_mass = scores.where("dangling").agg(F.coalesce(F.sum("s"), F.lit(0.0))).first()[0]
    for _ in range(max_rounds):
        flow = share.join(scores.select(F.col("x").alias("u"), "s").hint("merge"), "u").groupBy(F.col("v").alias("x")).agg(
            F.sum(F.col("s") * F.col("p")).alias("in")
        )
        new = scores.select("x", "dangling", F.col("s").alias("old")).join(flow.hint("merge"), "x", "left").select(
            "x", "dangling", "old",
            (F.lit((1.0 - damping) / n) + F.lit(damping) * (F.coalesce("in", F.lit(0.0)) + F.lit(dangling_mass / n))).alias("s"),
        )
        new = materialize(new, "rank-scores")
        # One pass over the written scores gives the change and the next round's dangling mass.
        change, dangling_mass = new.agg(
            F.sum(F.abs(F.col("s") - F.col("old"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("s"))), F.lit(0.0)),
        ).first()
        scores = new.select("x", "dangling", "s")
        if change < tol:
            break
    else:
        raise RuntimeError(f"rank did not converge in {max_rounds} rounds")
    return scores.select(F.col("x").alias("vertex"), F.col("s").alias("score"))
