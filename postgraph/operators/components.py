"""Connected components by iterated minimum-label propagation with pointer jumping.

Every vertex starts labelled with itself.  Each round, a vertex takes the smallest label
among itself and its neighbours, then the label of its label (pointer jumping, which
shortens long chains).  Rounds repeat until no label changes; the final label is the
smallest vertex of the component.  Each round's labels are written to the shared folder
and read back, so the lineage stays one round deep and a lost executor costs one round.

Late in a run most vertices carry few distinct labels, so the jump looks up each distinct
label once, in a table that shrinks every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postgraph.session import materialize


def component_labels(edges: DataFrame, src: str, dst: str, max_rounds: int = 200) -> DataFrame:
    """``v, label`` for every vertex at either end of ``edges``; ``label`` is the smallest vertex it can reach."""
    a, b = F.col(src), F.col(dst)
    both = edges.where(a.isNotNull() & b.isNotNull()).select(F.inline(F.array(
        F.struct(a.alias("v"), b.alias("near")), F.struct(b.alias("v"), a.alias("near"))
    )))
    links = materialize(both.distinct(), "components-links")
    labels = materialize(links.groupBy("v").agg(F.min("near").alias("near")).select("v", F.least("v", "near").alias("label")), "components-labels")
    for _ in range(max_rounds):
        offers = links.join(labels.select(F.col("v").alias("near"), "label"), "near").groupBy("v").agg(F.min("label").alias("offer"))
        hops = (
            labels.select(F.col("label").alias("of")).distinct()
            .join(labels.select(F.col("v").alias("of"), F.col("label").alias("hop")), "of")
        )
        jumped = (
            labels.join(offers, "v", "left").join(hops, F.col("label") == F.col("of"), "left")
            .select("v", F.least("label", "offer", "hop").alias("label"), F.col("label").alias("old"))
        )
        jumped = materialize(jumped, "components-labels")
        labels = jumped.select("v", "label")
        if jumped.where(F.col("label") != F.col("old")).isEmpty():
            return labels
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def _handed_over(links: DataFrame) -> DataFrame:
    """Links ``v, near`` with the same components as ``links``, where each ``near`` has handed its links to its smallest neighbour.

    The link ``v - near`` becomes ``v - least``, and ``near`` itself stays linked to ``least``.  Names with many
    neighbours mostly share their smallest one, so few different links are left.
    """
    least = materialize(links.groupBy("near").agg(F.min("v").alias("least")), "components-least")
    moved = links.join(least, "near").select("v", F.col("least").alias("near"))
    return materialize(moved.unionByName(least.select(F.col("near").alias("v"), F.col("least").alias("near"))).distinct(), "components-links")


def connected_components(edges: DataFrame, src: str = "author", dst: str = "word", max_rounds: int = 200) -> DataFrame:
    """``name, component, size`` for every vertex at either end of ``edges``.

    For graphs with many more edges than vertices: each side hands over its links once, so the rounds
    read about one link a vertex instead of every edge.
    """
    a, b = F.col(src), F.col(dst)
    links = materialize(edges.where(a.isNotNull() & b.isNotNull()).select(a.alias("v"), b.alias("near")), "components-edges")
    links = _handed_over(_handed_over(links).select(F.col("near").alias("v"), F.col("v").alias("near")))
    labels = component_labels(links, "v", "near", max_rounds)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("v").alias("name"), F.col("label").alias("component"), "size")
