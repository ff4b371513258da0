"""Hard negatives for contrastive training, mined by threshold joins of vectors.

For an anchor and one of its positives, a hard negative is a row of another label whose inner product
with the anchor comes close to the positive's, within a window of percentages.

Rows and anchors meet in blocks of bounded size.  In a block, a join finds all pairs that reach a
threshold.  Its index holds only the first dimensions of each row: the rest is left out where its norm
shows that it can't reach the threshold alone.  Partial scores over the indexed dimensions plus the
product of the remaining norms bound the full score, and only pairs whose bound reaches the threshold
are scored in full.  The threshold starts high and is lowered for the anchors whose windows are
not full yet.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postgraph.session import materialize

#: Rows and anchors in one block.
ROWS, ANCHORS = 8192, 2048
#: Anchors that are scored together.
TOGETHER = 128
#: Dimensions that enter or leave the index together.
STEP = 8
#: Pairs that are scored in full at once.
PAIRS = 1 << 16
#: Thresholds, as parts of the largest score that is possible.
LEVELS = (0.7, 0.5, 0.3, 0.1)


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers; short ones end with zeros."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def tail_norms(x: np.ndarray) -> np.ndarray:
    """The norm of each row from dimension 0, STEP, 2 * STEP, ... on; the last one is 0."""
    squares = np.add.reduceat(x * x, np.arange(0, x.shape[1], STEP), axis=1)
    return np.sqrt(np.concatenate([np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros((len(x), 1))], axis=1))


def pairs_above(anchors: np.ndarray, rows: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor number, row number and score of every pair whose score reaches the anchor's threshold."""
    of_anchors, of_rows = tail_norms(anchors), tail_norms(rows)
    margin = 1e-9 * of_anchors[:, :1] * of_rows[:, 0].max(initial=0.0)
    # The weakest demand of any anchor on the norm of what is left out.
    least = (thresholds / np.maximum(of_anchors[:, 0], 1e-300)).min()
    steps = (of_rows[:, :-1] >= least).sum(axis=1) if least > 0 else np.full(len(rows), of_rows.shape[1] - 1)
    order = np.argsort(-steps, kind="stable")
    steps, indexed = steps[order], rows[order]
    partial = np.zeros((len(anchors), len(rows)))
    for k in range(of_rows.shape[1] - 1):
        n = np.searchsorted(-steps, -k)  # rows that have this part in the index
        part = slice(k * STEP, (k + 1) * STEP)
        partial[:, :n] += anchors[:, part] @ indexed[:n, part].T
    bound = partial + of_anchors[:, steps] * of_rows[order, steps]
    a, r = np.nonzero(bound >= thresholds[:, None] - margin)
    scores = np.concatenate([np.zeros(0), *((anchors[a[i : i + PAIRS]] * indexed[r[i : i + PAIRS]]).sum(axis=1) for i in range(0, len(a), PAIRS))])
    reached = scores >= thresholds[a]
    return a[reached], order[r[reached]], scores[reached]


def best(group: np.ndarray, scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """The places of the ``n`` highest scores of each group, smaller ids first among equals."""
    order = np.lexsort((ids, -scores, group))
    ranked = group[order]
    first = np.searchsorted(ranked, ranked)
    return order[np.arange(len(order)) - first < n]


def _meet(rows: pa.Table, anchors: pa.Table):
    width = max(1, *(int(np.diff(t.column("vector").combine_chunks().offsets.to_numpy()).max(initial=0)) for t in (rows, anchors)))
    return matrix(rows.column("vector"), width), matrix(anchors.column("vector"), width)


def _positives(n: int):
    """The ``n`` best rows of its own label in the block for each anchor."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        (y, x), found = _meet(rows, anchors), []
        ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
        own, wanted = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
        longest = np.sqrt((y * y).sum(axis=1)).max(initial=0.0)
        reach = np.sqrt((x * x).sum(axis=1)) * longest
        for at in range(0, len(x), TOGETHER):
            open_ones = np.arange(at, min(at + TOGETHER, len(x)))
            for level in (*LEVELS, None):
                limits = np.full(len(open_ones), -np.inf) if level is None else level * reach[open_ones]
                a, r, scores = pairs_above(x[open_ones], y, limits)
                a = open_ones[a]
                fits = (labels[r] == wanted[a]) & (ids[r] != own[a])
                a, r, scores = a[fits], r[fits], scores[fits]
                full = np.ones(len(x), bool) if level is None else np.bincount(a, minlength=len(x)) >= n
                top = best(a, scores, ids[r], n)
                top = top[full[a[top]]]
                found.append((own[a[top]], ids[r[top]], scores[top]))
                open_ones = open_ones[~full[open_ones]]
                if not len(open_ones):
                    break
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), columns)))

    return run


def _negatives(n: int, low: float, high: float):
    """The ``n`` best rows of other labels in the block for each anchor and positive, within the window."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        (y, x), found = _meet(rows, anchors), []
        ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
        own, wanted = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
        scores = anchors.column("scores").combine_chunks()
        sizes, goal = np.diff(scores.offsets.to_numpy()), np.full((len(x), max(1, len(scores) and int(np.diff(scores.offsets.to_numpy()).max()))), np.nan)
        goal[np.arange(goal.shape[1]) < sizes[:, None]] = scores.flatten().to_numpy()
        possible = low * goal <= high * goal  # never for a score below zero
        least = np.where(possible, low * goal / 100, np.inf).min(axis=1)
        start = np.where(possible, high * goal / 100, np.inf).min(axis=1)
        for at in range(0, len(x), TOGETHER):
            open_ones = np.arange(at, min(at + TOGETHER, len(x)))
            open_ones = open_ones[np.isfinite(least[open_ones])]
            for part in (0.1, 0.4, 1.0):
                if not len(open_ones):
                    break
                # A little below the window's end, so that rounding loses none; the window itself is tested exactly.
                limits = start[open_ones] - part * (start - least)[open_ones] - 1e-9 * np.abs(least[open_ones])
                a, r, s = pairs_above(x[open_ones], y, limits)
                a = open_ones[a]
                differs = labels[r] != wanted[a]
                a, r, s = a[differs], r[differs], s[differs]
                tops, full = [], np.ones(len(x), bool)
                for j in range(goal.shape[1]):
                    inside = np.flatnonzero((low * goal[a, j] <= 100 * s) & (100 * s <= high * goal[a, j]))
                    full &= (np.bincount(a[inside], minlength=len(x)) >= n) | ~possible[:, j]
                    tops.append((j, inside[best(a[inside], s[inside], ids[r[inside]], n)]))
                full |= part == 1.0
                for j, top in tops:
                    top = top[full[a[top]]]
                    found.append((own[a[top]], np.full(len(top), j), ids[r[top]], s[top]))
                open_ones = open_ones[~full[open_ones]]
        columns = [np.concatenate(c) for c in zip(*found)] if found else [*(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0)]
        return pa.table(dict(zip(("anchor_id", "place", "negative_id", "negative_score"), columns)))

    return run


def _in_blocks(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, search, schema: str) -> DataFrame:
    """``search`` applied to each block of rows with each block of anchors."""
    blocks = {"r": max(1, math.ceil(n_rows / ROWS)), "a": max(1, math.ceil(n_anchors / ANCHORS))}
    own = lambda side: F.pmod(F.xxhash64("id"), F.lit(blocks[side])).alias(side)
    every = lambda side: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks[side] - 1).cast("bigint"))).alias(side)
    left = rows.select("*", own("r")).select("*", every("a"))
    right = anchors.select("*", own("a")).select("*", every("r"))
    return left.groupBy("r", "a").cogroup(right.groupBy("r", "a")).applyInArrow(search, schema)


def usable(rows: DataFrame) -> DataFrame:
    """``id, label, vector`` of the rows that can take part, one for each id.

    Rows with a null id, label, vector or component, or with a component that is not finite, are left
    out.  Of rows that share an id, the one with the smallest label and vector counts.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    good = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", bad))
    good = good.select(F.col("id").cast("bigint").alias("id"), F.struct(F.col("label").cast("bigint").alias("label"), F.col("vector").cast("array<double>").alias("vector")).alias("row"))
    return good.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def hard_negatives(rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, low: float = 50, high: float = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the chosen anchors.

    ``rows`` has ``id, label, vector``; ``is_anchor`` is a condition on them, and :func:`usable` says which rows take
    part.  An anchor's positives are the ``n_positives`` other rows of its label with the highest inner
    product.  Each gets the ``n_negatives`` highest rows of other labels whose score lies between
    ``low`` and ``high`` percent of the positive's.  Smaller ids come first among equal scores, and where there
    are fewer rows, all count.  Vectors of unequal length are compared as if the shorter ended with zeros.
    """
    rows = materialize(usable(rows), "vectors")
    anchors = materialize(rows.where(is_anchor), "anchors")
    sizes = rows.count(), anchors.count()
    near = _in_blocks(rows, anchors, *sizes, _positives(n_positives), "anchor_id bigint, positive_id bigint, positive_score double")
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = near.withColumn("place", F.row_number().over(by_score) - 1).where(F.col("place") < n_positives)
    positives = materialize(positives, "positives")
    goals = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("place", "positive_score"))).alias("goals"))
    aimed = materialize(anchors.join(goals, "id").select("id", "label", "vector", F.col("goals.positive_score").alias("scores")), "aimed-anchors")
    found = _in_blocks(rows, aimed, *sizes, _negatives(n_negatives, low, high), "anchor_id bigint, place bigint, negative_id bigint, negative_score double")
    by_score = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= n_negatives)
    return ranked.join(positives, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
