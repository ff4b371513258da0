"""Topic shares of authors that a saved topic model doesn't know, from the words they use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postgraph.session import materialize


def best_shares(amounts: np.ndarray, chances: np.ndarray, prior: float) -> np.ndarray:
    """The shares that explain the words of one author best.

    ``chances[i, k]`` is the probability of word ``i`` in topic ``k``.  The shares maximise the
    sum of ``amounts * ln(chances @ shares)`` plus ``prior * ln(share)`` of every topic.  That sum is concave, and
    without the condition that shares add up to 1 its maximum less ``total * sum(shares)`` is the
    same point.  Some rounds of expectation maximisation come near it, Newton steps end there.
    """
    n_topics = chances.shape[1]
    total = amounts.sum() + prior * n_topics
    amounts, prior = amounts / total, prior / total
    shares = np.full(n_topics, 1.0 / n_topics)
    for _ in range(20):
        shares = prior + shares * (chances.T @ (amounts / (chances @ shares)))

    def value(s):
        return amounts @ np.log(chances @ s) + prior * np.log(s).sum() - s.sum()

    for _ in range(200):
        mixed = chances @ shares
        slope = chances.T @ (amounts / mixed) + prior / shares - 1
        # In units of the present shares the system stays well-conditioned, however small some are.
        scaled = chances * shares / mixed[:, None]
        move = np.linalg.solve(scaled.T @ (scaled * amounts[:, None]) + prior * np.eye(n_topics), slope * shares)
        gain = float(move @ (slope * shares))
        if gain < 1e-24:
            break
        step = min(1.0, 0.95 / max(-move.min(), 1e-300))
        before = value(shares)
        while step > 1e-12 and value(shares * (1 + step * move)) < before + 1e-4 * step * gain - 1e-14:
            step /= 2
        shares = shares * (1 + step * move)
    return shares / shares.sum()


def _whole_authors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables with all rows of their authors, and where each author ends, from batches in the order of authors."""
    held = []
    for batch in batches:
        table = pa.Table.from_batches([*held, batch])
        names = table["author"].to_numpy()
        ends = np.flatnonzero(names[1:] != names[:-1]) + 1
        if len(ends):
            yield table.slice(0, ends[-1]), ends
        held = table.slice(ends[-1] if len(ends) else 0).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, np.array([len(table)])


def infer_author_topics(edges: DataFrame, weights: DataFrame, known: DataFrame, prior: float = 1.0) -> DataFrame:
    """``author, topic, n_terms, share``: topic shares of the authors of ``edges`` that ``known`` lacks.

    ``weights`` (``topic, word, weight``) describes the topics; other words don't count, and authors without any
    word of the model are left out.  ``n_terms`` is an author's weight over the words that count.  A larger
    ``prior`` pulls the shares of authors with few words towards even ones.  Authors are solved one
    by one from sorted rows, so a task holds one batch and the distinct words of one author.
    """
    if prior <= 0:
        raise ValueError("prior must be above 0")
    weights = materialize(weights.select("topic", "word", "weight"), "topic-weights")
    totals = {r.topic: r.total for r in weights.groupBy("topic").agg(F.sum("weight").alias("total")).collect()}
    topics = sorted(totals)
    of_word = weights.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("topic", "weight"))).alias("m"))
    chances = F.array(*[F.coalesce(F.try_element_at("m", F.lit(k)), F.lit(0.0)) / totals[k] for k in topics]).cast("array<double>")
    new = edges.where("weight > 0").join(known.select("author"), "author", "left_anti").join(of_word.select("word", chances.alias("chances")), "word")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in _whole_authors(batches):
            amounts = table["weight"].to_numpy()
            of_topic = np.concatenate([c.flatten().to_numpy() for c in table["chances"].chunks]).reshape(-1, len(topics))
            starts = np.concatenate([[0], ends[:-1]])
            shares = [best_shares(amounts[i:j].astype(np.float64), of_topic[i:j], prior) for i, j in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays([
                table["author"].combine_chunks().take(pa.array(np.repeat(starts, len(topics)))),
                pa.array(np.tile(topics, len(ends)), pa.int32()),
                pa.array(np.repeat(np.add.reduceat(amounts, starts), len(topics)), pa.int64()),
                pa.array(np.concatenate(shares), pa.float64()),
            ], ["author", "topic", "n_terms", "share"])

    rows = new.select("author", "word", "weight", "chances").repartition("author").sortWithinPartitions("author", "word")
    return rows.mapInArrow(solve, "author string, topic int, n_terms bigint, share double")
