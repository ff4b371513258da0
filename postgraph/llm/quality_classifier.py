"""Text quality by attention over passages.

Labels mark whole documents, but what makes a text bad may stand in a part of it.  So a
document is a bag of passages.  Every passage is encoded, a gated attention learned from the
document labels weighs the passages, and the weighted sum is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postgraph.llm.sampling import bounded_sample
from postgraph.llm.text_arrays import slices, text_bytes, word_digests

#: Words in a passage.
PASSAGE = 100
#: Labelled documents of each class that the model is learned from.
SAMPLE = 4000
#: Sizes of the passage code and of the attention layer.
CODE, ATTENTION = 16, 8

_B = np.arange(256)
#: Byte classes counted in each passage.
_CLASSES = [
    (_B >= 97) & (_B <= 122), (_B >= 65) & (_B <= 90), (_B >= 48) & (_B <= 57), _B >= 128, np.isin(_B, list(b".,;:?")),
    _B == ord("!"), np.isin(_B, list(b"#*$%&")), np.isin(_B, list(b"|<>")), np.isin(_B, list(b"@/\\_=+~^{}[]()\"'-")), _B == 10,
]
_IS_SPACE = np.isin(_B, [32, *range(9, 14)])
FEATURES = len(_CLASSES) + 7


def passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and where each text's passages start.  Each text has one at least."""
    words, at = word_digests(texts)
    data = np.frombuffer(b" ".join([*texts, b""]) or b" ", np.uint8)
    inside = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    counts = np.diff(at)
    passages = np.maximum(1, -(-counts // PASSAGE))
    first = np.cumsum([0, *passages])
    x = np.zeros((first[-1], FEATURES))
    if len(words):
        owner = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(words)) - at[owner]
        passage = first[owner] + place // PASSAGE
        n = np.bincount(passage, minlength=len(x))
        add = lambda values: np.bincount(passage, values, len(x))
        size = np.maximum(add(sizes), 1)
        ends = starts + sizes
        for k, members in enumerate(_CLASSES[:-1]):
            sums = np.concatenate([[0], np.cumsum(members[data], dtype=np.int64)])
            x[:, k] = add(sums[ends] - sums[starts]) / size
        lines = np.concatenate([[0], np.cumsum(data == 10, dtype=np.int64)])
        x[:, len(_CLASSES) - 1] = add(np.diff(lines[starts], append=lines[starts[-1]])) / np.maximum(n, 1)
        same = lambda d: np.concatenate([np.zeros(min(d, len(words))), (words[d:] == words[:-d]) & (owner[d:] == owner[:-d])])
        order = np.lexsort((words, passage))
        again = (words[order][1:] == words[order][:-1]) & (passage[order][1:] == passage[order][:-1])
        repeated = np.bincount(passage[order][1:], again, len(x))
        shares = [add(sizes <= 3), add(sizes >= 12), add(same(1)), add(same(2)), repeated, add(sizes) / 10]
        for k, values in enumerate(shares):
            x[:, len(_CLASSES) + k] = values / np.maximum(n, 1)
        x[:, -1] = np.log1p(n) / 5
    return x, first


class QualityModel:
    """Gated attention over passage codes, with the gradient of its log loss."""

    def __init__(self, seed: int = 5):
        r = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, CODE), "encode0": (CODE,), "tanh": (CODE, ATTENTION), "gate": (CODE, ATTENTION), "attend": (ATTENTION,), "score": (CODE,), "score0": ()}
        self.p = {k: r.normal(0, 0.3, s) if s else np.zeros(()) for k, s in shapes.items()}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        p, owner = self.p, np.repeat(np.arange(len(first) - 1), np.diff(first))
        h = np.tanh(x @ p["encode"] + p["encode0"])
        t, g = np.tanh(h @ p["tanh"]), 1 / (1 + np.exp(-h @ p["gate"]))
        e = np.exp(np.clip((t * g) @ p["attend"], -30, 30))
        a = e / np.add.reduceat(e, first[:-1])[owner]
        z = np.add.reduceat(a[:, None] * h, first[:-1])
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "owner": owner, "y": 1 / (1 + np.exp(-np.clip(z @ p["score"] + p["score0"], -30, 30)))}

    def scores(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward((x - self.mean) / self.scale, first)["y"]

    def gradient(self, x: np.ndarray, first: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.p, self._forward(x, first)
        d = weight * (f["y"] - label)
        dz = d[:, None] * p["score"]
        dh = f["a"][:, None] * dz[f["owner"]]
        da = (f["h"] * dz[f["owner"]]).sum(axis=1)
        ds = f["a"] * (da - np.add.reduceat(f["a"] * da, first[:-1])[f["owner"]])
        dt, dg = ds[:, None] * p["attend"] * f["g"] * (1 - f["t"] ** 2), ds[:, None] * p["attend"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (dh + dt @ p["tanh"].T + dg @ p["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": x.T @ dh, "encode0": dh.sum(axis=0), "tanh": f["h"].T @ dt, "gate": f["h"].T @ dg,
                "attend": ds @ (f["t"] * f["g"]), "score": f["z"].T @ d, "score0": d.sum()}

    def fit(self, x: np.ndarray, first: np.ndarray, label: np.ndarray, rounds: int = 400, rate: float = 0.02) -> "QualityModel":
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        x, weight = (x - self.mean) / self.scale, np.full(len(label), 1 / len(label))
        one, two = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, rounds + 1):  # Adam
            for k, g in self.gradient(x, first, label, weight).items():
                g = g + 1e-4 * self.p[k]
                one[k], two[k] = 0.9 * one[k] + 0.1 * g, 0.99 * two[k] + 0.01 * g * g
                self.p[k] = self.p[k] - rate * (one[k] / (1 - 0.9**step)) / (np.sqrt(two[k] / (1 - 0.99**step)) + 1e-8)
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel | None:
    """Learn from up to ``SAMPLE`` documents of each class; None if fewer than two classes are labelled."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("label"))
    # At most 2 * SAMPLE ids: safe to send to all tasks.
    chosen = F.broadcast(bounded_sample(known.dropDuplicates(["_id"]), "label", "_id", SAMPLE))
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).join(chosen, "_id").select(F.col("_id").cast("string").alias("id"), "label", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            for a, b in slices(texts):
                x, first = passage_features(texts[a:b])
                bags = [x[i:j].astype(np.float32).ravel() for i, j in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(a, b - a), batch.column("label").slice(a, b - a), pa.array(bags, pa.list_(pa.float32()))], ["id", "label", "x"])

    bags = rows.mapInArrow(encode, "id string, label int, x array<float>").toArrow().sort_by("id")
    y = bags.column("label").to_numpy()
    if len(set(y.tolist())) < 2:
        return None
    x = [np.asarray(v, np.float64).reshape(-1, FEATURES) for v in bags.column("x").to_pylist()]
    return QualityModel().fit(np.concatenate(x), np.cumsum([0, *map(len, x)]), y)


def score_quality(docs: DataFrame, model: QualityModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``, from the whole text alone.

    ``score`` (0 to 1) is higher where label 1 is likelier, and ``predicted`` is 1 from 0.5 on.
    Null and empty texts count as one empty passage.  Without a model all scores are 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            scores = [model.scores(*passage_features(texts[a:b])) if model else np.full(b - a, 0.5) for a, b in slices(texts)]
            y = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(y), pa.array((y >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, score double, predicted int")
