"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed three-byte grams over its letters, weighted by term frequency and
inverse document frequency and scaled to length one.  The texts of each language are clustered,
because one language has several styles (prose, lists, capitals).  A text gets the language of
the centroid with the largest cosine; it is accepted if it lies no farther from that
centroid than the centroid's own texts do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postgraph.llm.sampling import bounded_sample
from postgraph.llm.text_arrays import slices, text_bytes
from postgraph.session import materialize

#: Buckets of the gram vectors.
BUCKETS = 4096
#: Centroids per language, and texts per language that they are learned from.
CENTROIDS, SAMPLE = 4, 2000
#: Predicted for texts without a letter.
UNDETERMINED = "und"

#: ASCII letters in lower case and all other UTF-8 bytes stay; the rest becomes a space.
_LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint32)
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def gram_counts(texts: list[bytes]) -> np.ndarray:
    """Counts of hashed three-byte grams, one row for each text."""
    data = _LETTERS[np.frombuffer(b"".join(t + b"  " for t in texts), np.uint8)]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])[: max(0, len(data) - 2)]
    a, b, c = data[:-2], data[1:-1], data[2:]
    # Two spaces in a row also end each text, so no gram joins two texts.
    inside = ((a != 32) | (b != 32)) & ((b != 32) | (c != 32))
    grams = ((a | b << np.uint32(8) | c << np.uint32(16)) * np.uint32(2654435761)) >> np.uint32(20)
    cells = owner[inside] * BUCKETS + grams[inside]
    return np.bincount(cells, minlength=len(texts) * BUCKETS).reshape(len(texts), BUCKETS)


def vectors(texts: list[bytes], idf: np.ndarray) -> np.ndarray:
    """Weighted gram vectors of length one; zero for texts without grams."""
    x = np.log1p(gram_counts(texts)).astype(np.float32) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def cluster(x: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: unit centroids, and the smallest usual cosine of each to its members."""
    centers = [x.mean(axis=0)]
    for _ in range(1, min(k, len(x))):
        # A text that is far from all centroids so far, but no outlier.
        centers.append(x[np.argsort(np.max(x @ np.array(centers).T, axis=1))[len(x) // 20]])
    c = np.array(centers, np.float32)
    for _ in range(rounds):
        c /= np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-9)
        member = (x @ c.T).argmax(axis=1)
        c = np.array([x[member == j].sum(axis=0) if (member == j).any() else c[j] for j in range(len(c))])
    c /= np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-9)
    cosines = x @ c.T
    member = cosines.argmax(axis=1)
    edge = [np.quantile(cosines[member == j, j], 0.01) if (member == j).any() else 1.0 for j in range(len(c))]
    return c, np.array(edge)


@dataclass
class LanguageModel:
    """Centroids with their languages and edges, and the gram weights."""

    languages: list[str]
    centroids: np.ndarray
    edges: np.ndarray
    idf: np.ndarray


def fit_languages(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from up to ``SAMPLE`` texts of each language, each language in a task of its own."""
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    ids = bounded_sample(known.select(F.col(lang).cast("string").alias("lang"), F.col(doc_id).alias("_id")), "lang", "_id", SAMPLE)
    # The sample's size is bounded by the number of languages, so its ids can be sent to all tasks.
    rows = known.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).join(F.broadcast(ids), "_id").select("lang", "text")
    rows = materialize(rows, "language-sample")

    def document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            for a, b in slices(texts):
                total += (gram_counts(texts[a:b]) > 0).sum(axis=0)
            n += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BUCKETS)), pa.array(np.append(n, total))], ["bucket", "n"])

    seen = {r["bucket"]: r["n"] for r in rows.mapInArrow(document_frequency, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect()}
    idf = np.log((1 + seen.get(-1, 0)) / (1 + np.array([seen.get(i, 0) for i in range(BUCKETS)]))).astype(np.float32) + np.float32(0.1)

    def centroids(table: pa.Table) -> pa.Table:
        texts = sorted(text_bytes(table.column("text").combine_chunks()))
        x = np.concatenate([vectors(texts[a:b], idf) for a, b in slices(texts)])
        c, edge = cluster(x, CENTROIDS)
        return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * len(c)), "edge": edge.astype(np.float64), "centroid": pa.array(list(c), pa.list_(pa.float32()))})

    found = rows.groupBy("lang").applyInArrow(centroids, "lang string, edge double, centroid array<float>").collect()
    found.sort(key=lambda r: (r["lang"], r["centroid"]))
    return LanguageModel([r["lang"] for r in found], np.array([r["centroid"] for r in found], np.float32).reshape(-1, BUCKETS), np.array([r["edge"] for r in found]), idf)


def has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def predict_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row of ``docs``, from the whole text alone.

    ``score`` is the cosine to the nearest centroid (0 to 1); ``accepted`` is false where that is
    less than the centroid's own texts have.  Null texts and texts without a letter, or all if
    nothing was learned, are ``und`` with score 0.  Repeated rows are answered each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            names, scores, accepted = [], [], []
            for a, b in slices(texts):
                cosines = vectors(texts[a:b], model.idf) @ model.centroids.T if model.languages else np.zeros((b - a, 1))
                for t, row in zip(texts[a:b], cosines):
                    best = int(row.argmax())
                    known = bool(model.languages) and has_letter(t)
                    names.append(model.languages[best] if known else UNDETERMINED)
                    scores.append(float(np.clip(row[best], 0, 1)) if known else 0.0)
                    accepted.append(known and bool(row[best] >= model.edges[best]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                                             ["doc_id", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, lang_pred string, score double, accepted boolean")
