"""Quality classifier: similarity-weighted voting of the nearest labelled documents.

Documents become vectors in a latent space found by a singular value decomposition of the
weighted term matrix of the labelled sample. Terms describe how a text is written rather than
what it is about: runs of three character classes (lower case, upper case, digit, white space,
each punctuation mark by itself) and how often words repeat at once. The labelled vectors are
broadcast (their number is bounded by a parameter), every document is compared with all of
them by exact cosine products in blocks, and the closest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.llm.blocks import row_blocks
from quillstat.llm.tables import labelled_sample

_CLASSES = 40
_TERMS = _CLASSES**3
_REPEATS = 12
WIDTH = _TERMS + _REPEATS


def _class_table() -> np.ndarray:
    """Class of each byte: 0 white space, 1 lower case and non-ASCII, 2 upper case, 3 digit,
    from 4 on the punctuation marks in code order."""
    table = np.ones(256, dtype=np.int64)
    table[:33] = 0
    table[ord("A") : ord("Z") + 1] = 2
    table[ord("0") : ord("9") + 1] = 3
    marks = [c for c in range(33, 127) if not chr(c).isalnum()]
    table[marks] = 4 + np.arange(len(marks))
    return table


_TABLE = _class_table()


def term_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The terms of a text and their shares; an empty or null text has none."""
    codes = _TABLE[np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)]
    if len(codes) < 3:
        return np.empty(0, dtype=np.int64), np.empty(0)
    terms, counts = np.unique((codes[:-2] * _CLASSES + codes[1:-1]) * _CLASSES + codes[2:], return_counts=True)
    words = text.split()
    repeats = sum(map(eq, words, words[1:])) / len(words) if words else 0.0
    level = min(_REPEATS - 1, int(repeats * _REPEATS))
    return np.append(terms, _TERMS + np.arange(level + 1)), np.append(counts / len(codes), np.full(level + 1, 0.2))


@dataclass
class NeighbourModel:
    """Term weights, the projection to the latent space, and the labelled vectors in it."""

    columns: np.ndarray
    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    prior: float

    def embed(self, texts: list[str | None]) -> np.ndarray:
        rows = np.zeros((len(texts), self.projection.shape[1]), dtype=np.float32)
        for i, text in enumerate(texts):
            terms, shares = term_counts(text)
            at = self.columns[terms]
            known = at >= 0
            at = at[known]
            rows[i] = (np.sqrt(shares[known]) * self.weights[at]).astype(np.float32) @ self.projection[at]
        norms = np.linalg.norm(rows, axis=1, keepdims=True)
        return rows / np.where(norms > 0, norms, 1)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Share of similarity that the nearest labelled texts of class 1 hold."""
        if not len(self.labels):
            return np.full(len(texts), self.prior)
        near = self.embed(texts) @ self.vectors.T
        k = min(self.neighbours, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        similarity = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(np.float64) ** 8
        total = similarity.sum(axis=1)
        votes = (similarity * self.labels[best]).sum(axis=1)
        return np.where(total > 1e-9, votes / np.where(total > 1e-9, total, 1), self.prior)


def _top_directions(matrix: np.ndarray, dimensions: int, rounds: int = 6) -> np.ndarray:
    """Leading right singular vectors by subspace iteration from a fixed start."""
    basis = np.random.default_rng(7).standard_normal((matrix.shape[1], dimensions)).astype(np.float32)
    for _ in range(rounds):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    return basis


def fit(sample: list[tuple[str | None, int]], dimensions: int = 48, neighbours: int = 15) -> NeighbourModel:
    """Fit the latent space on the labelled sample; without labels every score is one half."""
    counts = [term_counts(text) for text, _ in sample]
    labels = np.array([label for _, label in sample], dtype=np.float64)
    used = np.unique(np.concatenate([terms for terms, _ in counts])) if sample else np.empty(0, dtype=np.int64)
    columns = np.full(WIDTH, -1, dtype=np.int64)
    columns[used.astype(np.int64)] = np.arange(len(used))
    matrix = np.zeros((len(sample), len(used)), dtype=np.float32)
    for i, (terms, shares) in enumerate(counts):
        matrix[i, columns[terms]] = np.sqrt(shares)
    weights = np.log((1 + len(sample)) / (1 + (matrix > 0).sum(axis=0))) + 0.3
    if len(used):
        matrix *= weights
        projection = _top_directions(matrix, min(dimensions, *matrix.shape))
    else:
        projection = np.zeros((0, dimensions), dtype=np.float32)
    prior = float(labels.mean()) if len(labels) else 0.5
    model = NeighbourModel(columns, weights, projection, np.empty((0, 0)), np.empty(0), neighbours, prior)
    if len(used):
        model.vectors, model.labels = model.embed([text for text, _ in sample]), labels
    return model


def learn(docs: DataFrame, labels: DataFrame, keep, per_class: int = 1500) -> NeighbourModel:
    """Learn from at most ``per_class`` labelled documents of each class; ``keep`` is the
    condition on doc_id that admits a label for learning."""
    sample = labelled_sample(docs, labels, "quality", keep, per_class)
    terms = sorted((r["text"] or "", r["label"]) for r in sample.toLocalIterator())
    return fit(terms)


def score_quality(docs: DataFrame, model: NeighbourModel, text: str = "text") -> DataFrame:
    """Add ``quality_score`` (0 to 1; higher: better text) to every row.

    All columns and rows stay, repeated ones too. Null, empty and two-character texts have no
    terms and get the share of good texts in the labelled sample.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, text):
                scores = shared.value.score(part.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], [*part.schema.names, "quality_score"])

    out = docs.drop("quality_score")
    schema = out.select("*", F.lit(0.0).alias("quality_score")).schema
    return out.mapInArrow(run, schema)
