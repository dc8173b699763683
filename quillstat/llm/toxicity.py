"""Toxicity: significant toxic passages found by maximum-scoring segment search.

Every word of the labelled sample gets a log-odds score for toxic against clean documents. Its
prior is Dirichlet: pseudo-counts divided as the word's opening letters divide, whose own prior
is the sample's overall share, so rare and unseen words borrow from words that begin alike. A
linear-time scan then finds every maximal run of words whose scores add up to more than any
part of it. A passage's significance follows the extreme-value law of such maxima: among n
words of clean text, passages of score S or more are expected K n exp(-lambda S) times.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.llm.blocks import row_blocks
from quillstat.llm.tables import labelled_sample, stored

OPENING = 4
_WORD = re.compile(r"[^\W\d_]+")
_MEMORY = 200_000


def word_list(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a sequence, in one pass.

    Only positive entries can open a segment; the running sum before each is all that the
    negative ones contribute. Each segment scores more than every part of it, and no two touch.
    """
    before = np.concatenate([[0.0], np.cumsum(scores)])
    #: start, end, sum before, sum after, and the nearest earlier entry with a smaller sum before
    held: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, low, high = at, before[at], before[at + 1]
        while True:
            link = len(held) - 1
            while link >= 0 and held[link][2] >= low:
                link = held[link][4]
            if link < 0 or held[link][3] >= high:
                break
            start, low = held[link][0], held[link][2]
            del held[link:]
        held.append((start, at + 1, low, high, link))
    return [(start, end, float(high - low)) for start, end, low, high, _ in held]


def joint_evidence(values: list[float]) -> float:
    """Log probability that clean text holds passages as good as the best ones of a text.

    ``values`` are normalised passage scores. The r best ones add up to T or more with a
    probability near exp(-T) T^(r-1) / (r! (r-1)!); the least probable r counts.
    """
    best, total = 0.5, 0.0
    for r, value in enumerate(sorted(values, reverse=True), 1):
        total += value
        if value <= 0:
            return min(best, -value) if r == 1 else best
        best = min(best, (r - 1) * math.log(total) - total - math.lgamma(r + 1) - math.lgamma(r))
    return best


@dataclass
class PassageModel:
    """Word and opening scores with the constants of the extreme-value law."""

    words: dict[str, float]
    openings: dict[str, float]
    drift: float
    decay: float = 1.0
    scale: float = 1.0
    cut: float = 0.0
    _memory: dict[str, float] = field(default_factory=dict)

    def word_score(self, word: str) -> float:
        known = self.words.get(word)
        return (self.openings.get(word[:OPENING], 0.0) if known is None else known) - self.drift

    def scores(self, words: list[str]) -> np.ndarray:
        if len(self._memory) > _MEMORY:
            self._memory.clear()
        memory = self._memory
        for word in set(words):
            if word not in memory:
                memory[word] = self.word_score(word)
        return np.fromiter(map(memory.__getitem__, words), dtype=np.float64, count=len(words))

    def passages(self, text: str | None) -> tuple[list[tuple[int, int, float]], float]:
        """Passages (first word, end word, score) expected less than once in a hundred clean
        texts of this length, and the log of the expected count of the text's evidence."""
        scores = self.scores(word_list(text))
        if not len(scores) or scores.max() <= 0:
            return [], 10.0
        segments = maximal_segments(scores)
        base = math.log(self.scale * len(scores))
        significant = [s for s in segments if base - self.decay * s[2] < math.log(0.01)]
        return significant, joint_evidence([self.decay * s[2] - base for s in segments])

    def probability(self, log_expected: float) -> float:
        return 1 / (1 + math.exp(min(700.0, max(-700.0, log_expected - self.cut))))


def _decay(scores: np.ndarray, weights: np.ndarray) -> float:
    """The positive root of sum(weights * exp(root * scores)) = 1, for scores that fall on average."""
    low, high = 1e-3, 1.0
    total = lambda x: float((weights * np.exp(np.minimum(x * scores, 700))).sum())
    while total(high) < 1 and high < 64:
        low, high = high, high * 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if total(middle) < 1 else (low, middle)
    return high


def learn(
    docs: DataFrame, labels: DataFrame, keep, per_class: int = 4000, prior: float = 5.0, max_words: int = 200_000
) -> PassageModel:
    """Learn word scores from at most ``per_class`` labelled documents of each class.

    Counts are summed by Spark; the driver receives the ``max_words`` most counted words of
    the sample and a bounded number of calibration scores.
    """
    sample = stored(labelled_sample(docs, labels, "toxic", keep, per_class), "toxicity-sample")
    words = sample.select("label", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("word"))
    counts = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    rows = counts.orderBy(F.desc("n"), "word").limit(max_words).collect()
    model = word_model([(r["word"], r["toxic"], r["n"]) for r in rows], prior)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.passages(text)[1] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.float64())], ["label", "found"])

    pairs = [(r["label"], r["found"]) for r in sample.mapInArrow(evidence, "label int, found double").collect()]
    model.cut = best_cut(pairs)
    return model


def word_model(counts: list[tuple[str, int, int]], prior: float = 5.0) -> PassageModel:
    """Word scores from (word, count in toxic texts, count in all) triples."""
    toxic, total = sum(c[1] for c in counts), sum(c[2] for c in counts)
    share = (toxic + 0.5) / (total + 1)
    odds = lambda p: math.log(p / (1 - p)) - math.log(share / (1 - share))
    by_opening: dict[str, list[int]] = {}
    for word, t, n in counts:
        entry = by_opening.setdefault(word[:OPENING], [0, 0])
        entry[0] += t
        entry[1] += n
    opening = {k: (t + prior * share) / (n + prior) for k, (t, n) in by_opening.items()}
    words = {w: odds((t + prior * opening[w[:OPENING]]) / (n + prior)) for w, t, n in counts}
    clean = np.array([n - t for _, t, n in counts], dtype=np.float64)
    values = np.array([words[w] for w, _, _ in counts])
    weights = clean / max(clean.sum(), 1)
    drift = max(0.5, float(np.sqrt((weights * values**2).sum()))) if len(values) else 0.5
    model = PassageModel(words, {k: odds(p) for k, p in opening.items()}, drift)
    if clean.sum():
        model.decay = min(8.0, _decay(values - drift, weights))
    return model


def best_cut(pairs: list[tuple[int, float]]) -> float:
    """The value that parts clean from toxic evidence with the fewest mistakes, in the middle
    of the widest such gap; toxic texts have the lower values."""
    pairs = sorted((value, label) for label, value in pairs)
    if not pairs or len({label for _, label in pairs}) < 2:
        return math.log(0.01)
    wrong = sum(label for _, label in pairs)
    best, cut = (-wrong, 0.0), pairs[0][0] - 1
    for (value, label), (following, _) in zip(pairs, pairs[1:]):
        wrong += -1 if label else 1
        if following > value and (-wrong, following - value) > best:
            best, cut = (-wrong, following - value), (value + following) / 2
    return cut


def score_toxicity(docs: DataFrame, model: PassageModel, text: str = "text") -> DataFrame:
    """Add ``toxicity_score`` (0 to 1) and ``toxic_passages`` (first word, end word, score).

    Words are runs of letters, counted from 0. All columns and rows stay; null and empty texts
    have no passages and the score of a text without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, text):
                found = [shared.value.passages(t) for t in part.column(text).to_pylist()]
                scores = pa.array([shared.value.probability(e) for _, e in found], pa.float64())
                spans = pa.array([[{"start": a, "end": b, "score": s} for a, b, s in p] for p, _ in found], kind)
                yield pa.RecordBatch.from_arrays([*part.columns, scores, spans], [*part.schema.names, "toxicity_score", "toxic_passages"])

    out = docs.drop("toxicity_score", "toxic_passages")
    fields = out.select(
        "*", F.lit(0.0).alias("toxicity_score"), F.expr("array(struct(1 AS start, 1 AS end, 0D AS score))").alias("toxic_passages")
    )
    return out.mapInArrow(run, fields.schema)
