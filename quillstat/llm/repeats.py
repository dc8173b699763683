"""Content-selected words runs that occur more than once in a corpus.

Both ways of finding repeated passages begin alike. In every run of ``span`` words, one run of
``k`` words within it is selected by its content alone (the one with the smallest hash), so
equal passages select equal anchors. Anchors that occur once cannot lie in a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.llm.blocks import WordBlock, row_blocks, words_of
from quillstat.llm.tables import stored

_NONE = np.uint64(2**64 - 1)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """pick (np.minimum or np.maximum) over every run of ``width`` values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[: len(values) - step], values[step:])
        done += step
    return values


def anchors(block: WordBlock, k: int, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all runs of ``span`` words, the anchor hash of each, and the anchors' places
    and hashes."""
    hashes, at = block.windows(k)
    _, starts = block.windows(span)
    if not len(starts):
        none = np.empty(0, dtype=np.int64)
        return none, none.astype(np.uint64), none, none.astype(np.uint64)
    every = np.full(len(block.hashes), _NONE)
    every[at] = hashes
    width = span - k + 1
    smallest = _sliding(every, width, np.minimum)[starts]
    chosen = np.zeros(len(every) + 2 * width, dtype=np.uint64)
    chosen[starts + width] = smallest
    largest = _sliding(chosen, width, np.maximum)[1 : len(every) + 1]
    places = np.flatnonzero((every == largest) & (every != _NONE))
    return starts, smallest, places, every[places]


def in_texts(hashes: np.ndarray, places: np.ndarray, block: WordBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, hash) pairs, and whether the hash occurs more than once in the text."""
    rows = np.searchsorted(block.first, places, side="right") - 1
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(rows)))
    return rows[starts], hashes[starts], counts > 1


def hash_rows(docs: DataFrame, text: str, find) -> DataFrame:
    """Rows (hash, text_key, again) of what ``find(batch, block)`` selects in each distinct text
    of a task as (hashes, places)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in row_blocks(batch, text):
                keys = part.column("text_key").to_pylist()
                fresh = []
                for i, key in enumerate(keys):
                    if key is not None and key not in seen:
                        seen.add(key)
                        fresh.append(i)
                part = part.take(pa.array(fresh, pa.int64()))
                block = words_of(part.column(text))
                rows, hashes, again = in_texts(*find(part, block), block)
                owners = part.column("text_key").take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), owners, pa.array(again)], ["hash", "text_key", "again"])

    return docs.mapInArrow(run, "hash long, text_key long, again boolean")


def repeated(rows: DataFrame, name: str) -> DataFrame:
    """For each text, the hashes that also occur elsewhere, in another text or again in it."""
    dealt = rows.repartition("hash")
    counted = dealt.groupBy("hash").agg(F.min("text_key").alias("x"), F.max("text_key").alias("y"), F.max("again").alias("z"))
    common = dealt.join(counted.filter("x <> y OR z").select("hash"), "hash")
    return stored(common.groupBy("text_key").agg(F.collect_set("hash").alias("hashes")), name)


def repeated_anchors(docs: DataFrame, text: str, k: int, span: int) -> DataFrame:
    """For each text (by ``text_key``) with any, its anchors that occur more than once."""

    def find(_, block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
        _, _, places, hashes = anchors(block, k, span)
        return hashes, places

    return repeated(hash_rows(docs, text, find), "anchors")


def listed(column: pa.Array) -> list[np.ndarray | None]:
    """The rows of a list column as unsigned arrays."""
    values = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64) if len(column) else np.empty(0, dtype=np.uint64)
    sizes = column.value_lengths().to_pylist()
    rows, at = [], 0
    for size in sizes:
        rows.append(None if size is None else values[at : at + size])
        at += size or 0
    return rows
