"""Removal of repeated passages through a de Bruijn graph of word runs.

The graph's nodes are content-selected runs of words and its edges join runs that follow each
other in a text. A join keeps the nodes that occur more than once; where such nodes follow each
other in a text they form a path, whose windows are the only ones that can repeat. Every window
along these paths is then compared over the whole corpus, at its place in its source, so what
is removed is exactly what repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstat.llm.blocks import WordBlock, row_blocks, words_of
from quillstat.llm.repeats import anchors, hash_rows, listed, repeated, repeated_anchors
from quillstat.llm.tables import nullable, text_key


def remove_repeats(docs: DataFrame, text: str = "text", window: int = 35) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words which also starts elsewhere, in
    another text or the same one.

    Adds ``n_words``, ``n_removed`` and ``kept_text`` (the words left, joined by one space) and
    drops the text; other columns and all rows stay. Null and empty texts have no words.
    """
    k = (window + 1) // 2
    source = docs.drop("text_key", "hashes", "n_words", "n_removed", "kept_text").withColumn("text_key", text_key(text))
    texts = source.select("text_key", text)
    nodes = repeated_anchors(texts, text, k, window)

    def along_paths(part: pa.RecordBatch, block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
        starts, owners, _, _ = anchors(block, k, window)
        hashes, _ = block.windows(window)
        edges = np.searchsorted(starts, block.first)
        kept = np.zeros(len(starts), dtype=bool)
        for row, own in enumerate(listed(part.column("hashes"))):
            run = slice(edges[row], edges[row + 1])
            kept[run] = np.isin(owners[run], own)
        return hashes[kept], starts[kept]

    windows = repeated(hash_rows(texts.join(nodes, "text_key"), text, along_paths), "windows")
    copied = texts.groupBy("text_key").agg(F.count("*").alias("n")).filter("n > 1 AND text_key IS NOT NULL").select("text_key", F.lit(True).alias("copied"))
    marks = windows.join(copied, "text_key", "full")
    keep = [c for c in source.columns if c not in (text, "text_key")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, text):
                block = words_of(part.column(text))
                hashes, starts = block.windows(window)
                edges, counts = np.searchsorted(starts, block.first), block.counts()
                removed, kept = [], []
                everywhere = part.column("copied").to_pylist()
                for row, (own, words) in enumerate(zip(listed(part.column("hashes")), part.column(text).to_pylist())):
                    at = slice(edges[row], edges[row + 1])
                    hit = starts[at] if everywhere[row] else starts[at][np.isin(hashes[at], own)] if own is not None else starts[:0]
                    change = np.zeros(counts[row] + 1, dtype=np.int64)
                    np.add.at(change, hit - block.first[row], 1)
                    np.add.at(change, hit - block.first[row] + window, -1)
                    left = np.flatnonzero(np.cumsum(change[:-1]) == 0) + block.first[row]
                    removed.append(int(counts[row] - len(left)))
                    data = block.data
                    kept.append(b" ".join([data[a:b].tobytes() for a, b in zip(block.starts[left].tolist(), block.ends[left].tolist())]).decode())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), pa.array(counts), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    [*keep, "n_words", "n_removed", "kept_text"],
                )

    more = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())]
    return source.join(marks, "text_key", "left").mapInArrow(run, nullable(T.StructType([*source.select(keep).schema, *more])))
