"""Aligning the tokens that two tokenizers make of the same bytes.

Each token points to the token of the other tokenizer that overlaps it and reaches farthest to
the right. Following these pointers ends, for all tokens between two places where both tokenizers
cut, at the same token. Instead of walking, every pointer is replaced by its target's pointer
until none changes, so the number of steps is the logarithm of the longest way, for all tokens at
once; tokens with the same end form a group.

Neither tokenizer joins a word with the blank behind it. A text's alignment is therefore put
together from those of its words, each with the blanks before it, and a word's alignment is
remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.llm.blocks import row_blocks
from quillstat.llm.tables import nullable, small, stored

#: Words remembered by a worker, about 400 bytes each.
_MEMORY = 300_000

_BEFORE_BLANKS = re.compile(r"(?<=\S)(?=[ \n])")
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


def overlaps(ends: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For tokens with these ends, the first and last of the other tokens that overlap each."""
    return np.searchsorted(others, np.append(0, ends[:-1]), side="right"), np.searchsorted(others, ends, side="left")


def group_labels(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both, the last token of its group, by pointer jumping.

    Both must cover the same bytes without gaps.
    """
    n = len(ends_a)
    right_b, right_a = overlaps(ends_a, ends_b)[1], overlaps(ends_b, ends_a)[1]
    final = ends_a[right_a] == ends_b
    target = np.concatenate([n + right_b, np.where(final, n + np.arange(len(ends_b)), right_a)])
    while True:
        further = target[target]
        if np.array_equal(further, target):
            return target[:n], target[n:]
        target = further


class TokenAligner:
    """Aligns texts between a byte-level BPE tokenizer (A, a ``tokenizers`` file) and a
    ``sentencepiece`` model with byte fallback that puts a blank before each text (B)."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        written = self.a.decode_batch([[i] for i in range(len(names))], skip_special_tokens=False) + [p.replace("▁", " ") for p in pieces]
        if any(re.search(r"\S[ \n]", token) for token in written):
            raise ValueError("a token holds a blank behind another character")
        self.sizes_a = np.array([len(t) for t in names])  # one character a byte
        self.bytes_b = [bytes.fromhex(m[1]) if (m := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]
        self.sizes_b = np.array([len(p) for p in self.bytes_b])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = array("q")  # tokens of A and B, groups and links of each word, and where its links begin
        self.links = array("q")

    def _learn(self, words: list[str]) -> None:
        """Align new words, one behind the other. Where the tokens do not give back the words'
        bytes, the words are halved until those with the fault stand alone; these are unknown (-1)."""
        words = [" a", *words]
        text = "".join(words)
        ids_a = np.array(self.a.encode(text, add_special_tokens=False).ids)
        ids_b = self.b.encode(text[1:], num_threads=1)
        if b"".join([self.bytes_b[i] for i in ids_b]) != text.encode() or self.sizes_a[ids_a].sum() != len(text.encode()):
            if len(words) == 2:
                self.known[words[1]] = -1
            else:
                half = len(words) // 2
                self._learn(words[1:half + 1])
                self._learn(words[half + 1:])
            return
        ids_b = np.array(ids_b)
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        label_a, label_b = group_labels(ends_a, ends_b)
        cuts_a, cuts_b = (np.append(np.flatnonzero(np.diff(x)) + 1, len(x)).tolist() for x in (label_a, label_b))
        written_a, written_b = list(map(str, ids_a.tolist())), list(map(str, ids_b.tolist()))
        groups, i, j = [], 0, 0
        for k, m in zip(cuts_a, cuts_b):
            groups.append(f"{','.join(written_a[i:k])}|{','.join(written_b[j:m])}")
            i, j = k, m
        first, last = overlaps(ends_a, ends_b)
        n = last - first + 1
        partner = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        words_end = np.cumsum([len(w.encode()) for w in words])
        of_a, of_b = (np.searchsorted(x, words_end, side="right") for x in (ends_a, ends_b))
        of_group = np.searchsorted(ends_a[np.array(cuts_a) - 1], words_end, side="right")
        of_links = np.cumsum(n)[of_a - 1]
        per_word = [np.diff(x, prepend=0) for x in (of_a, of_b, of_group, of_links)]
        begin = len(self.links) + of_links - per_word[3]
        self.counts.frombytes(np.stack([*per_word, begin], axis=1).astype(np.int64).tobytes())
        self.links.frombytes((np.repeat(ids_a, n) * len(self.sizes_b) + ids_b[partner]).astype(np.int64).tobytes())
        start = 0
        for word, end in zip(words, of_group.tolist()):
            self.known[word] = len(self.groups)
            self.groups.append(";".join(groups[start:end]))
            start = end

    def align(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, pa.Array]:
        """For each text its groups as ``a1,a2|b1;a3|b2,b3``, the numbers of tokens of A and B and
        of groups, and its distinct links as (a, b, n) with the number of times each occurs."""
        split = [_BEFORE_BLANKS.split(" " + text) if text else [] for text in texts]
        if len(self.known) > _MEMORY:
            self.forget()
        new = [w for w in set().union(*split) if w not in self.known]
        if new:
            # A word that ends in a blank is the end of a text; another one behind it could change its tokens.
            self._learn([w for w in new if not w[-1].isspace()])
            for word in new:
                if word[-1].isspace():
                    self._learn([word])
        words = [[self.known[w] for w in text] for text in split]
        words = [[] if -1 in text else text for text in words]
        groups = [";".join([self.groups[w] for w in text]) for text in words]
        owner = np.repeat(np.arange(len(texts)), [len(w) for w in words])
        chosen = np.frombuffer(self.counts, dtype=np.int64).reshape(-1, 5)[np.array([w for text in words for w in text], dtype=np.int64)]
        totals = np.stack([np.bincount(owner, chosen[:, i], len(texts)).astype(np.int64) for i in range(3)], axis=1)
        n, begin = chosen[:, 3], chosen[:, 4]
        at = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
        span = len(self.sizes_a) * len(self.sizes_b)
        pairs, times = np.unique(np.repeat(owner, n) * span + np.frombuffer(self.links, dtype=np.int64)[at], return_counts=True)
        owner, pairs = np.divmod(pairs, span)
        a, b = np.divmod(pairs, len(self.sizes_b))
        links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (a, b, times)], ["a", "b", "n"])
        return groups, totals, pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32), links)


@lru_cache(maxsize=1)
def token_aligner(path_a: str, path_b: str) -> TokenAligner:
    """The aligner of a Python worker, kept with its memory for the tasks to come."""
    return TokenAligner(path_a, path_b)


def align_tokens(docs: DataFrame, path_a: str, path_b: str, text: str = "text") -> DataFrame:
    """The alignment of every text between two tokenizers, whose files all executors can read.

    Returns all columns but the text, then ``n_a``, ``n_b`` and ``n_groups``, the ``groups`` as
    ``a1,a2|b1;a3|b2,b3`` with token ids in order, and the ``links``: the id pairs of tokens that
    share bytes, each with its number of occurrences in the text. Columns of these names are
    replaced. Texts that are null or empty, or that a tokenizer's tokens do not give back exactly,
    have no tokens: zeros, an empty string and an empty list.
    """
    kept = docs.drop("n_a", "n_b", "n_groups", "groups", "links")
    fields = kept.drop(text).selectExpr("*", "0L AS n_a", "0L AS n_b", "0L AS n_groups", "'' AS groups").withColumn(
        "links", F.lit(None).cast("array<struct<a:int,b:int,n:int>>"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = token_aligner(path_a, path_b)
        for batch in batches:
            for part in row_blocks(batch, text):
                groups, totals, links = aligner.align(part.column(text).to_pylist())
                names = [n for n in part.schema.names if n != text]
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(n) for n in names], *map(pa.array, totals.T.copy()), pa.array(groups, pa.string()), links],
                    [*names, "n_a", "n_b", "n_groups", "groups", "links"],
                )

    return kept.mapInArrow(run, nullable(fields.schema))


def score_links(aligned: DataFrame) -> DataFrame:
    """How common each text's links are among all rows of ``aligned``, which has ``links``.

    The count of an id pair is the number of rows that hold it. The links give way to their number
    ``n_links``, the number ``n_best`` of those whose count is the highest for their first token,
    ties included, and ``count_sum``, the sum of their counts. All are 0 for a row without links.
    """
    rows = stored(aligned.drop("n_links", "n_best", "count_sum").withColumn("_row", F.monotonically_increasing_id()), "alignments")
    links = rows.selectExpr("_row", "inline(links)")
    counts = stored(links.groupBy("a", "b").agg(F.count("*").alias("held")), "link-counts")
    highest = counts.groupBy("a").agg(F.max("held").alias("most"))
    ranked = stored(counts.join(highest, "a").selectExpr("a", "b", "held", "held = most AS best"), "link-ranks")
    sums = links.join(small(ranked), ["a", "b"]).groupBy("_row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("held")).alias("count_sum"))
    return rows.drop("links").join(sums, "_row", "left").drop("_row").fillna(0, ["n_links", "n_best", "count_sum"])
