"""Packing token sequences into as few fixed-size training sequences as possible.

Documents are tokenised, longer ones are cut into full sequences, and the pieces are packed by
bin completion: take the largest piece left, enumerate the undominated ways of filling the rest
of its sequence, and branch over them, least waste first; a branch is given up once its waste
reaches that of the best solution known, which at the start is a best-fit packing.

The search works on how many pieces of each length there are, never on the pieces themselves: a
filling is repeated as long as its lengths last. The plan thus has a size bounded by the
sequence length, however many documents there are, and pieces are then matched with the
places of their length by joins.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstat.llm.blocks import row_blocks
from quillstat.llm.tables import nullable, stored

#: Bytes of words and their tokens after which a worker forgets those it has not met lately, and
#: what an entry takes beside them.
_MEMORY, _ENTRY = 24 << 20, 200


#: A word of plain letters and the marks behind it, which every tokenizer here keeps apart.
_PLAIN = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!#$%&*,.:;?]*)")


class _Known(dict):
    """What ``make`` gives for each key, made when the key is first asked for."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make = make

    def __missing__(self, key: str) -> bytes:
        self[key] = found = self.make(key)
        return found


class WordTokenizer:
    """Encodes texts with a lower-casing byte-level BPE tokenizer that never joins text across
    white space. The tokens of words are remembered: after every ``memory`` bytes of them, those
    not met since the time before are forgotten. Plain words go straight to the tokenizer's model,
    without the work that finds their place in the text."""

    def __init__(self, path: str, end_id: int = 0, memory: int = _MEMORY):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.written = {code: split.pre_tokenize_str(chr(code))[0][0] for code in range(0xC0, 0x100)}
        self.codes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.end = np.array([end_id], dtype="<u4").tobytes()
        self.limit, self.held = memory, 0
        self.memory, self.parts = _Known(self._word), _Known(self._part)
        self.older_memory, self.older_parts = self.memory, self.parts

    def _part(self, part: str) -> bytes:
        known = self.older_parts.get(part)
        if known is None:
            codes = self.codes
            known = b"".join([codes[t.id] for t in self.model.tokenize(part if part.isascii() else part.translate(self.written))])
        self.held += len(part) + len(known) + _ENTRY
        return known

    def _word(self, word: str) -> bytes:
        known = self.older_memory.get(word)
        if known is None:
            plain = _PLAIN.fullmatch(word)
            if plain:
                letters, marks = plain.groups()
                known = self.parts[letters.lower()]
                if marks:
                    known += self.parts[marks]
            else:
                known = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        self.held += len(word) + len(known) + _ENTRY
        return known

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of every text, the end id last."""
        if self.held > self.limit:
            self.older_memory, self.older_parts = self.memory, self.parts
            self.memory, self.parts, self.held = _Known(self._word), _Known(self._part), 0
        known = self.memory.__getitem__
        return [b"".join(map(known, (text or "").replace("\n", " ").split(" "))) + self.end for text in texts]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a Python worker, kept with its memory for the tasks to come."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, text: str = "text") -> DataFrame:
    """The token pieces of every document: all columns but the text, then ``piece`` (from 0),
    ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit tokens).

    ``tokenizer`` is a tokenizer file that every executor can read. Each document ends with
    token 0, so a null or empty text gives one piece of one token. Only documents longer than
    ``capacity`` are cut. Repeated rows are documents of their own.
    """
    kept = docs.drop("piece", "start", "length", "ids")
    fields = kept.drop(text).select("*", F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("length"), F.lit(b"").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            for part in row_blocks(batch, text):
                rows, pieces, ids = [], [], []
                for row, tokens in enumerate(encoder.encode(part.column(text).to_pylist())):
                    for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                        rows.append(row)
                        pieces.append(piece)
                        ids.append(tokens[at : at + 4 * capacity])
                names = [n for n in part.schema.names if n != text]
                columns = [part.column(n).take(pa.array(rows, pa.int64())) for n in names]
                at = np.array(pieces, dtype=np.int64) * capacity
                lengths = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(pieces, pa.int32()), pa.array(at), pa.array(lengths), pa.array(ids, pa.binary())],
                    [*names, "piece", "start", "length", "ids"],
                )

    return kept.mapInArrow(run, nullable(fields.schema))


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over length counts: the filling of each sequence takes, again and
    again, the longest piece that still fits."""
    left, plan = counts.copy(), []
    sizes = [s for s in range(capacity, 0, -1) if left[s]]
    while sizes:
        filling, room = [], capacity
        taken = np.zeros_like(left)
        for size in sizes:
            while size <= room and left[size] > taken[size]:
                filling.append(size)
                taken[size] += 1
                room -= size
        used = np.flatnonzero(taken)
        times = int((left[used] // taken[used]).min())
        left[used] -= times * taken[used]
        plan.append((tuple(filling), times))
        sizes = [s for s in sizes if left[s]]
    return plan


def _completions(counts: np.ndarray, sizes: list[int], room: int, width: int) -> list[tuple[int, tuple[int, ...]]]:
    """Up to ``width`` fillings of ``room`` with any number of pieces and the least waste, as
    (waste, filling), each with another longest piece; the further pieces are as long as can be."""
    mask, reachable = (1 << room + 1) - 1, [1]
    for size in sizes:
        sums, left, step = reachable[-1], min(int(counts[size]), room // size), 1
        while left:
            step = min(step, left)
            sums |= sums << step * size & mask
            left -= step
            step *= 2
        reachable.append(sums)
    best = reachable[-1].bit_length() - 1
    found, top = [], len(sizes)
    while len(found) < width and reachable[top] >> best & 1:
        filling, rest, at = [], best, top
        while rest:
            size = sizes[at - 1]
            times = min(int(counts[size]), rest // size)
            while not reachable[at - 1] >> rest - times * size & 1:
                times -= 1
            at -= 1
            if times and not filling:
                top = at
            filling += [size] * times
            rest -= times * size
        found.append((room - best, tuple(filling)))
    return found


def fillings(counts: np.ndarray, room: int, width: int) -> list[tuple[int, ...]]:
    """Undominated fillings of ``room`` with any number of pieces, least waste first.

    A filling is dominated when one of its pieces could be swapped for a longer one that also
    fits. Fillings with one or two pieces come first among equals; where too few of them leave no
    waste, a table of the sums that can be reached gives the rest. At most ``width`` are returned.
    """
    sizes = np.flatnonzero(counts[: room + 1])
    if not len(sizes):
        return [()]

    at = np.searchsorted(sizes, np.minimum(room - sizes, sizes), side="right") - 1
    at = at - ((at >= 0) & (sizes[at] == sizes) & (counts[sizes] < 2))
    waste = np.where(at >= 0, room - sizes - sizes[np.maximum(at, 0)], room - sizes)
    order = np.argsort(waste[::-1], kind="stable")[:width]
    found = [(int(waste[i]), (int(sizes[i]), *([int(sizes[at[i]])] if at[i] >= 0 else []))) for i in len(sizes) - 1 - order]
    if len(found) < width or found[-1][0]:
        found += _completions(counts, sizes.tolist(), room, width)
    best = {filling: waste for waste, filling in found}
    return sorted(best, key=lambda f: (best[f], len(f), f))[:width]


def bin_completion(counts: np.ndarray, capacity: int, width: int = 3, nodes: int = 3000) -> list[tuple[tuple[int, ...], int]]:
    """A plan of (filling, how often) that places all pieces; counts[s] pieces have length s.

    Depth-first branch and bound within ``nodes`` steps. The incumbent starts as the best-fit
    plan; a branch ends when the waste so far reaches the incumbent's or the incumbent meets
    the lower bound of all tokens divided by the capacity.
    """
    total = int((counts * np.arange(len(counts))).sum())
    best = best_fit(counts, capacity)
    bound, bins = -(-total // capacity), sum(times for _, times in best)
    stack = [(counts, 0, 0, None)]
    while stack and bins > bound and nodes:
        nodes -= 1
        left, used, waste, path = stack.pop()
        if used + -(-int((left * np.arange(len(left))).sum()) // capacity) >= bins or waste >= bins * capacity - total:
            continue
        present = np.flatnonzero(left)
        if not len(present):
            best, bins = [], used
            while path:
                best.append(path[0])
                path = path[1]
            continue
        largest = int(present[-1])
        rest = left.copy()
        rest[largest] -= 1
        for extra in reversed(fillings(rest, capacity - largest, width)):
            filling = (largest, *extra)
            needs = np.bincount(filling, minlength=len(left))
            some = np.flatnonzero(needs)
            times = int((left[some] // needs[some]).min())
            stack.append((left - times * needs, used + times, waste + times * (capacity - sum(filling)), ((filling, times), path)))
    return best


def pack(pieces: DataFrame, capacity: int = 2048, length: str = "length") -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` in that sequence.

    All columns stay. Pieces of a sequence lie one after the other from 0. Lengths must be from
    1 to ``capacity``; an empty table stays empty.
    """
    spark = pieces.sparkSession
    numbered = stored(
        pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_part", F.spark_partition_id()), "pieces")
    per_part = numbered.groupBy(F.col(length).alias("_size"), "_part").agg(F.count("*").alias("_n"))
    per_part = stored(per_part, "piece-counts")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in per_part.groupBy("_size").agg(F.sum("_n").alias("n")).collect():
        counts[row["_size"]] = row["n"]
    places, sequence, given = [], 0, np.zeros_like(counts)
    for filling, times in bin_completion(counts, capacity):
        offset = 0
        for size in sorted(set(filling), reverse=True):
            each = filling.count(size)
            first = int(given[size])
            places.append((size, first, first + times * each, each, sequence, offset))
            given[size] += times * each
            offset += each * size
        sequence += times
    plan = spark.createDataFrame(places, "_size int, _from long, _to long, _each int, _sequence long, _offset long")
    before = Window.partitionBy("_size").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    own = Window.partitionBy(length, "_part").orderBy("_row")
    ranked = numbered.withColumn("_own", F.row_number().over(own) - 1)
    placed = (
        ranked.withColumn("_size", F.col(length)).join(offsets.drop("_n"), ["_size", "_part"])
        .withColumn("_at", F.col("_before") + F.col("_own"))
        .join(F.broadcast(plan), "_size").filter("_at >= _from AND _at < _to")
    )
    step = F.col("_at") - F.col("_from")
    return placed.select(
        *[c for c in numbered.columns if c not in ("_row", "_part")],
        (F.col("_sequence") + F.floor(step / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + step % F.col("_each") * F.col("_size")).cast("long").alias("offset"),
    )
