"""Grouping the spelling variants of a corpus' words.

Two words are near if one inserted, deleted or replaced letter makes one of the other. All such
edits of a word are generated as hashes and looked up in Bloom filters, one for each word length,
which every task holds. Only the few edits that a filter knows are written out and joined with the
vocabulary, which removes the false ones. The filters have a fixed size: a vocabulary too large
for them is looked up in slices, one after the other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstat.llm.blocks import mix, row_blocks
from quillstat.llm.tables import stored

#: Letters of a word once A-Z are in lower case.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
_RUN = re.compile("[a-zÀ-ÿ]+")

#: Words in the filters at a time. Each takes 4 to 8 bytes, so that about one edit in 1,000 is a false find.
FILTER_WORDS = 4_000_000
#: Different words that a task counts before it passes them on.
_COUNTED = 300_000
#: Words whose edits one task looks up, in a second or two.
_WORDS_PER_TASK = 20_000
#: Edits looked up at once.
_AT_ONCE = 1 << 18

_STEP = np.uint64(0xD6E8FEB86659FD93)
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))


def count_words(docs: DataFrame, text: str = "text", least_length: int = 6) -> DataFrame:
    """How often each word of ``least_length`` letters or more occurs, as (word, n).

    A word is a longest run of the letters A-Z, a-z and U+00C0 to U+00FF; A-Z are lowered.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            found = [(w, n) for w, n in counts.items() if len(w) >= least_length]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["word", "n"])

        for batch in batches:
            for part in row_blocks(batch, text):
                for whole in part.column(text).to_pylist():
                    if whole:
                        counts.update(_RUN.findall(whole.encode().lower().decode()))
                if len(counts) > _COUNTED:
                    yield counted()
        yield counted()

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the places of its words in the list and their letters, a row each."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        rows = max(1, _AT_ONCE // int(length))
        for start in range(0, len(at), rows):
            some = at[start : start + rows]
            yield some, np.array([words[i] for i in some], dtype=f"U{length}").view(np.uint32).reshape(len(some), length)


def _codes(letters: np.ndarray) -> np.ndarray:
    """A 64-bit code for each letter."""
    return mix(letters.astype(np.uint64) * _STEP)


def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(size, _STEP)))


class WordFilter:
    """Blocked Bloom filters, one for each word length: a word sets five bits of one 64-bit block.
    ``counts`` has the number of words of each length."""

    def __init__(self, counts: dict[int, int]):
        self.blocks = {length: 1 << max(0, n - 1).bit_length() for length, n in counts.items()}
        self.first = dict(zip(self.blocks, np.cumsum([0, *self.blocks.values()]).tolist()))
        self.bits = np.zeros(sum(self.blocks.values()), dtype=np.uint64)

    def places(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash, and the mixed hash that chooses its bits."""
        mixed = mix(hashes)
        return (mixed >> np.uint64(32)) % np.uint64(self.blocks[length]) + np.uint64(self.first[length]), mixed

    @staticmethod
    def bit(mixed: np.ndarray, i: int) -> np.ndarray:
        return np.uint64(1) << (mixed >> np.uint64(6 * i) & np.uint64(63))

    def slots(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Block and bits of every word."""
        places, bits = np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=np.uint64)
        for at, letters in _by_length(words):
            size = letters.shape[1]
            places[at], mixed = self.places(size, (_codes(letters) * _powers(size)[:-1]).sum(axis=1, dtype=np.uint64))
            bits[at] = np.bitwise_or.reduce([self.bit(mixed, i) for i in range(5)])
        return places, bits

    def known(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """Places in the flattened ``hashes`` of those that may belong to a word of this length."""
        places, mixed = self.places(length, hashes.ravel())
        blocks = self.bits[places]
        left = np.flatnonzero(blocks & self.bit(mixed, 0))
        for i in range(1, 5):
            left = left[(blocks[left] & self.bit(mixed[left], i)) != 0]
        return left

    def edits(self, words: list[str]) -> Iterator[tuple[int, str]]:
        """(word's place, edit) for each shorter edit and each one with a later letter that may be
        a word. The opposite edits are found from the other word."""
        for at, letters in _by_length(words):
            size = letters.shape[1]
            powers, codes = _powers(size), _codes(letters)
            terms = codes * powers[:-1]
            sums = np.cumsum(terms, axis=1, dtype=np.uint64)
            whole = sums[:, -1:]
            if size - 1 in self.blocks:
                for k in self.known(size - 1, sums - terms + (whole - sums) * _BACK):
                    row, i = divmod(int(k), size)
                    if not i or letters[row, i] != letters[row, i - 1]:  # of equal letters in a row, any gives the same
                        word = words[at[row]]
                        yield at[row], word[:i] + word[i + 1 :]
            if size in self.blocks:
                for letter, code in zip(LETTERS, _codes(np.array([ord(c) for c in LETTERS]))):
                    for k in self.known(size, whole - terms + code * powers[:-1]):
                        row, i = divmod(int(k), size)
                        if letters[row, i] < ord(letter):
                            word = words[at[row]]
                            yield at[row], word[:i] + letter + word[i + 1 :]


def _filled(words: DataFrame) -> WordFilter:
    """The filters of a table of words, at most a few times ``FILTER_WORDS``."""
    counts = {r["size"]: r["n"] for r in words.groupBy(F.length("word").alias("size")).agg(F.count("*").alias("n")).collect()}
    empty = WordFilter(counts)
    geometry = WordFilter.__new__(WordFilter)
    geometry.blocks, geometry.first = empty.blocks, empty.first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, bits = geometry.slots(batch.column("word").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(bits.view(np.int64))], ["block", "bits"])

    blocks = words.select("word").mapInArrow(run, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    empty.bits[blocks["block"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return empty


def near_words(vocabulary: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """Every pair of near words in a table of different words with their counts (word, n), in
    both directions, as (word, n, other, other_n)."""
    spark = vocabulary.sparkSession
    total = vocabulary.count()
    slices, found = max(1, -(-total // filter_words)), None
    spread = vocabulary.select("word", "n").repartition(total // _WORDS_PER_TASK + 1)  # few bytes, but much work
    for i in range(slices):
        part = vocabulary.filter(F.pmod(F.xxhash64("word"), F.lit(slices)) == i)
        shared = spark.sparkContext.broadcast(_filled(part))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                edits = list(shared.value.edits(batch.column("word").to_pylist()))
                rows = batch.take(pa.array([row for row, _ in edits], pa.int64()))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([edit for _, edit in edits], pa.string())], ["word", "n", "other"])

        probed = spread.mapInArrow(run, "word string, n long, other string")
        pairs = stored(probed.join(part.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other"), "near-words")
        shared.destroy()
        found = pairs if found is None else found.unionByName(pairs)
    return found.selectExpr("inline(array(struct(word, n, other, other_n), struct(other AS word, other_n AS n, word AS other, n AS other_n)))")


def follow(forms: DataFrame) -> DataFrame:
    """Where each word of (word, form) ends when forms are followed to the last, as (word, root).

    Every round replaces a root by its own root, so that the ways double. There must be no circles.
    """
    roots = stored(forms.toDF("word", "root"), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.filter("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def group_variants(
    docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """The words of a corpus with the more common spelling that each is a variant of.

    Words are those of ``count_words`` that occur ``least_count`` times or more. A word's ``form``
    is the most common of its near words, the first in code-point order among equals, if that
    occurs at least ``ratio`` times as often as the word (more than once, so that forms have no
    circles). ``root`` is where following forms ends, the word itself if it has none. ``n`` and
    ``form_n`` count occurrences and ``n_near`` near words. Null texts have no words, repeated rows
    count again, and other columns play no part.
    """
    vocabulary = stored(count_words(docs, text, least_length).filter(F.col("n") >= least_count), "vocabulary")
    first = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(vocabulary, filter_words).groupBy("word").agg(F.count("*").alias("n_near"), first.alias("best"))

    def if_form(value: Column) -> Column:
        return F.when(-F.col("best.less") >= ratio * F.col("n"), value)

    words = stored(
        vocabulary.join(near, "word", "left").select(
            "word", if_form(F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            if_form(-F.col("best.less")).alias("form_n")),
        "forms")
    roots = follow(words.filter("form IS NOT NULL").select("word", "form"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
