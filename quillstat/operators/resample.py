"""Bootstrap resamples as sums, without moving or joining a single draw.

A replicate redraws all rows of a group with replacement. How many of its draws fall on a part of
the rows follows from the sizes of the parts alone, by a series of binomial splits. Every task works
out the share of its own partition from the same seeded splits, draws that many of its rows and
passes on only the sums, so that all shares together are exactly the size of the group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.session import reliable_checkpoint

#: Row weights of all replicates held at once.
_WEIGHTS = 1 << 22


def share_of_part(sizes: np.ndarray, part: int, n_boot: int, seed: Sequence[int]) -> np.ndarray:
    """For each replicate, how many of its ``sum(sizes)`` draws fall on one of the parts.

    The parts are split in halves until one is left; a split is seeded by its place, so that the
    shares of all parts fit together whoever computes them.
    """
    upto = np.append(0, np.cumsum(sizes))
    first, end, draws = 0, len(sizes), np.full(n_boot, upto[-1], dtype=np.int64)
    while end - first > 1:
        middle = (first + end) // 2
        whole = upto[end] - upto[first]
        left = np.random.default_rng([*seed, first, end]).binomial(draws, (upto[middle] - upto[first]) / whole if whole else 0.0)
        first, end, draws = (first, middle, left) if part < middle else (middle, end, draws - left)
    return draws


def _weighted_sums(values: np.ndarray, draws: np.ndarray | None, rng: np.random.Generator, n_boot: int) -> np.ndarray:
    """For each replicate, the sums of the columns of ``values`` over ``draws`` drawn rows, or with
    Poisson(1) weights."""
    n, sums = len(values), np.zeros((n_boot, values.shape[1]))
    step = max(1, _WEIGHTS // n)
    for start in range(0, n_boot, step):
        end = min(start + step, n_boot)
        if draws is None:
            weights = rng.poisson(1.0, (end - start, n))
        else:
            replicate = np.repeat(np.arange(end - start), draws[start:end])
            weights = np.bincount(replicate * n + rng.integers(0, n, len(replicate)), minlength=(end - start) * n).reshape(-1, n)
        sums[start:end] = weights @ values
    return sums


def resampled_sums(df: DataFrame, group: str, values: Sequence[str], n_boot: int, seed: int = 0, poisson: bool = False) -> DataFrame:
    """(replicate, group, ``values``): in each of ``n_boot`` replicates, the sums of the columns
    ``values`` over the resampled rows of each group.

    ``group`` holds small whole numbers and no column may be null. A replicate has as many draws of
    each group as the group has rows; with ``poisson`` every row instead counts a Poisson(1) number
    of times, which needs no sizes. Results repeat for the same seed and partitions.
    """
    names = list(values)
    rows = reliable_checkpoint(df.select(F.col(group).cast("long").alias("_g"), *[F.col(c).cast("double").alias(c) for c in names]))
    rows = rows.withColumn("_part", F.spark_partition_id())
    sizes: dict[int, np.ndarray] = {}
    if not poisson:
        counts = rows.groupBy("_g", "_part").count().collect()  # one number for each partition and group
        for g, part, n in counts:
            sizes.setdefault(g, np.zeros(1 + max(r["_part"] for r in counts), dtype=np.int64))[part] = n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        left: dict[int, tuple[int, np.ndarray]] = {}
        rng = None
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column("_part")[0].as_py()
            rng = rng or np.random.default_rng([seed, part, 1])
            groups = batch.column("_g").to_numpy()
            table = np.column_stack([batch.column(c).to_numpy() for c in names])
            for g in np.unique(groups).tolist():
                chosen, draws = table[groups == g], None
                if not poisson:
                    n, waiting = left.get(g) or (int(sizes[g][part]), share_of_part(sizes[g], part, n_boot, [seed, g]))
                    draws = rng.binomial(waiting, len(chosen) / n)
                    left[g] = (n - len(chosen), waiting - draws)
                sums[g] = sums.get(g, 0) + _weighted_sums(chosen, draws, rng, n_boot)
        for g, found in sums.items():
            columns = [pa.array(np.arange(n_boot, dtype=np.int32)), pa.array(np.full(n_boot, g)), *map(pa.array, found.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["replicate", group, *names])

    schema = f"replicate int, `{group}` long, " + ", ".join(f"`{c}` double" for c in names)
    return rows.mapInArrow(run, schema).groupBy("replicate", group).agg(*[F.sum(c).alias(c) for c in names])
