"""Feature vectors cached in blocks for iterative algorithms."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagestrata.clustering.model import Model
from pagestrata.operators.keyed import top_per_key
from pagestrata.operators.statistics import Scaler
from pagestrata.schemas import FEATURES
from pagestrata.session import limit_batches
from pagestrata.workspace import cached

# Tasks with fewer than MIN_TASK_ROWS rows are mostly overhead. Above BALANCED_CORE_ROWS rows per
# core, there are enough input splits to use all cores without a shuffle.
MIN_TASK_ROWS = 50_000
BALANCED_CORE_ROWS = 5_000_000
# Above this many tasks, partial results are merged with a shuffle instead of on the driver.
DIRECTLY_SUMMED_TASKS = 256


def vectors_to_block(vectors: pa.Array) -> np.ndarray:
    """Convert a batch of vectors to a matrix with one row per feature and one column per point."""
    return np.ascontiguousarray(
        vectors.flatten().to_numpy().reshape(len(vectors), -1).T
    )


def nearest_centroid_wide(model: Model) -> Column:
    """Find the nearest centroid index with a UDF, for vectors too wide for a SQL expression."""

    @F.arrow_udf("int")
    def nearest(features: pa.Array) -> pa.Array:
        return pa.array(model.nearest(vectors_to_block(features)), pa.int32())

    return nearest("features")


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"block": [vectors_to_block(batch["features"]).tobytes()]}
        )


def _unpacked(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for packed in batch["block"]:
            yield np.frombuffer(packed.as_buffer()).reshape(width, -1)


def _deduplicate_points(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct points in a block and their hashes."""
    hashes = np.zeros(block.shape[1], np.uint64)
    for feature in block + 0.0:
        hashes = hash_array((hashes + 1) ^ feature.view(np.uint64))
    hashes, first_indices = np.unique(hashes, return_index=True)
    return block[:, first_indices], hashes


def _select_lowest_scoring(
    entries: Iterable[tuple[tuple, float]], count: int
) -> list[tuple[tuple, float]]:
    """Deduplicate (point, score) pairs by point and return the ``count`` lowest-scoring pairs."""
    return sorted(dict(entries).items(), key=lambda entry: entry[1])[:count]


@dataclass(frozen=True)
class Points:
    """A ``features`` DataFrame with its summary statistics and cached blocks.

    Each block packs thousands of vectors into one value, avoiding per-row JVM work on each pass.
    """

    rows: DataFrame
    scaler: Scaler
    blocks: DataFrame
    partitions: int

    def total(
        self, block_fn: Callable[[np.ndarray], np.ndarray], *shape: int
    ) -> np.ndarray:
        """Apply ``block_fn`` to every block and sum the fixed-shape results in a single pass."""
        width = len(self.scaler.mean)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for block in _unpacked(batches, width):
                sums += block_fn(block)
            yield pa.record_batch({"sums": [sums.ravel()]})

        total = np.zeros(math.prod(shape))
        if total.size and self.scaler.n:
            partials_df = self.blocks.mapInArrow(sum_partition, "sums array<double>")
            if self.partitions <= DIRECTLY_SUMMED_TASKS:
                total += np.sum([row.sums for row in partials_df.collect()], axis=0)
            else:
                totals_df = (
                    partials_df.select(F.posexplode("sums")).groupBy("pos").sum("col")
                )
                total += [value for _, value in sorted(totals_df.collect())]
        return total.reshape(shape)

    def lowest(
        self, score_fn: Callable[..., Iterable[np.ndarray]], counts: Sequence[int]
    ) -> list[np.ndarray]:
        """Return the ``counts[i]`` lowest-scoring distinct points per score array, in one pass.

        ``score_fn`` takes a block and its point hashes. Infinite scores are ignored.
        """
        width = len(self.scaler.mean)

        def select_lowest(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            best = [[] for _ in counts]
            for block, hashes in map(_deduplicate_points, _unpacked(batches, width)):
                for index, (scores, count) in enumerate(
                    zip(score_fn(block, hashes), counts)
                ):
                    lowest_indices = np.argpartition(
                        scores, min(count, len(scores)) - 1
                    )[:count]
                    candidates = [
                        (tuple(block[:, i]), scores[i])
                        for i in lowest_indices
                        if scores[i] < np.inf
                    ]
                    best[index] = _select_lowest_scoring(
                        best[index] + candidates, count
                    )
            if rows := [
                (index, *entry) for index, pairs in enumerate(best) for entry in pairs
            ]:
                yield pa.record_batch(
                    [*map(pa.array, zip(*rows))], ["scoring", "point", "score"]
                )

        partials_df = self.blocks.mapInArrow(
            select_lowest, "scoring long, point array<double>, score double"
        )
        if self.partitions > DIRECTLY_SUMMED_TASKS:
            partials_df = partials_df.groupBy("scoring", "point").agg(
                F.min("score").alias("score")
            )
            partials_df = top_per_key(
                partials_df, "scoring", ["score"], max(counts), "rank"
            )
        entries = [[] for _ in counts]
        for row in partials_df.collect():
            entries[row.scoring].append((tuple(row.point), row.score))
        selected = map(_select_lowest_scoring, entries, counts)
        return [
            np.reshape([point for point, _ in pairs], (-1, width)) for pairs in selected
        ]


@contextmanager
def cached_points(
    rows: DataFrame, width: int = len(FEATURES), partitions: int | None = None
) -> Iterator[Points]:
    """Compute feature statistics and cache the vectors until the context exits."""
    # Blocks are few and large, so a row limit alone would load a whole partition as one batch.
    limit_batches(rows.sparkSession)
    scaler = Scaler.fit(rows, width)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if partitions is None and MIN_TASK_ROWS < scaler.n < cores * BALANCED_CORE_ROWS:
        partitions = min(cores, math.ceil(scaler.n / MIN_TASK_ROWS))
    features_df = rows.select("features")
    partitioned_df = features_df.repartition(partitions) if partitions else features_df
    with cached(partitioned_df.mapInArrow(_pack_blocks, "block binary")) as blocks_df:
        yield Points(
            features_df,
            scaler,
            blocks_df,
            partitions or blocks_df.rdd.getNumPartitions(),
        )
