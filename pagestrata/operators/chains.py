"""Traversal of 'next page' link chains using pointer jumping."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagestrata.workspace import (
    scratch_folder,
    write_scratch_table,
    write_scratch_table_with_metrics,
)

# Jump tables up to this estimated in-memory size are broadcast.
BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 64


def _materialise_jumps(jumps: DataFrame, folder: str) -> DataFrame:
    """Materialise a jump table and add a join hint based on its size.

    Large tables use a sort-merge join, so adaptive execution can split the skewed partition when
    many chains converge on one page.
    """
    row_bytes = (
        F.octet_length("from_url") + F.octet_length("page_url") + _ROW_OVERHEAD_BYTES
    )
    jumps, metrics = write_scratch_table_with_metrics(
        jumps, folder, size=F.zeroifnull(F.sum(row_bytes))
    )
    return jumps.hint("broadcast" if metrics["size"] <= BROADCAST_BYTES else "merge")


def _advance(rows: DataFrame, jumps: DataFrame) -> DataFrame:
    """Advance each row's ``page_url`` by one jump, dropping rows whose chain ends earlier."""
    return (
        rows.withColumnRenamed("page_url", "from_url")
        .join(jumps, "from_url")
        .drop("from_url")
    )


def _compose_jumps(jumps: DataFrame) -> DataFrame:
    composed_jumps = reduce(
        _advance, [jumps] * 3, jumps.withColumnRenamed("from_url", "origin")
    )
    return composed_jumps.withColumnRenamed("origin", "from_url")


def _longer_walks(walks: DataFrame, jumps: DataFrame, length: int) -> DataFrame:
    """Extend walks of ``length`` pages by three jumps of that length, and deduplicate visits."""
    segments = [walks]
    for _ in range(3):
        segments.append(
            _advance(segments[-1], jumps).withColumn("hop", F.col("hop") + length)
        )
    visits = reduce(DataFrame.unionByName, segments)
    return visits.groupBy(*visits.drop("hop").columns).agg(F.min("hop").alias("hop"))


def walk_chains(
    starts: DataFrame,
    edges: DataFrame,
    on_pass: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    """Return every ``page_url`` reachable from each distinct row of ``starts``, with its ``hop``.

    ``edges`` maps a ``page_url`` to its ``next_url``. A walk ends at a URL with no outgoing edge,
    or before revisiting a page. Each pass quadruples the walk length, so a chain of a million
    pages takes ten passes.

    ``on_pass`` is called with each pass's new rows and their count, beginning with the start rows.
    It returns the ``start_url`` of each walk that can stop early.
    """
    walks = starts.distinct().withColumns(
        {"page_url": F.col("start_url"), "hop": F.lit(0)}
    )
    jumps = edges.select("page_url", "next_url").toDF("from_url", "page_url")
    length, pass_results = 1, []
    with scratch_folder(starts.sparkSession) as folder:
        while True:
            is_new, is_frontier = (
                F.col("hop") >= length // 4,
                F.col("hop") == length - 1,
            )
            counters = {"new": F.count_if(is_new), "open": F.count_if(is_frontier)}
            walks, metrics = write_scratch_table_with_metrics(walks, folder, **counters)
            pass_results.append(walks.filter(is_new))
            if on_pass:
                walks = walks.join(
                    on_pass(pass_results[-1], metrics["new"]), "start_url", "left_anti"
                )
            if not metrics["open"]:
                return write_scratch_table(reduce(DataFrame.unionByName, pass_results))
            jumps = _materialise_jumps(
                jumps if length == 1 else _compose_jumps(jumps), folder
            )
            walks, length = _longer_walks(walks, jumps, length), 4 * length
