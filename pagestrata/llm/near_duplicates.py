"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Compute a min-max hash signature per document and split it into LSH bands. Deduplicate identical
   shingle sets.
2. Use the minimum doc_id in each LSH bucket as its *pivot*. Buckets with the same pivot form a
   candidate group, which therefore contains every candidate pair from those buckets.
3. Split each group into blocks of bounded size. Compare the full shingle sets within each block,
   including the pivot, and emit one edge per document instead of all pairs.
4. If a multi-block group still has several connected components, compare the documents outside its
   largest component with all of its blocks. This resolves every remaining candidate pair.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagestrata.llm.components import connected_components
from pagestrata.llm.corpus import deduplicate_by_doc_id
from pagestrata.llm.minmax import Sets, SimilarityConfig
from pagestrata.llm.words import chunk_slices
from pagestrata.operators.costly import ensure_min_partitions
from pagestrata.operators.keyed import bloom_prefilter, bloom_anti_join
from pagestrata.workspace import (
    scratch_folder,
    write_scratch_table,
    shuffle_partitions,
    write_scratch_table_with_metrics,
)

SIMILARITY = SimilarityConfig()
# Approximate number of shingles per comparison block, including a fixed overhead per document.
BLOCK_SHINGLES = 250_000
_SHINGLES_PER_DOCUMENT = 100


def _iter_shingle_sets(
    docs: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[Sets]:
    for chunk in chunk_slices(docs["text"]):
        yield Sets.of(
            docs["doc_id"][chunk], docs["text"][chunk], similarity.shingle_words
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the shingle count, fingerprint and LSH buckets of each document that has words."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in (
            sets for batch in batches for sets in _iter_shingle_sets(batch, similarity)
        ):
            high, low = (half.view(np.int64) for half in sets.fingerprints())
            offsets = np.arange(len(sets.ids) + 1, dtype=np.int32) * similarity.bands
            buckets = sets.buckets(similarity).ravel().view(np.int64)
            columns = [
                sets.ids,
                sets.sizes,
                high,
                low,
                pa.ListArray.from_arrays(offsets, buckets),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "high", "low", "buckets"]
            )

    schema = "doc_id long, n_shingles long, high long, low long, buckets array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _min_doc_id_per_shared_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the keys shared by multiple documents, with their minimum doc_id as ``least``."""
    id_ranges = rows.groupBy(*keys).agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("last")
    )
    return id_ranges.filter("least < last").drop("last")


def _link_identical_sets(sketches: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Link duplicates of a shingle set to its minimum doc_id; return the edges and their count."""
    groups = write_scratch_table(
        _min_doc_id_per_shared_key(sketches, "high", "low"), folder
    )
    duplicates = sketches.join(groups, ["high", "low"]).filter("doc_id <> least")
    duplicates, metrics = write_scratch_table_with_metrics(
        duplicates.select("doc_id", "least"), folder, rows=F.count("*")
    )
    return duplicates, metrics["rows"]


def _document_weight() -> Column:
    return F.col("n_shingles") + _SHINGLES_PER_DOCUMENT


def _block_count(weight: Column) -> Column:
    return F.ceil(F.sum(weight) / BLOCK_SHINGLES).cast("int")


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.hash("pivot", "doc_id"), F.col(block_count_col))


def _build_candidate_groups(sketches: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Return all candidate group members as (pivot, doc_id, n_shingles), and the row count."""
    doc_buckets = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = _min_doc_id_per_shared_key(
        doc_buckets, "bucket"
    ).withColumnRenamed("least", "pivot")
    shared_buckets, metrics = write_scratch_table_with_metrics(
        shared_buckets, folder, rows=F.count("*")
    )
    members = bloom_prefilter(
        doc_buckets, shared_buckets, ["bucket"], metrics["rows"]
    ).join(shared_buckets, "bucket")
    members = members.select("pivot", "doc_id", "n_shingles").distinct()
    members, metrics = write_scratch_table_with_metrics(
        members, folder, rows=F.count("*")
    )
    return members, metrics["rows"]


def _link_within_tiles(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Link each document to the minimum doc_id it is connected to within its ``tile``."""

    def link_tile(tile: pa.Table) -> pa.Table:
        chunks = [
            sets
            for batch in tile.to_batches()
            for sets in _iter_shingle_sets(batch, similarity)
        ]
        sets = Sets(*map(np.concatenate, zip(*chunks)))
        min_ids = sets.least_linked(similarity.percent)
        return pa.table(
            {
                "doc_id": sets.ids[min_ids < sets.ids],
                "least": min_ids[min_ids < sets.ids],
            }
        )

    tiled_docs = rows.select("pivot", "doc_id", "text", "tile")
    # Comparisons dominate the cost, so fix the partition count to stop AQE coalescing small ones.
    tiled_docs = tiled_docs.repartition(
        shuffle_partitions(rows.sparkSession), "pivot", "tile"
    )
    return tiled_docs.groupBy("pivot", "tile").applyInArrow(
        link_tile, "doc_id long, least long"
    )


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
    ):
        sets = Sets.of(pa.array(np.arange(len(docs))), docs["text"], width)
        doc_keys = docs.select(["pivot", "doc_id"]).take(
            np.repeat(sets.ids, sets.sizes)
        )
        yield doc_keys.append_column("shingle", pa.array(sets.shingles.view(np.int64)))


def _prune_unmatchable_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that share too few shingles with their group to reach the similarity threshold.

    This prunes, in linear time, the many documents that are candidates only due to a shared template.
    """
    shingles = members.select("pivot", "doc_id", "text").mapInArrow(
        partial(_explode_shingles, width=similarity.shingle_words),
        "pivot long, doc_id long, shingle long",
    )
    unshared_counts = (
        shingles.groupBy("pivot", "shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("owners"))
        .filter("owners = 1")
        .groupBy("pivot", "doc_id")
        .count()
    )
    shared_count = F.col("n_shingles") - F.zeroifnull("count")
    members = members.join(unshared_counts, ["pivot", "doc_id"], "left")
    return members.filter(
        100 * shared_count >= similarity.percent * F.col("n_shingles")
    ).drop("count")


def _find_unresolved_groups(members: DataFrame, folder: str) -> DataFrame | None:
    """Keep groups with multiple components, adding their largest component and block counts."""
    component_weights = members.groupBy("pivot", "root").agg(
        F.sum(_document_weight()).alias("weight")
    )
    outside_blocks = F.ceil((F.sum("weight") - F.max("weight")) / BLOCK_SHINGLES).cast(
        "int"
    )
    unresolved = component_weights.groupBy("pivot").agg(
        F.max_by("root", F.struct("weight", "root")).alias("largest"),
        _block_count(F.col("weight")).alias("blocks"),
        outside_blocks.alias("outside_blocks"),
    )
    unresolved, metrics = write_scratch_table_with_metrics(
        unresolved.filter("outside_blocks > 0"), folder, n=F.count("*")
    )
    members = members.select("pivot", "doc_id", "n_shingles", "text", "root")
    return members.join(unresolved, "pivot") if metrics["n"] else None


def _link_across_blocks(
    members: DataFrame, components: DataFrame, similarity: SimilarityConfig, folder: str
) -> DataFrame | None:
    """Compare the members outside each group's largest component with all members of the group."""
    members = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    members = _find_unresolved_groups(
        members.withColumn("root", F.coalesce("root", "doc_id")), folder
    )
    if members is not None:
        matchable = write_scratch_table(
            _prune_unmatchable_members(members, similarity), folder
        )
        members = _find_unresolved_groups(matchable, folder)
    if members is None:
        return None
    # Tiles form a grid: rows are blocks outside the largest component, columns are blocks of all members.
    row = _assign_block("outside_blocks")
    column = _assign_block("blocks")
    width = F.col("blocks")
    row_indices = F.sequence(F.lit(0), F.col("outside_blocks").cast("long") - 1)
    column_tiles = F.transform(row_indices, lambda i: i * width + column)
    row_tiles = F.sequence(row.cast("long") * width, (row.cast("long") + 1) * width - 1)
    tiles = F.when(F.expr("root = largest"), column_tiles).otherwise(
        F.array_union(column_tiles, row_tiles)
    )
    return _link_within_tiles(members.withColumn("tile", F.explode(tiles)), similarity)


def _find_duplicate_components(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig, folder: str
) -> DataFrame:
    """Return doc_id and component_id for every document connected to one with a smaller doc_id."""
    exact_edges, row_count = _link_identical_sets(sketches, folder)
    members, row_count = _build_candidate_groups(
        bloom_anti_join(sketches, exact_edges, ["doc_id"], row_count), folder
    )
    block_counts = members.groupBy("pivot").agg(
        _block_count(_document_weight()).alias("blocks")
    )
    block_counts, metrics = write_scratch_table_with_metrics(
        block_counts, folder, cut=F.count_if(F.col("blocks") > 1)
    )
    members = members.join(block_counts, "pivot")

    def join_texts(candidates: DataFrame) -> DataFrame:
        return bloom_prefilter(texts, candidates, ["doc_id"], row_count).join(
            candidates, "doc_id"
        )

    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    tiles = F.when(F.expr("doc_id = pivot"), all_blocks).otherwise(
        F.array(_assign_block("blocks"))
    )
    # Replicate pivots before joining their text so Spark can split the skewed join for a hot pivot.
    edges = _link_within_tiles(
        join_texts(members.withColumn("tile", F.explode(tiles))), similarity
    )
    components = connected_components(edges.union(exact_edges), folder)
    if metrics["cut"]:
        multi_block_members = write_scratch_table(
            join_texts(members.filter("blocks > 1")), folder
        )
        edges = _link_across_blocks(multi_block_members, components, similarity, folder)
        if edges is not None:
            components = connected_components(edges.union(components), folder)
    return components.toDF("doc_id", "component_id")


def _prepare_texts(docs: DataFrame) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.isnotnull("doc_id")
    )
    return ensure_min_partitions(texts, "doc_id")


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SIMILARITY
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` and ``kept`` flag.

    ASCII letters are lower-cased. Two documents are linked if the Jaccard similarity of their
    shingle sets meets the threshold. A component's ID is its minimum doc_id, which is the one kept.

    A text that is null or has no words has no shingles and no edges. Rows are deduplicated by
    doc_id, keeping the lexicographically greatest text. Rows with a null doc_id are not compared:
    they are kept, with no shingles and a null component. Other columns are ignored, and empty input
    returns an empty result.
    """
    docs = deduplicate_by_doc_id(docs.select(F.col("doc_id").cast("long"), "text"))
    texts = _prepare_texts(docs)
    with scratch_folder(docs.sparkSession) as folder:
        sketches = write_scratch_table(_compute_sketches(texts, similarity), folder)
        shingle_counts = docs.drop("text").join(
            sketches.select("doc_id", "n_shingles"), "doc_id", "left"
        )
        result = shingle_counts.join(
            _find_duplicate_components(texts, sketches, similarity, folder),
            "doc_id",
            "left",
        ).select(
            "doc_id",
            F.zeroifnull("n_shingles").alias("n_shingles"),
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.isnull("component_id").alias("kept"),
        )
        return write_scratch_table(result)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SIMILARITY
) -> DataFrame:
    """Return the documents that ``group_near_duplicates`` keeps, with all their columns."""
    docs = deduplicate_by_doc_id(docs)
    texts = _prepare_texts(docs)
    with scratch_folder(docs.sparkSession) as folder:
        sketches = write_scratch_table(_compute_sketches(texts, similarity), folder)
        components = _find_duplicate_components(texts, sketches, similarity, folder)
        ids = components.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType))
        duplicate_ids, metrics = write_scratch_table_with_metrics(
            ids, rows=F.count("*")
        )
    return bloom_anti_join(docs, duplicate_ids, ["doc_id"], metrics["rows"])
