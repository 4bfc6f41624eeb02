"""Remove every passage that occurs more than once in the corpus.

Recompression assigns the same anchor to identical word windows, and consecutive windows usually
share an anchor. The shuffle carries one row per such *segment* of windows instead of one per word:

- If an anchor occurs once, its segment contains no duplicates.
- If all segments with a shared anchor have the same fingerprint, all their windows are duplicates.
- Otherwise the anchor is at the boundary of a duplicate, recurs within its own segment or is shared
  by chance. Only these segments are verified window by window.

Windows and segments are compared using 96-bit and 128-bit fingerprints respectively.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pagestrata.llm.corpus import deduplicate_by_doc_id
from pagestrata.llm.recompression import find_window_anchors
from pagestrata.llm.words import (
    Texts,
    Words,
    sizes_to_offsets,
    chunk_slices,
    combine,
    merge_spans,
    ranges,
    find_run_starts,
    window_hashes,
)
from pagestrata.operators.costly import ensure_min_partitions

WINDOW_WORDS = 35

# Key status: seen once, seen repeatedly with one fingerprint, or seen with different fingerprints.
# These are bit flags, so a duplicate confirmed in one batch stays confirmed if others differ.
_ONCE, _ALIKE, _VARIED = 0, 1, 2
# A range of windows starting at word "first", with its group key ("name") and fingerprint ("print").
_OCCURRENCE_SCHEMA = pa.schema(
    dict.fromkeys(("name", "print", "doc_id"), pa.int64())
    | dict.fromkeys(("first", "windows", "salt", "seen"), pa.int32())
)
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)


def _build_occurrence_batch(columns: list[np.ndarray]) -> pa.RecordBatch:
    dtypes = (arrow_type.to_pandas_dtype() for arrow_type in _OCCURRENCE_SCHEMA.types)
    return pa.record_batch(
        list(map(np.astype, columns, dtypes)), schema=_OCCURRENCE_SCHEMA
    )


def _compare_and_salt_batch(chunks: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Compare fingerprints per key within a batch, and salt all but the first row of each key.

    Salted rows are already flagged as sharing their key. The first row propagates that status to
    other batches, so even a hot key sends only one row per batch to the same task.
    """
    columns = [np.concatenate(column) for column in zip(*chunks)]
    order = np.argsort(columns[0], kind="stable")
    keys, fingerprints, *locations, status = (column[order] for column in columns)
    starts = find_run_starts(keys)
    sizes = np.diff(starts, append=len(keys))
    differs = np.minimum.reduceat(fingerprints, starts) != np.maximum.reduceat(
        fingerprints, starts
    )
    batch_status = np.where(differs, _VARIED, np.where(sizes > 1, _ALIKE, _ONCE))
    status = np.maximum(batch_status, np.maximum.reduceat(status, starts))
    salts = ranges(np.zeros_like(sizes), sizes)
    return _build_occurrence_batch(
        [keys, fingerprints, *locations, salts, np.repeat(status, sizes)]
    )


def _fingerprint_segments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Key each segment by its anchor and fingerprint it with the sum of its window hashes."""
    for batch in batches:
        chunks = []
        for docs in (batch[rows] for rows in chunk_slices(batch["text"])):
            words = Words.of(Texts.of(docs["text"]))
            hashes = words.hashes()
            positions, text_idx = words.windows(width)
            anchors, occurrences = (
                column[positions] for column in find_window_anchors(hashes, width)
            )
            starts = find_run_starts(anchors, text_idx)
            sizes = np.diff(starts, append=len(text_idx))
            fingerprints = np.add.reduceat(
                window_hashes(hashes, width)[positions], starts
            )
            doc_ids = docs["doc_id"].to_numpy()[text_idx[starts]]
            first_word = positions[starts] - words.bounds[text_idx[starts]]
            anchor_recurs = occurrences != np.repeat(occurrences[starts], sizes)
            status = np.where(
                np.logical_or.reduceat(anchor_recurs, starts), _VARIED, _ONCE
            )
            chunks.append(
                (anchors[starts], fingerprints, doc_ids, first_word, sizes, status)
            )
        yield _compare_and_salt_batch(chunks)


def _merge_hit_spans(
    docs: pa.RecordBatch, words: Words, status: int, padding: int
) -> tuple[np.ndarray, ...]:
    """Merge hits with ``status``, extended by ``padding``, into (text index, first word, size)."""
    hits = docs["hits"].flatten()
    mask = hits.field("seen").to_numpy() & status > 0
    text_idx = docs["hits"].value_parent_indices().to_numpy()[mask]
    # Leave a one-position gap after each text so that spans of adjacent texts are not merged.
    offsets = words.bounds + np.arange(len(words.bounds))
    starts = offsets[text_idx] + hits.field("first").to_numpy()[mask]
    starts, ends = merge_spans(
        starts, starts + hits.field("windows").to_numpy()[mask] + padding
    )
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    return text_idx, starts - offsets[text_idx], ends - starts


def _fingerprint_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Fingerprint each window of the unresolved segments and pass confirmed duplicates through."""
    for batch in batches:
        chunks = []
        for docs in (batch[rows] for rows in chunk_slices(batch["text"])):
            words = Words.of(Texts.of(docs["text"]))
            hashes, doc_ids = words.hashes(), docs["doc_id"].to_numpy()

            text_idx, first_word, sizes = _merge_hit_spans(docs, words, _ALIKE, 0)
            keys = combine(
                doc_ids[text_idx].astype(np.uint64), first_word.astype(np.uint64)
            )
            fingerprints, salts, status = (
                np.full(len(text_idx), value) for value in (0, -1, _ALIKE)
            )
            yield _build_occurrence_batch(
                [
                    keys,
                    fingerprints,
                    doc_ids[text_idx],
                    first_word,
                    sizes,
                    salts,
                    status,
                ]
            )

            text_idx, first_word, sizes = _merge_hit_spans(docs, words, _VARIED, 0)
            text_idx, first_word = np.repeat(text_idx, sizes), ranges(first_word, sizes)
            positions = words.bounds[text_idx] + first_word
            keys = window_hashes(hashes, width)[positions]
            fingerprints = window_hashes(~hashes, width)[positions] >> 32
            # All windows in a long run of the same word are identical, so emit them as one row.
            starts = find_run_starts(
                keys, fingerprints, text_idx, first_word - np.arange(len(first_word))
            )
            sizes = np.diff(starts, append=len(keys))
            columns = (
                column[starts]
                for column in (keys, fingerprints, doc_ids[text_idx], first_word)
            )
            chunks.append((*columns, sizes, np.where(sizes > 1, _ALIKE, _ONCE)))
        yield _compare_and_salt_batch(chunks)


def _remove_repeated_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Remove the words covered by duplicate windows from each text."""
    for batch in batches:
        for docs in (batch[rows] for rows in chunk_slices(batch["text"])):
            words = Words.of(Texts.of(docs["text"]))
            text_idx, first_word, sizes = _merge_hit_spans(
                docs, words, _ALIKE, width - 1
            )
            starts = words.starts[words.bounds[text_idx] + first_word]
            ends = words.ends[words.bounds[text_idx] + first_word + sizes - 1]
            span_bounds = np.searchsorted(text_idx, np.arange(len(docs) + 1))
            remaining = Texts(
                np.delete(words.texts.data, ranges(starts, ends - starts)),
                words.texts.bounds - sizes_to_offsets(ends - starts)[span_bounds],
            )
            spans = pa.StructArray.from_arrays(
                [first_word, first_word + sizes], ["start", "end"]
            )
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "text": remaining.column(),
                    "n_words": words.sizes(),
                    "n_removed": np.diff(sizes_to_offsets(sizes)[span_bounds]),
                    "removed": pa.ListArray.from_arrays(
                        span_bounds.astype(np.int32), spans
                    ),
                }
            )


def _find_repeated_ranges(docs: DataFrame, fingerprint_fn: partial) -> DataFrame:
    """Collect each document's ``hits``: the window ranges whose key occurs more than once."""
    # Sorting makes the batches deterministic, so a retried task salts the same rows.
    occurrences = docs.sortWithinPartitions("doc_id").mapInArrow(
        fingerprint_fn, from_arrow_schema(_OCCURRENCE_SCHEMA)
    )
    by_key = Window.partitionBy("name", "salt")
    differs = F.min("print").over(by_key) != F.max("print").over(by_key)
    cross_batch_status = F.when(differs, _VARIED).when(
        F.count("*").over(by_key) > 1, _ALIKE
    )
    global_status = F.greatest(F.max("seen").over(by_key), cross_batch_status)
    return (
        occurrences.withColumn("seen", global_status.bitwiseOR(F.col("seen")))
        .where(F.col("seen") != _ONCE)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "windows", "seen")).alias("hits"))
    )


def remove_repeated_substrings(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a ``width``-word window that occurs more than once.

    All occurrences are removed, including those within a single document. Returns ``doc_id``, the
    remaining ``text`` with whitespace preserved, ``n_words``, ``n_removed`` and ``removed``, the
    half-open ranges of removed word indices.

    Null text is treated as empty. Rows are deduplicated by doc_id, keeping the greatest text. Rows
    with a null doc_id keep their text and are excluded from duplicate detection. Other columns are
    ignored, and empty input produces an empty result.
    """
    texts = ensure_min_partitions(
        deduplicate_by_doc_id(docs.select(F.col("doc_id").cast("long"), "text")),
        "doc_id",
    )
    segments = _find_repeated_ranges(
        texts.where(F.isnotnull("doc_id")), partial(_fingerprint_segments, width=width)
    )
    # Both joins are outer joins on the same rows, so they reuse a single shuffle of the texts.
    candidates = texts.join(segments, "doc_id", "left").select(
        F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
        F.when(F.isnotnull("hits"), F.col("text")).alias("text"),
        "hits",
    )
    duplicates = _find_repeated_ranges(
        candidates, partial(_fingerprint_windows, width=width)
    )
    return texts.join(duplicates, "doc_id", "left").mapInArrow(
        partial(_remove_repeated_windows, width=width), _RESULT_SCHEMA
    )
