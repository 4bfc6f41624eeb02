"""Detect exact and edited copies of benchmark items in training documents.

Matching ignores case and punctuation. The first pass computes the corpus frequency of each
benchmark word and selects n-grams whose words are jointly rare as seeds. The second pass joins
every corpus n-gram to the seeds and runs a Smith-Waterman alignment between the passage around each
hit and its item. Document text is never shuffled: executors split the items into parts and seeds,
and the resulting index is shipped to the scan tasks in blocks of bounded size.

On both sides of the join, an n-gram may skip one word before its last. A copy therefore hits a seed
even if every third word was substituted, deleted or inserted, which leaves no trigram intact.
"""

import math
from collections.abc import Callable, Iterator
from functools import lru_cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pagestrata.llm.words import (
    Texts,
    Words,
    sizes_to_offsets,
    chunk_slices,
    combine,
    ranges,
    find_run_starts,
)
from pagestrata.operators.costly import ensure_min_partitions
from pagestrata.operators.keyed import bloom_anti_join
from pagestrata.workspace import output_folder, scratch_folder, write_scratch_table

BLOCK_BYTES = 8 << 20
MATCH, MISMATCH, GAP = 2, -1, -1
# Longer items are split into parts of this many words, with 50% overlap, before alignment.
PART_WORDS = 128
_SLACK_BITS = 2
_POSTINGS_AT_ONCE = 1 << 18
_OVERLAPS = pa.schema(
    dict.fromkeys(("doc_id", "text_hash", "item_id", "score"), pa.int64())
    | {"similarity": pa.float64(), "start_word": pa.int64(), "end_word": pa.int64()}
)
_PARTS = pa.schema(
    {"item_id": pa.int64(), "offsets": pa.list_(pa.int32())}
    | dict.fromkeys(("words", "seeds"), pa.list_(pa.int64()))
    | dict.fromkeys(("stock", "own"), pa.list_(pa.bool_()))
)


class DecontaminationConfig(NamedTuple):
    """Thresholds for selecting seeds and for flagging an alignment as contamination.

    A seed is an n-gram whose total word surprisal reaches ``seed_bits``, or is close to the median
    for its item, so an item is still detected when heavy leakage has made its words frequent.
    Seeds are retained regardless of how many items share them.

    An alignment must reach ``min_similarity`` of the item's self-alignment score. A score worth
    ``enough_words`` matching words always passes, and one worth fewer than ``least_words`` passes
    only if the entire item matches.

    Boilerplate (``stock``), such as a standard instruction, consists of n-grams that are shared by
    different items and occur in at least ``stock_frequency`` of the documents. A boilerplate-only
    match counts if the match or the boilerplate covers ``passage_share`` of the item, or
    ``passage_words`` words.
    """

    seed_words: int = 3
    seed_bits: float = 26.0
    min_similarity: float = 0.5
    least_words: int = 8
    enough_words: int = 20
    stock_frequency: float = 0.01
    passage_share: float = 0.75
    passage_words: int = 40

    def passing_score(self, item_length: int) -> float:
        """Return the minimum alignment score for an item of ``item_length`` words."""
        required_words = max(self.min_similarity * item_length, self.least_words)
        return MATCH * min(required_words, self.enough_words, item_length)

    def is_passage(self, words: int, item_length: int) -> bool:
        """Return whether a span of ``words`` words is too long to be just an item's instruction."""
        return words >= min(self.passage_share * item_length, self.passage_words)


RULES = DecontaminationConfig()


class _CorpusStats(NamedTuple):
    """Corpus statistics for a benchmark block: word surprisal in bits and boilerplate n-grams."""

    vocabulary: pd.Index
    surprise: np.ndarray
    stock_grams: np.ndarray


class _BenchmarkIndex(NamedTuple):
    """Inverted index of a benchmark block: word hashes, boilerplate mask, item parts and seeds.

    A part is (item_id, first word, size). Each seed's postings are rows of (part, offset, size,
    own), where ``own`` is 0 if the seed is rare only because of the part's boilerplate.
    """

    words: np.ndarray
    stock: np.ndarray
    parts: list[tuple[int | None, int, int]]
    seeds: np.ndarray
    posting_bounds: np.ndarray
    postings: np.ndarray


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its half-open range in the passage."""
    match_scores = np.where(item[:, None] == passage, MATCH, MISMATCH)
    scores = np.zeros((len(item) + 1, len(passage) + 1), np.int64)
    # With a linear gap penalty, gaps along a row reduce to a running maximum over offset scores.
    gap_penalties = GAP * np.arange(len(passage))
    for prev_row, row, match_row in zip(scores, scores[1:], match_scores):
        base_scores = np.maximum(
            np.maximum(prev_row[:-1] + match_row, prev_row[1:] + GAP), 0
        )
        row[1:] = np.maximum.accumulate(base_scores - gap_penalties) + gap_penalties
    row, end = divmod(int(scores.argmax()), len(passage) + 1)
    best_score, start = int(scores[row, end]), end
    while scores[row, start]:
        if (
            scores[row, start]
            == scores[row - 1, start - 1] + match_scores[row - 1, start - 1]
        ):
            row, start = row - 1, start - 1
        elif scores[row, start] == scores[row - 1, start] + GAP:
            row -= 1
        else:
            start -= 1
    return best_score, start, end


def _plain_words(texts: pa.Array) -> Words:
    return Words.of(Texts.folded(texts, digits=True))


def _build_ngrams(
    values: np.ndarray, width: int, combine_fn: Callable = combine
) -> np.ndarray:
    """Combine word values into n-grams: index 2i starts at word i, and 2i + 1 is its skip-gram."""
    padded = np.append(values, np.zeros(width, values.dtype))
    *prefix, last, following = (
        padded[shift : shift + len(values)] for shift in range(width + 1)
    )
    return reduce(combine_fn, [*prefix, np.stack([last, following])]).T.ravel()


def _last_word_index(ngram_indices: np.ndarray, width: int) -> np.ndarray:
    return (ngram_indices + 1) // 2 + width - 1


def _filter_ngrams_within_texts(
    words: Words, indices: np.ndarray, width: int
) -> np.ndarray:
    """Filter out the indices of n-grams that cross a text boundary."""
    return indices[
        words.text_of(indices // 2) == words.text_of(_last_word_index(indices, width))
    ]


def _build_vocabulary(items: DataFrame) -> pd.Index:
    """Return the distinct word hashes of the items."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch["text"][rows]
            for batch in batches
            for rows in chunk_slices(batch["text"])
        ):
            yield pa.record_batch(
                {"word": np.unique(_plain_words(chunk).hashes()).view(np.int64)}
            )

    words = (
        items.select("text").mapInArrow(hash_words, "word long").distinct().toArrow()
    )
    return pd.Index(words["word"].to_numpy().view(np.uint64))


def _compute_corpus_stats(
    texts: DataFrame,
    vocabulary: pd.Index,
    shared_ngrams: np.ndarray,
    rules: DecontaminationConfig,
) -> _CorpusStats:
    """Compute word surprisal over the corpus and identify which shared n-grams are boilerplate."""
    ngram_index = pd.Index(shared_ngrams)
    width = rules.seed_words
    # Counter layout: out-of-vocabulary words, each word, total documents, documents per n-gram.
    doc_count_slot = len(vocabulary) + 1
    num_slots = doc_count_slot + 1 + len(ngram_index)

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_slots, np.int64)
        for chunk in (
            batch["text"][rows]
            for batch in batches
            for rows in chunk_slices(batch["text"])
        ):
            words = _plain_words(chunk)
            hashes = words.hashes()
            np.add.at(totals, vocabulary.get_indexer(hashes) + 1, 1)
            totals[doc_count_slot] += len(chunk)
            if len(ngram_index):
                ngram_ids = ngram_index.get_indexer(_build_ngrams(hashes, width))
                hits = _filter_ngrams_within_texts(
                    words, np.flatnonzero(ngram_ids >= 0), width
                )
                pairs = np.unique(
                    words.text_of(hits // 2) * len(ngram_index) + ngram_ids[hits]
                )
                np.add.at(totals, doc_count_slot + 1 + pairs % len(ngram_index), 1)
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_frequencies, "place long, n long"
    )
    total_counts = partial_counts.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(num_slots)
    counts[total_counts["place"].to_numpy()] = total_counts["n"].to_numpy()
    word_freqs = counts[:doc_count_slot] + 1
    doc_freqs = counts[doc_count_slot + 1 :]
    is_boilerplate = (doc_freqs > 1) & (
        doc_freqs >= rules.stock_frequency * counts[doc_count_slot]
    )
    return _CorpusStats(
        vocabulary,
        np.log2(word_freqs.sum() / word_freqs[1:]),
        shared_ngrams[is_boilerplate],
    )


def _find_shared_ngrams(items: DataFrame, width: int) -> DataFrame:
    """Return each ``gram`` shared by items with different text, and the ``blocks`` it occurs in."""

    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
        ):
            words = _plain_words(chunk["text"])
            ngrams = _build_ngrams(words.hashes(), width).view(np.int64)
            valid = _filter_ngrams_within_texts(words, np.arange(len(ngrams)), width)
            item_indices = words.text_of(valid // 2)
            fingerprints = np.zeros(len(chunk), np.int64)
            np.add.at(fingerprints, item_indices, ngrams[valid])
            columns = [
                chunk["block"].take(item_indices),
                fingerprints[item_indices],
                ngrams[valid],
            ]
            yield pa.record_batch(columns, ["block", "wording", "gram"])

    is_shared = F.min("wording") < F.max("wording")
    return (
        items.select("block", "text")
        .mapInArrow(hash_ngrams, "block long, wording long, gram long")
        .groupBy("gram")
        .agg(is_shared.alias("shared"), F.collect_set("block").alias("blocks"))
        .where("shared")
    )


def _select_seeds(
    ngrams: np.ndarray, bits: np.ndarray, rules: DecontaminationConfig
) -> np.ndarray:
    """Return the indices of one part's seed n-grams, keeping the first occurrence of each."""
    median = np.median(bits[bits > 0]) if bits.any() else 0
    is_rare = (bits >= min(rules.seed_bits, median - _SLACK_BITS)) & (
        (bits > 0) | (median == 0)
    )
    return np.flatnonzero(is_rare)[np.unique(ngrams[is_rare], return_index=True)[1]]


def _split_items(
    items: pa.RecordBatch, stats: _CorpusStats, rules: DecontaminationConfig
) -> Iterator[dict]:
    """Split the items into overlapping parts and select the seeds for each part."""
    words = _plain_words(items["text"])
    width = rules.seed_words
    hashes = words.hashes()
    ngrams = _build_ngrams(hashes, width)
    is_boilerplate = np.zeros(len(hashes), bool)
    surprisal = stats.surprise[stats.vocabulary.get_indexer(hashes)]
    hits = _filter_ngrams_within_texts(
        words, np.flatnonzero(np.isin(ngrams, stats.stock_grams)), width
    )
    is_boilerplate[hits[:, None] // 2 + np.arange(width - 1)] = is_boilerplate[
        _last_word_index(hits, width)
    ] = True
    bits = _build_ngrams(surprisal, width, np.add)
    content_bits = _build_ngrams(surprisal * ~is_boilerplate, width, np.add)
    for item_id, item_start, item_end in zip(
        items["item_id"].to_pylist(), words.bounds, words.bounds[1:]
    ):
        size = min(item_end - item_start, PART_WORDS)
        if size < width:
            continue
        for start in [
            *range(item_start, item_end - size, PART_WORDS // 2),
            item_end - size,
        ]:
            part = slice(2 * start, 2 * (start + size - width) + 1)
            seed_indices = _select_seeds(ngrams[part], bits[part], rules)
            is_content = True
            boilerplate_count = is_boilerplate[start : start + size].sum()
            if boilerplate_count and not rules.is_passage(boilerplate_count, size):
                content_indices = _select_seeds(ngrams[part], content_bits[part], rules)
                seed_indices = np.union1d(seed_indices, content_indices)
                is_content = (
                    np.isin(seed_indices, content_indices)
                    | (content_bits[part] == bits[part])[seed_indices]
                )
            yield {
                "item_id": item_id,
                "words": hashes[start : start + size].view(np.int64),
                "stock": is_boilerplate[start : start + size],
                "seeds": ngrams[part][seed_indices].view(np.int64),
                "offsets": (seed_indices // 2).astype(np.int32),
                "own": np.full(len(seed_indices), is_content),
            }


def _build_index(
    items: DataFrame, stats: _CorpusStats, rules: DecontaminationConfig
) -> _BenchmarkIndex:
    """Split the sorted items into parts on the executors, then merge their postings by seed."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
        ):
            yield pa.RecordBatch.from_pylist(
                list(_split_items(chunk, stats, rules)), _PARTS
            )

    table = (
        items.orderBy("item_id", "text")
        .mapInArrow(split_batches, from_arrow_schema(_PARTS))
        .toArrow()
    )
    offsets, hashes, seeds, is_boilerplate, is_content = (
        pc.list_flatten(c).to_numpy() for c in table.columns[1:]
    )
    hashes = hashes.view(np.uint64)
    seeds = seeds.view(np.uint64)
    sizes, seed_counts = (
        pc.list_value_length(table[name]).to_numpy() for name in ("words", "seeds")
    )
    parts = list(
        zip(
            table["item_id"].to_pylist(),
            sizes_to_offsets(sizes).tolist(),
            sizes.tolist(),
        )
    )
    part_ids = np.repeat(np.arange(len(parts)), seed_counts)
    postings = np.stack(
        [part_ids, offsets, sizes[part_ids], is_content], axis=1, dtype=np.int32
    )
    order = np.argsort(seeds)
    starts = find_run_starts(seeds[order])
    bounds = np.append(starts, len(seeds))
    return _BenchmarkIndex(
        hashes, is_boilerplate, parts, seeds[order][starts], bounds, postings[order]
    )


def _find_candidate_passages(
    words: Words, seed_ids: np.ndarray, index: _BenchmarkIndex, width: int
) -> Iterator[list[list[int]]]:
    """Expand seed hits into candidate rows of (text, part, approximate start, own).

    ``seed_ids`` holds each n-gram's position in the seed index, or -1 if it is not a seed. Rows are
    yielded in sorted batches, and a text is never split across batches.
    """
    hits = _filter_ngrams_within_texts(words, np.flatnonzero(seed_ids >= 0), width)
    starts = index.posting_bounds[seed_ids[hits]]
    counts = index.posting_bounds[seed_ids[hits] + 1] - starts
    pending_rows = np.empty((0, 4), np.int64)
    split_points = find_run_starts(sizes_to_offsets(counts)[:-1] // _POSTINGS_AT_ONCE)[
        1:
    ]
    for chunk in np.split(np.arange(len(hits)), split_points):
        positions = np.repeat(hits[chunk] // 2, counts[chunk])
        part_ids, offsets, sizes, is_content = index.postings[
            ranges(starts[chunk], counts[chunk])
        ].T
        text_indices = words.text_of(positions)
        # Bucket hits by the part's implied start position so that they share one alignment.
        approx_starts = (
            (positions - words.bounds[text_indices] - offsets) // sizes * sizes
        )
        rows = np.concatenate(
            [
                pending_rows,
                np.column_stack([text_indices, part_ids, approx_starts, is_content]),
            ]
        )
        rows = rows[np.lexsort((-rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
        rows = rows[find_run_starts(*rows.T[:3])]
        is_complete = rows[:, 0] < text_indices.max(initial=0)
        pending_rows = rows[~is_complete]
        yield rows[is_complete].tolist()
    yield pending_rows.tolist()


@lru_cache(maxsize=1024)
def _align_cached(item: bytes, passage: bytes) -> tuple[int, int, int]:
    return align(np.frombuffer(item, np.uint64), np.frombuffer(passage, np.uint64))


def _match_passage(
    passage: np.ndarray,
    item: np.ndarray,
    min_score: float,
    stock: np.ndarray | None,
    rules: DecontaminationConfig,
) -> tuple[int, int, int] | None:
    """Return the best alignment if it reaches ``min_score`` and covers more than an instruction.

    ``stock`` is the item's boilerplate mask, passed when only boilerplate seeds hit the passage.
    """
    in_passage = (item[:, None] == passage).any(axis=1)
    shared_indices = np.flatnonzero(in_passage)
    # The number of shared words gives an upper bound on the alignment score.
    if MATCH * len(shared_indices) < min_score:
        return None
    # Items that differ only in words absent from the passage can share a cached alignment.
    masked_item = (item * in_passage)[
        shared_indices[0] : shared_indices[-1] + 1
    ].tobytes()
    score, start, end = _align_cached(masked_item, passage.tobytes())
    if score < min_score:
        return None
    if stock is not None:
        _, item_start, item_end = _align_cached(
            passage[start:end].tobytes(), masked_item
        )
        # Exclude coincidental matches next to an instruction when measuring its length.
        boilerplate = np.flatnonzero(stock[shared_indices[0] :][item_start:item_end])
        if len(boilerplate) and not rules.is_passage(
            boilerplate[-1] - boilerplate[0] + 1, len(item)
        ):
            return _match_passage(passage, item * ~stock, min_score, None, rules)
    return score, start, end


def _find_batch_overlaps(
    batches: Iterator[pa.RecordBatch],
    index: _BenchmarkIndex,
    rules: DecontaminationConfig,
) -> Iterator[pa.RecordBatch]:
    seeds = pd.Index(index.seeds)
    for docs in (
        batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
    ):
        words = _plain_words(docs["text"])
        hashes, doc_ids, text_hashes = words.hashes(), docs["doc_id"], docs["text_hash"]
        seed_ids = seeds.get_indexer(_build_ngrams(hashes, rules.seed_words))
        for candidates in _find_candidate_passages(
            words, seed_ids, index, rules.seed_words
        ):
            best_matches = {}
            for text_idx, part_id, approx_start, is_content in candidates:
                item_id, part_start, size = index.parts[part_id]
                item = index.words[part_start : part_start + size]
                offset = max(approx_start - size, 0)
                document = hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
                passage = document[offset : approx_start + 3 * size]
                is_boilerplate = (
                    None if is_content else index.stock[part_start : part_start + size]
                )
                min_score = max(
                    rules.passing_score(size),
                    best_matches.get((text_idx, item_id), (0,))[0] + 1,
                )
                if overlap := _match_passage(
                    passage, item, min_score, is_boilerplate, rules
                ):
                    score, start, end = overlap
                    best_matches[text_idx, item_id] = (
                        score,
                        score / (MATCH * size),
                        offset + start,
                        offset + end,
                    )
            overlaps = (
                (
                    doc_ids[text_idx].as_py(),
                    text_hashes[text_idx].as_py(),
                    item_id,
                    *alignment,
                )
                for (text_idx, item_id), alignment in best_matches.items()
            )
            records = [dict(zip(_OVERLAPS.names, row)) for row in overlaps]
            yield pa.RecordBatch.from_pylist(records, _OVERLAPS)


def _select_doc_keys(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), *extra_cols
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rules: DecontaminationConfig = RULES
) -> DataFrame:
    """Return the best alignment for each matching (document, benchmark item) pair.

    Each row has ``doc_id``, ``text_hash`` (to distinguish rows with the same doc_id), ``item_id``,
    ``score``, ``similarity`` and the passage's half-open word range. Ties are broken by the
    earliest passage.

    Null texts and items shorter than a seed never match. Null ids are passed through. Duplicate
    items count once, while each duplicate document produces its own rows. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    spark = docs.sparkSession
    schema = from_arrow_schema(_OVERLAPS)
    texts = ensure_min_partitions(_select_doc_keys(docs, "text"), "doc_id")
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_bytes / BLOCK_BYTES)
    path = output_folder(spark, None)
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), num_blocks))
    with scratch_folder(spark) as scratch_dir:
        ngrams = write_scratch_table(
            _find_shared_ngrams(items, rules.seed_words), scratch_dir
        )
        for block in range(num_blocks):
            block_items = items.where(F.col("block") == block).distinct()
            block_ngrams = (
                ngrams.where(F.array_contains("blocks", block)).select("gram").toArrow()
            )
            shared_ngrams = block_ngrams["gram"].to_numpy().view(np.uint64)
            stats = _compute_corpus_stats(
                texts, _build_vocabulary(block_items), shared_ngrams, rules
            )
            search = partial(
                _find_batch_overlaps,
                index=_build_index(block_items, stats, rules),
                rules=rules,
            )
            texts.mapInArrow(search, schema).write.parquet(path, mode="append")
    return spark.read.schema(schema).parquet(path)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: DecontaminationConfig = RULES
) -> DataFrame:
    """Return each row's ``contaminated`` flag, number of matched items and best match.

    Nulls and duplicates are handled as in ``find_overlaps``. Ties are broken by smallest item_id.
    """
    match_struct = F.struct("item_id", "similarity", "start_word", "end_word")
    matches = (
        find_overlaps(docs, benchmark, rules)
        .groupBy(F.struct("doc_id", "text_hash").alias("key"))
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.min_by(match_struct, F.struct(-F.col("similarity"), "item_id")).alias(
                "closest"
            ),
        )
    )
    joined = _select_doc_keys(docs).join(
        matches, F.struct("doc_id", "text_hash") == F.col("key"), "left"
    )
    flags = F.isnotnull("n_items").alias("contaminated"), F.zeroifnull("n_items").alias(
        "n_items"
    )
    return joined.select("doc_id", *flags, "closest.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: DecontaminationConfig = RULES
) -> DataFrame:
    """Drop the rows matched by ``find_overlaps``, preserving all input columns."""
    overlaps = find_overlaps(docs, benchmark, rules)
    keyed_docs = _select_doc_keys(docs, F.struct("*").alias("document"))
    clean_docs = bloom_anti_join(
        keyed_docs, overlaps, ["doc_id", "text_hash"], overlaps.count()
    )
    return clean_docs.select("document.*")
