"""Judge texts by simple word counts and by how well Zstandard compresses them.

Prose compresses to a ratio that depends mostly on its length. Text far below that band repeats
itself, and text far above it is noise such as encoded binary data. Fixed chunks are judged as well,
because a repetitive part and a noisy part can average out to an unremarkable whole.

Fixed bands must be wide enough for any prose. The lower limit is therefore raised to a fence that
is measured on the corpus for each language and length, which also catches menus and padded words.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagestrata.llm.words import Texts, Words, chunk_slices, combine, window_hashes
from pagestrata.operators.costly import ensure_min_partitions
from pagestrata.workspace import write_scratch_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WORDS = 3
SYMBOLS = b"#*$%&|<>"
_COMPRESSION_LEVEL = 3
# Texts are compared with those of their own step of length, and of a few steps on either side.
_LENGTH_BINS_PER_DOUBLING = 4
_NEIGHBOUR_BINS = 2
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, min_ratio double, max_ratio double, "
    "n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"
)


class CompressionBands(NamedTuple):
    """The accepted ratios of compressed to original size, at some lengths in bytes.

    Limits are interpolated over the logarithm of the length, and are constant beyond the ends.
    The lowest ratios are for one byte per character, and shrink in proportion for wider scripts.
    """

    lengths: tuple[int, ...] = (64, 256, 1024, 4096, 16384, 65536)
    lowest: tuple[float, ...] = (0.50, 0.42, 0.34, 0.28, 0.23, 0.18)
    highest: tuple[float, ...] = (1.20, 0.98, 0.76, 0.70, 0.66, 0.62)
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3

    def limits(self, lengths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowest and the highest accepted ratio."""
        at = np.log(np.maximum(lengths, 1))
        known = np.log(self.lengths)
        return np.interp(at, known, self.lowest), np.interp(at, known, self.highest)


class OutlierFences(NamedTuple):
    """How much better than others of its language and length a text may compress.

    The fence lies ``ranges`` interquartile ranges below the lower quartile, by default where Tukey
    calls a value far out, and at least the share ``least_margin`` below the median. Fewer than
    ``least_texts`` comparable texts set no fence, and leave the fixed band in force.
    """

    ranges: float = 3.0
    least_margin: float = 0.05
    least_texts: int = 30


DEFAULT_BANDS = CompressionBands()
DEFAULT_FENCES = OutlierFences()


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count per text the words in windows that the text holds more than once."""
    positions, texts = words.windows(REPEAT_WORDS)
    keys = combine(
        window_hashes(words.hashes(), REPEAT_WORDS)[positions], texts.astype(np.uint64)
    )
    order = np.argsort(keys)
    keys = keys[order]
    equal = np.flatnonzero(keys[1:] == keys[:-1])
    repeated = positions[order[np.append(equal, equal + 1)]]
    covered = np.zeros(len(words.starts), bool)
    covered[repeated[:, None] + np.arange(REPEAT_WORDS)] = True
    return np.diff(np.searchsorted(np.flatnonzero(covered), words.bounds))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_word_metrics(texts: Texts) -> dict[str, np.ndarray]:
    words, data = Words.of(texts), texts.data
    blank_or_continued = (data == 32) | ((data >= 9) & (data <= 13)) | (data >> 6 == 2)
    return {
        "n_words": words.sizes(),
        "word_chars": np.diff(texts.bounds) - texts.tally(blank_or_continued),
        "n_symbols": texts.tally(
            np.any([data == symbol for symbol in SYMBOLS], axis=0)
        ),
        "n_dup_lines": np.fromiter(map(_count_duplicate_lines, texts.each()), np.int64),
        "n_repeat_words": _count_repeated_words(words),
    }


def _compute_compression_metrics(
    texts: Texts, bands: CompressionBands
) -> dict[str, np.ndarray]:
    compress = zstandard.ZstdCompressor(_COMPRESSION_LEVEL).compress
    size = bands.chunk_bytes
    lengths = np.diff(texts.bounds)
    whole, pieces, owners = [], [], []
    for number, text in enumerate(texts.each()):
        whole.append(len(compress(text)) / len(text) if text else 1.0)
        # The last chunk overlaps the one before, so that all have the length their limits are for.
        for start in [*range(0, len(text) - size, size), len(text) - size] * (
            len(text) > size
        ):
            pieces.append(len(compress(text[start : start + size])) / size)
            owners.append(number)
    pieces = np.array(pieces)
    owners = np.array(owners, np.int64)
    density = 1 - texts.tally(texts.data >> 6 == 2) / np.maximum(lengths, 1)
    min_ratio, max_ratio = bands.limits(lengths)
    lowest, highest = bands.limits(size)
    lowest = lowest * density[owners]
    return {
        "ratio": np.array(whole, float),
        "min_ratio": min_ratio * density,
        "max_ratio": max_ratio,
        "n_chunks": np.bincount(owners, minlength=len(lengths)),
        "n_repetitive_chunks": np.bincount(
            owners[pieces < lowest], minlength=len(lengths)
        ),
        "n_incompressible_chunks": np.bincount(
            owners[pieces > highest], minlength=len(lengths)
        ),
    }


def _compute_quality_metrics(text: str, bands: CompressionBands) -> Column:
    @F.arrow_udf(_METRICS_SCHEMA)
    def measure(column: pa.Array) -> pa.Array:
        parts = (Texts.of(column[rows]) for rows in chunk_slices(column))
        measured = (
            _compute_word_metrics(texts) | _compute_compression_metrics(texts, bands)
            for texts in parts
        )
        return pa.concat_arrays(
            [pa.record_batch(part).to_struct_array() for part in measured]
        )

    return measure(text)


def _compute_lower_fences(measured: DataFrame, fences: OutlierFences) -> DataFrame:
    """Return the ``fence`` of each language and step of length that has enough texts around it."""
    texts = measured.select(
        "lang", "step", "text_hash", F.round("ratio", 3).alias("ratio")
    )
    # Rounded ratios have few values, so a task hands on one small histogram per group.
    quartiles = F.percentile("ratio", [0.25, 0.5, 0.75]).alias("quartiles")
    steps = (
        texts.distinct()
        .groupBy("lang", "step")
        .agg(quartiles, F.count("*").alias("texts"))
    )
    low, median, high = (F.col("quartiles")[place] for place in range(3))
    own = F.least(
        low - fences.ranges * (high - low), (1 - fences.least_margin) * median
    )
    around = (
        Window.partitionBy("lang")
        .orderBy("step")
        .rangeBetween(-_NEIGHBOUR_BINS, _NEIGHBOUR_BINS)
    )
    # Near copies have about one length, so the steps around outvote even a large group of them.
    fence = F.percentile(own, 0.5).over(around)
    enough = F.sum("texts").over(around) >= fences.least_texts
    return steps.select("lang", "step", F.when(enough, fence).alias("fence"))


def assess_quality(
    docs: DataFrame,
    bands: CompressionBands = DEFAULT_BANDS,
    fences: OutlierFences = DEFAULT_FENCES,
) -> DataFrame:
    """Return ``doc_id``, the measures of each row's text, and whether it is ``kept``.

    ``base_failed`` marks a text with too few words or too many repeated ones. All other distinct
    texts set the fences. ``reason`` is the first objection, or null for a kept text. A ratio
    exactly on a limit passes.

    A null text counts as empty, and so as too short. A null ``lang`` is a language of its own, as
    is the whole of a table without that column. Every row gets a verdict, whatever its doc_id and
    however often it occurs. Other columns are ignored, and an empty table gives an empty result.
    """
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    texts = ensure_min_partitions(
        docs.select("doc_id", "text", lang.cast("string").alias("lang")), "doc_id"
    )
    step = F.floor(
        _LENGTH_BINS_PER_DOUBLING * F.log2(F.greatest(F.octet_length("text"), F.lit(1)))
    )
    keys = {"step": step, "text_hash": F.xxhash64("text")}
    measured = texts.withColumns({**keys, "m": _compute_quality_metrics("text", bands)})
    measured = write_scratch_table(measured.select("doc_id", "m.*", "lang", *keys))

    short = F.col("n_words") < MIN_WORDS
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    group = F.struct("lang", "step")
    # As a stored table the fences are broadcast only if small, and else a hot group can be split.
    lowest = _compute_lower_fences(measured.filter(~short & ~repeated), fences)
    lowest = write_scratch_table(lowest.select(group.alias("group"), "fence"))
    limited = measured.join(lowest, group == F.col("group"), "left")
    limited = limited.withColumn("min_ratio", F.greatest("min_ratio", "fence"))

    odd_chunks = F.col("n_repetitive_chunks") + F.col("n_incompressible_chunks")
    reason = (
        F.when(short, "too_short")
        .when(repeated, "repeated_words")
        .when(F.col("ratio") < F.col("min_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("max_ratio"), "incompressible")
        .when(odd_chunks > bands.max_odd_chunk_share * F.col("n_chunks"), "odd_chunks")
    )
    return limited.drop("lang", *keys, *lowest.columns).withColumns(
        {"base_failed": short | repeated, "kept": F.isnull(reason), "reason": reason}
    )
