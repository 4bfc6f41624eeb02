"""Locally consistent parsing of word sequences, so identical windows get identical anchors.

Recompression alternates two kinds of round. Run compression replaces each run of a symbol with a
new symbol. Pair compression partitions the alphabet into left and right sets and replaces each
left-right pair. A symbol's ID is a hash of its parts, and its side is a hash of its ID and the round
number, so all tasks agree on both without a shared dictionary or a shuffle between rounds.

Each symbol tracks its context, the range of words it depends on. If a window contains the whole
context, the symbol is *interior*: it occurs at the same offset in every copy of the window,
regardless of the surrounding text. A window's anchor is its longest interior symbol. Among symbols
long enough to be rare, the narrowest context is preferred, as it is interior to the most windows.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from pagestrata.llm.words import combine, find_run_starts

# Run compression widens every context, so running it less often keeps longer symbols interior.
_ROUNDS_PER_RUN_ROUND = 9
_RARE_WORDS = 7
_FAR = 1 << 30


class Symbols(NamedTuple):
    """A sequence of symbols: their IDs (``names``), lengths in words and half-open context ranges."""

    names: np.ndarray
    lengths: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray

    def context_of(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context of each symbol range, unbounded past either end of the sequence."""
        starts = np.concatenate([[-_FAR], self.context_starts])
        return starts[first + 1], np.append(self.context_ends, _FAR)[last]


def _compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Replace each run with one symbol; return the sequence and the new symbols' indices."""
    run_starts = find_run_starts(symbols.names)
    run_lengths = np.diff(run_starts, append=len(symbols.names))
    ids = symbols.names[run_starts]
    new_indices = np.flatnonzero(run_lengths > 1)
    ids[new_indices] = combine(
        ids[new_indices], run_lengths[new_indices].astype(np.uint64)
    )
    context = symbols.context_of(run_starts - 1, run_starts + run_lengths)
    return (
        Symbols(ids, symbols.lengths[run_starts] * run_lengths, *context),
        new_indices,
    )


def _compress_pairs(symbols: Symbols, number: int) -> tuple[Symbols, np.ndarray]:
    """Replace each left-right pair with one symbol; return the sequence and the new symbols' indices."""
    is_left = combine(symbols.names, np.uint64(number)) >> 63 == 0
    is_pair_start = is_left & np.append(~is_left[1:], False)
    first = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
    ids = symbols.names[first]
    lengths = symbols.lengths[first]
    new_indices = np.flatnonzero(is_pair_start[first])
    ids[new_indices] = combine(ids[new_indices], symbols.names[first[new_indices] + 1])
    lengths[new_indices] += symbols.lengths[first[new_indices] + 1]
    # Whether a left symbol is merged depends on its successor; for a right symbol, on its predecessor.
    last = first + is_left[first]
    return Symbols(ids, lengths, *symbols.context_of(last - 1, last)), new_indices


def _iter_interior_symbols(words: np.ndarray, width: int) -> Iterator[Symbols]:
    """Yield each round's new symbols that are interior to at least one window."""
    positions = np.arange(len(words))
    symbols = Symbols(words, np.ones(len(words), np.int64), positions, positions + 1)
    for round_index in count():
        if round_index % _ROUNDS_PER_RUN_ROUND:
            symbols, new_indices = _compress_pairs(symbols, round_index)
        else:
            symbols, new_indices = _compress_runs(symbols)
        fits_window = symbols.context_ends - symbols.context_starts <= width
        new_indices = new_indices[fits_window[new_indices]]
        yield Symbols(*(column[new_indices] for column in symbols))
        if not fits_window.any():
            return


def find_window_anchors(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's symbol ID and occurrence ID for each window of ``width`` word hashes."""
    n_windows = len(words) - width + 1
    if n_windows <= 0:
        return words[:0], np.arange(0)
    candidates = Symbols(
        *map(np.concatenate, zip(*_iter_interior_symbols(words, width)))
    )
    slack = width - (candidates.context_ends - candidates.context_starts)
    scores = np.minimum(candidates.lengths, _RARE_WORDS) * width + slack
    ranks = scores << 32 | np.arange(len(candidates.names)) + len(words)
    first_window = np.maximum(candidates.context_ends - width, 0)
    window_counts = np.minimum(candidates.context_starts + 1, n_windows) - first_window
    # Each symbol is a candidate for a range of windows. As in a reverse sparse table, cover the range
    # with two power-of-two blocks and push each block's maximum rank down to its halves.
    best_ranks = np.zeros(n_windows, np.int64)
    for level in reversed(range(width.bit_length())):
        block_size = 1 << level
        best_ranks[block_size:] = np.maximum(
            best_ranks[block_size:], best_ranks[:-block_size]
        )
        indices = np.flatnonzero(window_counts >> level == 1)
        np.maximum.at(best_ranks, first_window[indices], ranks[indices])
        np.maximum.at(
            best_ranks,
            first_window[indices] + window_counts[indices] - block_size,
            ranks[indices],
        )
    last_word_indices = np.arange(width - 1, len(words))
    occurrence_ids = np.maximum(best_ranks, last_word_indices) & 0xFFFFFFFF
    return np.append(words, candidates.names)[occurrence_ids], occurrence_ids
