"""Compare the vectorised text operations with plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pagestrata.llm.words import Texts, Words, chunk_slices, merge_spans, window_hashes
from tests.llm.corpora import split_words

PIECES = st.sampled_from([*"ab \t\n\x0b\x00\xa0é😀", "a" * 7, "a" * 64])
TEXTS = st.lists(st.none() | st.lists(PIECES, max_size=12).map("".join), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_word_counts_match_reference_and_hashes_map_one_to_one(texts):
    words = Words.of(Texts.of(pa.array(["ignored", *texts], pa.string())[1:]))
    expected = [word for text in texts for word in split_words(text)]
    assert words.sizes().tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(st.text("ab", max_size=40), st.integers(1, 9))
def test_windows_and_hashes_map_one_to_one(letters, width):
    hashes = window_hashes(
        Words.of(Texts.of(pa.array([" ".join(letters)]))).hashes(), width
    )
    windows = [letters[i : i + width] for i in range(len(letters) - width + 1)]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 50))
def test_chunks_cover_every_row_once(texts, size):
    assert [
        t
        for chunk in chunk_slices(pa.array(texts, pa.string()), size)
        for t in texts[chunk]
    ] == texts


def test_merges_overlapping_and_adjacent_spans():
    starts, ends = merge_spans(np.array([9, 0, 1, 5]), np.array([10, 5, 2, 8]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [8, 10])
