"""Compare repeated substring removal with a brute-force count of all windows."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagestrata.llm.recompression import find_window_anchors
from pagestrata.llm.substrings import remove_repeated_substrings
from pagestrata.llm.words import find_run_starts, mix64
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_words,
    generate_text,
    with_clashing_columns,
    split_words,
)


def assert_matches_brute_force(spark, texts, width):
    doc_words = [split_words(text) for text in texts]
    window_counts = Counter(
        tuple(w[i : i + width]) for w in doc_words for i in range(len(w) - width + 1)
    )
    result = collect_by_doc_id(
        remove_repeated_substrings(
            with_clashing_columns(documents(spark, texts)), width
        )
    )
    assert len(result) == len(texts)
    for doc_id, words in enumerate(doc_words):
        starts = [
            i
            for i in range(len(words))
            if window_counts[tuple(words[i : i + width])] > 1
        ]
        removed_positions = {
            position for start in starts for position in range(start, start + width)
        }
        row = result[doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert [i for span in row.removed for i in range(*span)] == sorted(
            removed_positions
        )
        assert split_words(row.text) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


@settings(deadline=None, max_examples=200)
@given(
    st.randoms(use_true_random=True), st.sampled_from([1, 2, 3, 50]), st.integers(1, 40)
)
def test_equal_windows_have_equal_anchors_regardless_of_context(rng, vocab_size, width):
    passage = rng.choices(range(vocab_size), k=width + 20)
    anchors = []
    for _ in range(3):
        prefix, suffix = (
            rng.choices(range(vocab_size), k=rng.randint(0, 30)) for _ in range(2)
        )
        word_hashes = mix64(np.array(prefix + passage + suffix, np.uint64) + 1)
        anchors.append(
            find_window_anchors(word_hashes, width)[0][len(prefix) :][:21].tolist()
        )
    assert anchors[0] == anchors[1] == anchors[2]


def test_anchor_runs_are_far_fewer_than_windows():
    anchors, _ = find_window_anchors(mix64(np.arange(1, 50_000, dtype=np.uint64)), 35)
    assert len(find_run_starts(anchors)) < len(anchors) / 8


def test_handles_passages_near_window_size_and_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 35),
        generate_text(2, 35),
        generate_text(3, 34),
        generate_text(3, 34),
    ]
    for length in (34, 35, 36, 80):
        passage = generate_text(length, length)
        texts += [f"a{length} {passage} b", f"c\n{passage.replace(' ', '\t ')}"]
    texts += [
        f"{generate_text(4, 40)} between {generate_text(4, 40)}",
        generate_text(5, 20),
        generate_text(6, 20),
    ]
    texts += [f"{generate_text(5, 20)} {generate_text(6, 20)}"]
    texts += [
        f"{generate_text(100 + i, 9)} {generate_text(7, 50)} {generate_text(900 + i, 9)}"
        for i in range(300)
    ]
    assert_matches_brute_force(spark, texts, 35)


@pytest.mark.parametrize("letters, width", [("ab", 12), ("abcdefgh", 4)])
def test_removes_random_repeats_from_small_vocabulary_across_batches(
    spark, letters, width
):
    rng = random.Random(width)
    texts = [" ".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(60)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert_matches_brute_force(spark, texts, width)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_detects_duplicates_within_batch_when_near_duplicate_is_in_another(spark):
    originals = [generate_text(seed, 120) for seed in range(40)]
    texts = originals * 2 + [replace_words(text, 1, 3) for text in originals]
    assert_matches_brute_force(spark, texts, 35)


def test_handles_duplicate_and_null_ids(spark):
    text = generate_text(1, 50)
    rows = [{"doc_id": 1, "text": text}] * 2 + [
        {"doc_id": 1, "text": ""},
        {"text": text},
    ]
    result = remove_repeated_substrings(documents(spark, rows)).collect()
    assert sorted((row.doc_id or 0, row.text) for row in result) == [
        (0, text),
        (1, text),
    ]


def test_shuffles_texts_once_when_broadcast_is_disabled(spark, tmp_path):
    documents(spark, [generate_text(i % 9, 50) for i in range(20)], 8).write.parquet(
        str(tmp_path / "d")
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = remove_repeated_substrings(spark.read.parquet(str(tmp_path / "d")))
        result.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ReusedExchange" in result._jdf.queryExecution().executedPlan().toString()
