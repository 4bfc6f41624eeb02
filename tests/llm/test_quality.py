"""Tests for quality metrics against a Python reference, and for compression-ratio filtering."""

import base64
import inspect
import random
from collections import Counter
from statistics import mean

from pagestrata.llm import jobs, near_duplicates, recompression
from pagestrata.llm.quality import assess_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_words,
    generate_text,
    sample_folder,
    sample_rows,
    with_clashing_columns,
    split_words,
)


def assert_counts(row, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
    assert row.n_symbols == sum(char in "#*$%&|<>" for char in text or "")
    assert (row.n_dup_lines, row.n_repeat_words) == (
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    assert row.base_failed == (
        len(words) < 50 or 2 * len(repeated_positions) > len(words)
    )
    assert not (row.base_failed and row.kept)


def test_counts_for_edge_cases_and_threshold_boundaries(spark):
    half_repeated = (
        f"{generate_text(1, 25)} | {generate_text(1, 25)} <{generate_text(2, 49)}>"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(3, 49),
        generate_text(3, 50),
        half_repeated,
        half_repeated.rpartition(" ")[0],
    ]
    result = collect_by_doc_id(
        assess_quality(with_clashing_columns(documents(spark, texts)))
    )
    for doc_id, text in enumerate(texts):
        assert_counts(result[doc_id], text)


def test_assesses_rows_with_null_or_duplicate_ids(spark):
    rows = [{"text": generate_text(1, 99)}] * 2 + [
        {"doc_id": 1, "text": generate_text(1, 99)}
    ] * 2
    assert [row.kept for row in assess_quality(documents(spark, rows)).collect()] == [
        True
    ] * 4


def test_compression_filter_rejects_texts_that_pass_word_count_rules(spark):
    # Synthetic noise and padding.
    rng = random.Random(1)
    noise = " ".join(base64.b85encode(rng.randbytes(24)).decode() for _ in range(200))
    padding = " ".join(
        f"a_long_and_unchanging_prefix_{number}" for number in range(200)
    )
    english = " ".join(
        inspect.getdoc(module) for module in (near_duplicates, recompression)
    )
    texts = [
        noise,
        padding,
        f"{noise} {padding}",
        english,
        generate_text(1, 60),
        generate_text(2, 9_000, "south"),
    ]
    result = collect_by_doc_id(assess_quality(documents(spark, texts)))
    reasons = [result[doc_id].reason for doc_id in range(len(texts))]
    assert reasons == ["incompressible", "repetitive", "odd_chunks", None, None, None]


def test_outlier_thresholds_are_per_language_and_robust_to_duplicates(spark):
    def make_rows(texts, lang):
        return [{"text": text, "lang": lang} for text in texts]

    def get_rejection_reasons(rows):
        docs = documents(spark, [{**row, "doc_id": i} for i, row in enumerate(rows)])
        return [row.reason for row in assess_quality(docs).orderBy("doc_id").collect()]

    # The second language compresses much better because its characters take two bytes each.
    clean_rows = make_rows(
        (generate_text(seed, 200 + 2 * seed) for seed in range(300)), "north"
    )
    clean_rows += make_rows(
        (generate_text(seed, 100 + seed, "east") for seed in range(100)), None
    )
    # Synthetic navigation menus, and a high-entropy text with many near-duplicates.
    menu_rows = make_rows(
        (generate_text(seed, 300).replace(" ", "||| ") for seed in range(5)), "north"
    )
    high_entropy_text = " ".join(
        f"{word}{len(word) * i % 97}"
        for i, word in enumerate(generate_text(1, 330).split())
    )
    duplicate_rows = (
        make_rows(
            (replace_words(high_entropy_text, seed, 1) for seed in range(500)), "north"
        )
        + menu_rows[:1] * 500
    )
    assert get_rejection_reasons(menu_rows) == [None] * 5
    expected = [None] * len(clean_rows) + ["repetitive"] * 5
    assert get_rejection_reasons(clean_rows + menu_rows) == expected
    assert (
        get_rejection_reasons(clean_rows + menu_rows + duplicate_rows)
        == expected + [None] * 500 + ["repetitive"] * 500
    )


def test_input_without_lang_column_is_treated_as_single_language(spark):
    docs = documents(spark, [generate_text(seed, 200) for seed in range(40)])
    assert collect_by_doc_id(assess_quality(docs.drop("lang"))) == collect_by_doc_id(
        assess_quality(docs)
    )


def test_job_keeps_documents_labelled_high_quality(spark):
    result = collect_by_doc_id(jobs.compression_quality(spark, sample_folder()))
    for doc in sample_rows():
        assert_counts(result[doc["doc_id"]], doc["text"])
    high_quality_rows = [
        result[label["doc_id"]] for label in sample_rows("labels") if label["quality"]
    ]
    assert all(row.kept or row.base_failed for row in high_quality_rows)
    low_quality_rows = [
        result[label["doc_id"]]
        for label in sample_rows("labels")
        if not label["quality"]
    ]
    assert mean(row.kept for row in low_quality_rows if not row.base_failed) < 0.5
