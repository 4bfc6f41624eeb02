"""Tests for seeding and alignment against brute force, using injected synthetic benchmark items."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from pagestrata.llm import decontamination, jobs
from pagestrata.llm.corpus import TABLES
from pagestrata.llm.decontamination import (
    RULES,
    align,
    drop_contaminated,
    find_overlaps,
)
from pagestrata.workspace import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_words,
    generate_text,
    sample_folder,
    sample_rows,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [
    generate_text(1_000 + length, length) for length in (5, 15, 30, 60, 500)
]


def reference_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            diagonal = prev_row[i] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[i + 1] - 1, row[i] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def benchmark(spark, texts):
    rows = [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)]
    return create_local_dataframe(spark, [*rows, *rows[:1]], TABLES["benchmark"])


def expected_pairs(texts, items):
    return {
        (doc_id, item_id): score
        for (doc_id, text), (item_id, item) in product(
            enumerate(texts), enumerate(items)
        )
        if (score := reference_score(item.split(), text.split()))
        >= RULES.passing_score(len(item.split()))
    }


def detect_pairs(spark, texts, items):
    overlaps = find_overlaps(documents(spark, texts), benchmark(spark, items)).collect()
    scores = {(row.doc_id, row.item_id): row.score for row in overlaps}
    assert len(scores) == len(overlaps)
    return scores


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=25)] * 2)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 1_500])
def test_detects_injected_copies_without_false_positives(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    words = BENCHMARK_ITEMS[3].split()
    copies = [
        *enumerate(BENCHMARK_ITEMS),
        (2, "“" + BENCHMARK_ITEMS[2].upper().replace(" ", ", ") + "”"),
        (2, replace_words(BENCHMARK_ITEMS[2], 1, 7)),
        (3, " ".join(word for i, word in enumerate(words) if i % 5)),
        (
            3,
            " ".join(
                word if i % 4 else f"{word} indeed" for i, word in enumerate(words)
            ),
        ),
        (3, " ".join(words[30:] + words[:30])),
        # The next three variants leave no word trigram intact.
        (3, " ".join(word if i % 3 else "other" for i, word in enumerate(words))),
        (3, " ".join(word for i, word in enumerate(words) if i % 3)),
        (
            3,
            " ".join(
                word if i % 2 else f"{word} indeed" for i, word in enumerate(words)
            ),
        ),
        (4, " ".join(BENCHMARK_ITEMS[4].split()[310:335])),
    ]
    texts = [
        f"{generate_text(i, 70)} {copy} {generate_text(50 + i, 9)}"
        for i, (_, copy) in enumerate(copies)
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        " ".join(reversed(words)),
        " ".join(words[:9]),
        BENCHMARK_ITEMS[0][:9],
        BENCHMARK_ITEMS[0][9:],
    ]
    benchmark_df = benchmark(spark, [*BENCHMARK_ITEMS, None, "", "one"])
    overlaps = find_overlaps(
        documents(spark, texts + clean_texts), benchmark_df
    ).collect()
    expected = [(doc_id, item_id) for doc_id, (item_id, _) in enumerate(copies)]
    assert sorted((row.doc_id, row.item_id) for row in overlaps) == expected
    [exact_match] = [row for row in overlaps if row.doc_id == 2]
    assert (exact_match.similarity, exact_match.start_word, exact_match.end_word) == (
        1,
        70,
        100,
    )


def test_seeded_search_matches_brute_force_alignment(spark):
    item = BENCHMARK_ITEMS[2]
    texts = [
        f"{generate_text(i, 20)} {replace_words(item, i, i % 16)} {generate_text(-i, 20)}"
        for i in range(200)
    ]
    scores = {
        i: reference_score(item.split(), text.split()) for i, text in enumerate(texts)
    }
    expected = {
        i: score for i, score in scores.items() if score >= RULES.passing_score(30)
    }
    overlaps = collect_by_doc_id(
        find_overlaps(documents(spark, texts), benchmark(spark, [item]))
    )
    assert {doc_id: row.score for doc_id, row in overlaps.items()} == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 5_000])
def test_shared_instruction_alone_matches_no_item(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    instruction = generate_text(7, 25)
    items = [
        f"{instruction} number{i} {generate_text(2_000 + i, 12)}" for i in range(40)
    ]
    texts = [
        f"{instruction} {generate_text(1, 30)}",
        f"{generate_text(2, 30)} {items[5]}",
    ]
    overlaps = find_overlaps(documents(spark, texts), benchmark(spark, items)).collect()
    assert [(row.doc_id, row.item_id, row.similarity) for row in overlaps] == [
        (1, 5, 1)
    ]


@pytest.mark.parametrize(("members", "question_words"), [(32, 10), (33, 10), (200, 60)])
def test_shared_passage_matches_every_item_containing_it(
    spark, members, question_words
):
    passage = generate_text(11, 60)
    items = [
        f"{passage} {generate_text(3_000 + i, question_words)}" for i in range(members)
    ]
    quotes = [
        passage,
        replace_words(passage, 1, 15),
        " ".join(passage.split()[10:35]),
        generate_text(12, 60),
    ]
    texts = [
        f"{generate_text(20 + i, 15)} {quote} {generate_text(30 + i, 15)}"
        for i, quote in enumerate(quotes)
    ]
    expected = expected_pairs(texts, items)
    assert len(expected) == 3 * members
    assert detect_pairs(spark, texts, items) == expected


@pytest.mark.parametrize("numbers", [1, 12])
def test_problem_with_different_numbers_matches_all_variants(
    spark, monkeypatch, numbers
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 5_000)
    words = generate_text(13, 40).split()
    number_positions = range(2, 2 + 3 * numbers, 3)
    variants = [
        " ".join(
            f"{n}0{i}" if i in number_positions else word
            for i, word in enumerate(words)
        )
        for n in range(100, 135)
    ]
    items, texts = variants[:33], variants[33:]
    expected = expected_pairs(texts, items)
    assert len(expected) == 2 * 33
    assert detect_pairs(spark, texts, items) == expected


@pytest.mark.parametrize(("quotes", "copies"), [(2, 2), (50, 0)])
def test_ignores_short_shared_text_only_when_frequent_in_corpus(spark, quotes, copies):
    shared_text = generate_text(7, 25)
    items = [
        f"{shared_text} number{i} {generate_text(2_000 + i, 12)}" for i in range(40)
    ]
    texts = [
        f"{shared_text if i < quotes else ''} {generate_text(5_000 + i, 30)}"
        for i in range(400)
    ]
    assert set(detect_pairs(spark, texts, items)) == set(
        product(range(copies), range(40))
    )


def test_detects_template_only_and_repeated_word_items(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_POSTINGS_AT_ONCE", 1_000)
    items = [
        BENCHMARK_ITEMS[1],
        "la " * 500,
        *(f"{BENCHMARK_ITEMS[1]} {generate_text(i, 30)}" for i in range(40)),
    ]
    docs = documents(spark, [BENCHMARK_ITEMS[1], "la " * 100_000])
    overlaps = find_overlaps(docs, benchmark(spark, items)).collect()
    assert sorted((row.doc_id, row.item_id, row.start_word) for row in overlaps) == [
        (0, 0, 0),
        (1, 1, 0),
    ]


def test_many_to_many_matches_produce_no_duplicate_pairs(spark):
    passage = generate_text(11, 60)
    items = [f"{passage} question{i}" for i in range(500)]
    texts = [f"{generate_text(100 + i, 15)} {passage}" for i in range(60)]
    assert detect_pairs(spark, texts, items) == dict.fromkeys(
        product(range(60), range(500)), 120
    )


def test_items_are_tokenized_only_on_executors(spark, monkeypatch):
    tokenize = decontamination._plain_words

    def tokenize_on_executor(texts):
        if TaskContext.get() is None:
            raise RuntimeError("words were split outside a task")
        return tokenize(texts)

    monkeypatch.setattr(decontamination, "_plain_words", tokenize_on_executor)
    assert detect_pairs(spark, [BENCHMARK_ITEMS[2], "fine"], BENCHMARK_ITEMS) == {
        (0, 2): 60
    }


def test_drops_only_contaminated_rows_despite_duplicate_or_null_ids(spark):
    rows = [
        {"doc_id": i, "text": text}
        for i in (1, 1, None)
        for text in (BENCHMARK_ITEMS[2], "fine", None)
    ]
    docs = with_clashing_columns(documents(spark, rows))
    clean_rows = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS)).collect()
    assert sorted(map(repr, clean_rows)) == sorted(
        repr(r) for r in docs.collect() if r.text != BENCHMARK_ITEMS[2]
    )


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [normalize(item["text"]) for item in sample_rows("benchmark")]
    result = collect_by_doc_id(jobs.benchmark_decontamination(spark, sample_folder()))
    for doc in sample_rows():
        text = normalize(doc["text"])
        assert result[doc["doc_id"]].contaminated == any(item in text for item in items)
