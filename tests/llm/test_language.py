"""Tests for language identification: held-out accuracy and rejection behavior."""

import zlib

import numpy as np
import pytest

from pagestrata.llm import jobs
from pagestrata.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    sample_folder,
    sample_rows,
    with_clashing_columns,
)

LABELLED = [
    {"text": generate_text(seed, 20 + 3 * seed, lang), "lang": lang}
    for seed in range(60)
    for lang in ("north", "south")
]


@pytest.fixture(scope="module")
def model(spark):
    # Deliberately add some label noise.
    mislabelled_rows = [
        {"text": generate_text(seed, 150, "south"), "lang": "north"}
        for seed in range(900, 906)
    ]
    invalid_rows = [
        {"text": "no label"},
        {"lang": "none"},
        {"text": "123", "lang": "none"},
    ]
    return fit_language_model(
        with_clashing_columns(
            documents(spark, LABELLED + mislabelled_rows + invalid_rows)
        )
    )


def test_identifies_known_languages_and_rejects_unknown(spark, model):
    cases = [
        (lang, size) for lang in ("north", "south", "east") for size in (6, 50, 20_000)
    ]
    texts = [generate_text(500 + size, size, lang) for lang, size in cases]
    result = collect_by_doc_id(identify_languages(documents(spark, texts), model))
    for doc_id, (lang, _) in enumerate(cases):
        assert result[doc_id].rejected == (lang == "east")
        assert result[doc_id].lang_pred == lang or lang == "east"
    assert set(model.languages) == {"north", "south"}
    assert model.languages.count("south") > 1


def test_only_texts_without_letters_are_undetermined(spark, model):
    result = collect_by_doc_id(
        identify_languages(documents(spark, EDGE_CASE_TEXTS), model)
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert (result[doc_id].lang_pred != "und") == any(map(str.isalpha, text or ""))
        assert 0 <= result[doc_id].score <= 1


def test_training_sample_is_bounded_and_independent_of_partitioning_and_duplicates(
    spark,
):
    baseline_model = fit_language_model(
        documents(spark, LABELLED, 1), sample_per_language=9
    )
    reordered_model = fit_language_model(
        documents(spark, LABELLED[::-1] * 2, 5), sample_per_language=9
    )
    assert np.array_equal(baseline_model.centroids, reordered_model.centroids)
    assert baseline_model.idf.max() == pytest.approx(1 + np.log(1 + 2 * 9))


@pytest.mark.parametrize("rows, lang", [([], "und"), (LABELLED[:1], "north")])
def test_does_not_reject_with_insufficient_training_data(spark, rows, lang):
    model = fit_language_model(documents(spark, rows))
    [row] = identify_languages(
        documents(spark, [generate_text(7, 50)]), model
    ).collect()
    assert (row.lang_pred, row.rejected) == (lang, False)


def test_drop_unidentified_preserves_columns_and_populates_lang(spark, model):
    identifiable_doc = {"text": generate_text(1, 80, "south")}
    docs = with_clashing_columns(
        documents(
            spark,
            [identifiable_doc, identifiable_doc, None, generate_text(1, 80, "east")],
        )
    )
    identified_df = drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns
    assert [(row.lang, row.verdict) for row in identified_df.collect()] == [
        ("south", "my verdict")
    ] * 2


def test_job_meets_held_out_accuracy_threshold(spark):
    result = collect_by_doc_id(jobs.language_id(spark, sample_folder()))
    held_out = [
        doc for doc in sample_rows() if zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 0
    ]
    assert {i for i, row in result.items() if row.held_out} == {
        doc["doc_id"] for doc in held_out
    }
    assert (
        np.mean([result[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out])
        >= 0.98
    )
    high_quality_rows = [
        result[label["doc_id"]] for label in sample_rows("labels") if label["quality"]
    ]
    assert np.mean([row.rejected for row in high_quality_rows]) <= 0.005
