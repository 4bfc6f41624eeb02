"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pagestrata.llm import near_duplicates
from pagestrata.llm.components import connected_components
from pagestrata.llm.minmax import Sets, SimilarityConfig
from pagestrata.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_words,
    generate_text,
    with_clashing_columns,
    split_words,
)


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def test_min_max_signatures_give_unbiased_jaccard_estimates():
    texts = [generate_text(1, 400), replace_words(generate_text(1, 400), 1, 25)]
    left, right = (shingles(text, 5) for text in texts)
    signatures = Sets.of(pa.array([0, 1]), pa.array(texts), 5).signatures(5_000)
    match_rates = np.mean(signatures[..., 0] == signatures[..., 1], axis=0)
    assert match_rates.tolist() == pytest.approx(
        [len(left & right) / len(left | right)] * 2, abs=0.025
    )


def test_connected_components_on_long_path_and_star_graphs(spark, out):
    shuffled_nodes = random.Random(1).sample(range(100, 200), 100)
    edges = [
        *zip(range(99), range(1, 100)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        (5, 5),
        (1, 0),
    ]
    edges += [(299, leaf) for leaf in range(200, 299)]
    roots = dict(connected_components(spark.createDataFrame(edges), out).collect())
    assert [roots.get(node, node) for node in range(300)] == reference_components(
        300, edges
    )


@pytest.mark.parametrize("width, block", [(2, 250_000), (5, 2_000)])
def test_groups_match_brute_force_comparison(spark, monkeypatch, width, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    words = [f"w{number}" for number in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b",
        "A\tb",
        "a b c",
    ]
    # Pairs exactly at and just below the threshold, and a transitive chain with dissimilar ends.
    texts += [" ".join(words[: size + width - 1]) for size in (100, 80, 63)]
    texts += [
        " ".join(words[start : start + 40]).upper() + " end"
        for start in range(100, 160, 2)
    ]
    # A large group near the threshold, many exact duplicates, and texts sharing only a template.
    texts += [
        replace_words(generate_text(2, 120), seed, 1 + seed % 4) for seed in range(150)
    ]
    texts += [generate_text(3, 50)] * 100 + [
        f"{generate_text(4, 80)} {generate_text(9 + i, 13)}" for i in range(60)
    ]
    random.Random(1).shuffle(texts)
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 180 * len(left & right) >= 80 * (len(left) + len(right))
    ]
    docs = with_clashing_columns(documents(spark, texts))
    result = collect_by_doc_id(
        group_near_duplicates(docs, SimilarityConfig(shingle_words=width))
    )
    for doc_id, root_id in enumerate(reference_components(len(texts), edges)):
        assert result[doc_id][1:] == (
            len(shingle_sets[doc_id]),
            root_id,
            root_id == doc_id,
        )


def test_drop_near_duplicates_preserves_columns_and_keeps_one_row_per_id(spark):
    text = generate_text(1, 200)
    rows = [{"doc_id": 4, "text": text}] * 2 + [
        {"text": text},
        {"doc_id": 5},
        {"doc_id": 6},
    ]
    docs = documents(spark, [*rows, {"doc_id": 7, "text": replace_words(text, 1, 1)}])
    deduplicated_df = drop_near_duplicates(with_clashing_columns(docs))
    assert deduplicated_df.columns == with_clashing_columns(docs).columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [0, 4, 5, 6]
