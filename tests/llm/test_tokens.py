"""Compare token counts with the tokenizers library."""

import json
import os
import random
from pathlib import Path
from string import ascii_lowercase

import pytest
from tokenizers import Tokenizer

from pagestrata.llm import jobs
from pagestrata.llm.tokens import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    sample_folder,
    sample_rows,
    with_clashing_columns,
)

PIECES = [
    *"aaaeinst  \n\t'!.019éßİΣǅ́\xa0\x85\x1c 　᠎😀漢\x00",
    *[
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "ing",
        "    ",
    ],
]


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_counts(name: str, texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_counts_match_reference_for_edge_case_texts(spark, name):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 3_000).replace(" ", ""),
        *("a" * n for n in range(20)),
    ]
    texts += ["".join(rng.choices(PIECES, k=rng.randint(0, 40))) for _ in range(3_000)]
    texts += [
        "".join(map(chr, range(start, start + 512))) for start in range(0, 0xD800, 512)
    ]
    docs = with_clashing_columns(documents(spark, texts))
    result = collect_by_doc_id(count_tokens(docs, tokenizer_path(name)))
    assert [result[i].n_tokens for i in range(len(texts))] == reference_token_counts(
        name, texts
    )
    assert all(
        result[i].n_bytes == len((text or "").encode()) for i, text in enumerate(texts)
    )


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_counts_match_reference_for_very_long_words(spark, name):
    rng = random.Random(1)
    vocabulary = sorted(Tokenizer.from_file(tokenizer_path(name)).get_vocab())
    tokens = [token for token in vocabulary if token.isascii() and token.isalpha()]
    alphabets = [
        ascii_lowercase,
        "acgt",
        "!?*-=",
        list(map(chr, range(0x4E00, 0x9000))),
        tokens,
    ]
    texts = ["".join(rng.choices(alphabet, k=100_000)) for alphabet in alphabets]
    result = collect_by_doc_id(
        count_tokens(documents(spark, texts), tokenizer_path(name))
    )
    assert [result[i].n_tokens for i in range(len(texts))] == reference_token_counts(
        name, texts
    )


@pytest.mark.parametrize("text, count", [(None, 0), (" ", 0), ("two words", 2)])
def test_counts_tokens_per_row_with_duplicate_and_null_ids(spark, text, count):
    docs = documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id in (1, 1, None)]
    )
    result = count_tokens(docs, tokenizer_path(jobs.TOKENIZER_FILE)).collect()
    assert [row.n_tokens for row in result] == [count] * 3


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    config = json.loads(Path(tokenizer_path(jobs.TOKENIZER_FILE)).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        count_tokens(documents(spark, []), str(tmp_path / "random.json"))


def test_token_counts_job_matches_reference(spark):
    result = collect_by_doc_id(jobs.token_counts(spark, sample_folder()))
    docs = sample_rows()
    for doc, count in zip(
        docs, reference_token_counts(jobs.TOKENIZER_FILE, [d["text"] for d in docs])
    ):
        assert result[doc["doc_id"]][2:] == (count, count > 2_048)
