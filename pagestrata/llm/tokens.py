"""Count BPE tokens with vectorised merges over a batch's pre-tokens, held as ragged NumPy arrays.

In each round, every sequence merges all occurrences of its lowest-ranked pair, and sequences with
no mergeable pair become inactive. The remaining symbols are the tokens. The normaliser and
pre-tokeniser from the tokenizer file are applied first, once per distinct word in a batch.

A very long pre-token would need thousands of rounds over its full length, so it is first split at
*safe boundaries*: positions that no vocabulary token can span. This does not affect any merge.
"""

import json
import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pagestrata.llm.words import (
    Texts,
    sizes_to_offsets,
    chunk_slices,
    ranges,
    find_run_starts,
    window_hashes,
)
from pagestrata.operators.costly import ensure_min_partitions

# Chunk sizes for deduplicating words and for applying BPE merges to the distinct words.
_DEDUP_CHUNK_BYTES = 1 << 24
_MERGE_CHUNK_BYTES = 1 << 17
# Pre-token length above which to search for safe boundaries, and the longest n-gram to check.
_LONG_SYMBOLS = 256
_BRIDGE_SYMBOLS = 5
_NO_RANK = np.iinfo(np.int32).max
# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]


def _flatten_words(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated code points, the word lengths and an end-of-word mask."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    is_last = np.zeros(len(code_points), bool)
    is_last[np.cumsum(sizes) - 1] = True
    return code_points, sizes, is_last


def _find_bridges(symbols: np.ndarray, sizes: np.ndarray) -> pd.Index:
    starts = sizes_to_offsets(sizes)[:-1]
    ngram_hashes = []
    for width in range(2, _BRIDGE_SYMBOLS + 1):
        mask = np.minimum(sizes, _BRIDGE_SYMBOLS) == width
        positions = ranges(starts[mask], sizes[mask] - width + 1)
        ngram_hashes.append(window_hashes(symbols.view(np.uint64), width)[positions])
    return pd.Index(np.concatenate(ngram_hashes)).unique()


class Merges(NamedTuple):
    """A BPE merge table: pairs in rank order, their merged token IDs and single-character IDs.

    ``bridges`` holds the hashes of all short tokens and of the symbol n-grams in longer tokens.
    """

    pairs: pd.Index
    results: np.ndarray
    inner_symbols: np.ndarray
    final_symbols: np.ndarray
    bridges: pd.Index

    @classmethod
    def of(cls, model: dict) -> "Merges":
        """Build the merge table from the model section of a tokenizer file."""
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        alphabet = ByteLevel.alphabet()
        inner, final = np.zeros((2, ord(max(alphabet)) + 1), np.int64)
        for char in alphabet:
            inner[ord(char)], final[ord(char)] = vocab[char], vocab[char + suffix]
        pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        tokens = [left + right for left, right in merges]
        code_points, sizes, is_last = _flatten_words(
            [token.removesuffix(suffix) for token in tokens]
        )
        is_last[np.flatnonzero(is_last)] = [token.endswith(suffix) for token in tokens]
        bridges = _find_bridges(
            np.where(is_last, final[code_points], inner[code_points]), sizes
        )
        return cls(
            pairs, np.array([vocab[token] for token in tokens]), inner, final, bridges
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left << 32 | right).astype(np.int32)
        return np.where(ranks < 0, _NO_RANK, ranks)

    def _seams(self, symbols: np.ndarray) -> np.ndarray:
        """Return a mask of safe boundaries: symbols that cannot share a token with the next one."""
        is_boundary = np.ones(len(symbols), bool)
        for width in range(2, _BRIDGE_SYMBOLS + 1):
            ngram_idx = self.bridges.get_indexer(
                window_hashes(symbols.view(np.uint64), width)
            )
            is_boundary[
                np.flatnonzero(ngram_idx >= 0)[:, None] + np.arange(width - 1)
            ] = False
        return is_boundary

    def surviving(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the token count of each non-empty pre-token after applying all merges."""
        code_points, sizes, is_last = _flatten_words(pre_tokens)
        symbols = np.where(
            is_last, self.final_symbols[code_points], self.inner_symbols[code_points]
        )
        if sizes.max(initial=0) > _LONG_SYMBOLS:
            is_last |= self._seams(symbols)
        bounds = np.append(0, np.flatnonzero(is_last) + 1)
        token_offsets = sizes_to_offsets(
            self._merged(symbols, np.diff(bounds), is_last)
        )
        return np.diff(token_offsets[np.searchsorted(bounds, sizes_to_offsets(sizes))])

    def _merged(
        self, symbols: np.ndarray, sizes: np.ndarray, is_last: np.ndarray
    ) -> np.ndarray:
        """Apply merges to all sequences until none remain, and return the final lengths."""
        # Each position stores the rank of the pair that starts there.
        ranks = np.where(is_last, _NO_RANK, self._ranks(symbols, np.roll(symbols, -1)))
        active = np.arange(len(sizes))
        while len(active):
            bounds = sizes_to_offsets(sizes[active])
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            target_ranks = np.repeat(min_ranks, sizes[active])
            keep_mask = target_ranks != _NO_RANK
            pair_idx = np.flatnonzero(keep_mask & (ranks == target_ranks))
            # When occurrences overlap, as in "aaaa", merge every other one.
            run_starts = find_run_starts(pair_idx - np.arange(len(pair_idx)))
            first_in_run = np.repeat(
                pair_idx[run_starts], np.diff(run_starts, append=len(pair_idx))
            )
            pair_idx = pair_idx[(pair_idx - first_in_run) % 2 == 0]
            symbols[pair_idx], is_last[pair_idx] = (
                self.results[ranks[pair_idx]],
                is_last[pair_idx + 1],
            )
            sizes[active] -= np.diff(np.searchsorted(pair_idx, bounds))
            keep_mask[pair_idx + 1], ranks[pair_idx] = False, -1
            keep_idx = np.flatnonzero(keep_mask)
            active = active[min_ranks != _NO_RANK]
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            is_last = is_last[keep_idx]
            is_merged = ranks < 0
            ranks[is_merged] = _NO_RANK
            stale_idx = np.flatnonzero((is_merged | np.roll(is_merged, -1)) & ~is_last)
            ranks[stale_idx] = self._ranks(symbols[stale_idx], symbols[stale_idx + 1])
        return sizes


def _build_pre_tokeniser(tokenizer: Tokenizer) -> Callable[[str], list[tuple]]:
    """Build a function that splits text into pre-tokens, with one symbol per special token."""
    normalizer = tokenizer.normalizer
    splitter = tokenizer.pre_tokenizer
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    special_re = re.compile(
        "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or "(?!)"
    )

    def split_plain_text(text: str) -> list[tuple]:
        return splitter.pre_tokenize_str(
            normalizer.normalize_str(text) if normalizer else text
        )

    def pre_tokenise(text: str) -> list[tuple]:
        if not special_re.search(text):
            return split_plain_text(text)
        parts = special_re.split(text)
        return [token for part in parts for token in split_plain_text(part)] + [
            ("!",)
        ] * len(parts[1:])

    return pre_tokenise


def _load_tokeniser(path: str) -> tuple[Merges, Callable[[str], list[tuple]]]:
    config_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(config_json)
    model = config["model"]
    pre_tokenizer_json = json.dumps(config["pre_tokenizer"])
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_token_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or '"ByteLevel"' not in pre_tokenizer_json
        or '"add_prefix_space": true' in pre_tokenizer_json
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_token_flags
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return Merges.of(model), _build_pre_tokeniser(Tokenizer.from_str(config_json))


def _count_batch_tokens(
    texts: Texts, merges: Merges, pre_tokenise: Callable
) -> np.ndarray:
    # Split just before the last space preceding a word, since no pre-token spans that position.
    spaces = np.flatnonzero(texts.data[:-1] == 32)
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[spaces[~np.isin(texts.data[spaces + 1], _WHITESPACE_LEAD_BYTES)]] = True
    is_boundary[texts.bounds - 1] = False
    is_boundary[texts.bounds] = True
    bounds = np.flatnonzero(is_boundary)
    words = Texts(texts.data, bounds).column().dictionary_encode()
    tokens_per_word = []
    for rows in chunk_slices(words.dictionary, _MERGE_CHUNK_BYTES):
        pre_tokens = [pre_tokenise(word) for word in words.dictionary[rows].to_pylist()]
        counts = merges.surviving(
            [pre_token[0] for word in pre_tokens for pre_token in word]
        )
        tokens_per_word.append(
            np.diff(
                sizes_to_offsets(counts)[sizes_to_offsets(list(map(len, pre_tokens)))]
            )
        )
    token_offsets = sizes_to_offsets(
        np.concatenate(tokens_per_word)[words.indices.to_numpy()]
    )
    return np.diff(token_offsets[np.searchsorted(bounds, texts.bounds)])


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Count tokens using a ``tokenizers`` JSON file, which is only needed on the driver.

    No tokens are added or truncated, and a special token in the text counts as one token. Null text
    has 0 tokens. The file's pre-tokeniser must not produce pre-tokens that span multiple words.
    """
    merges, pre_tokenise = _load_tokeniser(tokenizer_path)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        chunks = (
            Texts.of(texts[rows]) for rows in chunk_slices(texts, _DEDUP_CHUNK_BYTES)
        )
        return pa.array(
            np.concatenate(
                [_count_batch_tokens(chunk, merges, pre_tokenise) for chunk in chunks]
            )
        )

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, treating null text as empty.

    Rows are processed independently, regardless of doc_id, and are not deduplicated. Other columns
    are ignored, and empty input produces an empty result.
    """
    return ensure_min_partitions(docs.select("doc_id", "text"), "doc_id").select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_path).alias("n_tokens"),
    )
