"""Word shingle sets, min-max hash signatures, and clustering by exact Jaccard similarity."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pagestrata.llm.words import (
    Texts,
    Words,
    sizes_to_offsets,
    combine,
    ranges,
    mix64,
    window_hashes,
)


class SimilarityConfig(NamedTuple):
    """Near-duplicate similarity threshold and LSH parameters for candidate generation.

    Each permutation contributes its minimum and maximum to a band. With the defaults, the chance
    that a pair shares no band is 8e-6 exactly at the threshold and 2e-9 at 85% similarity.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 64
    permutations_per_band: int = 4


class Sets(NamedTuple):
    """Non-empty sets of 64-bit shingle hashes in one flat array, with their document ids."""

    ids: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array, width: int) -> "Sets":
        """Shingle each text that has words; texts under ``width`` words produce one shingle."""
        words = Words.of(Texts.of(pc.ascii_lower(texts)))
        lengths = words.sizes()
        rows = np.flatnonzero(lengths)
        # Zero-pad each text so that a short one still fills a complete shingle.
        starts = sizes_to_offsets(lengths[rows] + width)
        padded = np.zeros(starts[-1], np.uint64)
        padded[ranges(starts[:-1], lengths[rows])] = words.hashes()
        counts = np.maximum(lengths[rows] - width + 1, 1)
        shingles = window_hashes(padded, width)[ranges(starts[:-1], counts)]
        bounds = sizes_to_offsets(counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[bounds[:-1]] = True
        return cls(
            ids.to_numpy()[rows],
            np.diff(sizes_to_offsets(is_first)[bounds]),
            shingles[is_first],
        )

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 128-bit fingerprint per set; identical sets have the same fingerprint."""
        starts = sizes_to_offsets(self.sizes)[:-1]
        return tuple(
            np.add.reduceat(x, starts) for x in (self.shingles, mix64(self.shingles))
        )

    def signatures(self, num_permutations: int) -> np.ndarray:
        """Return the minimum and maximum hash of each set under each permutation."""
        values = self.shingles.astype(np.uint32)
        starts = sizes_to_offsets(self.sizes)[:-1]
        # The values are already hashed, so an odd multiplier acts as a random permutation.
        multipliers = (
            mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        signatures = np.empty((num_permutations, 2, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for multiplier, (min_hashes, max_hashes) in zip(multipliers, signatures):
            np.multiply(values, multiplier, out=permuted)
            np.minimum.reduceat(permuted, starts, out=min_hashes)
            np.maximum.reduceat(permuted, starts, out=max_hashes)
        return signatures

    def buckets(self, config: SimilarityConfig) -> np.ndarray:
        """Hash each signature band to an LSH bucket, returning one row per set."""
        signatures = self.signatures(config.bands * config.permutations_per_band)
        band_shape = 2 * config.permutations_per_band, len(self.ids)
        buckets = np.arange(config.bands, dtype=np.uint64)[:, None]
        for values in signatures.reshape(config.bands, *band_shape).swapaxes(0, 1):
            buckets = combine(buckets, values)
        return buckets.T

    def least_linked(self, threshold_pct: int) -> np.ndarray:
        """Return the minimum id in each set's connected component.

        Two sets are linked if their Jaccard similarity is at least ``threshold_pct`` percent. The
        traversal compares each set only with unvisited sets, so a group of mutually similar sets
        needs just one comparison per set.
        """
        codes, uniques = pd.factorize(self.shingles)
        is_shared = np.bincount(codes)[codes] > 1
        bounds = sizes_to_offsets(is_shared)[sizes_to_offsets(self.sizes)]
        codes, counts = codes[is_shared], np.diff(bounds)
        component_ids = self.ids.copy()
        in_current = np.zeros(len(uniques), np.int32)
        # Prune sets with too few shared shingles to reach the threshold within this group.
        unvisited = np.flatnonzero(100 * counts >= threshold_pct * self.sizes)
        unvisited = unvisited[np.argsort(self.ids[unvisited])]
        unvisited_codes = codes[ranges(bounds[unvisited], counts[unvisited])]
        frontier = []
        while len(unvisited):
            if frontier:
                current = frontier.pop()
            else:
                current, unvisited, unvisited_codes = (
                    unvisited[0],
                    unvisited[1:],
                    unvisited_codes[counts[unvisited[0]] :],
                )
            current_codes = codes[bounds[current] : bounds[current + 1]]
            in_current[current_codes] = 1
            overlap = np.add.reduceat(
                in_current[unvisited_codes],
                sizes_to_offsets(counts[unvisited])[:-1],
                dtype=np.int64,
            )
            in_current[current_codes] = 0
            is_similar = 100 * overlap >= threshold_pct * (
                self.sizes[current] + self.sizes[unvisited] - overlap
            )
            if is_similar.any():
                component_ids[unvisited[is_similar]] = component_ids[current]
                frontier += unvisited[is_similar].tolist()
                unvisited, unvisited_codes = (
                    unvisited[~is_similar],
                    unvisited_codes[np.repeat(~is_similar, counts[unvisited])],
                )
        return component_ids
