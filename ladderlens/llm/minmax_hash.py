"""Shingle sets and their min-max signatures (Ji et al., "Min-Max Hash for Jaccard Similarity").

Under a random permutation, two sets have the same minimum with a probability equal to their
Jaccard similarity, and the same holds for the maximum. Keeping both gives a signature of the usual
length from half the permutations. The minimum and maximum differ for any set with more than one
element, so the estimate stays unbiased and has slightly lower variance.
"""

import itertools
import math

import numpy as np
import pyarrow as pa

from ladderlens.llm.words import Words, lengths_to_offsets, mix_bits, window_hashes

# LSH bands are sized so that a pair at the threshold matches a band with about this probability.
_BAND_MATCH_PROBABILITY = 0.25
_MAX_BAND_SIZE = 32


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the per-text offsets.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = Words(texts, fold=True)
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, width)
    sets = []
    for start, stop in itertools.pairwise(words.bounds.tolist()):
        if stop - start >= width:
            sorted_hashes = np.sort(shingle_hashes[start : stop - width + 1])
            sets.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
        else:
            sets.append(window_hashes(word_hashes[start:stop], max(stop - start, 1)))
    return np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))


class MinMaxHasher:
    """Computes min-max signatures and LSH buckets.

    Uses enough bands that two sets with similarity ``threshold`` share no bucket with probability
    at most ``false_negative_rate``.
    """

    def __init__(self, threshold: float, false_negative_rate: float):
        if not (0 < threshold <= 1 and 0 < false_negative_rate < 1):
            raise ValueError(
                "the threshold and the chance of a miss have to lie between 0 and 1"
            )
        threshold = min(threshold, _BAND_MATCH_PROBABILITY ** (1 / _MAX_BAND_SIZE))
        self.band_length = max(
            round(math.log(_BAND_MATCH_PROBABILITY) / math.log(threshold)), 1
        )
        n_bands = math.log(false_negative_rate) / math.log1p(
            -(threshold**self.band_length)
        )
        self.n_permutations = math.ceil(n_bands / 2) * self.band_length
        random_bits = mix_bits(np.arange(self.n_permutations, dtype=np.uint64))
        self._masks = random_bits.astype(np.uint32)
        self._factors = (random_bits >> 32).astype(np.uint32) | 1

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per set: its minimum under each permutation, followed by its maxima."""
        values = mix_bits(shingles).astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        permuted = np.empty_like(values)
        min_hashes, max_hashes = np.zeros(
            (2, self.n_permutations, len(offsets) - 1), np.uint32
        )
        for i, (mask, factor) in enumerate(zip(self._masks, self._factors)):
            np.multiply(
                np.bitwise_xor(values, mask, out=permuted), factor, out=permuted
            )
            min_hashes[i, non_empty] = np.minimum.reduceat(permuted, starts)
            max_hashes[i, non_empty] = np.maximum.reduceat(permuted, starts)
        return np.concatenate([min_hashes, max_hashes]).T

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band with its index. Values within a band come from different permutations."""
        bands = signatures.reshape(len(signatures), -1, self.band_length)
        keys = mix_bits(np.arange(bands.shape[1], dtype=np.uint64))
        for pos in range(self.band_length):
            keys = mix_bits(keys ^ bands[:, :, pos])
        return keys.astype(np.int64)
