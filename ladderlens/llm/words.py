"""Words and windows of words, as columns and as arrays over a slice of texts."""

import itertools
import re
import string

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word ends at ASCII white space, or, in a folded text, at all ASCII but letters and digits.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The constants of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def sanitize_text(column: str = "text") -> Column:
    """The text, empty if it is null, with U+FFFD for bytes that are no UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def extract_words(
    text: Column, pattern: str = SPACED_WORD, *, fold: bool = False
) -> Column:
    """The array of a text's words. To fold is to lower-case A to Z and nothing else."""
    if fold:
        text = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(text, F.lit(pattern), 0)


class Words:
    """The words of several texts, numbered through. They are those that :func:`words_of` gives.

    Word ``i`` is ``raw[starts[i]:ends[i]]``, and text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(
        self, texts: pa.Array, pattern: str = SPACED_WORD, *, fold: bool = False
    ):
        raw, self.offsets = to_bytes_and_offsets(texts)
        self.raw = raw.lower() if fold else raw
        word_bytes = b"".join(re.findall(pattern.encode(), bytes(range(256))))
        table = bytes(byte in word_bytes for byte in range(256))
        self._inside = np.frombuffer(self.raw.translate(table), bool)
        joined = np.zeros(len(raw) + 1, bool)
        joined[1:-1] = self._inside[1:] & self._inside[:-1]
        joined[self.offsets] = False
        self.starts = np.flatnonzero(self._inside & ~joined[:-1])
        self.ends = np.flatnonzero(self._inside & ~joined[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def array(self) -> pa.Array:
        """All words as binary values."""
        letters = np.frombuffer(self.raw, np.uint8)[self._inside]
        return to_binary_array(letters, lengths_to_offsets(self.ends - self.starts))

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's place among the distinct words, and those words."""
        encoded = self.array().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """64 bits for each word, which are the same in every task."""
        codes, distinct = self.coded()
        return hash_values(distinct)[codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the text of every run of ``width`` words within one text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )


def to_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts in a row, and the offsets between them. A null has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`bytes_of`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets before, between and after pieces of the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def hash_values(values: pa.Array) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False))
    return np.fromiter(digests, np.uint64, len(values))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers in which every bit moves every other."""
    values = values + _GOLDEN_RATIO
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for the ``width`` word hashes from each place on, regardless of text borders."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= _GOLDEN_RATIO
        combined += hashes[offset : offset + n_windows]
    return combined


def sort_windows(
    codes: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """An order of the windows at ``starts`` with equal ones together, and the size of each group.

    The groups are exact. Windows are sorted by a hash, neighbours with the same hash are compared
    word by word, and after a collision all is done again with another hash.
    """
    for seed in itertools.count():
        keys = window_hashes(mix_bits(codes.astype(np.uint64) + (seed << 32)), width)[
            starts
        ]
        order = np.argsort(keys)
        keys = keys[order]
        is_repeat = np.zeros(len(keys), bool)
        is_repeat[1:] = keys[1:] == keys[:-1]
        repeats = np.flatnonzero(is_repeat)
        left, right = starts[order[repeats - 1]], starts[order[repeats]]
        if all(np.array_equal(codes[left + i], codes[right + i]) for i in range(width)):
            return order, np.diff(np.flatnonzero(~is_repeat), append=len(keys))
