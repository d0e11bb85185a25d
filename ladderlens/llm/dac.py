"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Each value is split into chunks, least significant bits first. Level 0 holds every value's first
chunk, level 1 the second chunk of each value that needs one, and so on. A continuation bitmap flags
values with more chunks. The number of set bits before a value's position, its *rank*, is its index
in the next level. A directory stores the rank of every 512th bit, so a lookup reads a few words per
level without decoding a block.
See Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013).

The format uses little-endian 64-bit words: the number of levels, each level's chunk width and
count, and then each level's chunks, bitmap and directory. Chunks never cross word boundaries, and
the last level has no bitmap or directory.
"""

from typing import NamedTuple

import numpy as np

WORD = np.dtype("<u8")

_WORD_BITS = 64
_BLOCK_WORDS = 8
_CONTINUATION_COST_BITS = 1 + 1 / _BLOCK_WORDS


class _Level(NamedTuple):
    width: int
    count: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray


def encode(values: np.ndarray) -> np.ndarray:
    """Encode unsigned 32-bit integers as words, choosing chunk widths that minimize the size."""
    widths = _optimize_level_widths(values)
    header, body = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        body.append(_pack_bits(values, width))
        if level < len(widths):
            has_next = values >= 1 << width
            bits = np.packbits(has_next, bitorder="little")
            bitmap = np.pad(
                bits, (0, -len(bits) % (_BLOCK_WORDS * WORD.itemsize))
            ).view(WORD)
            popcounts = (
                np.bitwise_count(bitmap)
                .reshape(-1, _BLOCK_WORDS)
                .sum(axis=1, dtype=WORD)
            )
            body += [bitmap, np.cumsum(popcounts) - popcounts]
            values = values[has_next] >> width
    return np.concatenate([np.array(header, WORD), *body], dtype=WORD)


class DirectlyAddressableCodes:
    """Reader for DAC-encoded integers. If ``words`` is memory-mapped, data is loaded on demand."""

    def __init__(self, words: np.ndarray):
        n_levels = int(words[0])
        level_headers = words[1 : 1 + 2 * n_levels].reshape(-1, 2).tolist()
        remaining = words[1 + 2 * n_levels :]
        self._levels = []
        for level, (width, count) in enumerate(level_headers, 1):
            n_blocks = (
                -(-count // (_BLOCK_WORDS * _WORD_BITS)) if level < n_levels else 0
            )
            sizes = [
                -(-count // (_WORD_BITS // width)),
                n_blocks * _BLOCK_WORDS,
                n_blocks,
            ]
            if sum(sizes) > len(remaining):
                raise ValueError("the stored numbers are cut off")
            *sections, remaining = np.split(remaining, np.cumsum(sizes))
            self._levels.append(_Level(width, count, *sections))

    def __len__(self) -> int:
        return self._levels[0].count

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``, in time independent of the number of stored values."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError(f"there are only {len(self)} numbers")
        values = np.zeros(len(indices), np.uint64)
        indices, pending, shift = indices.astype(np.uint64), np.arange(len(indices)), 0
        for level in self._levels:
            word_idx, slot = np.divmod(indices, _WORD_BITS // level.width)
            chunks = (level.chunks[word_idx] >> slot * level.width) & (
                (1 << level.width) - 1
            )
            values[pending] |= chunks << shift
            if level is not self._levels[-1]:
                word_idx, bit_idx = np.divmod(indices, _WORD_BITS)
                has_next = (level.bitmap[word_idx] >> bit_idx) & 1 == 1
                indices = _rank(level, word_idx[has_next], bit_idx[has_next])
                pending = pending[has_next]
                shift = shift + level.width
        return values.astype(np.uint32)

    def decode(self) -> np.ndarray:
        """Decode all values in order, without rank lookups."""
        high_bits = None
        for level in reversed(self._levels):
            values = _unpack_bits(level.chunks, level.width)[: level.count]
            if high_bits is not None:
                bits = np.unpackbits(level.bitmap.view(np.uint8), bitorder="little")
                values[np.flatnonzero(bits.view(bool))] |= high_bits << level.width
            high_bits = values
        return high_bits


def _rank(level: _Level, word_idx: np.ndarray, bit_idx: np.ndarray) -> np.ndarray:
    block_idx, word_offset = np.divmod(word_idx, _BLOCK_WORDS)
    popcounts = np.bitwise_count(level.bitmap.reshape(-1, _BLOCK_WORDS)[block_idx])
    prefix_popcount = popcounts.sum(
        axis=1, where=np.arange(_BLOCK_WORDS) < word_offset[:, None]
    )
    rank_in_word = np.bitwise_count(level.bitmap[word_idx] & ((1 << bit_idx) - 1))
    return level.directory[block_idx] + prefix_popcount + rank_in_word


def _optimize_level_widths(values: np.ndarray) -> list[int]:
    """Choose chunk widths by dynamic programming over level start bits, from highest to lowest."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {n_bits: (0.0, [])}
    for start in reversed(range(n_bits)):
        count = np.count_nonzero(values >= 1 << start) if start else len(values)
        candidates = []
        for stop, (suffix_bits, suffix_widths) in best.items():
            bits_per_value = _WORD_BITS / (
                _WORD_BITS // (stop - start)
            ) + _CONTINUATION_COST_BITS * (stop < n_bits)
            candidates.append(
                (count * bits_per_value + suffix_bits, [stop - start, *suffix_widths])
            )
        best[start] = min(candidates)
    return best[0][1]


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    chunks_per_word = _WORD_BITS // width
    words = np.zeros(-(-len(values) // chunks_per_word), WORD)
    for slot in range(chunks_per_word):
        chunks = values[slot::chunks_per_word].astype(WORD) & ((1 << width) - 1)
        words[: len(chunks)] |= chunks << slot * width
    return words


def _unpack_bits(words: np.ndarray, width: int) -> np.ndarray:
    values = np.empty((len(words), _WORD_BITS // width), np.uint32)
    for slot in range(values.shape[1]):
        values[:, slot] = (words >> slot * width) & ((1 << width) - 1)
    return values.ravel()
