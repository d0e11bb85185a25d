"""Encode texts as token ids with the ``tokenizers`` library, caching results per distinct word."""

import itertools
import json
import os

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from ladderlens.llm.words import (
    Words,
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
)

ID = np.dtype("<u4")

_KEPT_WORDS = 700_000
_LONGEST_KEPT = 40
_WORDS_PER_CALL = 256

# The pipeline of tokenizers with lowercase vocabularies and end-of-word markers. It discards
# whitespace, and no step depends on context across whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class TokenEncoder:
    """Tokenizer wrapper that encodes texts without adding special tokens, truncating or padding.

    If the tokenizer definition shows that words can be encoded independently, token ids are cached
    per word. Otherwise, each text is encoded whole.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.goes_by_words = _supports_wordwise_encoding(json.loads(definition))
        if self.goes_by_words:
            added_tokens = self._tokenizer.get_added_tokens_decoder().values()
            self._added = [token.content.encode().lower() for token in added_tokens]
            self._known: dict[bytes, bytes] = {}
            self._bare_model = Tokenizer(self._tokenizer.model)
            for tokenizer in (self._tokenizer, self._bare_model):
                tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.goes_by_words:
            ids_per_text = [_ids(self._tokenizer, text) for text in texts.to_pylist()]
            return np.fromiter(itertools.chain(*ids_per_text), ID), lengths_to_offsets(
                list(map(len, ids_per_text))
            )
        words = Words(self._with_fewer_words(texts))
        codes, distinct_words = words.coded()
        encoded = self._look_up(distinct_words.to_numpy(zero_copy_only=False))
        raw, offsets = to_bytes_and_offsets(
            pa.array(encoded, pa.large_binary()).take(codes)
        )
        return np.frombuffer(raw, ID), offsets[words.bounds] // ID.itemsize

    def _with_fewer_words(self, texts: pa.Array) -> pa.Array:
        """Lowercase ASCII and split off trailing periods and commas to get fewer distinct words.

        The tokenizer would do the same, but it matches added tokens first, so the batch is
        returned unchanged if any text might contain one.
        """
        raw, offsets = to_bytes_and_offsets(texts)
        raw = raw.lower()
        if any(token in raw for token in self._added):
            return texts
        data = np.frombuffer(raw, np.uint8)
        punct_indices = 1 + np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        split_indices = punct_indices[
            (data[punct_indices - 1] >= ord("a"))
            & (data[punct_indices - 1] <= ord("z"))
        ]
        spaced = np.insert(data, split_indices, ord(" "))
        return to_binary_array(
            spaced, offsets + np.searchsorted(split_indices, offsets)
        )

    def _look_up(self, words: np.ndarray) -> np.ndarray:
        if len(self._known) > _KEPT_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._known = dict(
                itertools.islice(self._known.items(), _KEPT_WORDS * 3 // 4)
            )
        encoded = np.fromiter(map(self._known.get, words), object, len(words))
        misses = np.flatnonzero(np.equal(encoded, None))
        # Skip preprocessing for a-z words: it leaves them unchanged and takes half the runtime.
        is_plain = np.fromiter(
            (word.isalpha() and word.islower() for word in words[misses]), bool
        )
        encoded[misses[is_plain]] = _encode_words(
            self._bare_model, words[misses[is_plain]]
        )
        encoded[misses[~is_plain]] = _encode_words(
            self._tokenizer, words[misses[~is_plain]]
        )
        new_entries = zip(words[misses], encoded[misses])
        self._known.update(
            (word, ids) for word, ids in new_entries if len(word) <= _LONGEST_KEPT
        )
        return encoded


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_words(tokenizer: Tokenizer, words: np.ndarray) -> np.ndarray:
    """Return each word's token ids as bytes, batching words with a special separator token."""
    batches = itertools.batched(words, _WORDS_PER_CALL)
    texts = (b"\n".join([*batch, b""]).decode() for batch in batches)
    ids = np.fromiter(
        itertools.chain.from_iterable(_ids(tokenizer, text) for text in texts), ID
    )
    is_separator = ids == tokenizer.token_to_id("\n")
    lengths = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
    encoded = to_binary_array(
        ids[~is_separator], lengths_to_offsets(lengths) * ID.itemsize
    )
    return encoded.to_numpy(zero_copy_only=False)


def _supports_wordwise_encoding(definition: dict) -> bool:
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        definition["normalizer"]
        == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and definition["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_SPLITTERS}
        and all(
            token.split() == [token] and not token.isalpha() for token in added_tokens
        )
        and "\n" not in definition["model"]["vocab"]
        and not definition["model"].get("dropout")
    )
