"""Compile a BPE tokenizer into a deterministic transducer that counts tokens.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of
its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A text can therefore
be scanned left to right while tracking a few *hypotheses*. Each holds the current token's prefix
and its valid completions given the previous token. A state is a set of hypotheses, each with a
pending token count. A transition emits the number of tokens that all hypotheses have completed.

The state space is finite but large, so transitions are compiled lazily on first use.
"""

import bisect
import math
from collections import defaultdict

import numpy as np
import sentencepiece

START_STATE = 0
END_OF_TEXT = 0x110000

_SPACE_MARK = "▁"
_SYMBOL_BITS = 21
_COUNT_BITS = 8
_SLOT_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_merge_rules(model: bytes) -> dict:
    """Extract the transducer's vocabulary and merge rules from a SentencePiece model as plain data.

    As a piece is merged from its characters, its first and last symbols grow step by step. These
    boundary symbols (*edges*), each with the rank of the merge that consumes it, determine which
    pieces can be adjacent. ``joins`` maps each left symbol to its right symbols and merge ranks.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    normal_ids = (
        i
        for i in range(len(processor))
        if not any(check(i) for check in special_checks)
    )
    ranks = {processor.id_to_piece(i): -processor.get_score(i) for i in normal_ids}
    pieces = sorted(ranks)
    piece_indices = {piece: index for index, piece in enumerate(pieces)}
    first_edges = []
    last_edges = []
    merges = defaultdict(list)
    for piece in pieces:
        first, last = _boundary_symbols(piece, ranks)
        first_edges += [
            (piece_indices[piece], piece_indices[symbol], edge_rank)
            for symbol, edge_rank in first
        ]
        last_edges.append(
            [(piece_indices[symbol], edge_rank) for symbol, edge_rank in last]
        )
        for left, right in (
            (piece[:split], piece[split:]) for split in range(1, len(piece))
        ):
            if left in ranks and right in ranks:
                # Two symbols cannot merge before both have been built.
                rank = max(
                    ranks[part] for part in (piece, left, right) if len(part) > 1
                )
                merges[piece_indices[left]].append((piece_indices[right], rank))
    return {
        "pieces": pieces,
        "first_edges": tuple(map(np.array, zip(*first_edges))),
        "last_edges": last_edges,
        "joins": {
            left: tuple(map(np.array, zip(*candidates)))
            for left, candidates in merges.items()
        },
    }


def _boundary_symbols(piece: str, ranks: dict[str, float]) -> tuple[list, list]:
    symbols = list(piece)
    first = []
    last = []
    prev_rank = -math.inf
    while len(symbols) > 1:
        merges = enumerate(map(str.__add__, symbols, symbols[1:]))
        rank, index = min(
            (ranks.get(merged, math.inf), index) for index, merged in merges
        )
        if not prev_rank <= rank < math.inf or not all(
            symbol in ranks for symbol in symbols
        ):
            raise ValueError(
                f"not a byte-pair model: merges in order do not build {piece!r}"
            )
        if index == 0:
            first.append((symbols[0], rank))
        if index == len(symbols) - 2:
            last.append((symbols[-1], rank))
        symbols[index : index + 2], prev_rank = [
            symbols[index] + symbols[index + 1]
        ], rank
    return [*first, (piece, math.inf)], [*last, (piece, math.inf)]


class CountingTransducer:
    """Transducer over code points that starts in ``START_STATE`` and resets on ``END_OF_TEXT``."""

    def __init__(self, rules: dict):
        self._rules, self._pieces = rules, rules["pieces"]
        self._alphabet = {piece for piece in self._pieces if len(piece) == 1}
        self.forget()

    @property
    def n_transitions(self) -> int:
        return len(self._transitions)

    def forget(self) -> None:
        """Clear all compiled states and transitions. Only ``START_STATE`` remains valid."""
        self._guesses, self._states = _IdRegistry(), _IdRegistry()
        self._moves, self._after, self._transitions = {}, {}, {}
        self._states.number(())
        self._fresh = (
            (self._guesses.number(("", 0, (1 << len(self._pieces)) - 1)), 0),
        )
        self._cached_keys = np.full(1 << _SLOT_BITS, -1)
        self._cached = np.zeros(1 << _SLOT_BITS, np.int64)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the new states and emitted token counts."""
        keys = states << _SYMBOL_BITS | symbols
        slots = (keys.view(np.uint64) * _HASH_MULTIPLIER >> 64 - _SLOT_BITS).view(
            np.int64
        )
        transitions = self._cached[slots]
        misses = np.flatnonzero(self._cached_keys[slots] != keys)
        if len(misses):
            keys, slots = keys[misses], slots[misses]
            transitions[misses] = [
                self._transitions.get(k) or self._compile(k) for k in keys.tolist()
            ]
            slots, first_indices = np.unique(slots, return_index=True)
            self._cached_keys[slots], self._cached[slots] = (
                keys[first_indices],
                transitions[misses[first_indices]],
            )
        return transitions >> _COUNT_BITS, transitions & (1 << _COUNT_BITS) - 1

    def _compile(self, key: int) -> int:
        state_id, symbol = divmod(key, 1 << _SYMBOL_BITS)
        state = self._states.values[state_id]
        if symbol == END_OF_TEXT:
            target, emitted = START_STATE, state[-1][1] if state else 0
        else:
            # SentencePiece prepends a space and replaces every space with its whitespace marker.
            state = state or self._read(self._fresh, _SPACE_MARK)
            state = self._read(state, chr(symbol).replace(" ", _SPACE_MARK))
            emitted = min(n_pending for _, n_pending in state)
            target = self._states.number(
                tuple(
                    (hypothesis, n_pending - emitted) for hypothesis, n_pending in state
                )
            )
        self._transitions[key] = target << _COUNT_BITS | emitted
        return self._transitions[key]

    def _read(self, state: tuple, character: str) -> tuple:
        """Advance all hypotheses by one character. The last one returned is at a token boundary."""
        if character not in self._alphabet:
            return ((self._fresh[0][0], state[-1][1] + len(character.encode())),)
        partial, completed = [], []
        for hypothesis, n_pending in state:
            if (hypothesis, character) not in self._moves:
                self._moves[hypothesis, character] = self._move(hypothesis, character)
            extended, successor = self._moves[hypothesis, character]
            if extended is not None:
                partial.append((extended, n_pending))
            if successor is not None:
                completed.append((successor, n_pending + 1))
        return (*partial, *completed)

    def _move(self, hypothesis: int, character: str) -> tuple[int | None, int | None]:
        """Return the hypotheses for the token continuing past ``character`` and ending at it.

        Pieces are sorted, so those sharing a prefix form a contiguous range. A hypothesis stores
        a bitmask of the allowed pieces in that range.
        """
        prefix, offset, allowed = self._guesses.values[hypothesis]
        prefix += character
        low = bisect.bisect_left(self._pieces, prefix)
        high = bisect.bisect_right(
            self._pieces, prefix, low, key=lambda p: p[: len(prefix)]
        )
        allowed = allowed >> low - offset & (1 << high - low) - 1
        successor = None
        if allowed & 1 and self._pieces[low] == prefix:
            successor = self._guess_after(low)
            allowed = allowed - 1
        return (
            self._guesses.number((prefix, low, allowed)) if allowed else None
        ), successor

    def _guess_after(self, piece_index: int) -> int:
        """Return the hypothesis after a token, excluding pieces that merge across the boundary."""
        if piece_index not in self._after:
            min_merge_ranks = np.full(len(self._pieces), np.nan)
            for symbol, edge_rank in self._rules["last_edges"][piece_index]:
                if symbol in self._rules["joins"]:
                    right_symbols, ranks = self._rules["joins"][symbol]
                    np.fmin.at(
                        min_merge_ranks,
                        right_symbols[ranks < edge_rank],
                        ranks[ranks < edge_rank],
                    )
            piece_indices, symbols, edge_ranks = self._rules["first_edges"]
            allowed = np.ones(len(self._pieces), bool)
            # Rank ties go to the leftmost merge, hence "<" above and "<=" here.
            allowed[piece_indices[min_merge_ranks[symbols] <= edge_ranks]] = False
            bitmask = int.from_bytes(np.packbits(allowed, bitorder="little"), "little")
            self._after[piece_index] = self._guesses.number(("", 0, bitmask))
        return self._after[piece_index]


class _IdRegistry:
    def __init__(self):
        self.values, self._numbers = [], {}

    def number(self, value: tuple) -> int:
        value_id = self._numbers.setdefault(value, len(self.values))
        if value_id == len(self.values):
            self.values.append(value)
        return value_id
