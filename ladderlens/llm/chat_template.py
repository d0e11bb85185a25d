"""Chat template grammar for rendering, escaping and parsing turns."""

import itertools
import re
from collections.abc import Mapping, Sequence

Turn = tuple[str, str]


class ChatTemplate:
    """Template that wraps each turn in its role's opening and closing delimiters.

    For a role not in ``marks``, the role name is written between the first two ``other``
    delimiters. All delimiters and the tokenizer's ``reserved`` special tokens are *control strings*.
    Escaping inserts a backslash after a control string's first character, which also stops the
    tokenizer from matching it. If backslashes are already there, one more is added so that
    escaping is reversible.
    """

    def __init__(
        self,
        marks: Mapping[str, tuple[str, str]],
        other: tuple[str, str, str],
        reserved: Sequence[str] = (),
    ):
        self._marks, self._other = dict(marks), other
        self._roles = {opener: role for role, (opener, _) in marks.items()}
        if len(self._roles) < len(marks) or other[0] in self._roles:
            raise ValueError("every role needs an opening mark of its own")
        control_strings = sorted({*itertools.chain(*marks.values()), *other, *reserved})
        _validate_control_strings(control_strings)
        regex_parts = [
            (re.escape(control[0]), re.escape(control[1:]))
            for control in control_strings
        ]
        self._control = re.compile(
            f"({'|'.join(head + tail for head, tail in regex_parts)})"
        )
        self._to_escape = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in regex_parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in regex_parts)
        )

    def escape(self, text: str) -> str:
        return self._to_escape.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], text)

    def render(self, turn: Turn, *, escaped: bool = False) -> tuple[str, str, str]:
        """Render a turn as a ``(prefix, body, suffix)`` tuple."""
        role, text = turn
        body = self.escape(text) if escaped else text
        if role in self._marks:
            return self._marks[role][0], body, self._marks[role][1]
        opener, separator, closer = self._other
        return (
            opener + (self.escape(role) if escaped else role) + separator,
            body,
            closer,
        )

    def parse(self, text: str) -> list[Turn] | None:
        """Parse text into turns in one pass without backtracking. Return None if it is malformed."""
        leading_text, *segments = self._control.split(text)
        if leading_text:
            return None
        tokens = itertools.batched(segments, 2)
        turns = []
        for delimiter, body in tokens:
            if delimiter in self._roles:
                role = self._roles[delimiter]
                closer = self._marks[role][1]
            else:
                role, closer = body, self._other[2]
                separator, body = next(tokens, (None, None))
                if (delimiter, separator) != self._other[:2]:
                    return None
            if next(tokens, None) != (closer, ""):
                return None
            turns.append((self.unescape(role), self.unescape(body)))
        return turns


def _validate_control_strings(control_strings: Sequence[str]) -> None:
    """Validate that no control string can form across the boundary between text and a delimiter."""
    for first, second in itertools.product(control_strings, repeat=2):
        if len(first) < 2 or "\\" in first:
            raise ValueError(
                f"{first!r} needs two characters or more, and no backslash"
            )
        overlaps = any(
            second.startswith(first[offset:]) for offset in range(1, len(first))
        )
        if overlaps or (first != second and second in first):
            raise ValueError(f"the control strings {first!r} and {second!r} overlap")


INSTRUCT_TEMPLATE = ChatTemplate(
    marks={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[ROLE]", "[TEXT]", "[/ROLE]"),
    reserved=("<s>", "<unk>"),
)
