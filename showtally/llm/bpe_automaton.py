"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from one state with a
self-loop for every base token, and applies two steps per merge ``left + right``, in order:

1. For every path ``left``, ``right``, add a direct transition labelled with the merged token.
2. Redirect the ``left`` transitions to a copy of their target that has no ``right`` transition.

All transitions with the same label share a target state, so the transition table only stores the
labels each state forbids. A state that forbids a label also forbids every token created later by
extending that label to the right. Columns are ordered so that those tokens are contiguous, which
reduces a state's row to a sorted list of forbidden column ranges.
"""

from array import array
from bisect import bisect_right
from collections.abc import Mapping, Sequence

START_STATE = 0
_NO_TRANSITION = -1


class BpeAutomaton:
    """A tokenization DFA built from a vocabulary and its merges, given in priority order."""

    def __init__(self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]):
        vocab_size = max(vocabulary.values()) + 1
        base_tokens = [token for label, token in vocabulary.items() if len(label) == 1]
        rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        _validate_merge_order(base_tokens, rules)
        self._column, widths = _assign_token_columns(vocab_size, base_tokens, rules)
        target_rows = dict.fromkeys(base_tokens, array("i"))
        for (left, right, merged), width in zip(rules, widths):
            if left in target_rows and right in target_rows:
                row, column = target_rows[left], self._column[right]
                index = bisect_right(row, column)
                if index % 2 == 0:
                    target_rows[merged] = target_rows[right]
                    target_rows[left] = (
                        row[:index] + array("i", (column, column + width)) + row[index:]
                    )
        state_ids = {b"": START_STATE}
        self._target = [START_STATE] * vocab_size
        for token, row in target_rows.items():
            self._target[token] = state_ids.setdefault(row.tobytes(), len(state_ids))
        self._rows = [array("i", row) for row in state_ids]
        self._index_labels(
            {label: t for label, t in vocabulary.items() if t in target_rows},
            vocab_size,
        )

    def _index_labels(self, label_ids: dict[str, int], vocab_size: int) -> None:
        """Index the longest match for each prefix, and the next shorter match for each token."""
        self._longest = {"": _NO_TRANSITION}
        for prefix in sorted(
            {label[: end + 1] for label in label_ids for end in range(len(label))}
        ):
            self._longest[prefix] = label_ids.get(prefix, self._longest[prefix[:-1]])
        self._shorter, self._size = [_NO_TRANSITION] * vocab_size, [0] * vocab_size
        for label, token in label_ids.items():
            self._shorter[token], self._size[token] = self._longest[label[:-1]], len(
                label
            )

    def step(self, state: int, token: int) -> int | None:
        """Return the next state for ``token``, or None if there is no such transition."""
        if (
            not self._size[token]
            or bisect_right(self._rows[state], self._column[token]) % 2
        ):
            return None
        return self._target[token]

    def encode(self, word: str) -> list[int]:
        """Return the token ids on the unique path from the start state that spells ``word``.

        Uses greedy longest match with backtracking. At most one path spells any prefix, so a
        dead-end position is never revisited and the running time is linear in the word's length.
        """
        longest_match = self._longest.get
        shorter_match = self._shorter
        lengths = self._size
        step = self.step
        path, states, pos = [], [START_STATE], 0
        while pos < len(word):
            token = _NO_TRANSITION
            for end in range(pos + 1, len(word) + 1):
                if (candidate := longest_match(word[pos:end])) is None:
                    break
                token = candidate
            if token == _NO_TRANSITION:
                raise ValueError(f"{word[pos]!r} is not in the vocabulary")
            while (state := step(states[-1], token)) is None:
                token = shorter_match[token]
                while token == _NO_TRANSITION:
                    states.pop()
                    pos -= lengths[path[-1]]
                    token = shorter_match[path.pop()]
            path.append(token)
            states.append(state)
            pos += lengths[token]
        return path


def _validate_merge_order(
    base_tokens: list[int], rules: list[tuple[int, int, int]]
) -> None:
    known_tokens = set(base_tokens)
    for left, right, merged in rules:
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError("every merge must make a new token from two earlier ones")
        known_tokens.add(merged)


def _assign_token_columns(
    vocab_size: int, base_tokens: list[int], rules: list[tuple[int, int, int]]
) -> tuple[list[int], list[int]]:
    """Return each token's column, and for each merge the width of the column range it forbids.

    Columns are in preorder: a token is followed by the subtrees of its right extensions, latest
    merge first. A forbidden range starts at the column of the merge's right token.
    """
    subtree_sizes = [1] * vocab_size
    columns = [0] * vocab_size
    widths = []
    for left, right, merged in reversed(rules):
        columns[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        widths.append(subtree_sizes[right])
    offset = 0
    for token in base_tokens:
        columns[token] = offset
        offset += subtree_sizes[token]
    for left, _, merged in rules:
        columns[merged] += columns[left]
    return columns, widths[::-1]
