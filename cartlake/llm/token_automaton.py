"""Byte-pair encoding (BPE) merges compiled into a deterministic finite automaton over tokens.

The automaton accepts exactly the token sequences that the merges produce (Berglund, Martens and
van der Merwe, 2024), so a word's encoding is the unique accepted path whose arc labels concatenate
to that word.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

Merge = tuple[int, int, int]


class TokenAutomaton:
    """The transition table for a byte-level ``vocabulary`` and its ``merges``, in rank order.

    Construction starts from one state with a self-loop for every byte. For each merge of ``u`` and
    ``v``, every path ``u v`` gets a shortcut arc ``uv``, and the ``u`` arcs are redirected to a
    copy of their target state that has no ``v`` arc.

    All arcs for a token lead to the same state, so a table row only records which arcs are missing.
    A missing arc also excludes later shortcuts that begin with it. Columns are ordered so that
    these are adjacent, and each row stores the sorted bounds of its missing column ranges.
    """

    def __init__(
        self, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ):
        labels = {bytes([byte]) for byte in range(256)}
        for left, right in merges:
            if left not in labels or right not in labels or left + right in labels:
                raise ValueError("Each merge must make a new token of two earlier ones")
            labels.add(left + right)
        self._tokens = {label: vocabulary[label] for label in labels}
        self._lengths = {token: len(label) for label, token in self._tokens.items()}
        self._longest: dict[bytes, int] = {}
        for label in labels:
            self._longest[label[:3]] = max(len(label), self._longest.get(label[:3], 0))

        merge_ids = [
            (vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in merges
        ]
        alphabet = [vocabulary[bytes([byte])] for byte in range(256)]
        self._columns, widths = _compute_column_order(alphabet, merge_ids)
        self._start = array("i")
        self._targets = dict.fromkeys(alphabet, self._start)
        for (u, v, uv), (left, right), width in zip(merge_ids, merges, widths):
            self._targets[uv] = self._targets[v]
            if {left, right} <= self._tokens.keys() and self._has_arc(
                self._targets[u], v
            ):
                start = self._columns[v]
                self._targets[u] = _remove_column_range(
                    self._targets[u], start, start + width
                )
            else:
                del self._tokens[left + right]

    def encode(self, word: bytes) -> list[int]:
        """Encode ``word`` as token ids using longest-match search with backtracking.

        Only one accepted path matches a given prefix, so no position is entered twice and the
        running time is linear in the word's length.
        """
        tokens = self._tokens
        columns = self._columns
        targets = self._targets
        max_lengths, size = self._longest, len(word)
        path, state = [], self._start
        start = 0
        end = min(size, max_lengths.get(word[:3], 2))
        while start < size:
            if end == start:
                end = start - 1
                start -= self._lengths[path.pop()]
                state = targets[path[-1]] if path else self._start
                continue
            token = tokens.get(word[start:end])
            if token is None or bisect_right(state, columns[token]) & 1:
                end -= 1
                continue
            path.append(token)
            state = targets[token]
            start = end
            end = min(size, end + max_lengths.get(word[end : end + 3], 2))
        return path

    def _has_arc(self, state: array, token: int) -> bool:
        return not bisect_right(state, self._columns[token]) & 1


def _compute_column_order(
    alphabet: list[int], merge_ids: list[Merge]
) -> tuple[dict[int, int], list[int]]:
    """Return each token's column index and, per merge, the width of the range starting at ``v``.

    Each token is followed by the tokens that extend it, latest merge first. A merge's range covers
    ``v`` and the tokens that extend it in later merges.
    """
    subtree_sizes = dict.fromkeys([*alphabet, *(uv for _, _, uv in merge_ids)], 1)
    offsets, widths = {}, []
    for u, v, uv in reversed(merge_ids):
        offsets[uv] = subtree_sizes[u]
        subtree_sizes[u] += subtree_sizes[uv]
        widths.append(subtree_sizes[v])
    columns, next_column = {}, 0
    for token in alphabet:
        columns[token] = next_column
        next_column += subtree_sizes[token]
    for u, _, uv in merge_ids:
        columns[uv] = columns[u] + offsets[uv]
    return columns, widths[::-1]


def _remove_column_range(state: array, start: int, end: int) -> array:
    low = bisect_left(state, start)
    high = bisect_right(state, end)
    bounds = [bound for bound, index in ((start, low), (end, high)) if index % 2 == 0]
    return state[:low] + array("i", bounds) + state[high:]
