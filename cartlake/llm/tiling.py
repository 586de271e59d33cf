"""Greedy string tiling with Running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np

from cartlake.llm.hashing import hash_ngrams, hash_words

FIRST_SEARCH_LENGTH = 16

Tile = tuple[int, int, int]


class Passage:
    """A word sequence and its precomputed hashes, used as input to tiling."""

    def __init__(self, words: Sequence[bytes]) -> None:
        self.words = words
        self.hashes = hash_words(words)


def greedy_string_tiling(pattern: Passage, text: Passage, min_match: int) -> list[Tile]:
    """Return ``(start in pattern, start in text, length)`` tiles that overlap in neither passage.

    Repeatedly marks the longest common run of unmarked words, breaking ties by earliest position,
    until no run of ``min_match`` words remains. Searching for long matches first leaves few
    unmarked words for the shorter searches, which produce many hits.
    """
    pattern_marks = bytearray(len(pattern.words))
    text_marks = bytearray(len(text.words))
    tiles = []

    def matches_at(p: int, t: int) -> bool:
        return (
            0 <= p < len(pattern_marks)
            and 0 <= t < len(text_marks)
            and not (pattern_marks[p] or text_marks[t])
            and pattern.words[p] == text.words[t]
        )

    for search_length in _search_lengths(min_match):
        match_heap = []
        for p, t in _find_hash_matches(
            pattern, pattern_marks, text, text_marks, search_length
        ):
            if not matches_at(p - 1, t - 1):
                length = 0
                while matches_at(p + length, t + length):
                    length += 1
                if length >= search_length:
                    heapq.heappush(match_heap, (-length, p, t))
        while match_heap:
            neg_length, p, t = heapq.heappop(match_heap)
            unmarked = [
                not (pattern_marks[p + i] or text_marks[t + i])
                for i in range(-neg_length)
            ]
            if all(unmarked):
                pattern_marks[p : p + len(unmarked)] = text_marks[
                    t : t + len(unmarked)
                ] = unmarked
                tiles.append((p, t, len(unmarked)))
                continue
            for is_unmarked, run in groupby(unmarked):
                length = len(list(run))
                if is_unmarked and length >= search_length:
                    heapq.heappush(match_heap, (-length, p, t))
                p, t = p + length, t + length
        if pattern_marks.count(0) < min_match:
            break
    return sorted(tiles)


def _search_lengths(min_match: int) -> Iterator[int]:
    length = FIRST_SEARCH_LENGTH
    while length > min_match:
        yield length
        length //= 2
    yield min_match


def _find_hash_matches(
    pattern: Passage,
    pattern_marks: bytearray,
    text: Passage,
    text_marks: bytearray,
    length: int,
) -> Iterator[tuple[int, int]]:
    starts_by_hash: dict[int, list[int]] = {}
    positions, pattern_hashes = _find_unmarked_ngrams(pattern, pattern_marks, length)
    for position, ngram_hash in zip(positions.tolist(), pattern_hashes.tolist()):
        starts_by_hash.setdefault(ngram_hash, []).append(position)
    positions, text_hashes = _find_unmarked_ngrams(text, text_marks, length)
    hits = np.isin(text_hashes, pattern_hashes)
    for t, ngram_hash in zip(positions[hits].tolist(), text_hashes[hits].tolist()):
        yield from ((p, t) for p in starts_by_hash[ngram_hash])


def _find_unmarked_ngrams(
    passage: Passage, marks: bytearray, length: int
) -> tuple[np.ndarray, ...]:
    hashes = hash_ngrams(passage.hashes, length)
    cumulative_marks = np.append(0, np.cumsum(np.frombuffer(bytes(marks), bool)))
    positions = np.flatnonzero(
        cumulative_marks[length:] == cumulative_marks[: len(hashes)]
    )
    return positions, hashes[positions]
