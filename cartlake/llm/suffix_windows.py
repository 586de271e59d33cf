"""Per-text NumPy routines for suffix array deduplication: suffix sampling and duplicate detection.

A *window* is a substring of the minimum duplicate length. Sampling depends only on the bytes inside
a window, so identical windows are sampled identically and no duplicate is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cartlake.llm.hashing import MULTIPLIER, mix_bits
from cartlake.llm.tasks import iter_fields_by_row

NGRAM_BYTES = 8
MAX_GAP = 40
WINDOWS_PER_FRAGMENT = 4096


@dataclass(frozen=True)
class Windows:
    length: int

    @property
    def gap(self) -> int:
        """Maximum distance between sampled suffixes, and the prefix length of the initial sort."""
        return min(MAX_GAP, self.length // 5)

    @property
    def sample_bytes(self) -> int:
        return NGRAM_BYTES * max(1, self.gap // NGRAM_BYTES)

    @property
    def samples_per_window(self) -> int:
        return self.length - self.sample_bytes + 1

    def minimizers(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and 1-based positions of the lowest-hash substrings of each window."""
        if len(data) < self.length:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        ngram_hashes = _hash_byte_ngrams(data)
        count = len(data) - self.sample_bytes + 1
        hashes = ngram_hashes[:count]
        for offset in range(NGRAM_BYTES, self.sample_bytes, NGRAM_BYTES):
            hashes = hashes * MULTIPLIER + ngram_hashes[offset : offset + count]
        width = self.samples_per_window
        high_bits = (hashes >> np.uint64(32)).astype(np.uint32)
        padding = np.zeros(width - 1, np.uint32)
        minima = np.concatenate(
            [padding, _sliding_extreme(np.minimum, high_bits, width), padding]
        )
        selected = np.flatnonzero(
            high_bits == _sliding_extreme(np.maximum, minima, width)
        )
        return hashes[selected], selected + 1

    def fragments(
        self, data: pa.Array, positions: pa.ListArray
    ) -> list[list[tuple[int, bytes]]]:
        """Return (offset, bytes) fragments covering each window around the minimizers once."""

        def extract_fragments(text: bytes, ends: np.ndarray) -> list[tuple[int, bytes]]:
            starts = np.maximum(ends - self.samples_per_window, 0)
            return [
                (
                    offset,
                    text[
                        offset : min(offset + WINDOWS_PER_FRAGMENT, end)
                        + self.length
                        - 1
                    ],
                )
                for start, end in _merge_ranges(
                    starts, np.minimum(ends, len(text) - self.length + 1)
                )
                for offset in range(start, end, WINDOWS_PER_FRAGMENT)
            ]

        return [
            extract_fragments(text.as_py(), np.sort(text_positions.values))
            for text, text_positions in zip(data, positions)
        ]

    def suffixes(self, fragment: pa.Array, data: pa.Array) -> list:
        """Return columns fragment, start, prefix, jumps, ranked_bytes, first_window and end_window.

        Each window is represented by the first sampled suffix that starts in it. ``jumps`` holds,
        for each prefix-doubling step, the distance to the suffix whose rank is paired with this
        one's. The last jump is shortened so that ``ranked_bytes`` stays within every window the
        suffix represents.
        """
        gap = self.gap
        buffer, offsets = _get_bytes_and_offsets(data)
        start = _find_closed_syncmers(buffer, gap)
        row = np.searchsorted(offsets, start, "right") - 1
        in_bounds = start + gap + NGRAM_BYTES <= offsets[row + 1]
        start, row = start[in_bounds], row[in_bounds]
        row_start = offsets[row]
        row_end = offsets[row + 1]

        # Build each prefix from overlapping segments. Each segment begins at the last sampled
        # position in the previous one.
        next_index = np.searchsorted(start, start + gap, "right") - 1
        chain_limit = (
            np.minimum(start + self.length - gap + 1, row_end) - 2 * gap - NGRAM_BYTES
        )
        chain = [np.arange(len(start))]
        num_segments = np.ones(len(start), np.int64)
        while (can_extend := start[chain[-1]] <= chain_limit).any():
            chain.append(np.where(can_extend, next_index[chain[-1]], chain[-1]))
            num_segments += can_extend
        distances = start[np.column_stack(chain)] - start[:, None]
        ranked_segments = 1 << np.arange((len(chain) - 1).bit_length())
        pair_index = np.minimum(
            ranked_segments, num_segments[:, None] - ranked_segments
        )
        jumps = np.take_along_axis(distances, pair_index.clip(0), axis=1)[
            pair_index > 0
        ]
        jump_offsets = np.append(0, np.cumsum((pair_index > 0).sum(axis=1)))

        prefixes = pa.py_buffer(sliding_window_view(buffer, gap)[start].tobytes())
        return [
            fragment.to_numpy()[row],
            start - row_start,
            pa.Array.from_buffers(pa.binary(gap), len(start), [None, prefixes]),
            pa.ListArray.from_arrays(jump_offsets, jumps),
            distances[:, -1] + gap,
            np.maximum(np.append(0, start + 1)[:-1], row_start) - row_start,
            np.minimum(start, row_end - self.length) + 1 - row_start,
        ]

    def compare_neighbours(self, *columns: pa.Array) -> list[np.ndarray]:
        """Return the fragment and half-open range of duplicate windows for each suffix with any.

        Rows are sorted by rank and then by the bytes ``after`` the ranked prefix, so they form a
        slice of the suffix array. Two windows that begin ``shift`` bytes before their suffixes are
        equal if the suffixes match on that many bytes ``before`` and on the remaining bytes after.
        """
        *numeric_columns, before, after = columns
        rank, fragment, start, ranked_bytes = (
            column.to_numpy() for column in numeric_columns
        )
        is_rank_start = np.append(True, rank[1:] != rank[:-1])
        common_after = _common_prefix_lengths(*_to_padded_matrix(after), is_rank_start)
        reversed_before, lengths = _to_padded_matrix(before, backwards=True)
        order = _argsort_rows(np.cumsum(is_rank_start), reversed_before, lengths)
        common_before = _common_prefix_lengths(
            reversed_before[order], lengths[order], is_rank_start
        )

        min_shift = np.full(len(rank), self.gap, np.int32)
        max_shift = np.full(len(rank), -1, np.int32)
        for shift in range(lengths.max() + 1):
            group_keys = np.cumsum(
                common_after < self.length - ranked_bytes - shift
            ) * (len(rank) + 1)
            group_keys[order] += np.cumsum(common_before < shift)
            rows = np.flatnonzero(lengths >= shift)
            _, group, sizes = np.unique(
                group_keys[rows], return_inverse=True, return_counts=True
            )
            rows = rows[sizes[group] > 1]
            min_shift[rows], max_shift[rows] = np.minimum(min_shift[rows], shift), shift
        return [
            column[max_shift >= 0]
            for column in (fragment, start - max_shift, start - min_shift + 1)
        ]

    def covered_spans(self, ranges: pa.ListArray) -> list[list[tuple[int, int]]]:
        """Return the maximal byte spans covered by windows with a positive total range weight."""

        def compute_spans(
            starts: np.ndarray, ends: np.ndarray, weights: np.ndarray
        ) -> list:
            edges, edge_index = np.unique(np.append(starts, ends), return_inverse=True)
            is_duplicate = (
                np.cumsum(np.bincount(edge_index, np.append(weights, -weights)))[:-1]
                > 0
            )
            return _merge_ranges(
                edges[:-1][is_duplicate], edges[1:][is_duplicate] + self.length - 1
            )

        return [compute_spans(*fields) for fields in iter_fields_by_row(ranges)]


def _hash_byte_ngrams(data: bytes | np.ndarray) -> np.ndarray:
    return mix_bits(np.ndarray(len(data) - NGRAM_BYTES + 1, "<u8", data, strides=1))


def _find_closed_syncmers(data: np.ndarray, gap: int) -> np.ndarray:
    """Return the starts of spans whose minimum hash is their first or last (Edgar, 2021)."""
    hashes = (_hash_byte_ngrams(data) >> np.uint64(32)).astype(np.uint32)
    minima = _sliding_extreme(np.minimum, hashes, gap)
    return np.flatnonzero((hashes[:-gap] <= minima[1:]) | (hashes[gap:] < minima[:-1]))


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values


def _merge_ranges(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge sorted half-open ranges that overlap or are adjacent."""
    if not len(starts):
        return []
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
    )


def _get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets."""
    strings = strings.cast(pa.binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_padded_matrix(
    strings: pa.Array, backwards: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix with one byte string per row, and the string lengths."""
    buffer, offsets = _get_bytes_and_offsets(strings)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(strings), lengths.max() + 1), np.uint8)
    data_mask = np.arange(matrix.shape[1]) < lengths[:, None]
    step = -1 if backwards else 1
    matrix[:, ::step][data_mask[:, ::step]] = buffer
    return matrix, lengths


def _argsort_rows(
    group_ids: np.ndarray, matrix: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    group_bytes = group_ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    keys = np.column_stack([group_bytes, matrix, lengths.astype(np.uint8)])
    return np.argsort(keys.view(f"S{keys.shape[1]}").ravel(), kind="stable")


def _common_prefix_lengths(
    matrix: np.ndarray, lengths: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    """Return each row's common prefix length with the previous row, or -1 at a group start."""
    mismatches = matrix[1:] != matrix[:-1]
    mismatches[:, -1] = True
    prefix_lengths = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    return np.where(is_group_start, -1, np.append(0, prefix_lengths))
