"""Shingle sets and their partition signatures (Deng, Li, Wen and Feng, 2015).

Shingles are hash-partitioned into segments. Two similar sets differ in few shingles, so by the
pigeonhole principle at least one segment is identical or differs by a single shingle.
"""

from __future__ import annotations

from bisect import bisect_left
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa

from cartlake.llm.hashing import mix_bits, hash_ngrams, hash_words
from cartlake.llm.tasks import iter_fields_by_row

MAX_SET_SIZE = 1 << 31
# Fraction of extra segments above the pigeonhole minimum, so that frequent ones can be skipped.
SPARE_SEGMENTS = Fraction(1, 4)
# Index entry tags. A set's primary band has one tag per segment; its secondary band uses GUEST_TAG.
# One-deletion signatures use the negated tag.
GUEST_TAG, FIRST_SEGMENT_TAG = 1, 2


class Partitioning:
    """Size bands and their segments, for shingles of length ``words`` and a Jaccard ``threshold``.

    A pair is matched in the band of its larger set. Each set is therefore indexed in its own
    (primary) band, and also in the next (secondary) band if that could contain a match.
    """

    def __init__(self, words: int, threshold: float) -> None:
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word or more, and a threshold above 0 and up to 1"
            )
        self.words = words
        self.shared, self.of_all = Fraction(str(threshold)).as_integer_ratio()
        self._band_tops = [0]
        while (band_max := self._band_tops[-1]) < MAX_SET_SIZE:
            self._band_tops.append(
                max(self._largest_partner(band_max), band_max + band_max // 8 + 1)
            )
        self._segment_counts = [
            int((1 + SPARE_SEGMENTS) * (self._most_differences(band_max, band_max) + 1))
            for band_max in self._band_tops
        ]

    def hashes(self, data: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the text's shingles."""
        words = hash_words(data.lower().split())
        hashes = np.sort(
            mix_bits(hash_ngrams(words, max(1, min(self.words, len(words)))))
        )
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def signed_hashes(self, data: pa.Array) -> list[np.ndarray]:
        return [self.hashes(text).view(np.int64) for text in data.to_pylist()]

    def sizes(self, data: pa.Array) -> list[int]:
        return [len(self.hashes(text)) for text in data.to_pylist()]

    def screening_entries(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return segment signatures and tags for candidate prefiltering.

        A matching set must share at least ``tag // 2`` of the signatures with that tag.
        """
        hashes = self.hashes(data)
        size = len(hashes)
        signatures = [hashes[:0]]
        tags = [np.empty(0, np.int64)]
        for is_secondary, band in enumerate(self._bands(size)):
            band_signatures, _ = self._segments(hashes, band)
            max_match_size = min(self._largest_partner(size), self._band_tops[band])
            min_overlap = len(band_signatures) - self._most_differences(
                size, max_match_size
            )
            signatures.append(band_signatures)
            tags.append(np.full(len(band_signatures), 2 * min_overlap + is_secondary))
        return np.concatenate(signatures), np.concatenate(tags)

    def index_entries(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return signatures and tags for each segment and its one-deletion variants."""
        hashes = self.hashes(data)
        signatures = [hashes[:0]]
        tags = [np.empty(0, np.int64)]
        for is_secondary, band in enumerate(self._bands(len(hashes))):
            band_signatures, segment = self._segments(hashes, band)
            tag = np.where(
                is_secondary,
                GUEST_TAG,
                FIRST_SEGMENT_TAG + np.arange(len(band_signatures)),
            )
            signatures += [band_signatures, band_signatures[segment] - hashes]
            tags += [tag, -tag[segment]]
        return np.concatenate(signatures), np.concatenate(tags)

    def allocate(
        self, sizes: pa.Array, entries: pa.ListArray
    ) -> list[tuple[float, np.ndarray]]:
        """Return each set's mean log segment frequency and the cheapest posting lists to probe.

        A set missed by an exact segment probe differs by at least one shingle in that segment, or
        by at least two if the one-deletion probe also misses it. Probes are chosen greedily by cost
        until any missed set must differ in too many shingles to match. One-deletion posting lists
        are keyed by the bitwise complement of the signature.
        """

        def select_probes(
            size: int, signature, tag, n_exact, n_deletions
        ) -> tuple[float, np.ndarray]:
            n_segments = self._segment_counts[bisect_left(self._band_tops, size)]
            segment = np.abs(tag) - FIRST_SEGMENT_TAG
            is_exact = tag > 0
            exact_cost = np.bincount(
                segment, np.where(is_exact, n_exact - 1, 0), n_segments
            )
            deletion_cost = np.bincount(
                segment, np.where(is_exact, n_deletions, n_exact), n_segments
            )
            order = np.argsort(
                np.append(exact_cost, np.maximum(exact_cost, deletion_cost)),
                kind="stable",
            )
            probes = order[: self._most_differences(size, size) + 1]
            probe_depth = np.bincount(probes % n_segments, minlength=n_segments)[
                segment
            ]
            probe_keys = [
                signature[is_exact & (probe_depth >= 1) & (n_exact > 1)],
                signature[~is_exact & (probe_depth == 2) & (n_exact > 0)],
                ~signature[is_exact & (probe_depth == 2) & (n_deletions > 0)],
            ]
            return float(np.log1p(exact_cost).mean()), np.concatenate(probe_keys)

        return [
            select_probes(n, *fields)
            for n, fields in zip(sizes.to_pylist(), iter_fields_by_row(entries))
        ]

    def verify(self, left: pa.Array, right: pa.Array) -> list[bool]:
        """Check each pair of texts against the Jaccard threshold, comparing words, not hashes."""

        @lru_cache(4)
        def get_shingles(data: bytes) -> set[tuple[bytes, ...]]:
            words = data.lower().split()
            return set(
                zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
            )

        def is_similar(a: set, b: set) -> bool:
            overlap = len(a & b)
            return (
                overlap * self.of_all >= self.shared * (len(a) + len(b) - overlap) > 0
            )

        pairs = zip(left.to_pylist(), right.to_pylist())
        return [is_similar(get_shingles(a), get_shingles(b)) for a, b in pairs]

    def _largest_partner(self, size: int) -> int:
        return size * self.of_all // self.shared

    def _most_differences(self, size: int, other_size: int) -> int:
        return (
            (self.of_all - self.shared)
            * (size + other_size)
            // (self.of_all + self.shared)
        )

    def _bands(self, size: int) -> range:
        if not size:
            return range(0)
        primary_band = bisect_left(self._band_tops, size)
        return range(
            primary_band, bisect_left(self._band_tops, self._largest_partner(size)) + 1
        )

    def _segments(self, hashes: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return segment signatures (salted sums of shingle hashes) and each shingle's segment."""
        n_segments = self._segment_counts[band]
        segment = (
            (hashes >> np.uint64(32)) * np.uint64(n_segments) >> np.uint64(32)
        ).view(np.int64)
        signatures = mix_bits(
            np.arange(band << 32, (band << 32) + n_segments, dtype=np.uint64)
        )
        np.add.at(signatures, segment, hashes)
        return signatures, segment
