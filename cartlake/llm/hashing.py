"""Word tokenization and 64-bit word and n-gram hashes that are deterministic across processes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import regex
from xxhash import xxh3_64_intdigest

ASCII_SEPARATORS = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)
OTHER_SEPARATORS = regex.compile(r"[^\x00-\x7f\p{L}\p{M}\p{N}]")

# The odd number nearest to 2**64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE_MULTIPLIER = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))


def split_normalized_words(data: bytes) -> list[bytes]:
    """Split UTF-8 text into case-folded alphanumeric words."""
    if not data.isascii():
        data = OTHER_SEPARATORS.sub(
            " ", data.decode(errors="replace").casefold()
        ).encode()
    return data.lower().translate(ASCII_SEPARATORS).split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each n-gram of ``hashes``. Runtime is independent of ``n``."""
    count = len(hashes) - n + 1
    if count <= 0:
        return hashes[:0]
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.full(len(hashes), MULTIPLIER).cumprod(), out=prefix_sums[1:])
    return (prefix_sums[n:] - prefix_sums[:count]) * np.full(
        count, INVERSE_MULTIPLIER
    ).cumprod()
