"""Hashes of a text's words, computed for all words at once."""

from __future__ import annotations

import numpy as np

#: An odd multiplier of polynomial hashes modulo 2^64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number's information over all of its bits (SplitMix64's last step)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Splits UTF-8 texts into words and hashes them, with A-Z in lower case.

    ``inside`` says of each of the 256 byte values whether it belongs to words. The hash of a
    run of bytes is a difference of two sums over the text, so no word is handled by itself.
    """

    def __init__(self, inside: np.ndarray):
        lowered = np.arange(256)
        lowered[65:91] += 32
        self.values = mixed_bits(lowered.astype(np.uint64) + np.uint64(1))
        self.inside = inside
        self.powers = self.inverses = np.ones(1, np.uint64)

    def split(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where words start and end, in bytes, and the running sums that ``hashes`` takes."""
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        if len(data) >= len(self.powers):
            size = max(2 * len(data), 1 << 16)
            self.powers = np.cumprod(np.r_[np.uint64(1), np.full(size, BASE, np.uint64)])
            self.inverses = np.cumprod(np.r_[np.uint64(1), np.full(size, INVERSE, np.uint64)])
        within = np.zeros(len(data) + 2, np.int8)
        within[1:-1] = self.inside[data]
        turns = np.diff(within)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=sums[1:])
        return np.flatnonzero(turns == 1), np.flatnonzero(turns == -1), sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return mixed_bits((sums[ends] - sums[starts]) * self.inverses[starts])


def not_space() -> np.ndarray:
    """Words as runs of anything but ASCII white space."""
    inside = np.ones(256, bool)
    inside[[9, 10, 11, 12, 13, 32]] = False
    return inside


def letters() -> np.ndarray:
    """Words as runs of ASCII letters and all characters beyond ASCII."""
    inside = np.zeros(256, bool)
    inside[65:91] = inside[97:123] = inside[128:] = True
    return inside
