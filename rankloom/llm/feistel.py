"""A keyed permutation of ``0 .. size - 1`` that any task can evaluate without a lookup table.

A balanced Feistel network permutes the smallest range with an even bit width that covers ``size``.
Out-of-range results are permuted again until they are in range (cycle-walking; Black and Rogaway,
2002), which takes fewer than four passes on average. Intended for shuffling, not for encryption.
"""

import hashlib
from dataclasses import dataclass

import numpy as np

ROUNDS = 8
# The shifts and multipliers of the SplitMix64 finalizer.
MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation determined by ``size`` and ``key``."""

    size: int
    key: str

    def forward(self, values: np.ndarray) -> np.ndarray:
        """Apply the permutation to each value."""
        return self._walk(values, self._round_keys())

    def backward(self, values: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each value."""
        return self._walk(values, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * ROUNDS), "<u8"
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"values must be from 0 to {self.size - 1}")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (_mix(right + round_key) & mask)
            # Swap the halves at the end so that reversing the round keys inverts the network.
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def _mix(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in MIX_STEPS:
        values = (values ^ (values >> shift)) * np.uint64(multiplier)
    return values
