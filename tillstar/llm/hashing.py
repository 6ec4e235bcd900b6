"""Vectorized 64-bit hash functions. They are well distributed, but not cryptographic."""

import numpy as np

# The two multipliers of the SplitMix64 generator.
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Number of bytes hashed per block, regardless of value length.
_BLOCK_BYTES = 1 << 15


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_values(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte string by summing the hashes of its (position, byte) pairs."""
    sums = np.zeros(len(offsets) - 1, np.uint64)
    for start in range(0, len(data), _BLOCK_BYTES):
        stop = min(start + _BLOCK_BYTES, len(data))
        first, last = np.searchsorted(offsets, [start + 1, stop]) - [1, 0]
        bounds = offsets[first : last + 1].clip(start, stop)
        position = np.arange(start + 1, stop + 1) - np.repeat(
            offsets[first:last], np.diff(bounds)
        )
        byte_hashes = mix_bits((position << 8 | data[start:stop]).view(np.uint64))
        sums[first:last] += np.add.reduceat(byte_hashes, bounds[:-1] - start)
    return mix_bits(sums)
