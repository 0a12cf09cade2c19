"""NumPy array helpers shared by several operators."""

import numpy as np

_HASH_BASE = 0x01000193
_MIX_MULTIPLIER = np.uint32(0x9E3779B1)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 32-bit Karp-Rabin hash of each sliding window of values. The high bits are the best mixed.

    The polynomial is built by doubling, which takes O(log ``window_size``) passes over the array.
    """
    if len(values) < window_size:
        return np.empty(0, np.uint32)
    hashes = values.astype(np.uint32)
    hashed_length = 1
    for bit in bin(window_size)[3:]:
        hashes = (
            hashes[:-hashed_length] * np.uint32(pow(_HASH_BASE, hashed_length, 2**32))
            + hashes[hashed_length:]
        )
        hashed_length *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint32(_HASH_BASE) + values[hashed_length:]
            hashed_length += 1
    hashes += np.uint32(window_size)
    hashes *= _MIX_MULTIPLIER
    hashes ^= hashes >> np.uint32(15)
    hashes *= _MIX_MULTIPLIER
    return hashes


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of a byte matrix."""
    hashes = np.zeros(len(rows), np.uint64)
    for word in pack_uint64(rows).T:
        hashes ^= word
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def pack_uint64(rows: np.ndarray) -> np.ndarray:
    """Pack each row of a byte matrix into zero-padded, big-endian 64-bit words, preserving lexicographic order."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    return padded.view(">u8")


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any of ``columns``."""
    run_starts = np.zeros(len(columns[0]), bool)
    run_starts[:1] = True
    for column in columns:
        run_starts[1:] |= column[1:] != column[:-1]
    return run_starts


def reduce_over_runs(
    reduction: np.ufunc, values: np.ndarray, run_starts: np.ndarray
) -> np.ndarray:
    """Apply ``reduction`` to each run marked by :func:`mark_run_starts` and broadcast the result to its elements."""
    if not len(values):
        return values
    return reduction.reduceat(values, np.flatnonzero(run_starts))[
        np.cumsum(run_starts) - 1
    ]


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the zero-based offset of each repetition."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]
