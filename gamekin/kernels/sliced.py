"""Bit-sliced longest common subsequence (LCS) for all pairs from two sets of short strings.

At a low score threshold, character counts prune few pairs, so aligning every pair is cheaper than filtering.
A *bit plane* holds one bit per pair, so each cell of the LCS table takes four bitwise operations for all pairs at
once. Only the diagonal band of cells that a matching alignment can pass through is computed.
"""

from collections.abc import Iterator

import numpy as np

from gamekin.kernels.arrays import nonzero_cells

# Maximum left and right strings per bit plane, chosen so that a plane fits in the CPU cache.
PLANE_BITS, PLANE_ROWS = 256, 2048


def to_position_major(chars: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return ``width`` characters from each start, one row per position. Values past a string's end are arbitrary."""
    return chars.take(starts + np.arange(width)[:, None], mode="clip")


def bit_sliced_matches(
    left: np.ndarray,
    left_lengths: np.ndarray,
    right: np.ndarray,
    right_lengths: np.ndarray,
    min_score: int,
    alphabet_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(rows, columns, lcs_lengths)`` for all pairs that reach ``min_score``.

    Some other pairs may be included, and their LCS lengths may be underestimated. Both sides must come from
    ``to_position_major``, sorted by ascending length. ``left`` may hold at most ``PLANE_BITS`` strings.
    """
    positions, rows = nonzero_cells(np.arange(len(left))[:, None] < left_lengths)
    match_masks = np.zeros((len(left), alphabet_size, PLANE_BITS // 8), np.uint8)
    np.bitwise_or.at(
        match_masks,
        (positions, left[positions, rows], rows // 8),
        (1 << rows % 8).astype(np.uint8),
    )

    def min_lcs_length(total_length: np.ndarray) -> np.ndarray:
        return -(-total_length * (2 * min_score - 1) // 400)

    shortest, longest = left_lengths[[0, -1]]
    nearest_lengths = right_lengths.clip(shortest, longest)
    candidates = np.flatnonzero(
        np.minimum(nearest_lengths, right_lengths)
        >= min_lcs_length(nearest_lengths + right_lengths)
    )
    for columns in (
        np.array_split(candidates, -(-len(candidates) // PLANE_ROWS))
        if len(candidates)
        else ()
    ):
        lengths = right_lengths[columns]
        thresholds = min_lcs_length(shortest + lengths)
        band = int(longest - min_lcs_length(longest + lengths[0])), int(
            (lengths - thresholds).max()
        )
        digits = _sum_bit_planes(
            list(
                ~_unmatched_bit_planes(
                    match_masks, right[: lengths[-1], columns], lengths, *band
                )
            )
        )
        chunk_rows, byte_indices = nonzero_cells(
            (mask := _at_least_mask(digits, thresholds)) != 0
        )
        cell_indices, bit_indices = nonzero_cells(
            np.unpackbits(
                mask[chunk_rows, byte_indices, None], axis=1, bitorder="little"
            )
            != 0
        )
        chunk_rows, byte_indices = chunk_rows[cell_indices], byte_indices[cell_indices]
        lcs_lengths = sum(
            (digit[chunk_rows, byte_indices] >> bit_indices & 1) << power
            for power, digit in enumerate(digits)
        )
        yield 8 * byte_indices + bit_indices, columns[chunk_rows], lcs_lengths


def _unmatched_bit_planes(
    match_masks: np.ndarray,
    right: np.ndarray,
    lengths: np.ndarray,
    max_deletions: int,
    max_insertions: int,
) -> np.ndarray:
    """Return one bit plane per position in the left strings, with bits cleared where that position extends the LCS."""
    states = np.full(
        (len(match_masks), len(lengths), match_masks.shape[2]), 255, np.uint8
    )
    buffers = np.empty_like(states[0], shape=(2, *states[0].shape))
    for position, num_finished in enumerate(
        np.searchsorted(lengths, np.arange(len(right)), "right").tolist()
    ):
        band = slice(max(position - max_insertions, 0), position + max_deletions + 1)
        chars = right[position, num_finished:]
        carry, next_carry = buffers[:, num_finished:]
        carry.fill(0)
        for state, char_masks in zip(
            states[band, num_finished:], match_masks[band], strict=True
        ):
            char_masks.take(chars, 0, next_carry, "clip")
            next_carry |= carry
            next_carry &= state
            state ^= next_carry
            state |= carry
            carry, next_carry = next_carry, carry
    return states


def _sum_bit_planes(planes: list[np.ndarray]) -> list[np.ndarray]:
    """Count the planes in which each bit is set, returning the counts as binary digits, least significant first."""
    digits = []
    while planes:
        total, carries = planes.pop(), []
        while planes:
            a, b = planes.pop(), planes.pop() if planes else 0
            partial_sum = total ^ a
            carries.append(total & a | partial_sum & b)
            total = partial_sum ^ b
        digits.append(total)
        planes = carries
    return digits


def _at_least_mask(digits: list[np.ndarray], thresholds: np.ndarray) -> np.ndarray:
    """Return a bitmask of the bit-sliced counts that are at least their row's threshold."""
    mask = np.full_like(digits[0], 255)
    for power, digit in enumerate(digits):
        threshold_bit_clear = np.where(thresholds >> power & 1, 0, 255).astype(
            np.uint8
        )[:, None]
        mask = digit & mask | threshold_bit_clear & (digit | mask)
    return mask
