"""Score a tile of texts by their longest common subsequence (LCS).

The LCS is computed with the bit-vector recurrence of Crochemore, Iliopoulos, Pinzon and Reid, "A fast and practical
bit-vector algorithm for the longest common subsequence problem" (2001).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gamekin.effort import CounterFn
from gamekin.kernels.arrays import (
    CHUNK_CELLS,
    concat_chunks,
    concat_ranges,
    row_chunks,
    nonzero_cells,
)
from gamekin.kernels.sliced import PLANE_BITS, to_position_major, bit_sliced_matches

# Characters represented by one machine word. The top bit is reserved for the carry.
LETTERS_PER_WORD = 63
_ALL_LETTERS_MASK = np.uint64((1 << LETTERS_PER_WORD) - 1)
# Number of character histogram bins, and the per-bin count up to which a profile is exact.
BINS, DEPTH = 32, 2
# Approximate machine words and maximum texts aligned per batch, regardless of how many pairs a tile has to score.
LANES, STRIP_TEXTS = 1 << 15, 512
# At these thresholds character counts prune too few pairs, but a match can only be a few times as long as its text.
BIT_SLICED_SCORE_RANGE = range(30, 66)


class Texts(NamedTuple):
    """A block of texts, stored as ranges of the tile's character array."""

    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Texts":
        return Texts(self.letters, self.starts[indices], self.lengths[indices])


def matches_in_tile(
    left: pa.Table,
    right: pa.Table,
    min_score: int,
    best_only: bool,
    count: CounterFn | None = None,
) -> pa.Table:
    """Return the right rows matching each left text, as ``text``, the right columns and ``score``. Texts are in ``id``.

    The number of characters two texts have in common is an upper bound on their LCS length. One matrix product
    computes that bound for a whole row chunk, and only pairs that could still meet the threshold are scored. The
    threshold is ``min_score``, or the per-row ``floor`` column if present. With ``best_only``, each text's candidate
    with the highest bound is scored first, and the text's threshold is raised to that score. At low thresholds the
    bound prunes too few pairs, so short texts are handled by ``gamekin.kernels.sliced`` instead.
    """
    left, right = (
        side.take(pc.sort_indices(pc.utf8_length(side["id"]))) for side in (left, right)
    )
    left_texts, right_texts = _encode(left["id"].to_pylist(), right["id"].to_pylist())
    left_lengths = left_texts.lengths.astype(np.float32)
    right_lengths = right_texts.lengths.astype(np.float32)
    floors = np.array(
        left["floor"] if "floor" in left.column_names else [min_score] * len(left),
        np.float32,
    )
    matches = []

    def collect_matches(
        chunk: slice, rows: np.ndarray, columns: np.ndarray, lcs_lengths: np.ndarray
    ) -> None:
        scores = np.rint(
            200
            * lcs_lengths
            / (left_texts.lengths[chunk][rows] + right_texts.lengths[columns])
        ).astype(np.float32)
        if best_only:
            np.maximum.at(floors[chunk], rows, scores)
        if count:
            count(scored=len(rows))
        is_match = scores >= floors[chunk][rows]
        matches.append(
            (
                rows[is_match] + chunk.start,
                columns[is_match],
                scores[is_match].astype(np.int64),
            )
        )

    def score_pairs(chunk: slice, rows: np.ndarray, columns: np.ndarray) -> None:
        lengths = left_texts.lengths[chunk][rows]
        lcs_lengths = np.empty(len(rows))
        # Process texts that fit in one machine word separately, since they need no carry propagation.
        for mask in (lengths <= LETTERS_PER_WORD, lengths > LETTERS_PER_WORD):
            lcs_lengths[mask] = _lcs(
                left_texts.take(chunk), rows[mask], right_texts.take(columns[mask])
            )
        collect_matches(chunk, rows, columns, lcs_lengths)

    num_sliced = _count_bit_sliceable(left_texts, right_texts, floors)
    if num_sliced:
        min_floor = int(floors.min())
        alphabet_size = left_texts.letters.max() + 1
        max_length = min(
            right_texts.lengths[-1],
            left_texts.lengths[num_sliced - 1]
            * (401 - 2 * min_floor)
            // (2 * min_floor - 1),
        )
        right_transposed = (
            to_position_major(right_texts.letters, right_texts.starts, max_length),
            right_texts.lengths,
        )
        for start in range(0, num_sliced, PLANE_BITS):
            texts = left_texts.take(
                chunk := slice(start, min(start + PLANE_BITS, num_sliced))
            )
            left_transposed = (
                to_position_major(texts.letters, texts.starts, texts.lengths[-1]),
                texts.lengths,
            )
            for pairs in bit_sliced_matches(
                *left_transposed, *right_transposed, min_floor, alphabet_size
            ):
                collect_matches(chunk, *pairs)

    right_profiles = _letter_profiles(right_texts).T if num_sliced < len(left) else None
    for relative_chunk in row_chunks(
        len(left) - num_sliced, max(right.num_rows // 4, CHUNK_CELLS // STRIP_TEXTS)
    ):
        chunk = slice(
            num_sliced + relative_chunk.start, num_sliced + relative_chunk.stop
        )
        upper_bounds = 200 * _letter_profiles(left_texts.take(chunk)) @ right_profiles
        upper_bounds /= left_lengths[chunk, None] + right_lengths
        if best_only:
            rows = np.flatnonzero(upper_bounds.max(axis=1) >= floors[chunk] - 0.51)
            columns = upper_bounds.argmax(axis=1)[rows]
            score_pairs(chunk, rows, columns)
            upper_bounds[rows, columns] = 0
        rows, columns = nonzero_cells(upper_bounds >= floors[chunk, None] - 0.51)
        lane_ends = np.cumsum((-(-left_texts.lengths[chunk] // LETTERS_PER_WORD))[rows])
        split_points = np.searchsorted(
            lane_ends, np.arange(LANES, lane_ends.max(initial=0), LANES)
        )
        for pairs in zip(
            np.split(rows, split_points), np.split(columns, split_points), strict=True
        ):
            score_pairs(chunk, *pairs)
    rows, columns, scores = concat_chunks(matches or [(np.empty(0, np.int64),) * 3])
    rows, columns, scores = (
        field[scores >= floors[rows]] for field in (rows, columns, scores)
    )
    return (
        right.take(columns)
        .add_column(0, "text", left["id"].take(rows))
        .append_column("score", pa.array(scores))
    )


def _count_bit_sliceable(left: Texts, right: Texts, floors: np.ndarray) -> int:
    """Return how many left texts, shortest first, are cheaper to align with every right text than to prune by bound."""
    num_short = int(np.searchsorted(left.lengths, LETTERS_PER_WORD, "right"))
    floors_in_range = (
        floors.min() >= BIT_SLICED_SCORE_RANGE.start
        and floors.max() < BIT_SLICED_SCORE_RANGE.stop
    )
    return (
        num_short
        if floors_in_range and min(num_short, len(right.lengths)) >= PLANE_BITS
        else 0
    )


def _encode(left: list[str], right: list[str]) -> tuple[Texts, Texts]:
    """Encode the tile's characters by descending frequency, so that frequent characters fall into separate bins."""
    code_points = np.frombuffer("".join(left + right).encode("utf-32-le"), np.uint32)
    codes = pa.array(code_points).dictionary_encode().indices.to_numpy()
    lengths = np.array([len(text) for text in left + right])
    combined = Texts(
        np.argsort(np.argsort(-np.bincount(codes)))[codes],
        np.cumsum(lengths) - lengths,
        lengths,
    )
    return combined.take(slice(len(left))), combined.take(slice(len(left), None))


def _letter_profiles(texts: Texts) -> np.ndarray:
    """Return vectors whose dot product is an upper bound on the number of characters two texts have in common."""
    rows = np.repeat(np.arange(len(texts.starts)), texts.lengths)
    bins = (
        rows * BINS + texts.letters[concat_ranges(texts.starts, texts.lengths)] % BINS
    )
    counts = np.bincount(bins, minlength=len(texts.starts) * BINS).reshape(-1, BINS)
    sqrt_excess = np.sqrt(np.maximum(counts - DEPTH, 0))
    return np.hstack(
        [*(counts > depth for depth in range(DEPTH)), sqrt_excess], dtype=np.float32
    )


def _lcs(left: Texts, rows: np.ndarray, right: Texts) -> np.ndarray:
    """Compute the LCS length of left text ``rows[i]`` and right text ``i``, vectorized over all pairs.

    Each machine word of a left text is one lane. A lane reads the right text one character behind the previous lane,
    so that the previous lane's carry is already available.
    """
    if not len(rows):
        return rows
    word_counts = -(-left.lengths // LETTERS_PER_WORD)
    word_offsets = np.cumsum(word_counts) - word_counts
    alphabet_size = left.letters.max() + 1
    word, bit = np.divmod(
        concat_ranges(word_offsets * LETTERS_PER_WORD, left.lengths), LETTERS_PER_WORD
    )
    match_masks = np.zeros(word_counts.sum() * alphabet_size, np.uint64)
    np.add.at(
        match_masks,
        word * alphabet_size + left.letters[concat_ranges(left.starts, left.lengths)],
        (1 << bit).astype(np.uint64),
    )

    # Sort pairs by descending step count so that the active lanes always form a prefix.
    steps = right.lengths + word_counts[rows] - 1
    order = np.argsort(-steps)
    pair_idx = np.repeat(order, word_counts[rows[order]])
    delays = concat_ranges(np.zeros_like(order), word_counts[rows[order]])
    mask_offsets = (word_offsets[rows[pair_idx]] + delays) * alphabet_size
    cursors = right.starts[pair_idx] - delays
    ends = delays + right.lengths[pair_idx]
    needs_carry = delays.any()
    states = np.full(len(pair_idx), _ALL_LETTERS_MASK)
    carries = np.zeros(len(pair_idx), np.uint64)
    for step, num_active in enumerate(
        np.searchsorted(-steps[pair_idx], -np.arange(steps.max()))
    ):
        state = states[:num_active]
        matched = (
            match_masks.take(
                mask_offsets[:num_active]
                + right.letters.take(cursors[:num_active] + step, mode="clip")
            )
            & state
        )
        if needs_carry:
            matched *= (delays[:num_active] <= step) & (step < ends[:num_active])
        total = state + matched
        if needs_carry:
            total += carries[:num_active]
            carries[1:num_active] = (total[:-1] >> LETTERS_PER_WORD) * (
                delays[1:num_active] > 0
            )
        np.bitwise_and(total | (state - matched), _ALL_LETTERS_MASK, out=state)
    return np.bincount(pair_idx, LETTERS_PER_WORD - np.bitwise_count(states), len(rows))
