"""Detection of license notices and license texts using the Dice coefficient over word bigrams.

A notice is usually a small part of its document, so each template is compared with a sliding window of the same size,
or with the whole text if that is shorter. Treating bigrams as multisets, ``dice = 2 * shared / (window_size +
template_size)``. Reaching a threshold ``t`` requires at least ``t / (2 - t)`` of a template's bigrams. Only segments
dense in template bigrams are therefore scored, and only against templates small enough to match them.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekin.llm.batches import Words, merge_ranges, sliced_udf
from gamekin.llm.license_templates import standard_templates

WORD_CHAR_PATTERN = r"[0-9a-z\x80-\xFF]"
# Spellings that the SPDX matching guidelines treat as the same word.
CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "https": "http",
}
# Maximum bigram count of a notice template. Notices are indexed separately so their index has few common bigrams.
NOTICE_BIGRAMS = 20
MAX_CACHED_SEGMENTS = 2000
NOTICES_SCHEMA = (
    "array<struct<start: long, end: long, license: string, dice: double, shared: long>>"
)


def scan_licenses(
    documents_df: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = 0.85,
) -> DataFrame:
    """Scan the ``text`` column and add ``notices``, ``license`` and ``dice``. No shuffle is needed.

    ``notices`` lists the matching passages in order, as ``(start, end, license, dice, shared)`` with offsets in code
    points. Overlapping matches are resolved by most shared bigrams, then highest Dice coefficient, then license
    identifier. The same ranking selects the notice that supplies the document's ``license`` and ``dice``. Matching
    ignores case, punctuation, line wrapping and British spelling.

    Texts without a notice, including null and empty ones, get an empty list and nulls. Rows are scanned independently
    and in full, and empty input gives empty output. Other columns pass through, unless an output column replaces them.

    Args:
        templates: ``(license_id, text)`` pairs to use instead of the standard templates.
    """
    if not 0 < min_dice <= 1:
        raise ValueError(
            f"min_dice must lie above 0 and at most at 1, not at {min_dice}"
        )
    matcher = _Matcher(
        standard_templates() if templates is None else templates, min_dice
    )
    broadcast_matcher = documents_df.sparkSession.sparkContext.broadcast(matcher)
    notices = sliced_udf(
        lambda texts: broadcast_matcher.value.notices(texts), NOTICES_SCHEMA
    )(F.make_valid_utf8("text"))
    scanned_df = documents_df.withColumn("notices", notices)
    sort_keys = F.transform(
        "notices",
        lambda notice: F.struct(
            -notice["shared"], -notice["dice"], notice.alias("notice")
        ),
    )
    best_notice = F.array_min(sort_keys)["notice"]
    return scanned_df.withColumns(
        {"license": best_notice["license"], "dice": best_notice["dice"]}
    )


class _Match(NamedTuple):
    """A template match covering the word range ``[first, stop)``."""

    first: int
    stop: int
    license: str
    dice: float
    shared: int


class _Matcher:
    """Matches texts against templates encoded as integer bigram IDs."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_dice: float):
        words = Words.of(
            pa.array([text for _, text in templates], pa.string()),
            WORD_CHAR_PATTERN,
            lower=True,
        )
        self.vocabulary = _normalize_words(words.encoded()[0]).unique()
        bigrams = self._bigrams(words)
        bags = [
            Counter(bigrams[start : max(stop - 1, start)].tolist())
            for start, stop in pairwise(words.bounds)
        ]
        labeled_bags = [
            (license_id, bag)
            for (license_id, _), bag in zip(templates, bags, strict=True)
            if bag
        ]
        groups = (
            [
                entry
                for entry in labeled_bags
                if (entry[1].total() > NOTICE_BIGRAMS) == is_long
            ]
            for is_long in (False, True)
        )
        self.shelves = [_TemplateGroup(group, min_dice) for group in groups if group]

    def notices(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, WORD_CHAR_PATTERN, lower=True)
        bigrams = self._bigrams(words)
        matches = [
            match for group in self.shelves for match in group.matches(words, bigrams)
        ]
        is_covered = np.zeros(len(words.starts), bool)
        selected = []
        for match in sorted(
            matches,
            key=lambda match: (-match.shared, -match.dice, match.license, match.first),
        ):
            if not is_covered[match.first : match.stop].any():
                is_covered[match.first : match.stop] = True
                selected.append(match)
        selected.sort()
        fields = {
            name: pa.array([getattr(match, name) for match in selected])
            for name in _Match._fields[2:]
        }
        return words.spans(
            *np.array([match[:2] for match in selected], np.int64).reshape(-1, 2).T,
            **fields,
        )

    def _bigrams(self, words: Words) -> np.ndarray:
        """Encode each pair of adjacent words as an integer. All out-of-vocabulary words share one word ID."""
        unique_words, indices = words.encoded()
        unknown_id = len(self.vocabulary)
        word_ids = np.asarray(
            pc.index_in(_normalize_words(unique_words), self.vocabulary).fill_null(
                unknown_id
            ),
            np.int64,
        )[indices]
        return word_ids[:-1] * (unknown_id + 1) + word_ids[1:]


class _TemplateGroup:
    """Templates sorted by size, with a template-by-bigram count matrix over the ``known`` bigrams."""

    def __init__(self, templates: list[tuple[str, Counter]], min_dice: float):
        templates = sorted(templates, key=lambda template: template[1].total())
        self.names = [license_id for license_id, _ in templates]
        self.min_dice = min_dice
        self.known = np.array(
            sorted({bigram for _, bag in templates for bigram in bag}), np.int64
        )
        self.counts = np.zeros((len(templates), len(self.known)), np.int32)
        for counts, (_, bag) in zip(self.counts, templates, strict=True):
            counts[np.searchsorted(self.known, list(bag))] = list(bag.values())
        self.sizes = self.counts.sum(axis=1)
        # The epsilon keeps floating-point error from excluding a count that meets the threshold exactly.
        self.needs = (
            np.ceil(self.sizes * min_dice / (2 - min_dice) - 1e-9).astype(int).clip(1)
        )
        self.remembered: dict[tuple, list[_Match]] = {}

    def matches(self, words: Words, bigrams: np.ndarray) -> Iterator[_Match]:
        """Yield all matching windows. Results are cached per worker, as the same few notices recur across a corpus."""
        codes = np.asarray(pc.index_in(bigrams, pa.array(self.known)).fill_null(-1))
        hits = np.flatnonzero(codes >= 0)
        hits = hits[words.rows_of(hits) == words.rows_of(hits + 1)]
        rows = words.rows_of(hits)
        lengths = np.minimum(words.counts - 1, self.sizes[-1])
        for start, stop in self._stretches(hits + rows * self.sizes[-1]):
            offset, segment = int(hits[start]), hits[start:stop]
            segment_matches = self._recall(
                segment - offset, codes[segment], int(lengths[rows[start]])
            )
            yield from (
                _Match(offset + match.first, offset + match.stop, *match[2:])
                for match in segment_matches
            )

    def _stretches(self, positions: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return index ranges of ``positions`` where a template-sized window has enough known bigrams to match."""
        window_sizes = np.zeros(len(positions), int)
        for size, min_shared in np.unique([self.sizes, self.needs], axis=1).T:
            ends = positions[min_shared - 1 :]
            window_sizes[: len(ends)][ends - positions[: len(ends)] < size] = size
        starts = np.flatnonzero(window_sizes)
        return zip(
            *merge_ranges(
                starts,
                np.searchsorted(positions, positions[starts] + window_sizes[starts]),
            ),
            strict=True,
        )

    def _recall(
        self, positions: np.ndarray, codes: np.ndarray, text_length: int
    ) -> list[_Match]:
        if (
            cache_key := (
                xxhash.xxh3_128_digest(positions),
                xxhash.xxh3_128_digest(codes),
                text_length,
            )
        ) not in self.remembered:
            if len(self.remembered) >= MAX_CACHED_SEGMENTS:
                self.remembered.clear()
            self.remembered[cache_key] = list(
                self._windows(positions, codes, text_length)
            )
        return self.remembered[cache_key]

    def _windows(
        self, positions: np.ndarray, codes: np.ndarray, text_length: int
    ) -> Iterator[_Match]:
        """Yield the matches in one segment of a text with ``text_length`` bigrams.

        Each match spans from its first shared bigram to its last.
        """
        unique_codes, counts = np.unique(codes, return_counts=True)
        num_candidates = np.searchsorted(self.needs, len(positions), "right")
        segment_overlap = np.minimum(
            self.counts[:num_candidates, unique_codes], counts
        ).sum(axis=1)
        for template_idx in np.flatnonzero(
            segment_overlap >= self.needs[:num_candidates]
        ):
            size = self.sizes[template_idx]
            template_counts = self.counts[template_idx, codes]
            in_template = template_counts > 0
            starts = positions[in_template]
            shared = _count_shared_bigrams(
                positions[in_template],
                codes[in_template],
                template_counts[in_template],
                size,
            )
            dice = 2 * shared / (size + min(size, text_length))
            last_indices = np.searchsorted(starts, starts + size) - 1
            # Keep local maxima only: of two adjacent windows, the one with less overlap is the same match shifted.
            deltas = np.diff(shared) * (np.diff(starts) == 1)
            is_peak = (np.append(0, deltas) >= 0) & (np.append(deltas, 0) <= 0)
            stops = starts[last_indices] + 2
            for i in np.flatnonzero(is_peak & (dice >= self.min_dice)):
                yield _Match(
                    int(starts[i]),
                    int(stops[i]),
                    self.names[template_idx],
                    float(dice[i]),
                    int(shared[i]),
                )


def _count_shared_bigrams(
    positions: np.ndarray,
    codes: np.ndarray,
    template_counts: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Count the bigrams shared with the template in the window starting at each position.

    This is a multiset intersection: within a window, each bigram counts at most ``template_counts`` times.
    """
    order = np.argsort(codes, kind="stable")
    indices = np.arange(len(positions))
    lookback_ranks = indices - template_counts[order]
    lookback_indices = order[np.maximum(lookback_ranks, 0)]
    first_window = np.searchsorted(positions, positions - window_size, "right")
    is_excess = (lookback_ranks >= 0) & (codes[lookback_indices] == codes[order])
    np.maximum.at(first_window, order[is_excess], lookback_indices[is_excess] + 1)
    return np.cumsum(np.bincount(first_window, minlength=len(positions))) - indices


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words, trim typographic punctuation and canonicalize their spelling."""
    trimmed = pc.utf8_trim(
        pc.utf8_lower(words.cast(pa.large_string())), "“”„‘’«»©®™–—… "
    ).cast(pa.string())
    return pc.coalesce(
        pa.array(CANONICAL_SPELLINGS.values()).take(
            pc.index_in(trimmed, pa.array(list(CANONICAL_SPELLINGS)))
        ),
        trimmed,
    )
