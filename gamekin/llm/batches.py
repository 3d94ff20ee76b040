"""Finding and hashing the words of a batch of texts with NumPy, a bounded number of bytes at a time."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Working on a slice takes some tens of times its size. A longer text is never cut; it ends its slice.
SLICE_BYTES = 1 << 20
NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]"


def slice_by_size(
    *columns: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 4096
) -> Iterator[slice]:
    """Ranges of rows whose texts add up to about ``max_bytes``. An element of a list counts as one byte."""
    lengths = (
        (pc.list_value_length if pa.types.is_list(c.type) else pc.binary_length)(c)
        for c in columns
    )
    sizes = sum(np.asarray(length.fill_null(0), np.int64) for length in lengths)
    sizes = np.maximum(sizes, max_bytes // max_rows)
    bounds = run_offsets((np.cumsum(sizes) - sizes) // max_bytes)
    return (slice(start, stop) for start, stop in pairwise(bounds.tolist()))


def sliced_udf(
    compute: Callable[..., pa.Array], result: str, **sizes: int
) -> Callable[..., Column]:
    """A column function that hands ``compute`` one slice of its text columns at a time."""
    kind = DataType.fromDDL(result)
    arrow_kind = to_arrow_type(kind)

    def by_slice(*columns: pa.Array) -> pa.Array:
        parts = [
            compute(*(column[rows] for column in columns))
            for rows in slice_by_size(*columns, **sizes)
        ]
        # A worker outlives its task, and would otherwise sit on this memory while later steps need it.
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(
            [part.cast(arrow_kind) for part in parts], arrow_kind
        ).combine_chunks()

    return F.arrow_udf(by_slice, kind)


def concat_bytes(texts: pa.Array, ending: bytes = b"") -> tuple[bytes, np.ndarray]:
    """All texts end to end, each followed by ``ending``, and their bounds. A null is empty."""
    nothing, ending = (pa.scalar(value, pa.large_binary()) for value in (b"", ending))
    joined = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(nothing), nothing, ending
    )
    bounds = sizes_to_offsets(np.asarray(pc.binary_length(joined)))
    return bytes(joined.buffers()[2] or b"")[: bounds[-1]], bounds


def split_bytes(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive byte offsets, without copying it."""
    offsets = np.ascontiguousarray(bounds if len(bounds) else [0], np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def char_class_mask(data: bytes, character: str) -> np.ndarray:
    """Which bytes belong to a character class. It must treat a byte above 127 as it treats the whole character."""
    table = bytes(bool(re.match(character, chr(byte))) for byte in range(256))
    return np.frombuffer(data.translate(table), bool)


class Words(NamedTuple):
    """The words of several texts, numbered in one sequence.

    Attributes:
        data: The texts in UTF-8, each followed by a space.
        text_bounds: Where each text begins in ``data``, and where the last one ends.
        edges: Where each word begins and ends in ``data``, in turn.
        bounds: The number of each text's first word, and the total.
    """

    data: bytes
    text_bounds: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, character: str = NON_SPACE_PATTERN, *, lower: bool = False
    ) -> "Words":
        """The runs of a character class, optionally with A to Z in lower case."""
        data, text_bounds = concat_bytes(texts, b" ")
        data = data.lower() if lower else data
        edges = np.flatnonzero(np.diff(char_class_mask(data, character), prepend=False))
        return cls(data, text_bounds, edges, np.searchsorted(edges, text_bounds) // 2)

    @property
    def starts(self) -> np.ndarray:
        return self.edges[0::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    @property
    def counts(self) -> np.ndarray:
        """How many words each text has."""
        return np.diff(self.bounds)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words, and each word's place among them."""
        words = (
            split_bytes(self.data, self.edges)
            .take(np.arange(0, len(self.edges), 2))
            .dictionary_encode()
        )
        return words.dictionary, np.asarray(words.indices)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        distinct, places = self.encoded()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct.to_numpy(zero_copy_only=False)),
            np.uint64,
        )[places]

    def rows_of(self, words: np.ndarray) -> np.ndarray:
        """The text that holds each of the given words."""
        return np.searchsorted(self.bounds, words, "right") - 1

    def spans(
        self, first: np.ndarray, stop: np.ndarray, **fields: np.ndarray | pa.Array
    ) -> pa.Array:
        """Ascending ranges of words as a list per text, with ``start`` and ``end`` in code points from 0."""
        rows = self.rows_of(first)
        continuations = np.flatnonzero(char_class_mask(self.data, r"[\x80-\xBF]"))

        def code_points(offsets: np.ndarray) -> np.ndarray:
            return offsets - np.searchsorted(continuations, offsets)

        origin = code_points(self.text_bounds[rows])
        start = code_points(self.starts[first]) - origin
        end = code_points(self.ends[stop - 1]) - origin
        return lists(
            np.searchsorted(first, self.bounds),
            struct_array(start=start, end=end, **fields),
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """A fixed permutation of 64-bit numbers that spreads every bit over the others."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def window_hashes(
    word_hashes: np.ndarray, first: np.ndarray, length: int | np.ndarray, seed: int = 1
) -> np.ndarray:
    """A 64-bit hash of the ``length`` words from each ``first`` word on."""
    hashes = np.full(len(first), seed, np.uint64)
    for step in range(np.max(length, initial=0)):
        extended = mix64(hashes ^ word_hashes.take(first + step, mode="clip"))
        hashes = (
            extended
            if np.isscalar(length)
            else np.where(step < length, extended, hashes)
        )
    return hashes


def merge_ranges(first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges in ascending order, with those that overlap united."""
    order = np.argsort(first, kind="stable")
    first = first[order]
    reach = np.maximum.accumulate(stop[order])
    apart = np.flatnonzero(first[1:] >= reach[:-1])
    return np.append(first[:1], first[apart + 1]), np.append(reach[apart], reach[-1:])


def coverage_mask(first: np.ndarray, stop: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of some ascending, disjoint ranges."""
    lengths = np.diff(np.column_stack([first, stop]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where each of some consecutive stretches begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and where the last one ends."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def lists(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """A list column of the values between consecutive bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """A struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
