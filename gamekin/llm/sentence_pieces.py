"""SentencePiece encoding and decoding that segments each distinct word in the corpus once.

A *chunk* is a word with its leading whitespace markers, or a line break. No piece crosses a chunk boundary, so the
ids of a text are the concatenated ids of its chunks. Distinct chunks fall into two groups:

- Frequent chunks go into a size-bounded broadcast table. They are the hot keys, and their occurrences are not shuffled.
- Rare chunks are shuffled to co-locate duplicates, segmented, and joined back to their texts with their positions.

For that join, a text is represented as row numbers into the frequent chunk table, about two bytes per word.
"""

import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gamekin.functions.names import quoted
from gamekin.kernels.arrays import flatten_lists
from gamekin.llm.batches import (
    sizes_to_offsets,
    split_bytes,
    concat_bytes,
    lists,
    mix64,
    sliced_udf,
    slice_by_size,
)
from gamekin.llm.expressions import null_to_empty
from gamekin.sources.workspace import checkpoint_to_parquet

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
SLICE_BYTES = 4 << 20
# Counts are pre-aggregated over this many slices before the shuffle. A chunk seen once in them is not a hot key there.
SLICES_PER_COUNT_BATCH = 8
# Longer chunks are not treated as words. They are not counted, and are salted by document to spread them across tasks.
MAX_WORD_BYTES = 1024
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Appending this to a serialised model disables its normaliser's character map, dummy prefix and whitespace trimming.
_NO_NORMALIZATION_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# As above, but with the dummy prefix enabled, which prepends a marker to each text.
_DUMMY_PREFIX_ONLY_SPEC = b"\x1a\x06\x12\x00\x18\x01\x20\x00"


def default_model_file() -> str:
    """Return the path of the SentencePiece model in ``TOKENIZER_DIR``."""
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "Name a model file, or set TOKENIZER_DIR to the folder that holds piece_bpe_32k.model"
        )
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


def encode(
    documents: DataFrame,
    model_file: str,
    *,
    add_start: bool = False,
    add_end: bool = True,
    table_bytes: int = 64 << 20,
) -> DataFrame:
    """Encode each row's ``text`` and return ``(doc_id, ids)``, exactly matching ``sentencepiece`` without sampling.

    A null or empty text yields only the requested BOS and EOS ids, and special piece names inside a text are treated
    as plain text. Every row is encoded, even with a null or duplicate ``doc_id``. Other columns are ignored, and empty
    input returns no rows. Texts of any length are encoded whole, using about twenty times their size in memory.

    Args:
        model_file: Path on the machine that launches the application. A model whose pieces span words is rejected.
        table_bytes: Maximum size of the frequent chunk table in each worker. It does not affect the result.
    """
    sc = documents.sparkSession.sparkContext
    model = _LazyModel(Path(model_file).read_bytes())
    model.require_separate_words()
    broadcast_model = sc.broadcast(model)
    texts = documents.select(
        "doc_id", F.make_valid_utf8(null_to_empty("text")).alias("text")
    )
    broadcast_table = sc.broadcast(
        _build_frequent_chunk_table(texts, broadcast_model, table_bytes)
    )

    join_key = _row_key(texts).alias("key")
    rare_chunks = _broadcast_method_udf(
        broadcast_table, _ChunkTable.rare_chunks, "array<binary>"
    )("text")
    rare_chunks_df = texts.select(
        join_key, F.posexplode_outer(rare_chunks).alias("position", "chunk")
    ).filter("chunk IS NOT NULL")
    salt = F.when(F.length("chunk") > MAX_WORD_BYTES, F.col("key"))
    repartitioned = rare_chunks_df.repartition("chunk", salt).sortWithinPartitions(
        "chunk"
    )
    # Prefix the ids with the position as four bytes, which sort numerically and shuffle less data than a separate field.
    prefixed_ids = F.concat(
        F.unhex(F.lpad(F.hex("position"), 8, "0")),
        _broadcast_method_udf(broadcast_model, _LazyModel.segment, "binary")("chunk"),
    )
    ordered_ids = F.transform(
        F.sort_array(F.collect_set("answer")), lambda entry: F.substr(entry, F.lit(5))
    )
    rare_ids_df = (
        repartitioned.select("key", prefixed_ids.alias("answer"))
        .groupBy("key")
        .agg(ordered_ids.alias("rare"))
    )

    row_numbers_df = texts.select(
        join_key,
        "doc_id",
        _broadcast_method_udf(broadcast_table, _ChunkTable.row_numbers, "binary")(
            "text"
        ).alias("rows"),
    )
    ids = _broadcast_method_udf(broadcast_table, _ChunkTable.assemble, "array<int>")(
        "rows", "rare"
    )
    bos_ids = [model.library.bos_id()] if add_start else []
    eos_ids = [model.library.eos_id()] if add_end else []
    output_ids = F.concat(
        F.lit(bos_ids).cast("array<int>"), ids, F.lit(eos_ids).cast("array<int>")
    )
    return row_numbers_df.join(rare_ids_df.hint("merge"), "key", "left").select(
        "doc_id", output_ids.alias("ids")
    )


def decode(
    encoded: DataFrame, model_file: str, ids_col: str = "ids", output_col: str = "text"
) -> DataFrame:
    """Decode ``ids_col`` into ``output_col`` without a shuffle, exactly matching ``sentencepiece``.

    A null or empty list decodes to an empty string, and an out-of-vocabulary id raises an error. Other columns pass
    through, except that an existing ``output_col`` is replaced.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        _LazyModel(Path(model_file).read_bytes())
    )
    non_null_ids = F.coalesce(F.col(quoted(ids_col)), F.array().cast("array<int>"))
    return encoded.withColumn(
        output_col,
        _broadcast_method_udf(broadcast_model, _LazyModel.decode, "string")(
            non_null_ids
        ),
    )


def _row_key(texts: DataFrame) -> Column:
    """Return a join key for the texts. It is shuffled with every rare chunk, so use ``doc_id`` alone if possible."""
    ambiguous_ids = (
        texts.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1")
    )
    return (
        F.col("doc_id")
        if ambiguous_ids.isEmpty()
        else F.struct("doc_id", F.xxhash64("text").alias("digest"))
    )


def _broadcast_method_udf(
    broadcast: Broadcast, method: Callable, return_type: str
) -> Callable[..., Column]:
    """Wrap a method of a broadcast object as a UDF."""
    return sliced_udf(lambda *columns: method(broadcast.value, *columns), return_type)


def _build_frequent_chunk_table(
    texts: DataFrame, model: Broadcast, budget_bytes: int
) -> "_ChunkTable":
    """Count chunks across the corpus and segment the most frequent ones guaranteed to fit in ``budget_bytes``."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_slices = (
            batch["text"][rows]
            for batch in batches
            for rows in slice_by_size(batch["text"], max_bytes=SLICE_BYTES)
        )
        slice_counts = (
            pa.table(
                model.value.chunks(text_slice)[0].value_counts().flatten(),
                ["chunk", "n"],
            )
            for text_slice in text_slices
        )
        for count_batch in batched(slice_counts, SLICES_PER_COUNT_BATCH):
            totals = (
                pa.concat_tables(count_batch)
                .group_by("chunk", use_threads=False)
                .aggregate([("n", "sum")])
            )
            yield from totals.filter(pc.field("n_sum") > 1).rename_columns(
                {"n_sum": "n"}
            ).to_batches()

    partial_counts = (
        texts.select("text")
        .mapInArrow(count_chunks, "chunk binary, n long")
        .filter(F.length("chunk") <= MAX_WORD_BYTES)
    )
    chunk_counts = checkpoint_to_parquet(
        partial_counts.groupBy("chunk").agg(F.sum("n").alias("n"))
    )
    # A few thousand buckets ordered by frequency. A chunk needs at most one id per byte, plus 32 bytes of index.
    frequency_bucket = (
        F.floor(F.log2("n") * 4) * 16 + F.pmod(F.xxhash64("chunk"), F.lit(16))
    ).alias("standing")
    max_bucket_bytes = F.sum(
        F.length("chunk") * (1 + model.value.id_type.itemsize) + 32
    )
    min_bucket = None
    for bucket, size in sorted(
        chunk_counts.groupBy(frequency_bucket).agg(max_bucket_bytes).collect(),
        reverse=True,
    ):
        if (budget_bytes := budget_bytes - size) < 0:
            break
        min_bucket = bucket
    frequent_chunks = chunk_counts.filter(frequency_bucket >= F.lit(min_bucket))
    table = frequent_chunks.withColumn(
        "ids", _broadcast_method_udf(model, _LazyModel.segment, "binary")("chunk")
    ).toArrow()
    return _ChunkTable(
        model.value, table.sort_by([("n", "descending"), ("chunk", "ascending")])
    )


class _LazyModel:
    """A serialised SentencePiece model that each worker loads on first use."""

    def __init__(self, serialized: bytes):
        self.serialized = serialized

    def __getstate__(self) -> dict:
        return {"serialized": self.serialized, "only_marks": self.only_marks}

    @cached_property
    def library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self.serialized + _NO_NORMALIZATION_SPEC
        )

    @cached_property
    def only_marks(self) -> bool:
        """Whether the normaliser only replaces spaces with markers and adds the dummy prefix."""
        prefix_only_processor = SentencePieceProcessor(
            model_proto=self.serialized + _DUMMY_PREFIX_ONLY_SPEC
        )
        is_unchanged = (
            prefix_only_processor.serialized_model_proto()
            == self.library.serialized_model_proto()
        )
        return (
            is_unchanged and self.library.normalize("a") == f"{WORD_BOUNDARY_MARKER}a"
        )

    @cached_property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if len(self.library) <= 1 << 16 else "<u4")

    @cached_property
    def surfaces(self) -> pa.Array:
        """The surface form of every id in the middle of a text, followed by that of every id at the start of a text."""
        processor = self.library

        def decode_surface(token_id: int, prefix_ids: list[int]) -> bytes:
            if processor.is_byte(token_id):
                return bytes.fromhex(processor.id_to_piece(token_id)[3:-1])
            return processor.decode([*prefix_ids, token_id])[
                len(processor.decode(prefix_ids)) :
            ].encode()

        prefixes = [processor.unk_id()], []
        return pa.array(
            [
                decode_surface(token_id, prefix_ids)
                for prefix_ids in prefixes
                for token_id in range(len(processor))
            ]
        )

    def require_separate_words(self) -> None:
        pieces = self.library.id_to_piece(list(range(len(self.library))))
        uses_marker = (
            WORD_BOUNDARY_MARKER in pieces
            and WORD_BOUNDARY_MARKER in self.segmenter.normalize("a b")
        )
        if not uses_marker or any(
            re.search(
                f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}|.\n|\n.",
                piece,
                re.DOTALL,
            )
            for piece in pieces
        ):
            raise ValueError(
                "The model has pieces that span words or lines, so its words cannot be segmented alone"
            )

    def normalized(self, texts: pa.Array) -> pa.Array:
        """Normalise the texts as the model does, but write each three-byte marker as a one-byte space."""
        texts = texts.cast(pa.large_binary())
        if self.only_marks:
            texts = pc.if_else(
                pc.greater(pc.binary_length(texts), 0),
                pc.binary_replace_slice(texts, 0, 0, " "),
                texts,
            )
        else:
            texts = pa.array(
                map(self.library.normalize, texts.to_pylist()), pa.large_binary()
            )
        return pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the chunks of all normalised texts in order, and each text's offsets into them."""
        data, text_offsets = concat_bytes(self.normalized(texts))
        byte_values = np.frombuffer(data, np.uint8)
        is_space = byte_values == ord(" ")
        is_boundary = np.append(is_space, False)
        is_boundary[1:] &= ~is_space
        # Without byte fallback, a line break is an unknown token and merges with adjacent unknown characters.
        if self.library.is_byte(self.library.piece_to_id("<0x0A>")):
            newline_positions = np.flatnonzero(byte_values == ord("\n"))
            is_boundary[newline_positions] = is_boundary[newline_positions + 1] = True
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return split_bytes(data, chunk_offsets), np.searchsorted(
            chunk_offsets, text_offsets
        )

    def segment(self, chunks: pa.Array) -> pa.Array:
        """Return the packed ids of each chunk. Duplicate chunks are segmented once."""
        dict_encoded = chunks.dictionary_encode()
        segmented = pa.array(
            self.segmenter.encode(dict_encoded.dictionary.to_pylist(), num_threads=1),
            pa.list_(pa.int32()),
        )
        ids, counts = flatten_lists(segmented)
        return split_bytes(
            ids.astype(self.id_type), sizes_to_offsets(counts) * self.id_type.itemsize
        ).take(dict_encoded.indices)

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Concatenate each row's surface forms. Fall back to the library for invalid UTF-8 or non-final control ids."""
        ids, counts = flatten_lists(encoded)
        if not ((ids >= 0) & (ids < len(self.library))).all():
            raise ValueError(f"Ids must lie between 0 and {len(self.library) - 1}")
        offsets = sizes_to_offsets(counts)
        surface_indices = ids.astype(np.int32)
        surface_indices[offsets[:-1][counts > 0]] += len(self.library)
        surfaces = self.surfaces.take(surface_indices)
        texts = pc.binary_join(lists(offsets, surfaces), pa.scalar(b"")).to_pylist()
        empty_positions = np.flatnonzero(np.asarray(pc.binary_length(surfaces)) == 0)
        fallback_rows = set(
            (
                np.searchsorted(
                    offsets,
                    empty_positions[~np.isin(empty_positions + 1, offsets)],
                    "right",
                )
                - 1
            ).tolist()
        )

        def decode_row(row: int) -> str:
            text = texts[row].decode(errors="replace")
            use_fast_path = row not in fallback_rows and (
                "\N{REPLACEMENT CHARACTER}" not in text or text.encode() == texts[row]
            )
            return text if use_fast_path else self.library.decode(encoded[row].as_py())

        return pa.array(map(decode_row, range(len(texts))), pa.string())


class _ChunkTable:
    """Lookup table of frequent chunks and their ids, most frequent first. Rows start at 1, and 0 marks a rare chunk."""

    def __init__(self, model: _LazyModel, table: pa.Table):
        self.model = model
        self.chunks, self.ids = (
            pa.concat_arrays([pa.array([b""]), *table[name].chunks])
            for name in ("chunk", "ids")
        )
        self.hashes = _hash_chunks(self.chunks)
        # Open-addressing hash index with a load factor of at most 0.5. On collision, the more frequent row gets the slot.
        self.slots = np.zeros(2 << len(self.chunks).bit_length(), np.int32)
        pending_rows = np.arange(1, len(self.chunks))
        probe = 0
        while len(pending_rows):
            target_slots, first_indices = np.unique(
                self._slot(self.hashes[pending_rows], probe), return_index=True
            )
            is_free = self.slots[target_slots] == 0
            self.slots[target_slots[is_free]] = pending_rows[first_indices[is_free]]
            pending_rows = np.delete(pending_rows, first_indices[is_free])
            probe = probe + 1

    def rare_chunks(self, texts: pa.Array) -> pa.Array:
        """Return each text's chunks that are missing from the table, in order."""
        chunks, offsets = self.model.chunks(texts)
        rare_indices = np.flatnonzero(self._rows_of(chunks) == 0)
        return lists(np.searchsorted(rare_indices, offsets), chunks.take(rare_indices))

    def row_numbers(self, texts: pa.Array) -> pa.Array:
        """Encode the row numbers of each text's chunks as varints: seven bits per byte plus a high continuation bit."""
        chunks, offsets = self.model.chunks(texts)
        shifted = self._rows_of(chunks)[:, None] >> np.arange(
            0, len(self.chunks).bit_length(), 7, dtype=np.int32
        )
        varint_bytes = shifted.astype(np.uint8) | (shifted > 127).view(np.uint8) << 7
        is_used = shifted > 0
        is_used[:, 0] = True
        return split_bytes(
            varint_bytes[is_used], sizes_to_offsets(is_used.sum(axis=1))[offsets]
        )

    def assemble(self, row_numbers: pa.Array, rare_ids: pa.Array) -> pa.Array:
        """Build each text's ids from its ``row_numbers`` and the packed ids of its rare chunks."""
        data, byte_offsets = concat_bytes(row_numbers)
        varint_bytes = np.frombuffer(data, np.uint8)
        starts = np.concatenate([[0], np.flatnonzero(varint_bytes < 128) + 1])
        rows = np.zeros(len(starts) - 1, np.int32)
        widths = np.diff(starts)
        for byte_index in range(widths.max(initial=0)):
            active = np.flatnonzero(widths > byte_index)
            rows[active] |= (varint_bytes[starts[active] + byte_index] & 127).astype(
                np.int32
            ) << 7 * byte_index
        packed_ids = pc.replace_with_mask(
            self.ids.take(rows), rows == 0, pc.list_flatten(rare_ids).cast(pa.binary())
        )
        ids, id_offsets = concat_bytes(packed_ids)
        text_offsets = (
            id_offsets[np.searchsorted(starts, byte_offsets)]
            // self.model.id_type.itemsize
        )
        return lists(
            text_offsets, np.frombuffer(ids, self.model.id_type).astype(np.int32)
        )

    def _rows_of(self, chunks: pa.Array) -> np.ndarray:
        """Look up each chunk's row by hash and verify its bytes, so a hash collision only marks the chunk as rare."""
        hashes = _hash_chunks(chunks)
        rows = self.slots.take(self._slot(hashes, 0))
        pending = np.flatnonzero((rows > 0) & (self.hashes.take(rows) != hashes))
        probe = 1
        while len(pending):
            rows[pending] = candidates = self.slots.take(
                self._slot(hashes[pending], probe)
            )
            pending = pending[
                (candidates > 0) & (self.hashes.take(candidates) != hashes[pending])
            ]
            probe = probe + 1
        return rows * np.asarray(pc.equal(self.chunks.take(rows), chunks))

    def _slot(self, hashes: np.ndarray, probe: int) -> np.ndarray:
        return (hashes.view(np.int64) + probe) & (len(self.slots) - 1)


def _hash_chunks(chunks: pa.Array) -> np.ndarray:
    """Hash each chunk in eight-byte blocks, up to ``MAX_WORD_BYTES``, the maximum length of a frequent chunk."""
    lengths = np.asarray(pc.binary_length(chunks), np.int64)
    data = pa.concat_arrays([chunks]).buffers()[2].to_pybytes()
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)

    def hash_blocks(
        hashes: np.ndarray, starts: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        hashes = mix64(
            hashes ^ (blocks[starts] & _PREFIX_BYTE_MASKS.take(remaining, mode="clip"))
        )
        if len(active := np.flatnonzero(remaining > 8)):
            hashes[active] = hash_blocks(
                hashes[active], starts[active] + 8, remaining[active] - 8
            )
        return hashes

    seeds = mix64(lengths.view(np.uint64))
    return mix64(
        hash_blocks(
            seeds, sizes_to_offsets(lengths)[:-1], np.minimum(lengths, MAX_WORD_BYTES)
        )
    )
