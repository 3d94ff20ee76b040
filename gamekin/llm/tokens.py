"""Tokenize documents and split the token IDs into chunks that fit a training sequence."""

import os
import re
import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gamekin.kernels.arrays import concat_ranges
from gamekin.llm.batches import (
    sizes_to_offsets,
    split_bytes,
    concat_bytes,
    char_class_mask,
    slice_by_size,
)

ID_BYTES = 4
CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
# Each task caches token IDs for about this many bytes of distinct words. Actual memory use is roughly 20 times that.
MAX_CACHE_BYTES = 5 << 20


def default_tokenizer_file() -> str:
    """Return the path to the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json"
        )
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def tokenize(
    documents: DataFrame, tokenizer_file: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the result into chunks of at most ``max_length`` tokens.

    Returns ``(doc_id, start, length, doc_tokens, ids)`` per chunk. ``ids`` is packed as little-endian uint32, and
    ``start`` is the chunk's token offset in the document. The tokenizer adds no special tokens, and special-token
    strings in the input are encoded as plain text. A null or empty text produces only ``end_id``. Each row is treated
    as a separate document regardless of its ``doc_id``, and other columns are ignored.

    Args:
        tokenizer_file: Path on the driver to a JSON file in the ``tokenizers`` library format.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        partial(
            _tokenize_into_chunks,
            definition=definition,
            end_id=end_id,
            max_length=max_length,
        ),
        CHUNK_SCHEMA,
    )


def _tokenize_into_chunks(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    max_length: int,
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in (
        batch[rows] for batch in batches for rows in slice_by_size(batch["text"])
    ):
        encoder = encoder or _CachingEncoder(definition.value)
        token_ids, offsets = encoder.encode(batch["text"])
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // max_length)
        rows, starts = (
            np.repeat(np.arange(len(batch)), chunk_counts),
            concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * max_length,
        )
        lengths = np.minimum(token_counts[rows] - starts, max_length)
        chunks = split_bytes(
            np.insert(token_ids, offsets[1:], end_id),
            sizes_to_offsets(lengths) * ID_BYTES,
        ).cast(pa.binary())
        columns = [
            batch["doc_id"].take(rows),
            starts,
            lengths,
            token_counts[rows],
            chunks,
        ]
        yield pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )


class _CachingEncoder:
    """Caches token IDs per distinct word within a task, which is several times faster than encoding whole texts.

    The byte-level pre-tokenizer splits text with a fixed regex, and BPE merges never cross those splits. Text can
    therefore be segmented wherever that regex is guaranteed to split it. Other tokenizers encode each text whole.
    """

    # Matches a single pre-tokenizer word in UTF-8: an optional space followed by Latin letters.
    SINGLE_WORD = re.compile(
        rb" ?(?:[A-Za-z]+|\xC3[^\x97\xB7]|[\xC4\xC5][\x80-\xBF])++"
    )

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.by_word = _is_plain_byte_level(self.tokenizer)
        # Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
        unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        self.alphabet = [
            chr(0x100 + unprintable.index(byte) if byte in unprintable else byte)
            for byte in range(256)
        ]
        self.known: dict[bytes, bytes] = {}
        self.known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        data, text_offsets = concat_bytes(texts)
        is_split = (
            _find_safe_splits(data, text_offsets)
            if self.by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        segments = split_bytes(data, split_offsets).dictionary_encode()

        if self.known_bytes > MAX_CACHE_BYTES:
            self.known, self.known_bytes = {}, 0
        get_cached = self.known.get
        encoded_dictionary = [
            get_cached(segment) or self._learn(segment)
            for segment in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        encoded = pc.take(
            pa.array(encoded_dictionary, pa.large_binary()), segments.indices
        )
        packed_ids, offsets = concat_bytes(encoded)
        return (
            np.frombuffer(packed_ids, "<u4"),
            offsets[np.searchsorted(split_offsets, text_offsets)] // ID_BYTES,
        )

    def _learn(self, segment: bytes) -> bytes:
        if self.by_word and self.SINGLE_WORD.fullmatch(segment):
            ids = [
                token.id
                for token in self.model.tokenize(
                    segment.decode("latin-1").translate(self.alphabet)
                )
            ]
        else:
            ids = self.tokenizer.encode(segment.decode(), add_special_tokens=False).ids
        self.known[segment] = packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        self.known_bytes += len(segment)
        return packed_ids


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not getattr(tokenizer.model, "dropout", None)
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_safe_splits(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where the byte-level regex always splits, regardless of the wider context."""
    padded = b"  " + data + b"  "

    def match_context(char_class: str) -> tuple[np.ndarray, ...]:
        """Return ``char_class`` masks for the two bytes before and the two bytes after each offset, in order."""
        matches = char_class_mask(padded, char_class)
        return matches[:-3], matches[1:-2], matches[2:-1], matches[3:]

    is_letter = match_context("[A-Za-z]")
    is_visible = match_context("[!-~]")
    # Non-ASCII whitespace starts with one of four UTF-8 lead bytes.
    is_non_whitespace = match_context(r"[^\x00-\x20\xC2\xE1-\xE3]")
    before_leading_space = match_context(" ")[2] & is_non_whitespace[3]
    # A text's trailing space does not start a word, even though the next text follows it in the buffer.
    before_leading_space[np.maximum(text_offsets - 1, 0)] = False
    after_word = is_letter[1] & match_context(r"[^A-Za-z\x80-\xFF]")[2]
    after_single_newline = (
        is_visible[0] & match_context(r"\n")[1] & is_non_whitespace[2]
    )
    return before_leading_space | after_word | after_single_newline
