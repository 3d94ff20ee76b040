"""Read a large CSV file in parallel, even when its quoted fields contain line breaks.

A line break ends a record if and only if an even number of quotes precedes it. The first pass scans each split
speculatively for both start states, outside and inside a quoted field. A prefix sum of the splits' quote counts then
resolves the actual state, and another numbers the records (Ge, Li, Eilebrecht, Chandramouli and Kossmann, "Speculative
distributed CSV data parsing for big data analytics", 2019). The second pass parses the records within each split. Only
the few that cross split boundaries are shuffled.
"""

import csv
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.csv import ConvertOptions, ParseOptions, ReadOptions, read_csv
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from gamekin.session import rebind_to_session, clone_session
from gamekin.sources.schemas import SchemaError, require_columns
from gamekin.sources.workspace import checkpoint

# The first pass keeps boundary fragments up to this size. Larger ones are re-read if their start state is confirmed.
MAX_GUESSED_BYTES = 1 << 18
_BOUNDARY_CANDIDATE_SCHEMA = "struct<ends: long, head: binary, tail: binary>"


class MalformedCsvError(ValueError):
    """Raised when a file is not valid CSV or contains a value of the wrong type."""


class SplittableCsv:
    """CSV reader that pre-scans the files at a location so that their splits can be parsed independently.

    Every quote must belong to a quoted field, and all files must have the same ``header``. Empty lines are skipped.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        # Pin minPartitionNum, or the split size would depend on the executor count and could change between passes.
        min_partitions = spark.conf.get("spark.sql.files.minPartitionNum", None) or str(
            spark.sparkContext.defaultParallelism
        )
        text_df = clone_session(
            spark, {"spark.sql.files.minPartitionNum": min_partitions}
        ).read.text(location, lineSep="\n")
        lines = text_df.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS start",
            "binary(value) || X'0A' AS line",
        )
        self.lines = rebind_to_session(lines, spark).withColumn(
            "split", F.xxhash64("file", "start")
        )
        self.splits = checkpoint(_resolve_split_boundaries(self.lines))
        if unterminated_split := self.splits.where(
            "is_last AND (inside + quotes) % 2 = 1"
        ).first():
            raise MalformedCsvError(
                f"{unterminated_split.file} ends inside a quoted field"
            )

        self.straddlers = checkpoint(
            _reassemble_boundary_records(self._with_whole_ends())
        )
        headers = self.straddlers.where("record_no = 0").select(
            F.rtrim(F.col("text").cast("string"), F.lit("\r\n"))
        )
        if len(header_rows := headers.distinct().take(2)) > 1:
            raise SchemaError(f"The files of {location} have different headers")
        self.header = (
            next(csv.reader([header_rows[0][0].removeprefix("\N{BYTE ORDER MARK}")]))
            if header_rows
            else []
        )

    def records(
        self,
        schema: StructType,
        *,
        keep_empty: bool = False,
        numbered: str | None = None,
    ) -> DataFrame:
        """Parse the records and return the columns of ``schema``, matched by header name.

        Args:
            keep_empty: Read a quoted empty field as ``''``. Otherwise every empty field is null.
            numbered: The name of an extra column for the 1-based record number in each file, excluding the header.
        """
        require_columns(self.location, self.header, schema.names)
        fields = [
            StructField(f"c{self.header.index(field.name)}", field.dataType)
            for field in schema
        ]
        arrow_types = {field.name: to_arrow_type(field.dataType) for field in fields}
        parser = _RecordParser(self.location, len(self.header), arrow_types, keep_empty)
        output_schema = StructType([*fields, StructField("record_no", LongType())])

        # A broadcast join preserves line order. The broadcast is smaller than the split list Spark already holds.
        lines = self.lines.join(
            F.broadcast(self.splits.select("split", "inside", "before")), "split"
        )
        interior_df = lines.drop("file").mapInArrow(parser.whole_records, output_schema)
        df = interior_df.union(
            self.straddlers.where("record_no > 0").mapInArrow(
                parser.joined_records, output_schema
            )
        )
        return (
            df.toDF(*schema.names, numbered)
            if numbered
            else df.drop("record_no").toDF(*schema.names)
        )

    def _with_whole_ends(self) -> DataFrame:
        is_complete = F.col("head").isNotNull() & F.col("tail").isNotNull()
        incomplete = self.splits.where(~is_complete).select(
            "split", "inside", "before", "is_last"
        )
        if incomplete.isEmpty():
            return self.splits
        rescanned = _scan_splits(
            self.lines.join(F.broadcast(incomplete.select("split")), "split"), None
        ).join(incomplete, "split")
        return self.splits.where(is_complete).unionByName(
            _select_boundary_candidate(rescanned)
        )


def _scan_splits(lines: DataFrame, max_bytes: int | None) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (split, file, start), line_batches in _group_by_split(
            batches, "split", "file", "start"
        ):
            splitters = [_RecordSplitter(inside, start) for inside in (0, 1)]
            for lines in line_batches:
                for splitter in splitters:
                    splitter.feed(lines)
            candidates = [splitter.loose_ends(max_bytes) for splitter in splitters]
            candidates_type = pa.list_(
                pa.struct(
                    {"ends": pa.int64(), "head": pa.binary(), "tail": pa.binary()}
                )
            )
            columns = [
                [split],
                [file],
                [start],
                [splitters[0].inside],
                pa.array([candidates], candidates_type),
            ]
            yield pa.record_batch(
                columns, ["split", "file", "start", "quotes", "guesses"]
            )

    return lines.mapInArrow(
        scan_partition,
        f"split long, file string, start long, quotes long, guesses array<{_BOUNDARY_CANDIDATE_SCHEMA}>",
    )


def _resolve_split_boundaries(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (``inside``), record offset (``before``) and boundary fragments."""
    file_window = Window.partitionBy("file").orderBy("start")

    def exclusive_prefix_sum(name: str) -> Column:
        return F.sum(name).over(file_window) - F.col(name)

    scanned = checkpoint(_scan_splits(lines, MAX_GUESSED_BYTES))
    counts = scanned.select("split", "file", "start", "quotes", "guesses.ends")
    with_state = counts.withColumns(
        {
            "inside": exclusive_prefix_sum("quotes") % 2,
            "is_last": F.lead("start").over(file_window).isNull(),
        }
    )
    with_offsets = with_state.withColumn(
        "ends", F.expr("ends[int(inside)]")
    ).withColumn("before", exclusive_prefix_sum("ends"))
    split_states = F.broadcast(
        with_offsets.select("split", "inside", "before", "is_last")
    )
    return _select_boundary_candidate(scanned.join(split_states, "split"))


def _select_boundary_candidate(splits: DataFrame) -> DataFrame:
    return splits.selectExpr(
        "* EXCEPT (guesses)", "inline(array(guesses[int(inside)]))"
    )


def _reassemble_boundary_records(splits: DataFrame) -> DataFrame:
    """Return ``(record_no, text)`` for the headers (record 0) and the records that span multiple splits."""
    fragments = splits.selectExpr(
        "file",
        "start",
        "stack(2, before, head, before + ends, tail) AS (record_no, text)",
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("start", "text")))["text"]
    text = F.array_join(sorted_fragments.cast("array<string>"), "").cast("binary")
    return (
        fragments.where("length(text) > 0")
        .groupBy("file", "record_no")
        .agg(text.alias("text"))
        .drop("file")
    )


class _RecordSplitter:
    """Tracks quote state through one split. ``head`` holds a header or the end of an earlier split's record."""

    def __init__(self, inside: int, start: int):
        self.inside, self.ends = inside, 0
        self.head: list[pa.Array] | None = None if inside or not start else []
        self.tail: list[pa.Array] = []

    def feed(self, lines: pa.Array) -> tuple[list[pa.Array], range]:
        """Consume a batch and return the lines of the records it completes, with their indices within the split."""
        inside = (self.inside + np.cumsum(pc.count_substring(lines, '"'))) % 2
        is_data = (inside == 1) | ~np.asarray(
            pc.is_in(pc.binary_slice(lines, 0, 2), pa.array([b"\n", b"\r\n"]))
        )
        lines = lines.filter(is_data)
        end_offsets = np.flatnonzero(inside[is_data] == 0) + 1
        self.inside, self.ends, offset = (
            int(inside[-1]),
            self.ends + len(end_offsets),
            0,
        )
        if self.head is None and len(end_offsets):
            self.head, self.tail, offset, end_offsets = (
                [*self.tail, lines[: end_offsets[0]]],
                [],
                end_offsets[0],
                end_offsets[1:],
            )
        if not len(end_offsets):
            self.tail.append(lines[offset:])
            return [], range(0)
        record_lines, self.tail = [*self.tail, lines[offset : end_offsets[-1]]], [
            lines[end_offsets[-1] :]
        ]
        return record_lines, range(self.ends - len(end_offsets), self.ends)

    def loose_ends(self, max_bytes: int | None) -> dict:
        def to_bytes(parts: list[pa.Array]) -> bytes | None:
            return (
                None
                if max_bytes is not None
                and sum(part.nbytes for part in parts) > max_bytes
                else _concat_lines(parts)
            )

        return {
            "ends": self.ends,
            "head": to_bytes(self.head or []),
            "tail": to_bytes(self.tail),
        }


class _RecordParser(NamedTuple):
    """Parses complete records into the fields ``c0``, ``c1``, ... and converts those listed in ``types``."""

    location: str
    width: int
    types: dict[str, pa.DataType]
    keep_empty: bool

    def whole_records(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for (_, start, inside, offset), line_batches in _group_by_split(
            batches, "split", "start", "inside", "before"
        ):
            for lines, indices in map(
                _RecordSplitter(inside, start).feed, line_batches
            ):
                yield from self._parsed(
                    lines, offset + np.arange(indices.start, indices.stop)
                )

    def joined_records(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from self._parsed([batch["text"]], batch["record_no"].to_numpy())

    def _parsed(
        self, lines: list[pa.Array], record_numbers: np.ndarray
    ) -> list[pa.RecordBatch]:
        if not len(record_numbers):
            return []
        # Prepend an empty line so that a BOM in the first field is not stripped as the file's BOM.
        text = b"\n" + _concat_lines(lines)
        names = [f"c{index}" for index in range(self.width)]
        read_options = ReadOptions(
            use_threads=False, block_size=len(text) + 1, column_names=names
        )
        null_options = {
            "null_values": [""],
            "strings_can_be_null": True,
            "quoted_strings_can_be_null": not self.keep_empty,
        }
        convert_options = ConvertOptions(
            column_types=self.types, include_columns=list(self.types), **null_options
        )
        try:
            table = read_csv(
                pa.BufferReader(text),
                read_options,
                ParseOptions(newlines_in_values=True),
                convert_options,
            )
            return table.append_column(
                "record_no", pa.array(record_numbers)
            ).to_batches()
        except pa.ArrowInvalid as error:
            error_context = f"records {record_numbers.min()} to {record_numbers.max()} of {self.location}"
            raise MalformedCsvError(
                f"MALFORMED_RECORD among {error_context}: {error}"
            ) from error


def _group_by_split(
    batches: Iterator[pa.RecordBatch], *names: str
) -> Iterator[tuple[tuple, Iterator[pa.Array]]]:
    """For each split, yield the values of the named columns and an iterator over its batches of lines."""
    chunks = (
        batch[start:stop]
        for batch in filter(len, batches)
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(batch["split"])) + 1, len(batch)]
        )
    )
    for values, group in groupby(
        chunks, key=lambda chunk: tuple(chunk[name][0].as_py() for name in names)
    ):
        yield values, (chunk["line"] for chunk in group)


def _concat_lines(parts: list[pa.Array]) -> bytes:
    return b"".join(
        line for part in parts for line in part.to_numpy(zero_copy_only=False)
    )
