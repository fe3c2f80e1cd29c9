"""Utilities for passing text to Python in size-bounded Arrow batches and unpacking them."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text a task processes at once. A slice may exceed this by at most one document.
SLICE_BYTES = 2_000_000


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def extract_words(text: Column) -> Column:
    """Split text into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def columns_except(df: DataFrame, excluded_names: Sequence[str]) -> list[Column]:
    """Return the columns whose lowercased names are not in `excluded_names`."""
    escaped_names = [
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in excluded_names
    ]
    return [F.col(f"`{name}`") for name in escaped_names]


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Mapping],
    schema: str,
    text: Column,
    *extra_columns: Column,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to Arrow arrays of the given columns.

    There is no shuffle, and only the given columns are sent to Python.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field(0)):
                outputs = compute(*batch[row_slice].flatten())
                columns = [
                    pa.array(outputs[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Use a generator: a projection would be inlined into downstream filters and evaluated twice.
    result = F.inline(
        F.array(
            F.arrow_udf(process_batches, output_schema)(F.struct(text, *extra_columns))
        )
    )
    return df.select(*columns_except(df, output_schema.names), result)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over consecutive, non-empty slices of `texts`, each of about `SLICE_BYTES`."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    split_points = np.flatnonzero(run_start_mask(byte_offsets // SLICE_BYTES)).tolist()
    return itertools.starmap(slice, itertools.pairwise([*split_points, len(texts)]))


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch],
    key: str,
    target_size: int,
    weight: str | None = None,
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `key` into tables of about `target_size`, in rows or total `weight`.

    Rows with the same key stay together, so a table may exceed the target by one key's rows.
    """
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        group_starts = np.flatnonzero(run_start_mask(buffer[key].to_numpy()))
        size_offsets = (
            lengths_to_offsets(buffer[weight].to_numpy())[group_starts]
            if weight
            else group_starts
        )
        split_points = group_starts[
            run_start_mask(size_offsets // target_size)
        ].tolist()
        yield from (
            buffer[start:end] for start, end in itertools.pairwise(split_points)
        )
        buffer = buffer[max(split_points, default=0) :]
    if buffer:
        yield buffer


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return flattened words and offsets, where text `i` has `words[offsets[i]:offsets[i+1]]`."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), lengths_to_offsets(
        word_lists.value_lengths().fill_null(0).to_numpy()
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the segments of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def interleave(*parts: tuple[np.ndarray, pa.Array]) -> pa.Array:
    """Merge `(positions, values)` pairs into one array ordered by position."""
    positions, values = zip(*parts)
    return pa.concat_arrays(values).take(
        np.argsort(np.concatenate(positions), kind="stable")
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start
