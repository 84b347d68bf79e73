"""Arrow batches as flat numpy buffers, for the steps that run inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# A task works on about this much input at a time, which bounds its memory whatever the batch size.
SLICE_BYTES = 2 << 20
_RANGES_PER_COPY = 1 << 14


def append_columns(
    rows: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` derives from slices of ``source``, without a shuffle.

    The other columns pass through, except those to ``drop``.
    """
    added = StructType.fromDDL(schema)
    types = [to_arrow_type(field.dataType) for field in added]
    given = rows.select("*", source.alias("_source")).drop(*added.names, *drop)
    numbered = given.toDF(*(f"_{at}" for at in range(len(given.columns))))
    result = StructType([*numbered.schema.fields[:-1], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_batch(batch, batch.columns[-1]):
                *carried, values = part.columns
                new = [
                    pa.array(column, kind)
                    for column, kind in zip(compute(values), types, strict=True)
                ]
                yield pa.record_batch([*carried, *new], names=result.names)

    return numbered.mapInArrow(run, result).toDF(*given.columns[:-1], *added.names)


def slice_batch(batch: pa.RecordBatch, values: pa.Array) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``SLICE_BYTES`` of ``values``, a text or list column."""
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    before = lengths_to_offsets(length(values).to_numpy() + 1)
    part = before[:-1] * (values.nbytes / max(before[-1], 1)) // SLICE_BYTES
    for first, last in pairwise([*find_run_starts(part), len(batch)]):
        yield batch.slice(first, last - first)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary array end to end, and the offsets between its values."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``byte_view``, as a binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_span_array(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Lists of (``start``, ``end``) structs."""
    return to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of these lengths starts when they are laid end to end, and their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, range by range."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def gather_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Copy ranges of ``data`` end to end, and give the offsets between them."""
    offsets = lengths_to_offsets(lengths)
    copied = np.empty(offsets[-1], data.dtype)
    for first in range(0, len(starts), _RANGES_PER_COPY):
        last = min(first + _RANGES_PER_COPY, len(starts))
        copied[offsets[first] : offsets[last]] = data[
            expand_ranges(starts[first:last], lengths[first:last])
        ]
    return copied, offsets


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_new)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs in which ``mask`` is true."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges, as sorted ranges that neither overlap nor touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[has_gap[:-1]], ends[has_gap[1:]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
