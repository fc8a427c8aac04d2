"""Arrow and numpy helpers for the work inside a task.

Texts are handled about a megabyte at a time, so a task's memory follows its longest text and not its
partition.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelscope.functions.columns import ColumnOrName
from reelscope.llm.rows import text_or_empty

SLICE_BYTES = 2**20

Kernel = Callable[[pa.Array], pa.Array]


def to_arrow_text(column: ColumnOrName) -> Column:
    """Text as Arrow needs it: never null, and with U+FFFD in place of bytes that are not UTF-8."""
    return F.make_valid_utf8(text_or_empty(column))


def apply_kernel(
    make_kernel: Callable[[], Kernel], values: Column, result_type: str
) -> Column:
    """Map non-null strings or binaries slice by slice, with a kernel that each task sets up once."""

    @F.arrow_udf(result_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or make_kernel()
            for rows in slice_by_bytes(batch):
                yield kernel(batch[rows])

    return map_slices(values)


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive runs of strings or binaries of up to `max_bytes`; a longer value stands alone."""
    # A worker outlives its tasks, and its two allocators would each hold on to the most that they ever needed.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return slice_by_size(pc.binary_length(values).to_numpy(), max_bytes)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive runs of items whose sizes add up to at most `limit`, or that hold a single item."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where items of these sizes begin when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries end to end, and the bounds of the values in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """The stretches of `data` between neighbouring `bounds` as binaries, without copying them."""
    offsets = bounds.astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def factorize_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Number the distinct rows of columns of non-negative integers, from 0 and without collisions."""
    codes = np.int64(0)
    for column in columns:
        codes = (
            pa.array((codes << 32) | column)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    return codes


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class Words(NamedTuple):
    """The words of several texts in order: each one's place in `vocabulary`, and the text that owns it."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split at ASCII white space: U+0009 to U+000D and U+0020."""
        pieces = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(pieces.values).to_numpy() > 0
        coded = pieces.values.dictionary_encode()
        owners = pc.list_parent_indices(pieces).to_numpy()[is_word]
        counts = np.bincount(owners, minlength=len(texts))
        return cls(coded.dictionary, coded.indices.to_numpy()[is_word], owners, counts)

    def windows(self, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Where each run of `width` words starts, and the codes of its first, second, ... word.

        A text with fewer words, but at least one, has a single window, padded with `len(vocabulary)`.
        """
        remaining = np.cumsum(self.counts)[self.owners] - np.arange(len(self.codes))
        starts = np.flatnonzero(
            remaining >= np.minimum(self.counts, width)[self.owners]
        )
        remaining, padding = remaining[starts], len(self.vocabulary)
        columns = [
            np.where(remaining > k, self.codes.take(starts + k, mode="clip"), padding)
            for k in range(width)
        ]
        return starts, columns
