"""Apply vectorised transforms to partitions in batches that fit in memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 << 20

# Spark sends 10,000 rows per Arrow batch, which for documents fills both JVM and Python buffers.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_SIZE = "4m"

# A transform maps one batch to zero or more dicts of column name to values.
BatchTransform = Callable[[pa.RecordBatch], Iterable[dict]]
Batches = Iterator[pa.RecordBatch]


def map_texts(
    df: DataFrame,
    transform: BatchTransform,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``transform`` to batches of about ``chunk_bytes`` of ``text``, never splitting a row."""

    def rebatch_by_size(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in iter_chunk_slices(
                pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
            ):
                yield batch[chunk]

    return _map_batches(df, rebatch_by_size, transform, schema)


def map_groups(
    df: DataFrame, key: str, transform: BatchTransform, schema: str
) -> DataFrame:
    """Repartition by the numeric ``key`` and apply ``transform`` to batches of complete groups.

    The caller must ensure that group sizes are bounded. Each group's rows are contiguous.
    """

    def rebatch_by_group(batches: Batches) -> Batches:
        pending = []
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            if last_group_start := int(np.searchsorted(keys, keys[-1])):
                yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
                pending = []
            elif pending and pending[-1][key][0] != batch[key][0]:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(last_group_start))
        if pending:
            yield pa.concat_batches(pending)

    return _map_batches(
        df.repartition(key).sortWithinPartitions(key),
        rebatch_by_group,
        transform,
        schema,
    )


def _map_batches(
    df: DataFrame,
    rebatch: Callable[[Batches], Batches],
    transform: BatchTransform,
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    conf = df.sparkSession.conf
    conf.set(_TRANSFER_SETTING, conf.get(_TRANSFER_SETTING, _TRANSFER_SIZE))

    def process_partition(batches: Batches) -> Batches:
        for batch in rebatch(batches):
            for columns in transform(batch):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_group_start = np.ones(len(columns[0]), bool)
    is_group_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return is_group_start


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative offsets, starting at 0 and ending at the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def iter_chunk_slices(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Return consecutive slices, each totalling less than ``chunk_size`` excluding its last item."""
    starts = np.flatnonzero(
        group_start_mask(sizes_to_offsets(sizes)[:-1] // chunk_size)
    ).tolist()
    return starmap(slice, pairwise([*starts, len(sizes)]))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(
    values: pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_indices`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)), values
    )


def flatten_list_array(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten lists into row indices followed by one array per field. Null lists count as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    values = lists.flatten()
    fields = values.flatten() if pa.types.is_struct(values.type) else [values]
    return [
        np.repeat(np.arange(len(lists)), sizes),
        *(field.to_numpy() for field in fields),
    ]


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and ascending offsets. Inverse of :func:`strings_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
