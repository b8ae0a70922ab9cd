"""Utilities for processing a text column with NumPy in batches of roughly equal byte size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from farelake.llm.columns import private_name

Batch = TypeVar("Batch")

# Intermediate arrays are tens of times larger than the text, and are fastest when they fit in the CPU cache.
BATCH_BYTES = 2**19


class Texts:
    """A batch of texts in one contiguous UTF-8 buffer. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data[offsets[0] : offsets[-1]]
        self.offsets = offsets - np.int64(offsets[0])

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary column. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(np.frombuffer(data or b"", np.uint8), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def n_bytes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def batches(self, batch_bytes: int = BATCH_BYTES) -> Iterator["Texts"]:
        """Yield the texts in batches of at most `batch_bytes`. An oversized text gets its own batch."""
        for start, end in chunk_ranges(self.offsets, batch_bytes):
            yield Texts(self.data, self.offsets[start : end + 1])


def chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield `[start, end)` ranges of segments totalling at most `max_size`. An oversized segment gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield start, end
        start = end


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` within each segment defined by `offsets`. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `values` into a binary column, one row per segment. Spark transfers binary much faster than arrays."""
    return (
        Texts(values.view(np.uint8), offsets * values.itemsize)
        .to_arrow()
        .cast(pa.binary())
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column created by `pack_binary` into its values and offsets."""
    packed = Texts.of(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return packed.data.view(dtype), packed.offsets // np.dtype(dtype).itemsize


def iter_releasing_memory(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield the batches, releasing unused memory to the OS after each one.

    Workers are reused across tasks and would otherwise retain the peak memory of every allocator those tasks used.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def as_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 binary for `Texts.of`, treating nulls as empty strings."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def with_text_metrics(
    df: DataFrame,
    text_col: str,
    metrics_fn: Callable[[Iterable[Texts]], Iterable[Mapping[str, ArrayLike]]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in `schema` to `df`, replacing any existing columns with the same names.

    `metrics_fn` is called once per task. It receives `text_col` in batches and yields the new columns for each batch.
    Only that column is sent to Python, and no shuffle is needed.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def compute_metrics(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (
            batch
            for array in iter_releasing_memory(arrays)
            for batch in Texts.of(array).batches(batch_bytes)
        )
        for metrics in metrics_fn(batches):
            yield pa.StructArray.from_arrays(
                [pa.array(metrics[f.name], f.type) for f in fields], fields=fields
            )

    # Mark the UDF as nondeterministic so the optimiser does not evaluate it again in a downstream filter.
    metrics_udf = arrow_udf(compute_metrics, output_schema).asNondeterministic()
    struct_col = private_name()
    metrics_df = df.withColumn(struct_col, metrics_udf(as_bytes(text_col)))
    return metrics_df.withColumns(
        {name: col(struct_col)[name] for name in output_schema.names}
    ).drop(struct_col)
