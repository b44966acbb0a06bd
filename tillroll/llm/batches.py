"""Helpers for size-bounded Arrow batches and NumPy views of their text columns."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.session import get_shuffle_partitions

BATCH_BYTES = 1 << 21
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = "8m"

Columns = Mapping[str, pa.Array | np.ndarray | list]


def map_text_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a function to batches that hold at most ``batch_bytes`` of ``text``, plus one row."""
    limit_arrow_batch_size(rows.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
            for start, end in pairwise(
                [*run_starts(offsets[:-1] // batch_bytes), len(batch)]
            ):
                yield pa.RecordBatch.from_pydict(
                    function(batch[start:end]), arrow_schema
                )
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
    batch_by: Sequence[str] = (),
) -> DataFrame:
    """Apply a function to batches of complete groups, each sorted by the non-key columns.

    Unlike ``applyInArrow``, this passes many groups per call, which suits millions of small groups.
    The key must be an integer column, and the caller must bound the group size. The ``batch_by``
    columns must be constant within a group; groups with similar values tend to be batched together.
    """
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_key(batches, key, batch_bytes):
            yield pa.RecordBatch.from_pydict(function(batch), arrow_schema)
        release_memory()

    # Set the partition count explicitly, or AQE would coalesce these small, CPU-heavy partitions.
    partitioned_df = rows.repartition(get_shuffle_partitions(rows.sparkSession), key)
    return partitioned_df.sortWithinPartitions(
        *batch_by, key, *rows.columns
    ).mapInArrow(process_partition, schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark defaults to 64 MB batches, and the JVM and Python each hold multiple copies that no
    memory limit accounts for.
    """
    spark.conf.set(TRANSFER_SETTING, spark.conf.get(TRANSFER_SETTING, TRANSFER_BYTES))


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since an idle worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while buffer.nbytes > batch_bytes:
            starts = run_starts(buffer[key].to_numpy())
            split_points = starts[starts > len(buffer) * batch_bytes // buffer.nbytes]
            if not len(split_points):
                break
            yield buffer[: split_points[0]]
            buffer = buffer[split_points[0] :]
    if buffer:
        yield buffer


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def group_values_by_row(rows: np.ndarray, n_rows: int, values: pa.Array) -> pa.Array:
    """Group values into ``n_rows`` lists by row index. ``rows`` must be in ascending order."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows, minlength=n_rows)), values
    )


def make_struct_array(**fields: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start.nonzero()[0]


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    return np.concatenate([starts[1:], [total]]) - starts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    shifts = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated pairs from two arrays of row indices."""
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    return np.divmod(pairs[run_starts(pairs)], 1 << 32)
