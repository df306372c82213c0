"""Helpers for running vectorized Python over Spark rows in size-bounded Arrow batches."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text processed at a time in Python. Intermediate arrays use about 30x as much memory.
SLICE_BYTES = 1 << 21

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]


def valid_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def digest(text: Column) -> Column:
    """Return the SHA-256 hash of a text, truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def get_num_partitions(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold `total_size`, with a minimum of one."""
    return max(1, math.ceil((total_size or 0) / partition_size))


def as_arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def slices(values: pa.Array, target_size: int = SLICE_BYTES) -> list[slice]:
    """Return slices of about `target_size` text bytes or list elements, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy().astype(np.int64)
    return runs((np.cumsum(lengths) - lengths) // target_size)


def runs(*keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive rows with identical keys."""
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    boundaries = [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(keys[0])]
    return [slice(start, end) for start, end in pairwise(boundaries) if end > start]


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `SLICE_BYTES` in its `text` column."""
    for batch in batches:
        for chunk in slices(batch["text"]):
            yield batch[chunk]


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at a few slices, unless it is already configured.

    The default allows 64 MB per batch, and several copies of a batch are held off-heap at once.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, 2 * SLICE_BYTES)
    return df


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Realign batches to group boundaries and yield each batch with its group slices.

    The input must be sorted by `keys`, which must be numeric. With many small groups, this is far
    cheaper than sending each group to Python separately.
    """
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        *complete_groups, last_group = runs(*(batch[key].to_numpy() for key in keys))
        pending = [batch[last_group]]
        if complete_groups:
            yield batch[: last_group.start], complete_groups
    for batch in pending:
        yield batch, [slice(0, len(batch))]


def with_computed_columns(
    df: DataFrame, input_col: Column, compute: Callable[[pa.Array], Columns], ddl: str
) -> DataFrame:
    """Add the columns produced by applying `compute` to slices of a string or array column.

    Existing columns with the same names are replaced. Only `input_col` is sent to Python.
    """
    schema = as_arrow_schema(ddl)

    def compute_in_slices(values: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(compute(values[chunk]), schema) for chunk in slices(values)
        ]
        return pa.concat_batches(results).to_struct_array()

    # Wrap the UDF in a generator so the optimizer cannot duplicate it in a downstream filter.
    computed = F.inline(F.array(F.arrow_udf(compute_in_slices, ddl)(input_col)))
    return limit_arrow_batch_size(df).select(
        *columns_except(df, *schema.names), computed
    )


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except `names`, backtick-quoted to handle special characters."""
    return [
        F.col("`" + name.replace("`", "``") + "`") for name in df.drop(*names).columns
    ]
