"""Helpers for running a vectorized kernel over a DataFrame in bounded-size blocks, passing other columns through."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockside.llm.arrays import sizes_to_offsets, chunk_slices, run_offsets

DOCUMENT_COLUMNS = ("doc_id", "text")

# Bytes of text per block: large enough to amortize NumPy's per-call overhead, small enough to fit in CPU cache.
BLOCK_SIZE = 1 << 18

Transform = Callable[[DataFrame], DataFrame]


def apply_with_passthrough(
    df: DataFrame, input_cols: Sequence[str], transform: Transform
) -> DataFrame:
    """Apply ``transform`` with all columns except ``input_cols`` aliased by position to avoid name collisions.

    The original names are restored afterwards. An output column of ``transform`` replaces a column of the same name.
    """
    aliases = _passthrough_aliases(df, input_cols)
    result = transform(df.toDF(*aliases))
    alias_to_name = {
        alias: name
        for alias, name in zip(aliases, df.columns)
        if alias not in input_cols
    }
    output_cols = [
        column
        for column in result.columns
        if alias_to_name.get(column, "").lower()
        not in {*result.columns} - {*alias_to_name}
    ]
    return result.select(*output_cols).toDF(
        *(alias_to_name.get(column, column) for column in output_cols)
    )


def apply_preserving_columns(
    df: DataFrame, input_cols: Sequence[str], transform: Transform
) -> DataFrame:
    """Like :func:`apply_with_passthrough`, but return exactly the columns of ``df``. Use to filter or update rows."""
    aliases = _passthrough_aliases(df, input_cols)
    return transform(df.toDF(*aliases)).select(*aliases).toDF(*df.columns)


def add_batch_columns(
    df: DataFrame,
    output_ddl: str,
    kernel: Callable[[pa.RecordBatch], Sequence],
    input_cols: Sequence[str] = ("text",),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the columns declared in ``output_ddl``, computed by ``kernel`` from each block's ``input_cols``.

    Blocks are sized by the first input column. No shuffle is required.
    """
    added_schema = StructType.fromDDL(output_ddl)
    arrow_types = to_arrow_schema(added_schema).types

    def add_columns(aliased_df: DataFrame) -> DataFrame:
        retained_fields = [
            field for field in aliased_df.schema if field.name not in added_schema.names
        ]
        schema = StructType(retained_fields + added_schema.fields)

        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_blocks(batches, block_size, input_cols[0]):
                results = [
                    pa.array(values, arrow_type)
                    for values, arrow_type in zip(
                        kernel(block), arrow_types, strict=True
                    )
                ]
                yield pa.record_batch(
                    [block[field.name] for field in retained_fields] + results,
                    schema.names,
                )

        return aliased_df.mapInArrow(apply_kernel, schema)

    return apply_with_passthrough(df, input_cols, add_columns)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_SIZE, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield blocks with about ``size`` bytes or list elements in ``column``. Rows are never split."""
    for batch in batches:
        for chunk in chunk_slices(_row_sizes(batch[column]), size):
            yield batch[chunk]


def iter_grouped_blocks(
    batches: Iterable[pa.RecordBatch], key: str, column: str
) -> Iterator[pa.RecordBatch]:
    """Like :func:`iter_blocks`, but keep rows with the same ``key`` in one block. Input must be sorted by ``key``."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        group_starts = run_offsets(combined[key].to_numpy())[:-1]
        for chunk in chunk_slices(
            np.diff(sizes_to_offsets(_row_sizes(combined[column]))[group_starts]),
            BLOCK_SIZE,
        ):
            yield combined[group_starts[chunk.start] : group_starts[chunk.stop]]
        pending = [combined[group_starts[-1] :]]
    yield from pending


def column_to_strings(block: pa.RecordBatch, column: str = "text") -> list[str]:
    """Decode a column to Python strings. Nulls become empty strings, and invalid UTF-8 bytes become U+FFFD."""
    return [text.decode(errors="replace") for text in column_to_bytes(block, column)]


def column_to_bytes(block: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """Return the raw bytes of a string column. Nulls become empty byte strings."""
    return [text or b"" for text in block[column].cast(pa.large_binary()).to_pylist()]


def _passthrough_aliases(df: DataFrame, input_cols: Sequence[str]) -> list[str]:
    return [
        name.lower() if name.lower() in input_cols else f"_{index}"
        for index, name in enumerate(df.columns)
    ]


def _row_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return column.value_lengths().fill_null(0).to_numpy() + 1
    return pc.binary_length(column.cast(pa.large_binary())).fill_null(0).to_numpy() + 1
