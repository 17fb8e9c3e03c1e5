"""Per-key row selection and the merge operations built on it.

Each selection is partially aggregated before the shuffle, so a hot key contributes only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockside.operators.skew import lookup
from dockside.session import materialize

SortOrder = Sequence[Column | str]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row for each key according to ``order_by``."""
    return _one_per_key(df, keys, order_by, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the last row for each key according to ``order_by``, with nulls sorted first."""
    return _one_per_key(df, keys, order_by, F.max_by)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key according to ``order_by``, with a 1-based rank in ``place``.

    Spark recognizes this pattern and, for ``n`` up to 1,000, also applies the limit before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def descending_key(int_col: str) -> Column:
    """Return a sort key that reverses the order of an integer column, for use in ``order_by``."""
    return F.bitwise_not(int_col)


def union_evolving(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union by column name with schema evolution. Stored columns come first; missing columns are filled with null."""
    return stored.unionByName(incoming, allowMissingColumns=True)


def find_new_keys(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming keys that are not in ``stored``, each with its earliest ``batch_id``."""
    first_seen = incoming.groupBy(*keys).agg(F.min("batch_id").alias("batch_id"))
    return first_seen.join(
        stored.select(*keys).distinct().hint("merge"), list(keys), "left_anti"
    )


def filter_matching_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` on all columns of ``keys_df`` and deduplicate the result."""
    return (
        lookup(df, keys_df, keys_df.columns, "left_semi").select(*df.columns).distinct()
    )


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    arrival_cols: Sequence[str],
) -> DataFrame:
    """Keep the latest row for each incoming key. Stored rows of other keys are retained, including duplicates.

    Stored rows with a null arrival order are treated as the oldest. The operation is idempotent, and the result
    does not depend on how the incoming rows are split into runs or on the order of those runs.
    """
    combined = union_evolving(stored, incoming)
    has_arrival = F.col(arrival_cols[0]).isNotNull()
    latest = materialize(last_per_key(combined.where(has_arrival), keys, arrival_cols))
    without_arrival = union_evolving(stored, incoming.limit(0)).where(~has_arrival)
    return latest.unionByName(
        lookup(without_arrival, latest.select(*keys), keys, "left_anti")
    )


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, agg_func: Callable
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    aggregated = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_row")
    )
    return aggregated.select(
        *(
            name if name in keys else F.col("_row")[name].alias(name)
            for name in df.columns
        )
    )
