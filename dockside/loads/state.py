"""Hash-bucketed state tables with one row per key. A load reads and rewrites only the buckets containing its keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockside.operators.skew import measure
from dockside.session import KEYS_PER_BUCKET
from dockside.sources.store import TableChange, Store, overwrite


class KeyedState:
    """The buckets of a stored table that are affected by the ``keys`` of an incoming batch.

    A table starts with one bucket. When its buckets exceed ``spark.dockside.keysPerBucket``, it is rebucketed into
    at least twice as many, which amortizes the cost of the rewrite over the new keys.
    """

    def __init__(
        self, store: Store, table: str, keys: Sequence[str], incoming_df: DataFrame
    ):
        self._store = store
        self._table = table
        self._keys = keys
        self._buckets = store.buckets(table)
        self._touched = None
        if self._buckets > 1:
            self._touched = [
                row.bucket
                for row in incoming_df.select(self._bucket(self._buckets))
                .distinct()
                .collect()
            ]

    def read_like(self, template_df: DataFrame) -> DataFrame:
        """Read the affected buckets, or return an empty DataFrame with the template's schema if there is no table."""
        return self._store.read_like(self._table, template_df, self._touched)

    def replace(self, df: DataFrame, row_count: int | None = None) -> TableChange:
        """Return a change that overwrites the affected buckets with ``df``. ``row_count`` is an optional upper bound."""
        keys_per_bucket = KEYS_PER_BUCKET.of(df)
        num_touched = max(1, len(self._touched or ()))
        if row_count is None or row_count > keys_per_bucket * num_touched:
            measured = measure(df)
            df, row_count = measured.rows, measured.count
        if row_count > keys_per_bucket * num_touched:
            untouched_buckets = set(range(self._buckets)) - set(self._touched or [0])
            full_df = df.unionByName(
                self._store.read_like(self._table, df, untouched_buckets)
            )
            num_buckets = self._buckets * math.ceil(
                2 * row_count / (keys_per_bucket * num_touched)
            )
            return TableChange(
                self._table,
                self._filed(full_df, num_buckets),
                "bucket",
                supersedes_all=True,
                buckets=num_buckets,
            )
        if self._touched is None:
            return overwrite(self._table, df)
        bucketed_df = self._filed(df, self._buckets)
        return TableChange(
            self._table,
            bucketed_df,
            "bucket",
            superseded=tuple(self._touched),
            buckets=self._buckets,
        )

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._keys), F.lit(num_buckets)).alias("bucket")

    def _filed(self, df: DataFrame, num_buckets: int) -> DataFrame:
        return df.select("*", self._bucket(num_buckets)).repartition("bucket")
