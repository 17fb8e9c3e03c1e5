"""Parquet tables with atomic multi-table commits, plus exports for other tools.

An in-place overwrite deletes the folder's contents first, so a failed merge would lose the table it was reading.
A store instead writes every change to a new folder and then publishes one small manifest that lists the
active folders of all its tables::

    <store>/_manifests/0000000002.json
    <store>/<table>/write=<id>/[day=<date>/ or bucket=<number>/]part-*.parquet
    <store>/<export>/part-*.csv

Readers see the latest manifest and never uncommitted writes. This module never deletes data; :meth:`Store.retired`
lists the folders that a retention policy may expire. A store supports only one writer at a time.
"""

import bisect
import itertools
import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockside.session import resolve_output_folder, run_concurrently
from dockside.sources.folder import Folder

_OLD_EXPORTS = "_old_exports"
_SMALL_WRITES_BYTES = 64 << 20

# Reader and writer options that give each format a lossless round trip.
_FORMAT_OPTIONS = {
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "multiLine": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


@dataclass(frozen=True)
class TableChange:
    """A pending write to one table: the new rows, their partition column (``filed_by``) and the data they replace.

    ``superseded`` holds the partition values to overwrite, and ``gathered`` the individual folders replaced by
    compaction. ``buckets`` is the bucket count recorded for a hash-partitioned table.
    """

    table: str
    rows: DataFrame
    filed_by: str | None = None
    supersedes_all: bool = False
    superseded: tuple = ()
    gathered: tuple[str, ...] = ()
    buckets: int = 1


def append(table: str, rows: DataFrame, by_day: bool = False) -> TableChange:
    """Return a change that appends ``rows`` to a table, partitioned by the ``day`` column if ``by_day`` is set."""
    return TableChange(table, rows, "day" if by_day else None)


def overwrite(table: str, rows: DataFrame, by_day: bool = False) -> TableChange:
    """Return a change that overwrites the whole table with ``rows``."""
    return TableChange(table, rows, "day" if by_day else None, supersedes_all=True)


def overwrite_days(table: str, rows: DataFrame, days: Iterable[date]) -> TableChange:
    """Return a change that overwrites the given day partitions with ``rows``, leaving all others untouched."""
    return TableChange(table, rows, "day", superseded=tuple(days))


def collect_days(rows: DataFrame) -> list[date]:
    """Collect the distinct ``day`` values in order. The result size depends on the date range, not the row count."""
    return sorted(row.day for row in rows.select("day").distinct().collect())


class Store:
    """The tables under ``path`` as of their latest commit. ``path`` defaults to a new folder in the shared folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = resolve_output_folder(spark, path)
        self._folder = Folder(spark, self.path)
        self.version = self._last_version()
        self._manifest = {"tables": {}, "progress": {}}
        if self.version:
            self._manifest = json.loads(
                self._folder.read_text(_manifest_name(self.version))
            )

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    @property
    def tables(self) -> list[str]:
        """The names of all committed tables."""
        return sorted(self._manifest["tables"])

    @property
    def progress(self) -> Mapping[str, int]:
        """The ID of the last micro-batch committed by each stream."""
        return self._manifest["progress"]

    def folders(self, table: str) -> list[str]:
        """Return the paths of a table's active folders, for use by external readers."""
        return [f"{self.path}/{table}/{folder}" for folder in self._live(table)]

    def days(self, table: str) -> list[date]:
        """Return the days on which a day-partitioned table has rows."""
        return sorted(
            {
                date.fromisoformat(folder.rpartition("day=")[2])
                for folder in self._live(table)
            }
        )

    def buckets(self, table: str) -> int:
        """Return the number of hash buckets in a table."""
        return self._manifest["tables"].get(table, {}).get("buckets", 1)

    def read(
        self, table: str, partitions: Iterable[date | int] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to the given day or bucket ``partitions``."""
        if table not in self:
            raise LookupError(f"{self.path} has no table {table!r}")
        suffixes = "" if partitions is None else _partition_suffixes(partitions)
        return self._read(
            table, [folder for folder in self._live(table) if folder.endswith(suffixes)]
        )

    def read_like(
        self,
        table: str,
        template_df: DataFrame,
        partitions: Iterable[date | int] | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame with ``template_df``'s schema if the table is missing."""
        return self.read(table, partitions) if table in self else template_df.limit(0)

    def save(self, table: str, rows: DataFrame, by_day: bool = False) -> DataFrame:
        """Overwrite one table and read it back."""
        self.commit([overwrite(table, rows, by_day)])
        return self.read(table)

    def export(self, name: str, rows: DataFrame, file_format: str) -> DataFrame:
        """Overwrite the plain CSV or JSON folder ``<store>/<name>`` with ``rows`` and read it back.

        The new files are staged and swapped in once complete. The previous export is kept as a retired folder.
        """
        run_id = uuid.uuid4().hex
        options = _FORMAT_OPTIONS[file_format]
        staging_dir = f"{_OLD_EXPORTS}/{name}-unfinished-{run_id}"
        rows.write.save(f"{self.path}/{staging_dir}", file_format, **options)
        if self._folder.exists(name):
            self._folder.move(name, f"{_OLD_EXPORTS}/{name}-replaced-{run_id}")
        self._folder.move(staging_dir, name)
        return self.spark.read.load(
            f"{self.path}/{name}", file_format, rows.schema, **options
        )

    def commit(
        self, changes: Iterable[TableChange], progress: Mapping[str, int] | None = None
    ) -> None:
        """Write the changes concurrently, then publish them and ``progress`` atomically."""
        changes = list(changes)
        if not changes and not progress:
            return
        tables = dict(self._manifest["tables"])
        for change, new_folders in zip(
            changes, run_concurrently(self.spark, self._write, changes)
        ):
            tables[change.table] = _apply_change(
                tables.get(change.table), change, new_folders
            )
        manifest = {"tables": tables, "progress": {**self.progress, **(progress or {})}}
        temp_path = f"_manifests/.{uuid.uuid4().hex}"
        self._folder.publish_text(
            _manifest_name(self.version + 1), json.dumps(manifest), temp_path
        )
        self._manifest, self.version = manifest, self.version + 1

    def compact(self, table: str) -> None:
        """Compact the small files left by repeated appends. Tables with multiple buckets are skipped."""
        if self.buckets(table) == 1 and self._live(table):
            self.commit([self._gathering(table, self._live(table))])

    def gather_small_writes(self) -> None:
        """Compact up to 64 MB of each table's most recent folders into a single write.

        Run periodically, this keeps the number of active folders proportional to data volume rather than commit count.
        """
        changes = []
        for table in self.tables:
            newest_first = self._live(table)[::-1] if self.buckets(table) == 1 else []
            cumulative_sizes = itertools.accumulate(
                self._folder.total_size(f"{table}/{folder}") for folder in newest_first
            )
            small_folders = newest_first[
                : len(
                    list(
                        itertools.takewhile(
                            lambda size: size <= _SMALL_WRITES_BYTES, cumulative_sizes
                        )
                    )
                )
            ]
            if len({folder.split("/")[0] for folder in small_folders}) > 1:
                changes.append(self._gathering(table, small_folders))
        self.commit(changes)

    def retired(self, table: str) -> list[str]:
        """Return a table's unreferenced folders: superseded writes, failed writes and any still in progress."""
        active_writes = {folder.split("/")[0] for folder in self._live(table)}
        return [
            f"{self.path}/{table}/{name}"
            for name in self._folder.names(table)
            if name not in active_writes
        ]

    def retired_exports(self) -> list[str]:
        """Return the folders of replaced and unfinished exports."""
        return self.retired(_OLD_EXPORTS) if self._folder.exists(_OLD_EXPORTS) else []

    def _last_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_unused(version: int) -> bool:
            return not self._folder.exists(_manifest_name(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def _live(self, table: str) -> list[str]:
        return self._manifest["tables"][table]["folders"] if table in self else []

    def _read(self, table: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._manifest["tables"][table]["schema"])
        base_path = f"{self.path}/{table}"
        if not folders:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def _gathering(self, table: str, folders: list[str]) -> TableChange:
        partition_columns = (
            ["day"] if any("/day=" in folder for folder in folders) else []
        )
        rebalanced_df = self._read(table, folders).hint("rebalance", *partition_columns)
        return TableChange(
            table, rebalanced_df, *partition_columns, gathered=tuple(folders)
        )

    def _write(self, change: TableChange) -> list[str]:
        write_dir = f"write=v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        change.rows.write.parquet(
            f"{self.path}/{change.table}/{write_dir}", partitionBy=change.filed_by
        )
        if not change.filed_by:
            return [write_dir]
        entries = self._folder.names(f"{change.table}/{write_dir}")
        return [
            f"{write_dir}/{entry}"
            for entry in entries
            if entry.startswith(f"{change.filed_by}=")
        ]


def _apply_change(
    entry: dict | None, change: TableChange, new_folders: list[str]
) -> dict:
    """Return a table's manifest entry after a change. New columns are appended and read as null in older rows."""
    schema = change.rows.schema.toNullable()
    if change.buckets > 1:
        schema = StructType(
            [field for field in schema if field.name != change.filed_by]
        )
    if entry is None or change.supersedes_all:
        return {
            "schema": schema.jsonValue(),
            "folders": new_folders,
            "buckets": change.buckets,
        }
    table_schema = StructType.fromJson(entry["schema"])
    for field in schema:
        if field.name not in table_schema.names:
            table_schema.add(field)
        elif table_schema[field.name].dataType != field.dataType:
            raise TypeError(
                f"{change.table}.{field.name} is stored as {table_schema[field.name].dataType}"
            )
    superseded_suffixes = _partition_suffixes(change.superseded) + change.gathered
    retained_folders = [
        folder
        for folder in entry["folders"]
        if not folder.endswith(superseded_suffixes)
    ]
    return entry | {
        "schema": table_schema.jsonValue(),
        "folders": retained_folders + new_folders,
    }


def _manifest_name(version: int) -> str:
    return f"_manifests/{version:010d}.json"


def _partition_suffixes(partitions: Iterable[date | int]) -> tuple[str, ...]:
    return tuple(f"={partition}" for partition in partitions)
