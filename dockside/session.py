"""Spark session configuration, per-task size thresholds and shared scratch storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from dockside.sources.folder import Folder

_MAX_PLAUSIBLE_BYTES = 1 << 160

# Keep the last value of a duplicate JSON key, as other JSON parsers do. By default Spark rejects the document.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Performance tuning only; no job depends on these for correctness.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


@dataclass(frozen=True)
class SizeThreshold:
    """A size threshold at which work is split across more tasks. Configurable per session; never drops rows."""

    setting: str
    default: int

    def of(self, rows: DataFrame) -> int:
        """Return the effective threshold for the session that ``rows`` belongs to."""
        return int(rows.sparkSession.conf.get(self.setting, str(self.default)))


HOT_KEY_ROWS = SizeThreshold("spark.dockside.hotKeyRows", 100_000)
SITES_PER_TASK = SizeThreshold("spark.dockside.sitesPerTask", 20_000)
POINTS_PER_TASK = SizeThreshold("spark.dockside.pointsPerTask", 20_000)
LINKS_PER_TASK = SizeThreshold("spark.dockside.linksPerTask", 500_000)
RECORDS_PER_TASK = SizeThreshold("spark.dockside.recordsPerTask", 500_000)
KEYS_PER_BUCKET = SizeThreshold("spark.dockside.keysPerBucket", 200_000)


def build_session(
    app_name: str = "dockside", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the required and recommended settings, overridden by ``settings``."""
    merged_settings = {**REQUIRED_SETTINGS, **RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def apply_required_settings(spark: SparkSession) -> None:
    """Apply the required settings to a session that was not created by :func:`build_session`."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder: on a cluster it would vanish with its machine.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="dockside-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path under the shared folder."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{get_shared_folder(spark)}/dockside-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder and return its path. It is deleted on application exit."""
    scratch_folder = _new_scratch_folder(spark)
    scratch_folder.create_until_exit()
    return scratch_folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that the result can be reused even after executor loss.

    A checkpoint inherits the optimizer's size estimate, which every join multiplies, so in a loop it would grow
    until query planning stalls. Once the estimate is implausible, write Parquet instead to reset it to the actual size.
    """
    get_shared_folder(rows.sparkSession)
    if (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        >= _MAX_PLAUSIBLE_BYTES
    ):
        return materialize_as_parquet(rows)
    # toDF assigns new attribute IDs, so the checkpoint can be joined with its source without ambiguous columns.
    return rows.toDF(*rows.columns).checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared folder and clean up the upstream shuffle files.

    Unlike a checkpoint, the table is compressed and supports column pruning, but it is kept until application exit.
    """
    return _parquet_round_trip(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def transient_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize_as_parquet`, but delete the table when the ``with`` block exits."""
    with _new_scratch_folder(rows.sparkSession).created_for_now() as scratch_dir:
        yield _parquet_round_trip(rows, scratch_dir)


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply ``func`` to each item in a thread pool so that independent Spark jobs run concurrently."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def _new_scratch_folder(spark: SparkSession) -> Folder:
    return Folder(
        spark, f"{get_shared_folder(spark)}/dockside-scratch-{uuid.uuid4().hex}"
    )


def _parquet_round_trip(rows: DataFrame, scratch_dir: str) -> DataFrame:
    with overriding(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        rows.write.parquet(f"{scratch_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
