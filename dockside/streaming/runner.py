"""Write streams to a store with exactly-once semantics, and replay stored logs through a stream.

After an outage, feeds can send rows that are days late. None may be dropped, so a watermark cannot bound the
state of these streams. State is kept in the store instead, partitioned by day or by key hash. Each micro-batch
reads only the partitions it affects, is processed with regular skew-resistant batch operators, and commits its
output, state and micro-batch ID atomically.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dockside.loads.increments import split_by_arrival
from dockside.operators.skew import lookup
from dockside.session import resolve_output_folder, run_concurrently
from dockside.sources.folder import Folder
from dockside.sources.store import TableChange, Store
from dockside.sources.tables import LOG_KEYS, read_table, read_table_stream

BatchLoader = Callable[[DataFrame, Store], list[TableChange]]

COMPACTION_INTERVAL = 32


def start(
    writer: DataStreamWriter, output_dir: str, name: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a writer from its checkpoint. Without a ``trigger_interval``, it processes the available data and stops."""
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        writer.option("checkpointLocation", f"{output_dir}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def start_load_stream(
    stream_df: DataFrame,
    load_batch: BatchLoader,
    output_dir: str,
    name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a stream that applies ``load_batch`` to each micro-batch and commits to the store at ``output_dir``."""
    return start(
        stream_df.writeStream.foreachBatch(
            make_idempotent_writer(load_batch, output_dir)
        ),
        output_dir,
        name,
        trigger_interval,
    )


def make_idempotent_writer(
    load_batch: BatchLoader, output_dir: str
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that skips already committed micro-batches when Spark replays them."""

    def write_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Spark disables adaptive query execution for streams, but inside foreachBatch this is a regular batch job.
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        # Micro-batch IDs and the query ID are both scoped to the checkpoint, so track progress by query ID.
        query_id = str(spark.sparkContext.getLocalProperty("sql.streaming.queryId"))
        store = Store(spark, output_dir)
        if micro_batch_id > store.progress.get(query_id, -1):
            store.commit(load_batch(batch_df, store), {query_id: micro_batch_id})
            if (micro_batch_id + 1) % COMPACTION_INTERVAL == 0:
                store.gather_small_writes()

    return write_batch


def backfill(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    output_dir: str | None,
    start_query: Callable[..., StreamingQuery],
    num_batches: int = 3,
) -> Store:
    """Replay stored logs, unchanged and in arrival order, through a stream that stops after each micro-batch.

    ``start_query`` takes one stream per table and ``output_dir``. Afterwards the stream can continue from live files
    that land in ``<output_dir>/inbox/<table>``. A rerun resumes by replaying only the rows that have not landed yet.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    folder = Folder(spark, output_dir)
    run_id = uuid.uuid4().hex
    batches = {}
    for table in tables:
        log_df = read_table(spark, data_dir, table)
        if folder.exists(f"inbox/{table}"):
            landed_df = spark.read.schema(log_df.schema).parquet(
                f"{output_dir}/inbox/{table}", recursiveFileLookup=True
            )
            log_df = lookup(
                log_df,
                landed_df.select(*LOG_KEYS[table]).distinct(),
                LOG_KEYS[table],
                "left_anti",
            )
            if log_df.isEmpty():
                continue
        batch_dfs = split_by_arrival(log_df, LOG_KEYS[table][0], num_batches)
        batches |= {
            f"{table}/{run_id}-{batch_index}": batch_df
            for batch_index, batch_df in enumerate(batch_dfs)
        }
    run_concurrently(
        spark,
        lambda name: batches[name].write.parquet(f"{output_dir}/_staged/{name}"),
        batches,
    )
    for batch_index in range(num_batches if batches else 1):
        for name in batches.keys() & {
            f"{table}/{run_id}-{batch_index}" for table in tables
        }:
            folder.move(f"_staged/{name}", f"inbox/{name}")
        streams = [
            read_table_stream(spark, f"{output_dir}/inbox/{table}", table)
            for table in tables
        ]
        start_query(*streams, output_dir=output_dir).awaitTermination()
    return Store(spark, output_dir)
