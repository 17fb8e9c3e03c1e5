"""Poll each system's live feeds and the weather provider, store the documents and publish their records."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dockside.functions import rules, text
from dockside.functions.geo import spherical_centroid
from dockside.loads.point_weather import typed_points
from dockside.operators import documents, messages
from dockside.operators.documents import (
    DISCOVERY_FEED,
    INFORMATION_FEED,
    STATUS,
    WEATHER,
)
from dockside.operators.keyed import union_evolving
from dockside.operators.skew import lookup
from dockside.operators.timeline import add_row_numbers
from dockside.session import materialize, apply_required_settings
from dockside.sources import http
from dockside.sources.broker import Broker
from dockside.sources.store import Store, append
from dockside.sources.tables import POINT_COLUMNS, SCHEMAS
from dockside.streaming.runner import COMPACTION_INTERVAL, start

PAYLOADS_TABLE = "feed_payloads"

# A poll's batch_id is its cycle number followed by this many low bits. The lower half of their range numbers the
# systems, and the upper half numbers the configured weather points.
_SYSTEM_BITS = 32
_STORED_CYCLES_KEY = "poller/stored"
_PUBLISHED_CYCLES_KEY = "poller/published"

Fetcher = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LiveFetcher:
    """Fetches URLs across ``connections`` tasks, which caps the number of concurrent requests to the providers."""

    transport: http.Transport = field(default_factory=http.HttpTransport)
    connections: int = 64

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        return http.fetch(
            requests_df.repartition(self.connections, "url"), self.transport
        )


@dataclass(frozen=True)
class Poller:
    """Polls ``systems``, writes the responses to the store at ``output_dir`` and publishes records to ``broker``.

    Weather is fetched at the centroid of each system's stations, and also at ``weather_points``: any table of points
    with a ``system_id``, such as the result of ``assign_weather_zones``.
    """

    systems: DataFrame
    fetcher: Fetcher
    broker: Broker
    output_dir: str
    weather_endpoint: str = text.WEATHER_ENDPOINT
    weather_points: DataFrame | None = None

    def start(
        self, trigger_interval: str = f"{rules.CACHE_TTL_SECONDS} seconds"
    ) -> StreamingQuery:
        """Poll once per trigger interval until the returned query is stopped."""
        ticks_df = (
            self.systems.sparkSession.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return start(
            ticks_df.writeStream.foreachBatch(lambda *_: self.poll()),
            self.output_dir,
            "poller",
            trigger_interval,
        )

    def poll(self) -> None:
        """Run one polling cycle over all systems.

        Documents are committed before they are published. If the broker fails, the next cycle first retries
        the unpublished cycle, so every stored record is delivered at least once.
        """
        apply_required_settings(self.systems.sparkSession)
        store = Store(self.systems.sparkSession, self.output_dir)
        cycle = store.progress.get(_STORED_CYCLES_KEY, 0)
        if store.progress.get(_PUBLISHED_CYCLES_KEY, 0) < cycle:
            self._publish(
                store.read(PAYLOADS_TABLE).where(
                    F.col("batch_id") >= (cycle - 1) << _SYSTEM_BITS
                ),
                store,
            )
        payloads_df = self._fetch_cycle(cycle)
        store.commit(
            [append(PAYLOADS_TABLE, payloads_df)], {_STORED_CYCLES_KEY: cycle + 1}
        )
        self._publish(payloads_df, store)
        if (cycle + 1) % COMPACTION_INTERVAL == 0:
            store.gather_small_writes()

    def _fetch_cycle(self, cycle: int) -> DataFrame:
        """Fetch the discovery documents, the feeds they list, and the weather."""
        first_batch_id = cycle << _SYSTEM_BITS
        polls_df = add_row_numbers(
            self.systems.select("system_id", "discovery_url"),
            ["system_id"],
            "batch_id",
            first_batch_id,
        )
        poll_keys = ["batch_id", "system_id"]
        discovery_df = self._fetch(
            polls_df.select(
                *poll_keys,
                F.lit(DISCOVERY_FEED).alias("feed"),
                F.col("discovery_url").alias("url"),
            )
        )

        feed_urls_df = documents.discover_feeds(discovery_df).toDF(
            *poll_keys, INFORMATION_FEED.name, STATUS.name
        )
        feeds_df = self._fetch(
            feed_urls_df.unpivot(poll_keys, None, "feed", "url").where(
                F.col("url").isNotNull()
            )
        )

        lat, lon = F.col("lat"), F.col("lon")
        centroid_columns = [
            F.round(coord, 4).cast("string").alias(name)
            for coord, name in zip(spherical_centroid(lat, lon), POINT_COLUMNS)
        ]
        stations_df = documents.explode_station_records(
            feeds_df, INFORMATION_FEED
        ).where(rules.is_valid_coordinate(lat, lon))
        points_df = stations_df.groupBy(*poll_keys).agg(
            *centroid_columns, F.lit(None).cast("long").alias("poll_id")
        )
        if self.weather_points is not None:
            extra_points_df = (
                typed_points(self.weather_points)
                .select("system_id", *POINT_COLUMNS)
                .distinct()
            )
            extra_points_df = lookup(
                extra_points_df,
                polls_df.select("system_id", F.col("batch_id").alias("poll_id")),
                ["system_id"],
            )
            first_point_batch_id = first_batch_id + (1 << _SYSTEM_BITS - 1)
            points_df = points_df.unionByName(
                add_row_numbers(
                    extra_points_df,
                    ["system_id", *POINT_COLUMNS],
                    "batch_id",
                    first_point_batch_id,
                )
            )
        url = text.weather_url(*map(F.col, POINT_COLUMNS), self.weather_endpoint)
        weather_df = self._fetch(
            points_df.select("*", F.lit(WEATHER).alias("feed"), url.alias("url"))
        )

        payloads_df = union_evolving(weather_df, discovery_df.unionByName(feeds_df))
        return payloads_df.select(*StructType.fromDDL(SCHEMAS["feed_payloads"]).names)

    def _fetch(self, requests_df: DataFrame) -> DataFrame:
        return materialize(
            self.fetcher(requests_df).withColumn(
                "received_at", F.col("fetched_at") + F.col("elapsed_s")
            )
        )

    def _publish(self, payloads_df: DataFrame, store: Store) -> None:
        station_messages_df = messages.build_station_feed_messages(
            payloads_df
        ).messages.drop("station_id")
        readings_df = documents.with_weather(
            payloads_df.where(F.col("feed") == WEATHER)
        ).where("readable")
        weather_messages_df = readings_df.select(
            F.lit(messages.WEATHER_TOPIC).alias("topic"),
            "batch_id",
            F.lit(0).alias("pos"),
            messages.encode_weather_value("fetched_at").alias("value"),
        )
        self.broker.send(station_messages_df.unionByName(weather_messages_df))
        store.commit([], {_PUBLISHED_CYCLES_KEY: store.progress[_STORED_CYCLES_KEY]})
