"""Streams that emit selected rows exactly once. Their input must be in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockside.functions import rules
from dockside.functions.clock import utc_day
from dockside.functions.measures import station_state
from dockside.loads.increments import read_overlapping_rows
from dockside.loads.state import KeyedState
from dockside.operators.cleaning import has_fresh_report, valid_status
from dockside.operators.keyed import first_per_key, union_evolving
from dockside.operators.skew import HotKeys, measure
from dockside.operators.throttle import throttle
from dockside.operators.timeline import Timeline, lead, lag
from dockside.sources.store import TableChange, Store, append
from dockside.sources.tables import ARRIVAL_ORDER, POINT_COLUMNS, STATUS_COLUMNS
from dockside.streaming.runner import start_load_stream

ACCEPTED_CALLS_TABLE = "taken_calls"
REPORTS_TABLE = "reports"
ALERTS_TABLE = "alerts"

_LAST_ACCEPTED_TABLE = "last_taken"
_STATION_STATES_TABLE = "station_states"


def start_throttle(
    calls: DataFrame,
    output_dir: str,
    every: str | None = None,
    lifetime: float = rules.CACHE_TTL_SECONDS,
) -> StreamingQuery:
    """Throttle calls to one per ``lifetime`` seconds for each requested point.

    Points are keyed by their coordinate strings. The state holds the last accepted call time per point.
    """

    def load_batch(delivered: DataFrame, store: Store) -> list[TableChange]:
        # State rows have a null call_id, so they sort first. A call that is not the latest so far cannot be accepted.
        state = KeyedState(store, _LAST_ACCEPTED_TABLE, POINT_COLUMNS, delivered)
        state_df = state.read_like(delivered.drop("call_id"))
        timeline = Timeline.of(
            union_evolving(delivered, state_df), POINT_COLUMNS, ["call_id"]
        ).advancing("called_at")
        hot_keys = None if timeline.sliced is not None else HotKeys(POINT_COLUMNS)
        accepted = measure(
            throttle(
                timeline.rows.select(*delivered.columns),
                POINT_COLUMNS,
                ["called_at"],
                lifetime,
                hot_keys,
            )
        )
        return [
            append(
                ACCEPTED_CALLS_TABLE, accepted.rows.where(F.col("call_id").isNotNull())
            ),
            state.replace(
                accepted.rows.groupBy(*POINT_COLUMNS).agg(
                    F.max("called_at").alias("called_at")
                ),
                accepted.count,
            ),
        ]

    calls_with_point_df = calls.where(rules.point_format_rules()["missing"]).select(
        "call_id", *POINT_COLUMNS, "called_at"
    )
    return start_load_stream(
        calls_with_point_df, load_batch, output_dir, ACCEPTED_CALLS_TABLE, every
    )


def start_report_dedup(
    status_log: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate on (``station_id``, ``last_reported``), keeping the first row. The output doubles as the state."""
    fresh_reports_df = (
        valid_status(status_log)
        .where(has_fresh_report())
        .select(*STATUS_COLUMNS, *ARRIVAL_ORDER)
    )
    return start_load_stream(
        fresh_reports_df, _load_reports, output_dir, REPORTS_TABLE, every
    )


def start_alerts(
    status_log: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Emit an alert whenever a station's state changes, ignoring late readings. Stores one state row per station."""
    states_df = valid_status(status_log).select(
        *ARRIVAL_ORDER, "station_id", "fetched_at", station_state().alias("state")
    )
    return start_load_stream(states_df, _load_states, output_dir, ALERTS_TABLE, every)


def _load_reports(delivered: DataFrame, store: Store) -> list[TableChange]:
    dedup_keys = ["station_id", "last_reported"]
    day = utc_day("last_reported")
    dated_df = delivered.withColumn("day", day)
    existing_df = read_overlapping_rows(
        dated_df, "last_reported", store, REPORTS_TABLE, dated_df
    )
    new_reports_df = first_per_key(delivered, dedup_keys, ARRIVAL_ORDER).join(
        existing_df.select(*dedup_keys), dedup_keys, "left_anti"
    )
    return [
        append(
            REPORTS_TABLE,
            new_reports_df.select(*delivered.columns).withColumn("day", day),
            by_day=True,
        )
    ]


def _load_states(delivered: DataFrame, store: Store) -> list[TableChange]:
    # State rows have null arrival-order columns, so they sort first.
    state = KeyedState(store, _STATION_STATES_TABLE, ["station_id"], delivered)
    state_df = state.read_like(delivered.drop(*ARRIVAL_ORDER))
    timeline = Timeline.of(
        union_evolving(delivered, state_df), ["station_id"], ARRIVAL_ORDER
    )
    transitions_df = (
        timeline.advancing("fetched_at")
        .add(previous_state=lag("state"), next_state=lead("state"))
        .rows
    )
    transitions_df = transitions_df.fillna("ok", ["previous_state"])
    is_alert = F.col("batch_id").isNotNull() & (
        F.col("state") != F.col("previous_state")
    )
    is_current = F.col("next_state").isNull()
    alerts_and_current = measure(transitions_df.where(is_alert | is_current))
    alerts_df = alerts_and_current.rows.where(is_alert).select(
        *ARRIVAL_ORDER, "station_id", "fetched_at", "previous_state", "state"
    )
    current_df = alerts_and_current.rows.where(is_current).select(*state_df.columns)
    return [
        append(ALERTS_TABLE, alerts_df),
        state.replace(current_df, alerts_and_current.count),
    ]
