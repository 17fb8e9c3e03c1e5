"""Convert chat logs with tool calls into ordered, validated, canonical JSON, using only built-in functions.

A log has the columns ``conv_id``, ``turn`` (an integer), ``role`` and ``text``. Two roles have JSON payloads::

    tool_call   {"id": "a", "name": "search", "arguments": {"query": "..."}}
    tool        {"id": "a", "content": ...}

In a call's arguments, ``{"$ref": "a"}`` refers to the result of call ``a``. Concurrent tools log out of order: a result
may be logged before its call, and a call before one that it depends on.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockside.functions import evaluate_once
from dockside.llm.json_schema import parse_canonical, schema_violations
from dockside.session import materialize_as_parquet

CALL, RESULT = "tool_call", "tool"

_REFERENCE_PATTERN = r'\{"\$ref":("(?:[^"\\]++|\\.)*+"|-?\d+)\}'
_CALL_KEY = ["chat", "call_id"]
_MAX_TURN = (1 << 63) - 1
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def link_tool_calls(
    log_df: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Match tool calls to their results, validate them, and return one row per message.

    The columns are ``conv_id``, zero-based ``position``, ``turn``, ``role``, ``errors`` and the canonical ``message``.
    ``tool_schemas`` maps each tool name to the JSON Schema of its arguments; a reference satisfies any schema. Messages
    are ordered by turn, except that a result immediately follows its call, and a call comes after all the calls it
    references. Invalid messages are kept and flagged in ``errors``:

    ``malformed``           not a JSON object with a string or integer id; written as plain text
    ``unknown_tool``        the name is not in ``tool_schemas``
    ``invalid_arguments``   followed by the path and the violated schema keyword
    ``duplicate_id``        an earlier call in the conversation has the same id, and is matched to the result
    ``missing_result``      no result has the call's id
    ``unmatched_result``    no call has the result's id, or the call was already matched to an earlier result
    ``unknown_reference``   the call references an id that no call has
    ``cyclic_reference``    one of the call's references closes a cycle, so it was left unsatisfied

    Duplicate rows are dropped, ties on ``turn`` are broken by a content hash, and null turns sort last. Rows with a
    null ``conv_id`` form one conversation. A null role or text is written as JSON null, and other columns are ignored.

    Every join key identifies a single call or message, and positions come from a range-partitioned sort, so even a very
    large conversation is distributed across tasks. Ordering takes one iteration per edge in the longest dependency
    chain of out-of-order calls.
    """
    messages_df = materialize_as_parquet(_parse_messages(log_df, tool_schemas))
    calls_df, results_df = (
        _first_per_call_id(messages_df, role) for role in (CALL, RESULT)
    )
    result_keys_df = results_df.select(*_CALL_KEY, F.col("place").alias("result_place"))
    linked_df = materialize_as_parquet(
        calls_df.join(result_keys_df.hint("shuffle_hash"), _CALL_KEY, "left")
    )
    call_and_result_rows = F.inline(
        F.array(
            F.struct("place", F.lit(False).alias("follows"), "link_errors"),
            F.struct(
                F.col("result_place").alias("place"),
                F.lit(True).alias("follows"),
                _true_condition_names().alias("link_errors"),
            ),
        )
    )
    links_df = (
        _order_by_dependencies(linked_df)
        .select("chat", "slot", F.col("name").alias("called"), call_and_result_rows)
        .dropna(subset="place")
    )
    # Sort only the keys. The message bodies are shuffled once more, to join them with their positions.
    keys_df = messages_df.select("chat", "place").join(
        links_df.hint("shuffle_hash"), ["chat", "place"], "left"
    )
    positions_df = _assign_positions(
        keys_df.withColumn("slot", F.coalesce("slot", _default_sort_key()))
    )
    is_call, is_result = (
        F.col("call_id").isNotNull() & (F.col("role") == role)
        for role in (CALL, RESULT)
    )
    body = F.parse_json("body")
    call_id = F.parse_json("call_id").alias("id")
    message = (
        F.when(
            is_call, _to_json_object(body.alias("arguments"), call_id, "name", "role")
        )
        .when(
            is_result,
            _to_json_object(
                body.alias("content"), call_id, F.col("called").alias("name"), "role"
            ),
        )
        .otherwise(_to_json_object(F.col("body").alias("content"), "role"))
    )
    link_errors = F.coalesce(
        "link_errors",
        _true_condition_names(duplicate_id=is_call, unmatched_result=is_result),
    )
    return messages_df.join(
        positions_df.hint("shuffle_hash"), ["chat", "place"]
    ).select(
        "conv_id",
        "position",
        "turn",
        "role",
        F.concat("errors", link_errors).alias("errors"),
        message.alias("message"),
    )


def build_transcripts(
    messages_df: DataFrame, messages_per_part: int = 1_000
) -> DataFrame:
    """Aggregate linked messages into ``chat`` (``{"messages":[...]}``), ``n_messages``, ``n_calls`` and ``errors``.

    Long conversations are split across multiple rows, numbered by a zero-based ``part``.
    """
    sorted_messages = F.sort_array(F.collect_list(F.struct("position", "message")))[
        "message"
    ]
    return messages_df.groupBy(
        "conv_id", F.floor(F.col("position") / messages_per_part).alias("part")
    ).agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("role") == CALL).alias("n_calls"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("errors")))).alias(
            "errors"
        ),
        F.concat(
            F.lit('{"messages":['), F.array_join(sorted_messages, ","), F.lit("]}")
        ).alias("chat"),
    )


def _parse_messages(
    log_df: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Deduplicate, parse and validate messages. ``call_id`` is a JSON string, as is ``body`` when there is an id."""
    role, text = (F.col(column).cast("string") for column in ("role", "text"))
    df = log_df.select("conv_id", F.col("turn").cast("long"), role, text).distinct()
    df = df.withColumn(
        "json", evaluate_once(F.when(role.isin(CALL, RESULT), parse_canonical(text)))
    )

    def get_field(name: str, data_type: str = "variant") -> Column:
        return F.try_variant_get("json", f"$.{name}", data_type)

    # Many providers log the arguments as a JSON-encoded string.
    decoded_arguments = F.when(
        F.to_json(get_field("arguments")).startswith('"'),
        parse_canonical(get_field("arguments", "string")),
    )
    arguments = F.when(
        role == CALL,
        F.coalesce(
            decoded_arguments, get_field("arguments"), F.parse_json(F.lit("{}"))
        ),
    )
    call_id = F.nullif(
        F.regexp_extract(F.to_json(get_field("id")), r'(?s)^(".*|-?\d+)$', 1), F.lit("")
    )
    df = df.withColumn("arguments", evaluate_once(arguments)).withColumn(
        "call_id", evaluate_once(call_id)
    )
    df = df.withColumn("name", F.when(role == CALL, get_field("name", "string")))

    checks = F.when(
        F.col("call_id").isNull(),
        _true_condition_names(malformed=role.isin(CALL, RESULT)),
    ).when(role == RESULT, _true_condition_names())
    for name, schema in tool_schemas.items():
        violations = schema_violations(
            F.col("arguments"),
            schema,
            lambda value: value.rlike(f"^{_REFERENCE_PATTERN}$"),
        )
        errors = F.transform(
            violations,
            lambda violation: F.concat(F.lit("invalid_arguments "), violation),
        )
        checks = checks.when(F.col("name") == name, errors)
    content = F.coalesce(
        F.to_json(F.coalesce("arguments", get_field("content"))), F.lit("null")
    )
    log_order_key = F.struct(
        F.coalesce("turn", F.lit(_MAX_TURN)).alias("turn"),
        F.xxhash64(F.isnull("turn"), role.isNull(), role, text).alias("tie"),
    )
    return df.select(
        "conv_id",
        "turn",
        "role",
        "call_id",
        "name",
        F.struct("conv_id").alias("chat"),
        log_order_key.alias("place"),
        F.when(F.col("call_id").isNull(), text).otherwise(content).alias("body"),
        checks.otherwise(F.array(F.lit("unknown_tool"))).alias("errors"),
    )


def _first_per_call_id(messages_df: DataFrame, role: str) -> DataFrame:
    referenced_ids = F.array_distinct(
        F.regexp_extract_all("body", F.lit(_REFERENCE_PATTERN))
    ).alias("uses")
    first_message = F.min(
        F.struct("place", *(["name", referenced_ids] if role == CALL else []))
    ).alias("first")
    filtered_df = messages_df.where(
        F.col("call_id").isNotNull() & (F.col("role") == role)
    )
    return (
        filtered_df.groupBy(*_CALL_KEY).agg(first_message).select(*_CALL_KEY, "first.*")
    )


def _default_sort_key() -> Column:
    """Return the sort key of an unmoved message. Keys sort by anchor ``place``, dependency depth and own ``place``."""
    return _make_sort_key(F.col("place"), F.lit(0))


def _make_sort_key(anchor: Column, depth: Column) -> Column:
    return F.struct(anchor.alias("anchor"), depth.alias("depth"), "place")


def _order_by_dependencies(calls_df: DataFrame) -> DataFrame:
    """Add ``link_errors`` and a topological sort key, ``slot``, that orders each call after its dependencies."""
    edges_df = calls_df.select(*_CALL_KEY, "place", F.explode("uses").alias("used"))
    targets_df = calls_df.select(
        "chat", F.col("call_id").alias("used"), _default_sort_key().alias("used_slot")
    )
    references_df = materialize_as_parquet(
        edges_df.join(targets_df.hint("shuffle_hash"), ["chat", "used"], "left")
    )
    events_df = references_df.where("used_slot IS NULL").select(
        *_CALL_KEY, F.lit(True).alias("unknown")
    )
    # Each iteration moves the calls that sort before one of their dependencies. Each update records the path of calls
    # that caused it in `trail`; reaching a call that is already on that path indicates a cycle.
    frontier_df = references_df.withColumn("trail", F.array("used"))
    while True:
        new_sort_key = _make_sort_key(
            F.col("used_slot.anchor"), F.col("used_slot.depth") + 1
        )
        is_cyclic = F.array_contains("trail", F.col("call_id"))
        max_update = F.max(
            F.when(~is_cyclic, F.struct(new_sort_key.alias("slot"), "trail"))
        ).alias("move")
        out_of_order_df = frontier_df.where(F.col("used_slot.anchor") >= F.col("place"))
        updates_df = out_of_order_df.groupBy(*_CALL_KEY).agg(
            max_update, F.max(is_cyclic).alias("cyclic")
        )
        updates_df = materialize_as_parquet(
            updates_df.select(*_CALL_KEY, "move.*", "cyclic")
        )
        events_df = events_df.unionByName(
            updates_df.drop("trail"), allowMissingColumns=True
        )
        moved_df = updates_df.where("slot IS NOT NULL")
        if moved_df.isEmpty():
            break
        moved_df = moved_df.select(
            "chat", "call_id", "slot", F.array_append("trail", F.col("call_id"))
        )
        moved_df = moved_df.toDF("chat", "used", "used_slot", "trail")
        frontier_df = references_df.drop("used_slot").join(
            moved_df.hint("shuffle_hash"), ["chat", "used"]
        )
    final_state_df = events_df.groupBy(*_CALL_KEY).agg(
        *(F.max(name).alias(name) for name in ("slot", "cyclic", "unknown"))
    )
    link_errors = _true_condition_names(
        missing_result=F.isnull("result_place"),
        unknown_reference=F.col("unknown"),
        cyclic_reference=F.col("cyclic"),
    )
    joined_df = calls_df.join(final_state_df.hint("shuffle_hash"), _CALL_KEY, "left")
    return joined_df.withColumns(
        {"slot": F.coalesce("slot", _default_sort_key()), "link_errors": link_errors}
    )


def _assign_positions(messages_df: DataFrame) -> DataFrame:
    """Number each conversation's rows with a range sort, offsetting each partition by the rows in earlier ones."""
    id_columns = {
        "stretch": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize_as_parquet(
        materialize_as_parquet(messages_df)
        .orderBy("chat", "slot", "follows")
        .withColumns(id_columns)
    )
    partition_stats_df = sorted_df.groupBy("chat", "stretch").agg(
        F.count("*").alias("rows"), F.min("serial").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("chat").orderBy("stretch")
    ) - F.col("rows")
    offsets_df = partition_stats_df.select(
        "chat", "stretch", (preceding_rows - F.col("first")).alias("shift")
    )
    joined_df = sorted_df.join(offsets_df.hint("shuffle_hash"), ["chat", "stretch"])
    return joined_df.withColumn("position", F.col("serial") + F.col("shift"))


def _true_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items())).cast(
            "array<string>"
        )
    )


def _to_json_object(*fields: Column | str) -> Column:
    return F.to_json(F.struct(*fields), _KEEP_NULLS_OPTIONS)
