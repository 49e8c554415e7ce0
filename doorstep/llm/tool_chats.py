"""Convert logged conversations with tool calls into canonical JSON for training.

Every message has ``conv_id``, ``turn``, ``role`` and ``text``. A message with a non-null ``tool``
is a call, and also has ``call_id``, ``arguments`` (JSON text) and ``depends_on`` (call ids).
Any other message with the role ``tool`` is the result of the call with the same ``call_id``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    isnotnull,
    isnull,
    lit,
    nullif,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    when,
    xxhash64,
    zeroifnull,
)

from doorstep.functions.payloads import json_object
from doorstep.llm.frames import coalesce_to_empty
from doorstep.llm.json_schema import find_violations
from doorstep.operators.timeline import Timeline, row_number
from doorstep.scratch import materialize, materialize_steps

_TOOL_COLUMNS = {
    "call_id": "string",
    "tool": "string",
    "arguments": "string",
    "depends_on": "array<string>",
}
_MESSAGE_ORDER = ["turn", "level", "is_result", "call_id", "fingerprint"]
# Sort order within a turn: plain messages, calls by dependency level, then unorderable messages.
_BEFORE_CALLS, _UNORDERED = -1, 2**31 - 1


def format_tool_chats(
    messages: DataFrame, tools: Mapping[str, Mapping], part_messages: int = 1024
) -> DataFrame:
    """Format conversations as JSON, with one row per ``conv_id`` and ``part``.

    Each row also has ``n_messages``, ``n_calls``, ``problems`` and ``json``. ``json`` holds the
    ordered messages from ``link_tool_calls``, with sorted keys and no whitespace, and ``problems``
    lists their distinct problems. Conversations longer than ``part_messages`` are split into parts,
    numbered from 0, so no task has to hold all of a long conversation.
    """
    linked = link_tool_calls(messages, tools)
    part = floor(col("position") / part_messages).alias("part")
    ordered_json = sort_array(collect_list(struct("position", "json")))["json"]
    return linked.groupBy("conv_id", part).agg(
        count("*").alias("n_messages"),
        count_if("is_call").alias("n_calls"),
        sort_array(array_distinct(flatten(collect_set("problems")))).alias("problems"),
        concat(lit('{"messages":['), array_join(ordered_json, ","), lit("]}")).alias(
            "json"
        ),
    )


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Match tool calls to their results, then validate and order the messages.

    Returns one row per message: ``conv_id``, zero-based ``position``, ``is_call``, ``problems`` and
    ``json``. ``tools`` maps each tool name to the JSON Schema of its arguments.

    Messages are ordered by turn, and a result takes the turn of its call. Within a turn, calls are
    ordered by dependency level, each level followed by its results, so that a call comes after the
    results it depends on.

    Invalid messages are flagged, never dropped. A call's possible problems are ``unknown_tool``,
    ``malformed_arguments``, schema violations, ``missing_result``, ``duplicate_call_id``,
    ``unknown_dependency``, ``later_dependency`` and ``cyclic_dependency``, which also flags calls
    downstream of a cycle. A result's are ``orphan_result`` and ``duplicate_result``.

    Duplicate rows are removed. Ties are broken by call id, then by content hash. Null turns sort
    first, null conversation ids form one conversation, and a null call id matches nothing. Null
    text becomes empty, a null role is omitted, and null arguments become ``{}``. Text is never
    truncated. Missing tool columns are treated as null, and other columns are ignored.
    """
    annotated = materialize_steps(
        messages.sparkSession, lambda: _annotate_messages(messages, tools)
    )
    numbered = Timeline(annotated, ["conv_id"], _MESSAGE_ORDER).scan(
        annotated, number=row_number()
    )
    position = (col("number") - 1).alias("position")
    return numbered.select("conv_id", position, "is_call", "problems", "json")


def _annotate_messages(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    deduplicated = materialize(_deduplicate_messages(messages))
    is_tool_message = col("is_call") | col("is_result")
    has_call_id = is_tool_message & isnotnull("call_id")
    links = materialize(_build_call_links(deduplicated.filter(has_call_id))).hint(
        "shuffle_hash"
    )
    linked = deduplicated.filter(has_call_id).join(links, "call")
    level = coalesce(
        "level", when(col("is_call") & isnull("call_id"), 0), lit(_UNORDERED)
    )
    return (
        linked.unionByName(deduplicated.filter(~has_call_id), allowMissingColumns=True)
        .select(
            "conv_id",
            when(col("is_result") & (col("n_calls") > 0), col("call_turn"))
            .otherwise(col("turn"))
            .alias("turn"),
            when(is_tool_message, level).otherwise(_BEFORE_CALLS).alias("level"),
            "is_call",
            "is_result",
            "call_id",
            _find_message_problems(tools).alias("problems"),
            _canonical_json().alias("json"),
        )
        .withColumn("fingerprint", xxhash64("json"))
    )


def _call_key(id_column: str) -> Column:
    """Build a call's join key. The struct makes null conversation ids compare equal."""
    return struct("conv_id", col(id_column).alias("id"))


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    input_columns = {name.lower() for name in messages.columns}
    tool_columns = [
        (col(name) if name in input_columns else lit(None)).cast(data_type).alias(name)
        for name, data_type in _TOOL_COLUMNS.items()
    ]
    turn = coalesce(col("turn").cast("long"), lit(-(2**63))).alias("turn")
    arguments = coalesce("arguments", lit("{}"))
    derived_columns = {
        "call": _call_key("call_id"),
        "is_call": isnotnull("tool"),
        "is_result": isnull("tool") & col("role").eqNullSafe("tool"),
        "parsed": when(
            isnotnull("tool") & isnotnull(json_object(arguments)),
            try_parse_json(arguments),
        ),
    }
    normalized = messages.select(
        "conv_id", turn, "role", coalesce_to_empty("text").alias("text"), *tool_columns
    )
    return normalized.distinct().withColumns(derived_columns)


def _build_call_links(messages: DataFrame) -> DataFrame:
    """Return one row per call id, aggregating before the join so duplicate ids cannot fan out."""
    calls = messages.filter("is_call")
    call_summary = materialize(
        calls.groupBy("call").agg(
            count("*").alias("n_calls"),
            F.min("turn").alias("call_turn"),
            F.min(struct("turn", "tool"))["tool"].alias("called_tool"),
        )
    )
    result_counts = (
        messages.filter("is_result").groupBy("call").agg(count("*").alias("n_results"))
    )

    turn_lookup = call_summary.select(
        col("call").alias("needed"), col("call_turn").alias("needed_turn")
    )
    dependencies = materialize(
        calls.select(
            "conv_id", "call", "turn", explode("depends_on").alias("needed_id")
        )
        .select("call", "turn", _call_key("needed_id").alias("needed"))
        .join(turn_lookup, "needed", "left")
    )
    dependency_errors = dependencies.groupBy("call").agg(
        bool_or(isnull("needed_turn")).alias("needs_unknown"),
        bool_or(col("needed_turn") > col("turn")).alias("needs_later"),
    )
    # Ordering by turn already satisfies dependencies on earlier turns.
    levels = _compute_dependency_levels(
        dependencies.filter(col("needed_turn") == col("turn")).select("call", "needed")
    )
    return (
        call_summary.join(result_counts.hint("shuffle_hash"), "call", "full")
        .join(dependency_errors, "call", "left")
        .join(levels, "call", "left")
        .withColumn("level", when(col("n_calls") > 0, zeroifnull("level")))
    )


def _compute_dependency_levels(edges: DataFrame) -> DataFrame:
    """Compute each dependent call's ``level``: the length of its longest dependency chain.

    Runs Kahn's algorithm on the (``call``, ``needed``) edges of all conversations at once. Each
    iteration removes edges to calls with no unresolved dependencies. Any edges left at the end are
    in a cycle or downstream of one.
    """
    edges = materialize(edges)
    level_dfs = []
    previous_count = None
    edge_count = edges.count()
    while edge_count not in (0, previous_count):
        level_dfs.append(edges.select("call", lit(len(level_dfs) + 1).alias("level")))
        unresolved_calls = edges.select(col("call").alias("needed"))
        edges = materialize(edges.join(unresolved_calls, "needed", "left_semi"))
        previous_count = edge_count
        edge_count = edges.count()
    level_dfs.append(edges.select("call", lit(_UNORDERED).alias("level")))
    return (
        reduce(DataFrame.union, level_dfs)
        .groupBy("call")
        .agg(F.max("level").alias("level"))
    )


def _find_message_problems(tools: Mapping[str, Mapping]) -> Column:
    def flag_problems(**conditions: Column) -> Column:
        return array_compact(
            array(*[when(condition, name) for name, condition in conditions.items()])
        )

    argument_problems = when(isnull("parsed"), array(lit("malformed_arguments")))
    for name, schema in tools.items():
        argument_problems = argument_problems.when(
            col("tool") == name, find_violations(col("parsed"), schema)
        )
    call_problems = flag_problems(
        unknown_tool=~col("tool").isin(list(tools)),
        missing_result=isnull("n_results"),
        duplicate_call_id=col("n_calls") > 1,
        unknown_dependency=col("needs_unknown"),
        later_dependency=col("needs_later"),
        cyclic_dependency=col("level") == _UNORDERED,
    )
    result_problems = flag_problems(
        orphan_result=isnull("n_calls"), duplicate_result=col("n_results") > 1
    )
    return (
        when(
            col("is_call"), concat(call_problems, argument_problems.otherwise(array()))
        )
        .when(col("is_result"), result_problems)
        .otherwise(array())
    )


def _canonical_json() -> Column:
    """Serialize a message as JSON. Fields are listed alphabetically; VARIANT sorts its own keys."""
    call = struct(
        coalesce("parsed", col("arguments").cast("variant")).alias("arguments"),
        nullif(sort_array(array_distinct("depends_on")), array()).alias("depends_on"),
        col("call_id").alias("id"),
        col("tool").alias("name"),
    )
    message = struct(
        col("text").alias("content"),
        when(col("is_result"), col("called_tool")).alias("name"),
        col("role").alias("role"),
        when(col("is_call"), call).alias("tool_call"),
        when(col("is_result"), col("call_id")).alias("tool_call_id"),
    )
    return to_json(message, {"ignoreNullFields": "true"})
