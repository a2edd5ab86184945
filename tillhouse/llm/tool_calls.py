"""Tool-use chat formatting: link calls to results, then order, validate and serialise them.

A message has a ``conv_id``, ``turn``, ``role`` and ``text``. It may include ``tool_calls``, each
with an ``id``, a ``name`` and JSON ``arguments``. A message with the role ``tool`` is the result of
the call referenced by its ``tool_call_id``. An argument ``{"$result": id}`` declares a dependency
on another call.

Python processes one message at a time, and every cross-message operation is a join or a range
sort, so no task has to hold a whole conversation. Texts are excluded from those steps and are
shuffled only to the transcript part they belong to.
"""

from collections.abc import Iterator, Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import iter_text_chunks
from tillhouse.llm.frames import limit_arrow_batch_size
from tillhouse.llm.json_values import (
    canonical_json,
    check_schema,
    parse_json,
    references_in,
    violations,
)
from tillhouse.operators.columns import conform_to_schema, union_by_name
from tillhouse.operators.dedupe import first_per_key
from tillhouse.operators.joins import join_skewed, might_match
from tillhouse.operators.ranking import with_running_totals
from tillhouse.runtime.scratch import materialize, materialize_and_clean_up

MESSAGES_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
_EVENTS_SCHEMA = (
    "conv_id bigint, place struct<turn: bigint, message_hash: bigint, step: int>, kind string, "
    "call_id string, needs array<string>, problems array<string>, json string"
)
_CALL_KEY = ["conv_id", "call_id"]
_DETAIL_COLUMNS = ["position", "kind", "call_id", "problems", "json"]


def link_tool_calls(
    messages: DataFrame, tools: Mapping[str, Mapping], max_events: int = 1000
) -> DataFrame:
    """Return one row per event, with ``conv_id``, ``position``, ``kind``, ``call_id`` and ``json``.

    ``kind`` is message, call or result. Positions are zero-based and topologically ordered: events
    are sorted by turn, calls follow their dependencies, and a result directly follows its call
    regardless of when it was logged. Ties within a turn are broken by message content hash. A new
    ``part``, also zero-based, starts every ``max_events`` positions.

    ``tools`` maps each tool name to the JSON Schema of its arguments. Invalid events are kept and
    flagged in ``problems``: ``unknown_tool``, ``malformed_arguments`` (kept as a string),
    ``invalid_arguments: <path> <keyword>``, ``circular_reference``, ``unresolved_reference``,
    ``missing_result``, ``orphan_result``, and ``repeated_id`` for all but an id's first call and
    first result.

    Rows with a null ``conv_id`` are dropped. Null turns sort first, null arguments become an empty
    object, null call ids never match, and other nulls are preserved in the JSON. Duplicate rows are
    kept. Missing columns are treated as null, extra columns are ignored, and empty input produces
    no events.
    """
    for schema in tools.values():
        check_schema(schema)
    events = _extract_events(messages, tools)
    positioned = materialize_and_clean_up(
        events.sparkSession, lambda: _assign_positions(_link_events(events))
    )
    with_texts = _join_texts(
        positioned, events.select("conv_id", "event_id", "json"), max_events
    )
    return with_texts.select("conv_id", "part", *_DETAIL_COLUMNS)


def build_transcripts(events: DataFrame) -> DataFrame:
    """Build a canonical JSON array per conversation, with ``n_events`` and distinct ``problems``.

    Long conversations produce one row per ``part``.
    """
    ordered_json = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    return events.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_events"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("problems")))).alias(
            "problems"
        ),
        F.concat(F.lit("["), F.array_join(ordered_json, ","), F.lit("]")).alias("json"),
    )


def _extract_events(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Split messages into events, materialized so that ``event_id`` is stable across reads."""
    schema = to_arrow_schema(StructType.fromDDL(_EVENTS_SCHEMA))

    def split_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            events = [
                {
                    "conv_id": row["conv_id"],
                    "place": (row["turn"], row["hash"], step),
                    **event,
                }
                for row in chunk.to_pylist()
                for step, event in enumerate(_iter_message_events(row, tools))
            ]
            yield pa.RecordBatch.from_pylist(events, schema)

    typed = limit_arrow_batch_size(conform_to_schema(messages, MESSAGES_SCHEMA)).where(
        "conv_id IS NOT NULL"
    )
    events = typed.withColumn("hash", F.xxhash64(*typed.columns)).mapInArrow(
        split_messages, _EVENTS_SCHEMA
    )
    return materialize(events.withColumn("event_id", F.monotonically_increasing_id()))


def _iter_message_events(message: dict, tools: Mapping[str, Mapping]) -> Iterator[dict]:
    body = {"role": message["role"], "content": message["text"]}
    calls = [
        _make_call_event(call, tools) for call in message["tool_calls"] or [] if call
    ]
    if message["role"] == "tool":
        call_id = message["tool_call_id"]
        yield _make_event("result", body | {"tool_call_id": call_id}, call_id)
    elif message["text"] or not calls:
        yield _make_event("message", body)
    yield from _sort_calls_topologically(calls)


def _make_event(kind: str, body: dict, call_id: str | None = None) -> dict:
    return {
        "kind": kind,
        "call_id": call_id,
        "problems": [],
        "json": canonical_json(body),
    }


def _make_call_event(call: dict, tools: Mapping[str, Mapping]) -> dict:
    problems = [] if call["name"] in tools else ["unknown_tool"]
    try:
        arguments = parse_json(call["arguments"] or "{}")
    except ValueError:
        arguments = call["arguments"]
        problems.append("malformed_arguments")
    else:
        schema_violations = violations(arguments, tools.get(call["name"], True))
        problems += [
            f"invalid_arguments: {violation}" for violation in schema_violations
        ]
    body = {"role": "assistant", "tool_call": call | {"arguments": arguments}}
    event = _make_event("call", body, call["id"])
    return event | {"problems": problems, "needs": sorted(references_in(arguments))}


def _sort_calls_topologically(calls: list[dict]) -> Iterator[dict]:
    """Yield a message's calls by dependency layer, keeping only ``needs`` outside the message.

    Calls that are part of a cycle, or depend on one, come last.
    """
    index_by_id = {
        call["call_id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    sorter, pending = TopologicalSorter(), {}
    for index, call in enumerate(calls):
        sorter.add(
            index, *[index_by_id[dep] for dep in call["needs"] if dep in index_by_id]
        )
        pending[index] = call | {
            "needs": [dep for dep in call["needs"] if dep not in index_by_id]
        }
    with suppress(CycleError):
        sorter.prepare()
    while layer := sorted(sorter.get_ready()):
        yield from map(pending.pop, layer)
        sorter.done(*layer)
    for call in pending.values():
        yield call | {"problems": [*call["problems"], "circular_reference"]}


def _link_events(events: DataFrame) -> DataFrame:
    """Link results to calls, flag invalid links, and give each result its call's sort key."""

    def first_per_call(kind: str) -> DataFrame:
        keyed_events = events.where(
            (F.col("kind") == kind) & F.col("call_id").isNotNull()
        )
        first_events = first_per_key(keyed_events, _CALL_KEY, ["place", "event_id"])
        return first_events.select(
            *_CALL_KEY, F.struct("event_id", "place").alias(kind)
        )

    results = first_per_call("result").hint("shuffle_hash")
    links = materialize(first_per_call("call").join(results, _CALL_KEY, "left"))
    dependencies = events.select(
        "conv_id", "event_id", "place", F.explode("needs").alias("call_id")
    )
    unresolved = join_skewed(dependencies, links, _CALL_KEY, "left").where(
        "call IS NULL OR call.place > place"
    )
    unresolved = unresolved.select("event_id", F.lit(True).alias("unmet")).distinct()
    joined = join_skewed(
        events.join(unresolved, "event_id", "left"), links, _CALL_KEY, "left"
    )
    problem_conditions = {
        "unresolved_reference": "unmet",
        "missing_result": "kind = 'call' AND result IS NULL",
        "orphan_result": "kind = 'result' AND call IS NULL",
        "repeated_id": "event_id <> if(kind = 'call', call.event_id, result.event_id)",
    }
    link_problems = F.array(
        *[
            F.when(F.expr(condition), name)
            for name, condition in problem_conditions.items()
        ]
    )
    return joined.withColumns(
        {
            "problems": F.concat("problems", F.array_compact(link_problems)),
            "place": F.expr("if(kind = 'result', coalesce(call.place, place), place)"),
            "logged": F.col("place"),
        }
    ).select("conv_id", "place", "kind", "logged", "event_id", "call_id", "problems")


def _assign_positions(events: DataFrame) -> DataFrame:
    """Number all events in one range sort, then subtract each conversation's starting offset."""
    sort_columns = ["conv_id", "place", "kind", "logged", "event_id"]
    numbered = with_running_totals(events, sort_columns, number=F.lit(1)).rows
    start_offsets = numbered.groupBy("conv_id").agg(F.min("number").alias("start"))
    return join_skewed(numbered, start_offsets, "conv_id").selectExpr(
        "conv_id",
        "number - start AS position",
        "kind",
        "call_id",
        "problems",
        "event_id",
    )


def _join_texts(events: DataFrame, texts: DataFrame, max_events: int) -> DataFrame:
    """Join events to their texts, using the ``(conv_id, part)`` partitioning that transcripts need.

    Most conversations have a single part, so only texts from long ones need a ``part`` lookup.
    """
    events = events.withColumn("part", F.floor(F.col("position") / max_events))
    may_be_multipart = might_match(
        events.where(F.col("position") == max_events).select("conv_id")
    )
    part_lookup = events.where("part > 0").select("event_id", "part")
    texts_with_part = texts.where(may_be_multipart).join(
        part_lookup, "event_id", "left"
    )
    combined = union_by_name(
        events, texts.where(~may_be_multipart), texts_with_part
    ).fillna({"part": 0})
    by_event = combined.repartition("conv_id", "part").groupBy(
        "conv_id", "part", "event_id"
    )
    return by_event.agg(
        *[F.first(name, ignorenulls=True).alias(name) for name in _DETAIL_COLUMNS]
    )
