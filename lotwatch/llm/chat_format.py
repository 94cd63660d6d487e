"""Chat transcripts with tool calls, as ordered messages in canonical JSON.

Calls and results arrive as tables of their own. They are joined by identifier,
calls are ordered so that each follows those whose results it needs, and their
arguments are checked against the tools' schemas.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.llm.staging import materialize

KEY = ["conv_id", "call_id"]
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}
#: Levels of lists and objects in a call's arguments; deeper ones are kept as text.
MOST_LEVELS = 100


def canonical(value: object) -> str:
    """JSON with sorted keys, no spare white space and plain Unicode.

    Half of a surrogate pair has no place in plain text; such values are escaped.
    """
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return text if text.isascii() or not any("\ud800" <= c <= "\udfff" for c in text) else json.dumps(value, sort_keys=True, separators=(",", ":"))


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not a JSON number")


def _too_deep(value: object) -> bool:
    """Whether lists and objects are nested more than MOST_LEVELS deep."""
    level = [value]
    for _ in range(MOST_LEVELS + 1):
        level = [x for v in level if isinstance(v, (dict, list)) for x in (v.values() if isinstance(v, dict) else v)]
    return bool(level)


def parse_arguments(arguments: str | None) -> tuple[object, str | None]:
    """The value that JSON text stands for, or the text itself and what is wrong with it."""
    try:
        given = json.loads(arguments or "", parse_constant=_no_number)
    except ValueError:
        return arguments, "arguments are not JSON"
    except RecursionError:
        return arguments, "arguments are nested too deeply"
    return (arguments, "arguments are nested too deeply") if _too_deep(given) else (given, None)


def _fits(value: object, kind: str) -> bool:
    return isinstance(value, TYPES.get(kind, object)) and not (isinstance(value, bool) and kind in ("integer", "number"))


def violation(value: object, schema: Mapping, name: str = "arguments") -> str | None:
    """The first way in which a value breaks its schema, or None.

    Checks ``type`` (a name or several), ``enum``, ``required``, ``properties``
    and ``items``, at every level. Where an object's properties are listed, no
    others may occur.
    """
    kinds = schema.get("type") or []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_fits(value, kind) for kind in kinds):
        return f"{name} is not of type {' or '.join(kinds)}"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        return f"{name} is not one of the allowed values"
    inner: list[tuple[object, Mapping, str]] = []
    if isinstance(value, dict):
        for key in schema.get("required", ()):
            if key not in value:
                return f"missing {key}"
        if "properties" in schema:
            for key in sorted(value):
                if key not in schema["properties"]:
                    return f"unexpected {key}"
                inner.append((value[key], schema["properties"][key], key))
    elif isinstance(value, list) and "items" in schema:
        inner = [(item, schema["items"], f"{name}[{i}]") for i, item in enumerate(value)]
    return next((wrong for part in inner if (wrong := violation(*part))), None)


def argument_error(arguments: str | None, schema: Mapping | None) -> str | None:
    """The first way in which JSON arguments break a tool's object schema, or None."""
    if schema is None:
        return "unknown tool"
    given, wrong = parse_arguments(arguments)
    if wrong is None and not isinstance(given, dict):
        return "arguments are not an object"
    return wrong or violation(given, schema)


def call_order(calls: DataFrame) -> DataFrame:
    """A ``level`` for each call id: 0 without needs, else one above the calls it needs.

    ``needs`` lists call ids of the same conversation; unknown ids and the
    call's own are ignored. Calls without ids are left out; those that need each
    other in a circle, and those behind them, get no level. One round of joins
    per level.
    """
    nodes = materialize(calls.select(*KEY).dropna().distinct(), "calls")
    needs = calls.select(*KEY, F.explode("needs").alias("needed")).where("needed <> call_id").distinct()
    open_needs = materialize(needs.join(nodes.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"], "left_semi"), "call_needs")
    done, level = None, 0
    while not nodes.isEmpty():
        ready = materialize(nodes.join(open_needs, KEY, "left_anti").withColumn("level", F.lit(level)), "ready_calls")
        if ready.isEmpty():
            break
        done = ready if done is None else done.union(ready)
        nodes = materialize(nodes.join(ready, KEY, "left_anti"), "calls")
        met = ready.select("conv_id", F.col("call_id").alias("needed"))
        open_needs = materialize(open_needs.join(met, ["conv_id", "needed"], "left_anti"), "call_needs")
        level += 1
    return done if done is not None else nodes.withColumn("level", F.lit(0))


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One JSON message per turn, tool call and tool result.

    ``messages``: conv_id, turn, role, text. ``calls``: conv_id, turn, call_id,
    tool, arguments (JSON text) and needs (array of call ids). ``results``:
    conv_id, call_id, content. ``schemas`` gives each tool's object schema.

    Returns ``conv_id``, ``turn``, ``level``, ``part``, ``call_id``,
    ``message`` and ``error``; the first four order a chat: a turn's text (part
    0), then by level its calls (1), each level's results (2) after them. Every
    input row gives one message. ``error`` says what is wrong with it: arguments
    that break the schema, a call without result, a circle of needs, an id
    used by several calls, or a result without call, which has no turn. A
    missing id links with nothing.
    """
    counts = calls.groupBy(*KEY).agg(F.count("*").alias("n_calls"), F.min("turn").alias("turn"))
    linked = counts.join(call_order(calls), KEY, "left")
    answered = results.select(*KEY).distinct().withColumn("answered", F.lit(True))
    columns = ["conv_id", "turn", "level", "part", "call_id", "role", "tool", "text", "problem"]
    # Each right side below has one row per id, so its hash table has no long chains.
    asked = (
        calls.select(*KEY, "turn", "tool", "arguments").join(linked.drop("turn").hint("shuffle_hash"), KEY, "left").join(answered.hint("shuffle_hash"), KEY, "left")
        .withColumn(
            "problem",
            F.when(F.col("call_id").isNull(), "call without id").when(F.col("n_calls") > 1, "repeated call id")
            .when(F.col("level").isNull(), "circular needs").when(F.col("answered").isNull(), "no result"),
        )
        .select("conv_id", "turn", "level", F.lit(1).alias("part"), "call_id", F.lit("assistant").alias("role"), "tool", F.col("arguments").alias("text"), "problem")
    )
    told = (
        results.join(linked.hint("shuffle_hash"), KEY, "left")
        .withColumn("problem", F.when(F.col("n_calls").isNull(), "result without call"))
        .select("conv_id", "turn", "level", F.lit(2).alias("part"), "call_id", F.lit("tool").alias("role"), F.lit(None).cast("string").alias("tool"), F.col("content").alias("text"), "problem")
    )
    said = messages.select(
        "conv_id", "turn", F.lit(0).alias("level"), F.lit(0).alias("part"), F.lit(None).cast("string").alias("call_id"), "role",
        F.lit(None).cast("string").alias("tool"), "text", F.lit(None).cast("string").alias("problem"),
    )

    def write(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for part, call_id, role, tool, text, problem in frame[columns[3:]].itertuples(index=False):
                message = {"role": role, "content": text}
                if part == 1:
                    problem = argument_error(text, schemas.get(tool)) or problem
                    message = {"role": role, "tool_calls": [{"id": call_id, "name": tool, "arguments": parse_arguments(text)[0]}]}
                elif part == 2:
                    message["tool_call_id"] = call_id
                out.append((canonical(message), problem))
            yield frame[columns[:3] + ["part", "call_id"]].assign(message=[m for m, _ in out], error=[e for _, e in out])

    rows = said.unionByName(asked).unionByName(told).select(*columns)
    # Plain integers would turn into floats where a turn or level is null.
    return (
        rows.withColumns({c: F.col(c).cast("string") for c in ("conv_id", "turn", "level")})
        .mapInPandas(write, "conv_id string, turn string, level string, part int, call_id string, message string, error string")
        .withColumns({"conv_id": F.col("conv_id").cast("long"), "turn": F.col("turn").cast("long"), "level": F.col("level").cast("int")})
    )
