"""Link tool calls in chats to their results and serialise the messages as canonical JSON.

Calls and results live in different messages and are joined by conversation and
call id. An assistant message may hold several calls, and a call may use the
result of another one: an argument ``{"$from": "<call id>"}`` stands for it. The
calls of a message are put in an order in which each follows those it uses, their
arguments are checked against the tool's JSON schema, and the message is written
with the results right after it.

Canonical JSON has sorted keys, no spaces and plain Unicode, so equal messages
are equal strings.

Defined results: no row is dropped; what is wrong is told in ``problems``. Calls
without an id are never linked; of several results for a call the one with the
smallest turn, then text, counts and the others keep a row of their own, as do
results without a call; calls in a circle keep their written order; repeated rows
each give the same row again; null texts are null content.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.common import ROW_KEY, with_row_key

TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None),
    "number": (int, float), "integer": int,
}
MESSAGES = "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"


def canonical(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def is_of_type(value: object, kind: str) -> bool:
    return isinstance(value, TYPES[kind]) and not (isinstance(value, bool) and kind in ("number", "integer"))


def schema_faults(value: object, schema: dict, path: str = "arguments") -> list[str]:
    """Where ``value`` breaks a JSON schema made of types, enums, required and known properties, items and limits."""
    if isinstance(value, dict) and set(value) == {"$from"}:
        return []  # known only once the other call has run
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(is_of_type(value, kind) for kind in kinds):
        return [f"{path} is not of type {' or '.join(kinds)}"]
    faults = [f"{path} is none of the allowed values"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, (int, float)) and not isinstance(value, bool) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        faults.append(f"{path} is out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        faults += [f"{path}.{name} is missing" for name in schema.get("required", []) if name not in value]
        for name, inner in value.items():
            if name in known:
                faults += schema_faults(inner, known[name], f"{path}.{name}")
            elif schema.get("additionalProperties") is False:
                faults.append(f"{path}.{name} is unknown")
    if isinstance(value, list) and "items" in schema:
        faults += [f for i, inner in enumerate(value) for f in schema_faults(inner, schema["items"], f"{path}[{i}]")]
    return faults


def _uses(value: object) -> set[str]:
    """Ids of the calls whose results a call's arguments name."""
    if isinstance(value, dict):
        return {str(value["$from"])} if set(value) == {"$from"} else set().union(*map(_uses, value.values()))
    return set().union(*map(_uses, value)) if isinstance(value, list) else set()


def in_order(calls: list[dict]) -> tuple[list[dict], bool]:
    """The calls with every call after those it uses, otherwise as written; and whether some form a circle."""
    own, done, out, rest = {c["id"] for c in calls}, set(), [], list(calls)
    while rest:
        ready = [c for c in rest if not (c["uses"] & own) - done]
        if not ready:
            return out + rest, True
        out += ready
        done |= {c["id"] for c in ready}
        rest = [c for c in rest if all(c is not r for r in ready)]
    return out, False


def write_message(role: str | None, text: str | None, calls: list | None, tools: dict[str, dict]) -> tuple[str, list[str]]:
    """A message and the results of its calls as a canonical JSON array, and what is wrong with the calls."""
    message: dict = {"role": role, "content": text}
    parsed, problems = [], []
    for call in calls if calls is not None else []:
        name = f"call {call['id']}"
        try:
            arguments = json.loads(call["arguments"] or "")
        except ValueError:
            arguments = call["arguments"]
            problems.append(f"{name}: arguments are not JSON")
        else:
            faults = schema_faults(arguments, tools[call["name"]]) if call["name"] in tools else ["unknown tool"]
            problems += [f"{name}: {fault}" for fault in faults]
        if not call["answered"]:
            problems.append(f"{name}: no result")
        parsed.append({**call, "arguments": arguments, "uses": _uses(arguments)})
    parsed, circle = in_order(parsed)
    if circle:
        problems.append("calls use each other in a circle")
    if parsed:
        message["tool_calls"] = [{"id": c["id"], "name": c["name"], "arguments": c["arguments"]} for c in parsed]
    results = [{"role": "tool", "tool_call_id": c["id"], "content": c["result"]} for c in parsed if c["answered"]]
    return canonical([message, *results]), problems


def link_tool_calls(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """``(conv_id, turn, role, message, calls, problems)`` for every message but results that found their call.

    ``messages`` has the columns of ``MESSAGES``; ``tools`` is the catalogue of
    tools, the JSON schema of the arguments by name.
    """
    rows = with_row_key(messages.select("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id"), "conv_id", "turn", "role", "text", "tool_call_id")
    is_result = (F.col("role") == "tool") & F.col("tool_call_id").isNotNull()
    results = rows.where(is_result).groupBy("conv_id", F.col("tool_call_id").alias("id")).agg(
        F.min(F.struct("turn", F.col("text").alias("result"), *ROW_KEY)).alias("first")
    )
    calls = (
        rows.select("conv_id", *ROW_KEY, F.posexplode("tool_calls").alias("place", "call"))
        .dropDuplicates([*ROW_KEY, "place"])
        .select("conv_id", *ROW_KEY, "place", "call.*")
    )
    linked = calls.join(results, ["conv_id", "id"], "left").groupBy(*ROW_KEY).agg(
        F.array_sort(F.collect_list(F.struct(
            "place", "id", "name", "arguments", F.col("first.result").alias("result"), F.col("first").isNotNull().alias("answered")
        ))).alias("linked")
    )
    used = results.join(calls.select("conv_id", "id").distinct(), ["conv_id", "id"]).select(
        *(F.col(f"first.{c}").alias(c) for c in ROW_KEY)
    )
    asked = calls.select("conv_id", F.col("id").alias("tool_call_id"), F.lit(True).alias("called")).distinct()
    spare = rows.where(is_result).join(used, ROW_KEY, "left_anti").join(asked, ["conv_id", "tool_call_id"], "left")
    fault = F.when(F.col("called"), "repeated result").otherwise("result without a call")
    empty = F.lit(None).cast(dict(linked.dtypes)["linked"])
    everything = (
        rows.where(~F.coalesce(is_result, F.lit(False))).join(linked, ROW_KEY, "left").withColumn("fault", F.lit(None).cast("string"))
        .select("conv_id", "turn", "role", "text", "linked", "fault")
        .unionByName(spare.select("conv_id", "turn", "role", "text", empty.alias("linked"), fault.alias("fault")))
    )

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame.astype(object).where(frame.notna(), None)
            written = [write_message(*row, tools) for row in zip(frame["role"], frame["text"], frame["linked"])]
            yield frame[["conv_id", "turn", "role"]].assign(
                message=[m for m, _ in written],
                calls=[0 if x is None else len(x) for x in frame["linked"]],
                problems=[p + ([f] if f else []) for (_, p), f in zip(written, frame["fault"])],
            )

    return everything.mapInPandas(write, "conv_id long, turn long, role string, message string, calls int, problems array<string>")
