"""Chat messages with tool calls, linked to their results and written as canonical JSON.

Calls and results are hash-joined by conversation and call identifier.  A result follows its call
wherever it stood, which orders the messages topologically; a message's place is a pair of numbers,
so no conversation is gathered in one task.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.postings import Batches

_KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}
_PLACE = ["conv_id", "turn", "step", "call_id"]
_SURROGATE = re.compile("[\ud800-\udfff]")


def argument_fault(arguments: object, schema: dict | None) -> str | None:
    """Why arguments break a tool's JSON schema (type, properties, required), or None."""
    if schema is None:
        return "unknown tool"
    if not isinstance(arguments, dict):
        return "arguments are no object"
    known = schema.get("properties", {})
    for name in schema.get("required", []):
        if name not in arguments:
            return f"missing {name}"
    for name, value in sorted(arguments.items()):
        if name not in known:
            return f"unexpected {name}"
        kinds = known[name].get("type") or []
        kinds = [kinds] if isinstance(kinds, str) else kinds
        if kinds and not any(isinstance(value, _KINDS[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
            return f"{name} is no {' or '.join(kinds)}"
    return None


def canonical(value: object) -> str:
    """JSON with sorted keys and without spaces; halves of characters, which UTF-8 cannot hold, stay escaped."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return _SURROGATE.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def link_tool_calls(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """``(conv_id, turn, step, call_id, message, fault)`` for every message, in order of turn, step and call identifier.

    ``messages`` have ``conv_id``, ``turn``, ``role``, ``text`` and, for tool traffic, ``call_id``, ``tool`` and
    ``arguments`` (JSON text): a row with ``tool`` is a call, a row of role ``tool`` a result.  ``turn`` and ``step`` are
    the new place: a result takes its call's turn and the next step.  ``fault`` names a call that no result answers, a
    result without call, arguments that are no JSON, nest too deeply to be read or break the tool's schema; arguments
    that cannot be read are written as text.  Of calls that share an identifier the first is linked, and all results of a
    call follow it.  Null texts are written as null, repeated rows each give a message, an empty table gives none.
    """
    rows = messages.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments")
    is_call, is_result = F.col("tool").isNotNull(), F.col("tool").isNull() & (F.col("role") == "tool")
    calls = rows.where(is_call & F.col("call_id").isNotNull()).groupBy("conv_id", "call_id").agg(F.min("turn").alias("call_turn"))
    results = rows.where(is_result & F.col("call_id").isNotNull()).groupBy("conv_id", "call_id").agg(F.lit(True).alias("answered"))
    linked = calls.join(results, ["conv_id", "call_id"], "full")
    traffic = rows.where(F.col("call_id").isNotNull()).join(linked, ["conv_id", "call_id"], "left")
    plain = rows.where(F.col("call_id").isNull()).withColumn("call_turn", F.lit(None).cast("bigint")).withColumn("answered", F.lit(None).cast("boolean"))
    placed = traffic.unionByName(plain).select(
        "conv_id",
        F.when(is_result, F.coalesce("call_turn", "turn")).otherwise(F.col("turn")).cast("bigint").alias("turn"),
        F.when(is_result, 1).otherwise(0).alias("step"),
        "role", "text", "call_id", "tool", "arguments",
        F.when(is_call & F.col("answered").isNull(), "no result").when(is_result & F.col("call_turn").isNull(), "no call").alias("fault"),
    )

    def write(batches: Batches) -> Batches:
        for batch in batches:
            messages, faults = [], []
            for row in batch.select(["role", "text", "call_id", "tool", "arguments", "fault"]).to_pylist():
                message, fault = {"role": row["role"], "content": row["text"]}, row["fault"]
                if row["tool"] is not None:
                    try:
                        arguments = json.loads(row["arguments"] or "{}")
                        written = canonical(arguments)
                        fault = argument_fault(arguments, tools.get(row["tool"])) or fault
                    except ValueError:
                        written, fault = canonical(row["arguments"]), "arguments are no JSON"
                    except RecursionError:
                        written, fault = canonical(row["arguments"]), "arguments nest too deeply"
                    message["tool_calls"] = [{"id": row["call_id"], "type": "function", "function": {"name": row["tool"], "arguments": written}}]
                elif row["call_id"] is not None:
                    message["tool_call_id"] = row["call_id"]
                messages.append(canonical(message))
                faults.append(fault)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in _PLACE), pa.array(messages, pa.string()), pa.array(faults, pa.string())], [*_PLACE, "message", "fault"])

    return placed.mapInArrow(write, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, turn long, step int, call_id string, message string, fault string")
