"""Tool calls of chats, linked with their results and written as canonical JSON.

Calls and results meet on their identifiers.  A call may use the results of earlier
ones; steps number the calls so that each comes after all that it uses.  Steps are
found by doubling: every round, a call looks up the calls its references lead to and
goes on from there, so a chain of a thousand calls takes ten rounds.  A call that
uses several waits until at most one of them is open.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fleetwise.llm.workers import map_batches
from fleetwise.sources.store import checkpointed

TYPES = {
    "object": lambda v: isinstance(v, dict),
    "array": lambda v: isinstance(v, list),
    "string": lambda v: isinstance(v, str),
    "boolean": lambda v: isinstance(v, bool),
    "null": lambda v: v is None,
    "number": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
    "integer": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool) and v == int(v),
}
LIMITS = {
    "minimum": lambda v, limit: not TYPES["number"](v) or v >= limit,
    "maximum": lambda v, limit: not TYPES["number"](v) or v <= limit,
    "minLength": lambda v, limit: not isinstance(v, str) or len(v) >= limit,
    "maxLength": lambda v, limit: not isinstance(v, str) or len(v) <= limit,
    "minItems": lambda v, limit: not isinstance(v, list) or len(v) >= limit,
    "maxItems": lambda v, limit: not isinstance(v, list) or len(v) <= limit,
    "enum": lambda v, limit: canonical(v) in map(canonical, limit),
}
# What each schema word must have as its value; words in NOTES say nothing about arguments.
SHAPES = {
    **{name: "number" for name in ("minimum", "maximum", "minLength", "maxLength", "minItems", "maxItems")},
    "enum": "array",
    "required": "array",
    "properties": "object",
}
NOTES = {"title", "description", "default", "examples", "format", "deprecated", "readOnly", "writeOnly", "$schema", "$id", "$comment"}


def schema_fault(schema) -> str | None:
    """Why a schema can't be used: words that are malformed or that this check doesn't know."""
    if isinstance(schema, bool):
        return None
    if not isinstance(schema, dict):
        return "no object"
    for name in sorted(schema.keys() - NOTES):
        value = schema[name]
        if name == "type":
            if not all(isinstance(k, str) and k in TYPES for k in (value if isinstance(value, list) else [value])):
                return "unknown type"
        elif name in SHAPES:
            if not TYPES[SHAPES[name]](value):
                return f"malformed {name}"
        elif name not in ("items", "additionalProperties"):
            return f"{name} is not supported"
    parts = [*schema.get("properties", {}).values(), schema.get("items", True), schema.get("additionalProperties", True)]
    return next(filter(None, map(schema_fault, parts)), None)


def fault(value, schema: dict | bool, at: str = "$") -> str | None:
    """The first way in which a JSON value breaks a schema, or null if it fits."""
    if isinstance(schema, bool):
        return None if schema else f"{at}: not allowed"
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(TYPES[k](value) for k in kinds):
        return f"{at}: not {' or '.join(kinds)}"
    for name, holds in LIMITS.items():
        if name in schema and not holds(value, schema[name]):
            return f"{at}: breaks {name}"
    if isinstance(value, dict):
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name not in known and others is False:
                return f"{at}.{name}: unknown"
            if found := fault(value[name], known.get(name, others), f"{at}.{name}"):
                return found
    if isinstance(value, list):
        for i, item in enumerate(value):
            if found := fault(item, schema.get("items", True), f"{at}[{i}]"):
                return found
    return None


def plain(value):
    """A JSON value in which equal numbers are equally written: 1.0 and 1e0 as 1."""
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if isinstance(value, dict):
        return {name: plain(v) for name, v in value.items()}
    return [plain(v) for v in value] if isinstance(value, list) else value


def canonical(value) -> str:
    """JSON with sorted names and no white space; characters stand as they are."""
    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


@lru_cache(maxsize=1024)
def schema_of(text: str) -> tuple[dict | bool, str | None]:
    """A parsed schema and why it can't be used."""
    try:
        schema = json.loads(text)
        return schema, schema_fault(schema)
    except (ValueError, RecursionError):
        return True, "not JSON"


def checked(arguments: str | None, schema: str | None) -> tuple[object, str | None]:
    """The parsed arguments and what is wrong with them or with their tool's schema."""
    try:
        value = json.loads(arguments or "{}")
        canonical(value).encode()
    except UnicodeEncodeError:
        return arguments, "$: half a character"
    except (ValueError, RecursionError):
        return arguments, "$: not JSON"
    if schema is None:
        return value, "unknown tool"
    known, unusable = schema_of(schema)
    return value, f"schema: {unusable}" if unusable else fault(value, known)


def call_steps(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and step of each call: one more than the greatest step among
    the known calls that it uses, 0 for one that uses none.

    ``after`` names the used call or lists several.  Of repeated rows of a call all
    count.  Calls in or behind a circle get a null step.
    """
    named = calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL")
    several = isinstance(calls.schema["after"].dataType, ArrayType)
    uses = named.select("conv_id", "call_id", F.explode("after" if several else F.array("after")).alias("next")).distinct()
    nodes = named.select("conv_id", "call_id").distinct()
    known = uses.join(nodes.withColumnRenamed("call_id", "next"), ["conv_id", "next"])
    # A row says: the step is at least ``least``, and at least ``more`` above that of ``next``.
    state = checkpointed(
        nodes.selectExpr("conv_id", "call_id", "CAST(NULL AS string) AS next", "0L AS more", "0L AS least").unionByName(
            known.selectExpr("conv_id", "call_id", "next", "1L AS more", "0L AS least")
        )
    )
    longest, waiting = nodes.count(), None
    while (left := state.where("next IS NOT NULL").select("conv_id", "call_id").distinct().count()) and left != waiting:
        waiting = left
        # What is said of calls that wait for one other call at most can take their place.
        plain_ones = (
            state.groupBy("conv_id", F.col("call_id").alias("next"))
            .agg(F.count("next").alias("refs"), F.max("next").alias("beyond"), F.max("more").alias("further"), F.max("least").alias("floor"))
            .where("refs <= 1")
        )
        ahead = state.where("next IS NOT NULL").join(plain_ones, ["conv_id", "next"], "left").select(
            "conv_id",
            "call_id",
            F.when(F.col("refs").isNull(), F.col("next")).otherwise(F.col("beyond")).alias("next"),
            F.least(F.col("more") + F.coalesce("further", F.lit(0)), F.lit(longest)).alias("more"),
            F.greatest("least", F.col("more") + F.col("floor")).alias("least"),
        )
        rows = state.where("next IS NULL").unionByName(ahead).withColumn("more", F.when(F.col("next").isNull(), 0).otherwise(F.col("more")))
        state = checkpointed(rows.groupBy("conv_id", "call_id", "next").agg(F.max("more").alias("more"), F.max("least").alias("least")))
    return state.groupBy("conv_id", "call_id").agg(F.when(F.count("next") == 0, F.max("least")).alias("step"))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, and per result without a call, with its canonical JSON.

    ``calls`` has conv_id, call_id, turn, name, arguments (JSON text) and after (the
    call whose result it uses, a list of such calls, or null); ``results`` conv_id, call_id, turn and content;
    ``tools`` name and parameters (a JSON schema).  Sorting by conv_id, step, turn and
    call_id puts each call after those it uses.

    ``status`` is ``linked``, ``unanswered`` (no result) or ``uncalled`` (no call).
    ``error`` says what is wrong with the arguments, or that calls use each other in a
    circle (then step is null).  Of several results of one call the earliest counts.
    """
    answers = results.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "content")).alias("answer"))
    asked = calls.select("conv_id", "call_id", "turn", "name", "arguments", F.lit(True).alias("asked"))
    schemas = tools.groupBy("name").agg(F.min("parameters").alias("parameters"))
    rows = (
        asked.join(answers, ["conv_id", "call_id"], "full")
        .join(call_steps(calls), ["conv_id", "call_id"], "left")
        .join(schemas, "name", "left")
        .select(
            "conv_id", "call_id", F.coalesce("turn", "answer.turn").cast("long").alias("turn"), "step", "name", "arguments", "parameters",
            F.coalesce("asked", F.lit(False)).alias("asked"), F.col("answer").isNotNull().alias("answered"), F.col("answer.content").alias("content"),
        )
    )
    out = ["conv_id", "step", "turn", "call_id", "name", "status", "error", "message"]

    def write(batches):
        for batch in batches:
            statuses, errors, messages = [], [], []
            for row in batch.to_pylist():
                value, error = checked(row["arguments"], row["parameters"]) if row["asked"] else (None, None)
                if row["asked"] and row["step"] is None and row["call_id"] is not None and row["conv_id"] is not None:
                    error = "calls use each other"
                statuses.append("uncalled" if not row["asked"] else "linked" if row["answered"] else "unanswered")
                errors.append(error)
                message = {"id": row["call_id"], "name": row["name"], "arguments": value, "result": row["content"]}
                messages.append(canonical({k: v for k, v in message.items() if v is not None}))
            columns = {
                "status": pa.array(statuses, pa.string()), "error": pa.array(errors, pa.string()), "message": pa.array(messages, pa.string())
            }
            yield pa.RecordBatch.from_arrays([columns[c] if c in columns else batch.column(c) for c in out], out)

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return map_batches(rows, write, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in out))
