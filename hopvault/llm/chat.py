"""Formatting conversations with tool calls as training messages.

Results are joined to their calls by identifier and placed behind them, calls
behind those whose results they build on, whatever order the turns were
recorded in. Arguments are checked against the tool's parameters, and every
message becomes one line of canonical JSON: keys in order, no white space,
numbers in their shortest form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopvault.lake import materialize

#: JSON types and the names that Spark's variants give their values.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL.*|DOUBLE|FLOAT", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


#: More steps than any chain of calls has. Calls in a circle would count on without end.
MOST_STEPS = 10**12


def call_order(calls: DataFrame) -> DataFrame:
    """Place every call behind the calls it builds on.

    ``calls`` has conv_id, call_id, turn and ``after`` (ids of calls). Adds
    ``place`` (turn, step) and ``ordered``, false for calls in a circle or
    behind an unknown call, which stay at their own turn.

    Every call keeps the latest place known so far and a link, with its number of
    steps, to each call it still waits for. In each round a link to a settled call
    is resolved, and a link to a call that waits for one other moves on to that
    other, so chains halve: one of a thousand calls takes about ten rounds. Links
    never grow in number. Only calls that wait for several at once, level upon
    level, take a round for each level.
    """
    place = lambda turn, step: F.struct(turn.cast("long").alias("turn"), step.cast("long").alias("step"))
    link = lambda needs, steps: F.struct(needs.alias("needs"), F.least(steps, F.lit(MOST_STEPS)).cast("long").alias("steps"))
    own = place(F.col("turn"), F.lit(0))
    links = F.transform(F.array_distinct(F.coalesce("after", F.array().cast("array<string>"))), lambda needs: link(needs, F.lit(1)))
    state = materialize(calls.select("conv_id", "call_id", "turn", own.alias("place"), links.alias("links")))
    waits = F.size("links") > 0
    left = state.where(waits).count()
    while left:
        known = state.select("conv_id", F.col("call_id").alias("needs"), F.col("place").alias("before"), F.col("links").alias("further"))
        waiting = state.where(waits).select("conv_id", "call_id", "turn", "place", F.explode("links").alias("link")).withColumn("needs", F.col("link.needs"))
        met = waiting.join(known, ["conv_id", "needs"], "left")
        passed = F.size("further") <= 1
        reached = F.when(passed, place(F.col("before.turn"), F.col("before.step") + F.col("link.steps")))
        onward = F.transform("further", lambda next_link: link(next_link["needs"], next_link["steps"] + F.col("link.steps")))
        moved = met.select("conv_id", "call_id", "turn", F.greatest("place", reached).alias("place"), F.when(passed, onward).otherwise(F.array("link")).alias("links"))
        merged = moved.groupBy("conv_id", "call_id", "turn").agg(F.max("place").alias("place"), F.array_distinct(F.flatten(F.collect_list("links"))).alias("links"))
        state = materialize(state.where(~waits).unionByName(merged))
        before, left = left, state.where(waits).count()
        if left == before:
            break
    return state.select("conv_id", "call_id", F.when(waits, own).otherwise(F.col("place")).alias("place"), (~waits).alias("ordered"))


def argument_problems(arguments: Column, parameters: Column, required: Column) -> Column:
    """What is wrong with a call's arguments: a list, empty if nothing is."""
    given = F.from_json(arguments, "map<string,variant>")
    fits = lambda name, value: F.array_contains(
        F.transform(F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(f"^({pattern})$").alias("pattern")) for kind, pattern in JSON_TYPES.items()]),
                    lambda known: (known["kind"] == F.element_at(parameters, name)) & F.rlike(F.schema_of_variant(value), known["pattern"])), True)
    wrong = F.transform(F.filter(F.map_entries(given), lambda entry: F.array_contains(F.map_keys(parameters), entry["key"]) & ~fits(entry["key"], entry["value"])), lambda entry: F.concat(F.lit("wrong type: "), entry["key"]))
    unknown = F.transform(F.filter(F.map_keys(given), lambda name: ~F.array_contains(F.map_keys(parameters), name)), lambda name: F.concat(F.lit("unknown argument: "), name))
    missing = F.transform(F.filter(required, lambda name: ~F.array_contains(F.map_keys(given), name)), lambda name: F.concat(F.lit("missing argument: "), name))
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json(arguments)).startswith("OBJECT"), F.lit(False))
    return F.when(parameters.isNull(), F.array(F.lit("unknown tool"))).when(~is_object, F.array(F.lit("arguments are no JSON object"))).otherwise(
        F.array_sort(F.concat(missing, unknown, wrong))
    )


def format_messages(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message: conv_id, ``position`` (from 0), role, ``message``
    (canonical JSON) and ``problems``.

    ``messages`` has conv_id, turn, role, text and, for calls (role
    ``assistant`` with a tool) and results (role ``tool``), call_id; calls also
    have tool, arguments (JSON text) and after. ``tools`` has tool, parameters
    (name to JSON type) and required (names). Results without a call and calls
    without a result are kept and named in ``problems``, as are calls that
    share an identifier, of which the earliest gets the results. Null texts
    become empty; arguments that cannot be parsed are kept as text.
    """
    rows = messages.select("conv_id", F.coalesce("turn", F.lit(0)).cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "call_id", "tool", "arguments", "after")
    is_call, is_result = F.col("tool").isNotNull() & F.col("call_id").isNotNull(), (F.col("role") == "tool") & F.col("tool").isNull()
    calls = rows.where(is_call).groupBy("conv_id", "call_id").agg(F.min_by("after", "turn").alias("after"), F.min("turn").alias("turn"), F.count("*").alias("same_id"))
    results = rows.where(is_result).groupBy("conv_id", "call_id").agg(F.count("*").alias("results"))
    ordered = call_order(calls)
    known = ordered.join(calls.select("conv_id", "call_id", "same_id"), ["conv_id", "call_id"]).join(results, ["conv_id", "call_id"], "left")
    known = known.withColumnRenamed("place", "call_place")
    linked = rows.join(known, ["conv_id", "call_id"], "left").join(tools.select("tool", "parameters", "required"), "tool", "left")
    notes = lambda condition, text: F.when(condition, F.lit(text))
    problems = F.array_compact(F.concat(
        F.array(
            notes(is_result & F.col("same_id").isNull(), "result without a call"),
            notes(is_call & F.col("results").isNull(), "call without a result"),
            notes(is_call & (F.col("same_id") > 1), "repeated call id"),
            notes(is_call & ~F.col("ordered"), "builds on an unknown call or on itself"),
        ),
        F.when(is_call, argument_problems(F.col("arguments"), F.col("parameters"), F.col("required"))).otherwise(F.array().cast("array<string>")),
    ))
    canonical = F.coalesce(F.to_json(F.try_parse_json("arguments")), F.to_json(F.struct(F.col("arguments").alias("text"))), F.lit("{}"))
    quoted = lambda column: F.expr(f"to_json(cast({column} as variant))")
    message = (
        F.when(is_call, F.concat(F.lit('{"arguments":'), canonical, F.lit(',"call_id":'), quoted("call_id"), F.lit(',"content":'), quoted("text"), F.lit(',"role":'), quoted("role"), F.lit(',"tool":'), quoted("tool"), F.lit("}")))
        .when(is_result, F.concat(F.lit('{"call_id":'), F.coalesce(quoted("call_id"), F.lit("null")), F.lit(',"content":'), quoted("text"), F.lit(',"role":'), quoted("role"), F.lit("}")))
        .otherwise(F.concat(F.lit('{"content":'), quoted("text"), F.lit(',"role":'), quoted("role"), F.lit("}")))
    )
    from_turn = F.struct(F.col("turn"), F.lit(0).cast("long").alias("step"))
    written = linked.select(
        "conv_id", F.coalesce("call_place", from_turn).alias("place"), is_result.cast("int").alias("behind"), "turn", "call_id", "role", message.alias("message"), problems.alias("problems")
    )
    order = Window.partitionBy("conv_id").orderBy("place", "behind", "turn", "call_id", "message")
    return written.select("conv_id", (F.row_number().over(order) - 1).alias("position"), "role", "message", "problems")
