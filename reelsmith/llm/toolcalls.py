"""Tool calls of conversations: linked to their results, ordered, validated and written as JSON."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: JSON Schema types, and how Spark names the values they accept.
TYPES = {
    "string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
    "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID",
}


#: Keywords of a JSON Schema that are checked, and those that only describe.
CHECKED = {"type", "enum", "properties", "required", "additionalProperties", "items"}
DESCRIBING = {"$schema", "$id", "$comment", "title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly"}


def schema_errors(value: Column, schema: Mapping, name: Column, within: Column) -> Column:
    """Where the variant ``value`` breaks a JSON Schema, as an array of texts; nested values are checked too.

    ``name`` stands for the value in these texts, and ``within`` precedes the names of its members.
    """
    if not isinstance(schema, Mapping):
        raise ValueError(f"unsupported form of a schema: {schema!r}")
    unsupported = sorted(set(schema) - CHECKED - DESCRIBING)
    if unsupported:
        raise ValueError(f"unsupported schema keywords: {', '.join(unsupported)}")
    none = F.array().cast("array<string>")
    written = F.to_json(value)

    def complaint(wrong: Column, about: Column, text: str) -> Column:
        return F.when(wrong, F.array(F.concat(about, F.lit(f": {text}")))).otherwise(none)

    found = [none]
    if "type" in schema:
        kinds = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        fits = F.schema_of_variant(value).rlike(f"(?s)^({'|'.join(TYPES[kind] for kind in kinds)})$")
        if "integer" in kinds:  # 1.0 and numbers beyond 64 bits are integers too
            large = F.schema_of_variant(value).rlike("^DOUBLE$") & (F.try_variant_get(value, "$", "double") % 1 == 0)
            fits |= F.schema_of_variant(value).rlike("^DECIMAL") & written.rlike(r"^-?\d+(\.0*)?$") | F.coalesce(large, F.lit(False))
        found.append(complaint(~F.coalesce(fits, F.lit(False)), name, f"not {' or '.join(kinds)}"))
    if "enum" in schema:
        allowed = [F.to_json(F.parse_json(F.lit(json.dumps(choice)))) for choice in schema["enum"]]
        found.append(complaint(~written.isin(*allowed), name, "not allowed"))

    def member_errors(members: Column) -> Column:
        parts, rules, others = [none], schema.get("properties", {}), schema.get("additionalProperties", True)
        for key, rule in rules.items():
            own = F.concat(within, F.lit(key))
            parts.append(F.when(F.map_contains_key(members, key), schema_errors(
                members[key], rule, own, F.concat(own, F.lit(".")))).otherwise(none))
        parts += [complaint(~F.map_contains_key(members, key), F.concat(within, F.lit(key)), "missing")
                  for key in schema.get("required", ())]
        extra = F.array_except(F.map_keys(members), F.array(*map(F.lit, rules)).cast("array<string>"))
        if others is False:
            parts.append(F.transform(extra, lambda key: F.concat(within, key, F.lit(": unknown"))))
        elif others is not True:
            parts.append(F.flatten(F.transform(extra, lambda key: schema_errors(
                members[key], others, F.concat(within, key), F.concat(within, key, F.lit("."))))))
        return F.concat(*parts)

    if {"properties", "required", "additionalProperties"} & set(schema):
        # As the only element of an array, the members are read once for all checks.
        members = F.array_compact(F.array(F.try_variant_get(value, "$", "map<string,variant>")))
        found.append(F.flatten(F.transform(members, member_errors)))
    if "items" in schema:
        def item_errors(item: Column, at: Column) -> Column:
            own = F.concat(name, F.lit("["), at.cast("string"), F.lit("]"))
            return schema_errors(item, schema["items"], own, F.concat(own, F.lit(".")))

        items = F.when(F.schema_of_variant(value).startswith("ARRAY"), F.try_variant_get(value, "$", "array<variant>"))
        found.append(F.coalesce(F.flatten(F.transform(items, item_errors)), none))
    return F.concat(*found)


def argument_errors(tool: Column, arguments: Column, schemas: Mapping[str, Mapping]) -> Column:
    """What is wrong with each call's JSON ``arguments``, as an array; empty if nothing is.

    ``schemas`` maps a tool's name to a JSON Schema object.  ``type``, ``enum``,
    ``properties``, ``required``, ``additionalProperties`` and ``items`` are
    checked at every depth; any other keyword that restricts values raises a
    ``ValueError``.
    """

    def errors_of(value: Column) -> Column:
        errors = F.array(F.lit("unknown tool"))
        for name, schema in schemas.items():
            errors = F.when(tool == name, schema_errors(value, schema, F.lit("arguments"), F.lit(""))).otherwise(errors)
        is_object = F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))
        return F.when(is_object, errors).otherwise(F.array(F.lit("arguments: not a JSON object")))

    return F.flatten(F.transform(F.array(F.try_parse_json(arguments)), errors_of))


def dependency_steps(needs: DataFrame) -> DataFrame:
    """``(call, step)`` for calls that need others: the longest chain of calls before each, at least 1.

    ``needs`` holds ``(call, needed)``: a call's ``conv_id``, ``call_id`` and ``after``,
    and the ``conv_id`` and ``call_id`` of one that it needs.  Each pass settles
    the calls whose needs are all settled, so there are as many passes as the
    longest chain has links.  Calls in a cycle, or behind one, get a null step.
    """
    open_needs, passes = needs.distinct().checkpoint(), []
    left = open_needs.count()
    while left:
        unsettled = open_needs.select(F.struct("call.conv_id", "call.call_id").alias("needed")).distinct()
        blocked = open_needs.join(unsettled, "needed", "left_semi").select("call").distinct()
        rest = open_needs.join(blocked, "call", "left_semi").checkpoint()
        before, left = left, rest.count()
        if left == before:
            passes.append(rest.select("call", F.lit(None).cast("int").alias("step")))
            break
        ready = open_needs.join(rest, "call", "left_anti")
        passes.append(ready.select("call", F.lit(len(passes) + 1).alias("step")))
        open_needs = rest
    passes = passes or [open_needs.select("call", F.lit(0).alias("step"))]
    return reduce(DataFrame.unionByName, passes).distinct()


def with_answers(calls: DataFrame, results: DataFrame) -> DataFrame:
    """``(id, call, repeated, answers)``: each of ``calls(id, call)`` with its share of ``results(id, answer)``.

    Calls that share an id take its results in turn, so that each result goes
    to exactly one call.  Both tables are shuffled once, together.
    """
    both = calls.unionByName(results, allowMissingColumns=True)
    same, ordered = Window.partitionBy("id"), Window.partitionBy("id").orderBy("call", "answer")
    # Results have no call and so come first.
    both = both.select(
        "*", F.count("call").over(same).alias("calls"), F.count("answer").over(same).alias("results"),
        (F.row_number().over(ordered) - 1).alias("at")).where("calls > 0")
    turn = F.when(F.col("call").isNull(), F.col("at") % F.greatest("calls", F.lit(1))).otherwise(F.col("at") - F.col("results"))
    return both.withColumn("nth", turn).groupBy("id", "nth").agg(
        F.first("call", ignorenulls=True).alias("call"), (F.first("calls") > 1).alias("repeated"),
        F.array_sort(F.collect_list("answer")).alias("answers")).drop("nth")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per call, with its result, its place in the conversation and its canonical JSON.

    ``calls`` holds ``conv_id``, ``turn``, ``call_id``, ``tool``, ``arguments`` (JSON
    text) and ``after`` (ids of calls whose results it uses, or null);
    ``results`` holds ``conv_id``, ``call_id`` and ``content``.  Returned are ``conv_id``,
    ``turn``, ``step``, ``call_id``, ``errors``, ``answered`` and ``message``.

    Sorting a conversation by ``turn``, ``step`` and ``call_id`` puts every call
    behind those it uses, if these are of the same turn or an earlier one.
    ``step`` counts the links of the longest chain of such calls; it is null, with an error, in a
    cycle.  Ids in ``after`` that name no call are errors too.  ``message`` has its
    keys sorted at every level and no white space; arguments that aren't JSON
    stay text.

    A call id names one call of its conversation.  Calls that share one are all
    kept, with an error each, as it can't be told which of them a result
    answers: they take the results in turn.  Several results of one call
    become a list, sorted.  Calls without an id are kept, unanswered.  Results
    without a call are left out.  Empty tables give an empty result.
    """
    key, call = F.struct("conv_id", "call_id"), F.struct("turn", "tool", "arguments", "after")
    named = calls.where("call_id IS NOT NULL")
    linked = with_answers(
        named.select(key.alias("id"), call.alias("call")),
        results.where("call_id IS NOT NULL").select(key.alias("id"), F.struct("content").alias("answer")))
    wanted = named.select(
        F.struct("conv_id", "call_id", "after").alias("call"), "conv_id", F.explode(F.array_distinct("after")).alias("call_id"))
    wanted = wanted.where("call_id IS NOT NULL").select("call", key.alias("needed"))
    known = named.select(key.alias("needed"))
    user = F.struct("call.conv_id", "call.call_id").alias("id")
    lost = wanted.join(known, "needed", "left_anti").groupBy(user).agg(F.collect_set("call.after").alias("lost"))
    steps = dependency_steps(wanted.join(known, "needed", "left_semi")).groupBy(user).agg(
        F.map_from_entries(F.collect_list(F.struct("call.after", "step"))).alias("steps"))
    rows = (
        linked.join(lost, "id", "left").join(steps, "id", "left")
        .unionByName(calls.where("call_id IS NULL").select(key.alias("id"), call.alias("call")), allowMissingColumns=True)
        .select("id.*", "call.*", "repeated", "answers", F.array_contains("lost", F.col("call.after")).alias("lost"),
                F.map_contains_key("steps", F.col("call.after")).alias("linked"), F.col("steps")[F.col("call.after")].alias("step")))
    more = F.array_compact(F.array(
        F.when(F.col("repeated"), "call_id: repeated"), F.when(F.col("lost"), "after: unknown call"),
        F.when(F.col("linked") & F.col("step").isNull(), "after: cycle")))
    arguments = F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant"))
    contents = F.col("answers.content")
    result = F.when(F.size("answers") > 1, contents.cast("variant")).otherwise(F.get(contents, F.lit(0)).cast("variant"))
    message = F.to_json(F.to_variant_object(F.struct(
        arguments.alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"), result.alias("result"))))
    return rows.select(
        "conv_id", "turn", F.when(F.col("linked"), F.col("step")).otherwise(0).alias("step"), "call_id",
        F.concat(argument_errors(F.col("tool"), F.col("arguments"), schemas), more).alias("errors"),
        F.coalesce(F.size("answers") > 0, F.lit(False)).alias("answered"), message.alias("message"))
