"""Tool calls of conversations as training records: linked to their results, ordered, checked, in canonical JSON.

Everything is DataFrame operations. Each call becomes one record, so a very long conversation is never
gathered in one place; the order of a conversation is `step`, then `turn`, then `call_id`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cohortlens.session import shared_root

_KEY = ["conv_id", "call_id"]
# Types that a schema may ask for, and how Spark names such values inside a VARIANT.
_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
          "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID"}


def _jumps(needs: DataFrame, longest: int) -> DataFrame:
    """(conv_id, call_id, ancestor, distance) for calls with a single need: where the chain of such calls begins.

    Each round doubles how far every call sees. A chain that outgrows its conversation is a circle; it and all that
    leads into it get a null ancestor.
    """
    chains = (needs.groupBy(*_KEY).agg(F.min("needed").alias("ancestor"), F.count(F.lit(1)).alias("needs")).where("needs = 1")
              .select(*_KEY, "ancestor", F.lit(1).cast("long").alias("distance"), F.lit(False).alias("done"))).checkpoint()
    while not chains.where("not done").isEmpty():
        ahead = chains.select("conv_id", F.col("call_id").alias("ancestor"), F.col("ancestor").alias("further"),
                              F.col("distance").alias("more"), F.col("done").alias("ends"))
        found, total = F.col("more").isNotNull(), F.col("distance") + F.coalesce("more", F.lit(0))
        circle = found & (total > longest)
        moved = chains.where("not done").join(ahead, ["conv_id", "ancestor"], "left").select(
            *_KEY, F.when(~found, F.col("ancestor")).when(~circle, F.col("further")).alias("ancestor"),
            total.alias("distance"), (~found | circle | F.coalesce("ends", F.lit(False))).alias("done"))
        chains = chains.where("done").union(moved).checkpoint()
    return chains.drop("done")


def call_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): 0 for calls that need no other call, else one more than the latest they need.

    `calls` has conv_id, call_id and needs, an array of call ids of the same conversation. Needs that are null or
    name no call do not count. Calls in a circle, and those that need them, have no step and are left out.
    Chains of calls with one need each take a number of rounds that grows with the logarithm of their length. Calls
    with several needs take one round for each such call on the longest way.
    """
    shared_root(calls.sparkSession)
    nodes = calls.select(*_KEY).distinct().checkpoint()
    needs = (calls.select(*_KEY, F.explode("needs").alias("needed")).distinct()
             .join(nodes.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"])).checkpoint()
    longest = nodes.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    chains = _jumps(needs, longest)
    several = needs.groupBy(*_KEY).count().where("count > 1").select(*_KEY)
    through = chains.withColumnsRenamed({"call_id": "needed"})
    waiting = (needs.join(several, _KEY, "left_semi").join(through, ["conv_id", "needed"], "left")
               .select(*_KEY, F.when(F.col("distance").isNull(), F.col("needed")).otherwise(F.col("ancestor")).alias("needed"),
                       (F.coalesce("distance", F.lit(0)) + 1).alias("distance"))
               .groupBy(*_KEY, "needed").agg(F.max("distance").alias("distance"))).checkpoint()
    solved = nodes.join(needs, _KEY, "left_anti").withColumn("step", F.lit(0).cast("long")).checkpoint()
    while not waiting.isEmpty():
        known = waiting.join(solved.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"], "left")
        ready = (known.groupBy(*_KEY).agg(F.max(F.col("step") + F.col("distance")).alias("step"),
                                          F.count_if(F.col("step").isNull()).alias("open"))
                 .where("open = 0").select(*_KEY, "step")).checkpoint()
        if ready.isEmpty():
            break
        solved = solved.union(ready).checkpoint()
        waiting = waiting.join(ready, _KEY, "left_anti").checkpoint()
    chained = chains.join(solved.withColumnRenamed("call_id", "ancestor"), ["conv_id", "ancestor"]).select(
        *_KEY, (F.col("step") + F.col("distance")).alias("step"))
    return solved.union(chained).select(*_KEY, F.col("step").cast("int").alias("step"))


def _problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a VARIANT of arguments, given the tool's parameters."""
    is_object = F.coalesce(F.schema_of_variant(arguments).startswith("OBJECT"), F.lit(False))
    values = F.when(is_object, arguments.cast("map<string, variant>"))
    types = F.transform_values(values, lambda _, value: F.schema_of_variant(value))
    names = F.transform(parameters, lambda p: p["parameter"])

    def fits(p: Column) -> Column:
        wanted = F.lit(None).cast("string")
        for name, spark_name in _TYPES.items():
            wanted = F.when(p["type"] == name, F.lit(f"^({spark_name})$")).otherwise(wanted)
        return F.coalesce(F.regexp_like(types[p["parameter"]], wanted), F.lit(True))

    def named(kind: str, found: Column) -> Column:
        return F.transform(found, lambda name: F.concat(F.lit(kind + ": "), name))

    missing = F.filter(parameters, lambda p: p["required"] & ~F.map_contains_key(values, p["parameter"]))
    wrong = F.filter(parameters, lambda p: F.map_contains_key(values, p["parameter"]) & ~fits(p))
    return (F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
            .when(~is_object, F.array(F.lit("arguments are no JSON object")))
            .otherwise(F.array_sort(F.concat(
                named("missing", F.transform(missing, lambda p: p["parameter"])),
                named("unknown", F.array_except(F.map_keys(values), names)),
                named("wrong type", F.transform(wrong, lambda p: p["parameter"]))))))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """(conv_id, turn, call_id, step, tool, problems, has_result, record) for every call and every result.

    calls: conv_id, turn, call_id, tool, arguments (JSON text), needs (array of call ids). results: conv_id, call_id,
    content. schemas: tool, parameter, type (a JSON type; null for any), required. Other columns are ignored.

    A call gives a record for each of its results, or one without a result. `record` is JSON with sorted keys
    and no spaces; nulls are written. Arguments that are no JSON object, or name a key twice, are kept as text. `problems`
    is empty for valid arguments. `step` is null for calls in a circle. Of calls that share an id the first by turn, tool and
    arguments takes the results; the others are reported as repeated. A result without a call has neither turn nor
    tool and says so. Calls and results with a null conversation or id link with nothing.
    """
    has_key = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    steps = call_steps(calls.select(*_KEY, "needs").where(has_key))
    plain = calls.select("conv_id", "turn", "call_id", "tool", "arguments")
    same_id = Window.partitionBy(*_KEY).orderBy("turn", "tool", "arguments")
    keyed = plain.where(has_key).withColumn("again", F.lag(F.lit(True), 1, False).over(same_id))

    # Each id has one first call, so results of a busy call stream past a single row.
    first = keyed.where("not again").drop("again").withColumn("called", F.lit(True)).hint("shuffle_hash")
    answered = results.select(*_KEY, "content", F.lit(True).alias("has_result")).join(first, _KEY, "left")
    answers = results.select(*_KEY).where(has_key).distinct().withColumn("again", F.lit(False))
    silent = (keyed.join(answers, [*_KEY, "again"], "left_anti")
              .unionByName(plain.where(~has_key).withColumn("again", F.lit(False)))
              .withColumns({"content": F.lit(None).cast("string"), "has_result": F.lit(False), "called": F.lit(True)}))
    rows = answered.withColumn("again", F.lit(False)).unionByName(silent)

    tools = schemas.groupBy("tool").agg(F.collect_set(F.struct(
        "parameter", "type", F.coalesce("required", F.lit(False)).alias("required"))).alias("parameters"))
    linked = rows.withColumn("parsed", F.try_parse_json("arguments")).join(steps, _KEY, "left").join(tools, "tool", "left")
    quoted = lambda column: F.coalesce(F.to_json(F.to_variant_object(F.struct(F.col(column).alias("v")))), F.lit("{}"))
    value = lambda column: F.when(F.col(column).isNull(), "null").otherwise(F.regexp_extract(quoted(column), r"(?s)^\{\"v\":(.*)\}$", 1))
    record = F.concat(F.lit('{"arguments":'), F.coalesce(F.to_json("parsed"), value("arguments")), F.lit(',"id":'), value("call_id"),
                      F.lit(',"name":'), value("tool"), F.lit(',"result":'), value("content"), F.lit("}"))
    found = _problems(F.col("parsed"), F.col("parameters"))
    problems = (F.when(F.col("called").isNull(), F.array(F.lit("result without a call")))
                .when(F.col("again"), F.array_append(found, F.lit("repeated id"))).otherwise(found))
    return linked.select("conv_id", "turn", "call_id", F.when(F.col("called"), F.col("step")).alias("step"), "tool",
                         problems.alias("problems"), "has_result", record.alias("record"))
