"""Data-quality and reconciliation checks. Each returns the violating rows, so an
empty result means the check passed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import rates as R
from cohortlens.functions.sizing import bounded_broadcast


def unique_violations(df: DataFrame, rule: str, column: str) -> DataFrame:
    """Values of ``column`` occurring more than once, with their count."""
    return (df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("violation_count"))
            .where(F.col("violation_count") > 1)
            .select(F.lit(rule).alias("rule"), F.col("value").cast("string"), "violation_count"))


def violations(df: DataFrame, missing: dict[str, Column], accepted: dict[str, tuple[str, list[str]]]) -> DataFrame:
    """Every broken rule with its offending value and count, in one pass over ``df``.

    ``missing`` maps a rule to what must hold for a row, reported with a NULL value; ``accepted`` maps a rule to a
    column and its allowed texts, where NULL is not checked.
    """
    nothing = F.lit(None).cast("string")
    found = [F.when(~holds, F.struct(F.lit(rule).alias("rule"), nothing.alias("value"))) for rule, holds in missing.items()]
    found += [F.when(~F.col(column).isin(*allowed), F.struct(F.lit(rule).alias("rule"), F.col(column).alias("value")))
              for rule, (column, allowed) in accepted.items()]
    return (df.select(F.explode(F.array_compact(F.array(*found))).alias("found")).groupBy("found.rule", "found.value")
            .agg(F.count(F.lit(1)).alias("violation_count")))


def orphan_keys(child: DataFrame, parent: DataFrame, key: str, source: str) -> DataFrame:
    """Distinct non-null child keys with no parent row (exact comparison)."""
    return (child.select(F.col(key).alias("batch_id")).where(F.col("batch_id").isNotNull()).distinct()
            .join(parent.select(F.col(key).alias("batch_id")).distinct(), "batch_id", "left_anti")
            .select(F.lit(source).alias("source"), "batch_id"))


def check_grain(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values occurring more than once (NULL is a value); with no keys, one row
    with the row count unless the table has exactly one row."""
    if not keys:
        return df.agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") != 1)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def acceptance(marts: dict[str, DataFrame], broken: dict[tuple[str, str], DataFrame], path: str) -> DataFrame:
    """Write what breaks each (mart, rule) to ``path`` and report the counts, rules without violations included."""
    tagged = [rows.select(F.lit(mart).alias("mart"), F.lit(rule).alias("rule"), F.to_json(F.struct("*")).alias("violation"))
              for (mart, rule), rows in broken.items()]
    reduce(DataFrame.unionByName, tagged).write.parquet(path)
    violations = next(iter(marts.values())).sparkSession.read.parquet(path)
    rules = lambda mart: F.explode(F.array(*[F.lit(rule) for name, rule in broken if name == mart]))
    sizes = [rows.agg(F.count(F.lit(1)).alias("checked_row_count"))
             .select(F.lit(mart).alias("mart"), rules(mart).alias("rule"), "checked_row_count") for mart, rows in marts.items()]
    found = violations.groupBy("mart", "rule").agg(F.count(F.lit(1)).alias("violation_count"))
    return (reduce(DataFrame.unionByName, sizes).join(found, ["mart", "rule"], "left").na.fill(0, ["violation_count"])
            .withColumn("ok", F.col("violation_count") == 0))


def upsert_payload_violations(events: DataFrame) -> DataFrame:
    """Upserts missing trust, school, period, submission time or the answers object."""
    incomplete = (F.col("trust_id").isNull() | F.col("school_id").isNull() | F.col("survey_period").isNull()
                  | F.col("submitted_at").isNull() | F.col("answers").isNull())
    return (events.where((F.col("operation") == "upsert") & incomplete)
            .select(F.lit("upsert_payload").alias("rule"), F.col("event_id").alias("id")))


def audit_status_violations(runs: DataFrame, consistent) -> DataFrame:
    """Audit rows whose fields disagree with their status."""
    return runs.where(~consistent).select(F.lit("audit_status").alias("rule"), F.col("run_id").alias("id"))


def reconcile_batches(delivered_lines: DataFrame, manifests: DataFrame, batch_of) -> DataFrame:
    """Delivered distinct lines per (batch, file) against each distinct manifest count,
    and manifested batches never delivered."""
    delivered = (delivered_lines.select(batch_of.alias("batch_id"), "source_file", "source_file_row_number")
                 .groupBy("batch_id", "source_file")
                 .agg(F.count_distinct("source_file_row_number").alias("delivered_row_count")))
    expected = manifests.select("batch_id", F.col("row_count").alias("expected_row_count")).distinct()
    mismatched = (delivered.join(expected, "batch_id", "inner")
                  .where(~F.col("delivered_row_count").eqNullSafe(F.col("expected_row_count"))))
    missing = (expected.join(delivered.select("batch_id").distinct(), "batch_id", "left_anti")
               .select("batch_id", F.lit(None).cast("string").alias("source_file"),
                       F.lit(0).cast("long").alias("delivered_row_count"), "expected_row_count"))
    return mismatched.select("batch_id", "source_file", "delivered_row_count", "expected_row_count") \
        .unionByName(missing)


def duplicate_deliveries(typed_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Events with at least two physical rows, and whether they have one logical row."""
    physical = typed_rows.groupBy("event_id").agg(F.count(F.lit(1)).alias("physical_row_count")) \
        .where(F.col("physical_row_count") >= 2)
    logical = events.groupBy("event_id").agg(F.count(F.lit(1)).alias("logical_row_count"))
    return (physical.join(logical, "event_id", "left")
            .withColumn("logical_row_count", F.coalesce("logical_row_count", F.lit(0)).cast("long"))
            .withColumn("ok", F.col("logical_row_count") == 1)
            .select("event_id", "physical_row_count", "logical_row_count", "ok"))


def catalog_coverage(fact: DataFrame, indicators: DataFrame, answers_catalog: DataFrame) -> DataFrame:
    """Fact answers of unknown questions, off-scale answers and adverse-flag disagreements."""
    combos = (fact.where(F.col("answer_value").isNotNull())
              .groupBy("question_code", "answer_value", "is_adverse_response")
              .agg(F.count(F.lit(1)).alias("row_count")))
    known = bounded_broadcast(indicators.select("question_code", F.lit(True).alias("_known")))
    scale = bounded_broadcast(answers_catalog.select(
        "question_code", F.lower("answer_value").alias("_key"), "is_adverse_answer"))
    joined = (combos.join(known, "question_code", "left")
              .join(scale, (combos["question_code"] == scale["question_code"])
                    & (F.lower(combos["answer_value"]) == scale["_key"]), "left")
              .select(combos["question_code"], "answer_value", "is_adverse_response", "row_count",
                      "_known", "_key", "is_adverse_answer"))
    issue = (F.when(F.col("_known").isNull(), F.lit("uncatalogued_question"))
             .when(F.col("_key").isNull(), F.lit("unknown_answer"))
             .when(~F.col("is_adverse_response").eqNullSafe(F.col("is_adverse_answer")), F.lit("adverse_mismatch")))
    return (joined.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .groupBy("question_code", "answer_value", "issue").agg(F.sum("row_count").alias("row_count")))


def suppression_leaks(mart: DataFrame, mart_name: str, item: str, protected: list[str]) -> DataFrame:
    """Protected columns that are non-null on suppressed rows, one row per column."""
    leaks = mart.where(F.col("is_suppressed")).select(
        F.lit(mart_name).alias("mart"), "trust_id", "school_id", "survey_period",
        F.col(item).alias("item_code"),
        F.explode(F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in protected])).alias("column_name"))
    return leaks.where(F.col("column_name").isNotNull())


def additivity(drivers: DataFrame, distribution: DataFrame, driver_tol: str = "0.06",
               share_tol: str = "0.001") -> DataFrame:
    """Driver contributions against the category change, answer shares against 1."""
    d = (drivers.where(F.col("category_change_pp").isNotNull())
         .groupBy("trust_id", "school_id", "survey_period", F.col("category_code").alias("item_code"))
         .agg(F.sum(F.col("category_change_contribution_pp").cast("decimal(20,2)")).alias("total"),
              F.first("category_change_pp").cast("decimal(20,2)").alias("expected"))
         .withColumn("total", F.coalesce("total", F.lit(0).cast("decimal(20,2)")))
         .where(F.abs(F.col("total") - F.col("expected")) > F.lit(driver_tol).cast("decimal(10,4)"))
         .select(F.lit("drivers").alias("check"), "trust_id", "school_id", "survey_period", "item_code",
                 F.col("total").cast("double"), F.col("expected").cast("double")))
    s = (distribution.where(~F.col("is_suppressed"))
         .groupBy("trust_id", "school_id", "survey_period", F.col("question_code").alias("item_code"))
         .agg(F.sum(F.col("response_rate").cast(R.RATE_TYPE)).alias("total"))
         .where(F.abs(F.col("total") - F.lit(1)) > F.lit(share_tol).cast("decimal(10,4)"))
         .select(F.lit("shares").alias("check"), "trust_id", "school_id", "survey_period", "item_code",
                 F.col("total").cast("double"), F.lit(1.0).alias("expected")))
    return d.unionByName(s)


def row_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Serialise rows to comparable text (NULL shown as ``\\N``)."""
    return df.select(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in columns])
                     .alias("row_text"))


def two_way(mart_name: str, mart_rows: DataFrame, recomputed_rows: DataFrame) -> DataFrame:
    """Rows found in the mart or the recomputation alone, each once; both sides are computed only once."""
    both = mart_rows.select("row_text", F.lit(True).alias("in_mart")).unionByName(
        recomputed_rows.select("row_text", F.lit(False).alias("in_mart")))
    return (both.groupBy("row_text").agg(F.bool_or("in_mart").alias("in_mart"), F.bool_and("in_mart").alias("only_mart"))
            .where("only_mart or not in_mart")
            .select(F.lit(mart_name).alias("mart"),
                    F.when(F.col("in_mart"), F.lit("mart_only")).otherwise(F.lit("recomputed_only")).alias("side"), "row_text"))


def tenant_isolation(published: DataFrame, tenants: DataFrame, tenant_col: str = "_tenant") -> DataFrame:
    """Per tenant: rows published to it and rows in it that belong to another tenant."""
    counts = published.groupBy(tenant_col).agg(
        F.count(F.lit(1)).alias("published_row_count"),
        F.count_if(~F.col("trust_id").eqNullSafe(F.col(tenant_col))).alias("foreign_row_count"))
    return (tenants.join(counts.withColumnRenamed(tenant_col, "trust_id"), "trust_id", "left")
            .select("trust_id",
                    F.coalesce("published_row_count", F.lit(0)).cast("long").alias("published_row_count"),
                    F.coalesce("foreign_row_count", F.lit(0)).cast("long").alias("foreign_row_count"))
            .withColumn("ok", (F.col("published_row_count") > 0) & (F.col("foreign_row_count") == 0)))


def differencing_risk(indicator: DataFrame) -> DataFrame:
    """Cells where exactly one school is suppressed while the trust adverse count is
    shown: subtracting the visible schools from the trust total reveals the hidden count.

    Works on the published indicator mart, so it sees exactly what readers see.
    """
    per_cell = indicator.groupBy("trust_id", "survey_period", "question_code").agg(
        F.count_if("is_suppressed").alias("suppressed_school_count"),
        F.max(F.when(F.col("is_suppressed"), F.col("school_id"))).alias("suppressed_school_id"),
        F.sum(F.when(~F.col("is_suppressed"), F.col("adverse_response_count"))).alias("_visible"),
        F.max("trust_adverse_response_count").alias("trust_adverse_response_count"))
    return (per_cell.where((F.col("suppressed_school_count") == 1) & F.col("trust_adverse_response_count").isNotNull())
            .select("trust_id", "survey_period", "question_code", "suppressed_school_id",
                    (F.col("trust_adverse_response_count") - F.coalesce("_visible", F.lit(0)))
                    .alias("recoverable_adverse_count")))
