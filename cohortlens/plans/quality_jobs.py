"""Data-quality jobs over the live build, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import cdc, cohorts
from cohortlens.operators import operations as ops
from cohortlens.operators import quality as Q
from cohortlens.operators import serving
from cohortlens.plans.build import Build
from cohortlens.session import new_work_dir
from cohortlens.sources.deliveries import batch_folder

COLLECTION = "wellbeing_submissions"
OPERATIONS = ["upsert", "delete"]


def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null, accepted-value and uniqueness rules on raw lines, typed changes and events.

    The lines are parsed once; all rules read the narrow columns stored from that.
    """
    path = f"{new_work_dir(spark, 'column-checks')}/lines"
    cdc.checked_lines(Build(spark, tables_dir).lines).write.parquet(path)
    lines = spark.read.parquet(path)
    rejected = lines.where(~F.col("is_object")).select("source_file").distinct()
    changes = lines.where("cast_ok").join(rejected, "source_file", "left_anti")
    present = lambda table, columns: {f"{table}.{c}.not_null": F.col(c).isNotNull() for c in columns}
    raw = {"raw.envelope.not_null": F.col("has_text")} | present("raw", ["source_file", "source_file_row_number"])
    typed = present("changes", ["event_id", "document_id", "operation", "source_version"])
    accepted = {"changes.operation.accepted_values": ("operation", OPERATIONS),
                "changes.collection_name.accepted_values": ("collection_name", [COLLECTION])}
    return (Q.violations(lines, raw, {}).unionByName(Q.violations(changes, typed, accepted))
            .unionByName(Q.unique_violations(cdc.dedup_events(changes), "events.event_id.unique", "event_id")))


def check_relationship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load runs and delivered files whose batch has no manifest."""
    b = Build(spark, tables_dir)
    manifests = b.table("batch_manifests")
    runs = Q.orphan_keys(b.table("load_runs"), manifests, "batch_id", "load_runs")
    files = Q.orphan_keys(b.lines.select(batch_folder().alias("batch_id")), manifests, "batch_id", "deliveries")
    return runs.unionByName(files)


def check_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch ids that occur in more than one manifest row."""
    return Q.check_grain(Build(spark, tables_dir).table("batch_manifests"), ["batch_id"])


def check_row_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts without a full payload, and audit rows that disagree with their status."""
    b = Build(spark, tables_dir)
    return Q.upsert_payload_violations(b.events).unionByName(
        Q.audit_status_violations(b.table("load_runs"), ops.audit_consistent()))


def reconcile_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered line counts against manifest counts, and batches never delivered."""
    b = Build(spark, tables_dir)
    return Q.reconcile_batches(b.lines, b.table("batch_manifests"), batch_folder())


def audit_duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events delivered more than once, with physical and logical counts."""
    b = Build(spark, tables_dir)
    return Q.duplicate_deliveries(b.changes, b.events)


def check_catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact answers missing from the catalogue or disagreeing with its adverse flag."""
    b = Build(spark, tables_dir)
    return Q.catalog_coverage(b.fact, b.indicators, b.answers_catalog)


def check_suppression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protected metrics that are non-null on suppressed rows of any mart."""
    b = Build(spark, tables_dir).materialize("fact", "indicator")
    parts = [
        Q.suppression_leaks(b.indicator, "indicator_analysis", "question_code",
                            ["adverse_response_count", "adverse_response_rate", "missing_response_rate"]),
        Q.suppression_leaks(b.category, "category_analysis", "category_code",
                            ["adverse_question_response_count", "adverse_question_response_rate",
                             "missing_question_response_rate"]),
        Q.suppression_leaks(b.distribution, "answer_distribution", "question_code",
                            ["response_count", "response_rate"]),
        Q.suppression_leaks(b.signals, "support_signals", "question_code",
                            ["adverse_response_count", "adverse_response_rate", "product_signal_level"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_additivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers that do not add up to the category change; shares that do not add up to 1."""
    b = Build(spark, tables_dir).materialize("fact", "indicator", "category")
    return Q.additivity(b.drivers, b.distribution)


def reconcile_aggregates(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Distribution, signal and trust totals recomputed from the fact, compared both ways."""
    b = Build(spark, tables_dir).materialize("fact", "indicator")
    fact = b.fact
    catalogued = F.broadcast(b.indicators.select("question_code"))
    # The distinct count shuffles the whole fact, so its rows per cohort are stored and serve all three marts.
    counted = f"{new_work_dir(spark, 'recomputed')}/cohorts"
    (fact.groupBy("trust_id", "school_id", "survey_period", "question_code")
     .agg(F.count_distinct("document_id").alias("e"), F.count_if("is_answered").alias("n"),
          F.count_if(F.col("is_answered") & F.coalesce("is_adverse_response", F.lit(False))).alias("a"))
     .write.parquet(counted))
    per_cohort = spark.read.parquet(counted)
    eligible = per_cohort.join(catalogued, "question_code", "left_semi").select(
        "trust_id", "school_id", "survey_period", "question_code", F.col("e").alias("_eligible"))
    answered = fact.where(F.col("is_answered")).join(catalogued, "question_code", "left_semi")
    scale = F.broadcast(b.answers_catalog.select("question_code", F.lower("answer_value").alias("_k"), "answer_value"))
    dist_counts = (answered.select("trust_id", "school_id", "survey_period", "question_code",
                                   F.lower("answer_value").alias("_k"))
                   .join(scale, ["question_code", "_k"])
                   .groupBy("trust_id", "school_id", "survey_period", "question_code", "answer_value")
                   .agg(F.count(F.lit(1)).alias("n"))
                   .join(eligible, ["trust_id", "school_id", "survey_period", "question_code"])
                   .withColumn("response_count", F.when(F.col("_eligible") >= k, F.col("n"))))
    dist_cols = ["trust_id", "school_id", "survey_period", "question_code", "answer_value", "response_count"]
    sig_counts = (answered.groupBy("trust_id", "school_id", "school_classification", "survey_period", "question_code")
                  .agg(F.count(F.lit(1)).alias("answered_response_count"),
                       F.count_if(F.coalesce("is_adverse_response", F.lit(False))).alias("a"))
                  .join(eligible, ["trust_id", "school_id", "survey_period", "question_code"])
                  .withColumn("adverse_response_count", F.when(F.col("_eligible") >= k, F.col("a"))))
    sig_cols = ["trust_id", "school_id", "school_classification", "survey_period", "question_code",
                "answered_response_count", "adverse_response_count"]
    trust = (per_cohort.groupBy("trust_id", "survey_period", "question_code")
             .agg(F.sum("e").alias("trust_eligible_submission_count"),
                  F.sum("n").alias("trust_answered_response_count"), F.sum("a").alias("_a"))
             .withColumn("trust_adverse_response_count",
                         F.when(F.col("trust_eligible_submission_count") >= k, F.col("_a"))))
    trust_cols = ["trust_id", "survey_period", "question_code", "trust_eligible_submission_count",
                  "trust_answered_response_count", "trust_adverse_response_count"]
    return (Q.two_way("answer_distribution", Q.row_text(b.distribution, dist_cols), Q.row_text(dist_counts, dist_cols))
            .unionByName(Q.two_way("support_signals", Q.row_text(b.signals, sig_cols), Q.row_text(sig_counts, sig_cols)))
            .unionByName(Q.two_way("parent_benchmark",
                                   Q.row_text(cohorts.parent_benchmark(cohorts.cohort_counts(fact), k), trust_cols),
                                   Q.row_text(trust, trust_cols))))


def check_tenant_isolation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the flagship mart one folder per tenant and check every folder."""
    b = Build(spark, tables_dir).materialize("current", "indicator")
    path = new_work_dir(spark, "tenant_check")
    serving.publish_by_tenant(b.indicator, path)
    return Q.tenant_isolation(serving.published_by_tenant(b.indicator, path), serving.allowed_tenants(b.current))


def suppression_differencing_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppressed school counts that the visible trust total and other schools reveal."""
    return Q.differencing_risk(Build(spark, tables_dir).indicator)


def mart_acceptance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules that the fact and the marts must meet before release: one row per mart and rule.

    The violating rows or keys are written first, tagged by mart and rule, and counted from there.
    """
    b = Build(spark, tables_dir).materialize("fact", "indicator", "category", "trend")
    marts = {
        "build_response_fact": b.fact, "indicator_analysis": b.indicator, "category_analysis": b.category,
        "response_trend": b.trend, "catalog_answers": b.answers_catalog.withColumn("answer_value", F.lower("answer_value")),
        "operational_health": ops.operational_health(
            b.lines, b.table("load_runs"), b.table("load_history"), b.table("query_log"), b.table("metering")),
    }
    cohort = ["trust_id", "school_id", "survey_period"]
    keys = {"build_response_fact": ["document_id", "question_code"], "indicator_analysis": [*cohort, "question_code"],
            "category_analysis": [*cohort, "category_code"], "catalog_answers": ["question_code", "answer_value"]}
    figures = ["failed_load_count_7d", "failed_query_count_24h", "raw_row_count", "total_credits_30d"]
    broken = {(mart, "unique_key"): Q.check_grain(marts[mart], key) for mart, key in keys.items()}
    broken |= {(mart, "required_keys"): marts[mart].where(" or ".join(f"{c} is null" for c in cohort))
               for mart in ("response_trend", "indicator_analysis", "category_analysis")}
    broken[("response_trend", "counts_add_up")] = marts["response_trend"].where(
        "answered_response_count + missing_response_count <> eligible_submission_count"
        " or adverse_response_count > answered_response_count")
    broken[("operational_health", "nonnegative")] = marts["operational_health"].where(
        " or ".join(f"{c} < 0" for c in figures))
    broken[("operational_health", "single_row")] = Q.check_grain(marts["operational_health"], [])
    return Q.acceptance(marts, broken, f"{new_work_dir(spark, 'acceptance')}/violations")
