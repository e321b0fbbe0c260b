"""Operational analytics: freshness, load-run audit, load history, query failures,
credit usage and the one-row pipeline health.

Every summary takes an explicit ``as_of`` instant instead of reading the clock,
so a rerun gives the same answer. Global summaries are single-row aggregates
(one partial aggregate per task, then a one-row merge).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2024, 11, 1, 0, 0, 0)
WORKLOADS = {"load": "SURVEY_LOAD_WH", "transform": "SURVEY_TRANSFORM_WH", "app": "SURVEY_APP_WH"}
EXPECTED_FAILURE_TAG = "survey_acceptance_expected_failure"
WARN_AFTER_DAYS = 7
ERROR_AFTER_DAYS = 30
STATUS_RANK = {"SUCCEEDED": 3, "FAILED": 2, "RUNNING": 1}


def _ts(as_of: dt.datetime):
    # An explicit UTC instant, independent of the session and host time zones.
    return F.lit(as_of.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def _within(col: str, as_of: dt.datetime, days: float):
    start = as_of - dt.timedelta(days=days)
    return (F.col(col) >= _ts(start)) & (F.col(col) <= _ts(as_of))


def tenant_freshness(changes: DataFrame) -> DataFrame:
    """Per non-null trust: last load, latest source time and distinct logical events."""
    return (changes.where(F.col("trust_id").isNotNull()).groupBy("trust_id")
            .agg(F.max("loaded_at").alias("last_loaded_at"),
                 F.max("source_updated_at").alias("latest_source_updated_at"),
                 F.count_distinct("event_id").alias("logical_event_count")))


def source_freshness(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row: newest load at or before ``as_of``, its age in whole hours and a verdict."""
    last = raw.where(F.col("loaded_at") <= _ts(as_of)).agg(F.max("loaded_at").alias("last_loaded_at"))
    # Fractions of a second count: an age just under a full hour is not yet an hour.
    age_seconds = (F.unix_micros(_ts(as_of)) - F.unix_micros("last_loaded_at")) / 1_000_000
    status = (F.when(F.col("last_loaded_at").isNull(), F.lit("error"))
              .when(age_seconds > ERROR_AFTER_DAYS * 86400, F.lit("error"))
              .when(age_seconds > WARN_AFTER_DAYS * 86400, F.lit("warn"))
              .otherwise(F.lit("pass")))
    return last.select("last_loaded_at", F.floor(age_seconds / 3600).cast("long").alias("age_hours"),
                       status.alias("freshness_status"))


def audit_consistent():
    """Whether an audit row agrees with its status (see :func:`audit_load_runs`)."""
    status = F.col("status")
    finished = status.isin("SUCCEEDED", "FAILED")
    bad = ((status == "RUNNING") & (F.col("completed_at").isNotNull() | F.col("exit_code").isNotNull())) \
        | (finished & (F.col("completed_at").isNull() | F.col("exit_code").isNull())) \
        | ((status == "SUCCEEDED") & (F.col("observed_batch_row_count").isNull()
                                      | (F.col("observed_batch_row_count") != F.col("expected_row_count")))) \
        | (F.col("expected_row_count") < 0)
    return ~F.coalesce(bad, F.lit(False))


def audit_load_runs(runs: DataFrame) -> DataFrame:
    """Latest state of each run from the append-only audit log, with a consistency verdict.

    Latest = greatest ``completed_at`` (NULL lowest), then SUCCEEDED over FAILED over RUNNING.
    """
    rank = F.lit(0)
    for name, value in STATUS_RANK.items():
        rank = F.when(F.col("status") == name, F.lit(value)).otherwise(rank)
    w = Window.partitionBy("run_id").orderBy(F.col("completed_at").desc_nulls_last(), rank.desc())
    latest = runs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return latest.select("run_id", "batch_id", "source_file", "status", "expected_row_count",
                         "observed_batch_row_count", "started_at", "completed_at", "exit_code",
                         audit_consistent().alias("consistent"))


def run_summary(latest_runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row of audited-run totals over 30 days, failures in 7, and the last failure."""
    in30 = _within("started_at", as_of, 30)
    in7 = _within("started_at", as_of, 7)
    failed = F.col("status") == "FAILED"
    failed_key = F.when(failed & (F.col("completed_at") <= _ts(as_of)),
                        F.struct(F.col("completed_at").alias("t"), F.col("source_file").alias("f")))
    return latest_runs.agg(
        F.count_if(in30).alias("audited_run_count_30d"),
        F.count_if(in30 & (F.col("status") == "SUCCEEDED")).alias("successful_run_count_30d"),
        F.count_if(in30 & failed).alias("failed_run_count_30d"),
        F.count_if(in7 & failed).alias("failed_run_count_7d"),
        F.max(F.when(failed & (F.col("completed_at") <= _ts(as_of)), F.col("completed_at"))).alias("last_audited_failure_at"),
        F.max_by(F.col("source_file"), failed_key).alias("last_audited_failed_file"))


def normalized_load_status():
    return F.replace(F.upper(F.col("status")), F.lit(" "), F.lit("_"))


def load_summary(history: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row: last success, last failure and its file, failures in 7 days.
    Partial loads count as failures."""
    rows = history.where(F.col("last_load_time") <= _ts(as_of)).withColumn("_status", normalized_load_status())
    success = F.col("_status") == "LOADED"
    failure = F.col("_status").isin("LOAD_FAILED", "PARTIALLY_LOADED")
    failed_key = F.when(failure, F.struct(F.col("last_load_time").alias("t"), F.col("file_name").alias("f")))
    return rows.agg(
        F.max(F.when(success, F.col("last_load_time"))).alias("last_copy_success_at"),
        F.max(F.when(failure, F.col("last_load_time"))).alias("last_copy_failure_at"),
        F.max_by(F.col("file_name"), failed_key).alias("last_copy_failed_file"),
        F.count_if(failure & _within("last_load_time", as_of, 7)).alias("account_failed_load_count_7d"))


def load_history_report(history: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Per file over the last ``days`` days: latest status, total rows and errors,
    the first error of the earliest load that has one, newest first."""
    rows = history.where(_within("last_load_time", as_of, days))
    first_error_key = F.when(F.col("first_error_message").isNotNull(), F.col("last_load_time"))
    w = Window.partitionBy("file_name").orderBy(F.col("last_load_time").desc(), F.col("status").asc())
    status = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select("file_name", "status")
    agg = rows.groupBy("file_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("error_count").alias("error_count"),
        F.min_by(F.col("first_error_message"), first_error_key).alias("first_error_message"),
        F.max("last_load_time").alias("last_load_time"))
    return (agg.join(status, "file_name")
            .select("file_name", "status", "row_count", "error_count", "first_error_message", "last_load_time")
            .orderBy(F.col("last_load_time").desc(), F.col("file_name").asc()))


def query_failure_summary(log: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row: failed queries in 24 hours and the last failure in 7 days, for the
    listed workloads, excluding failures tagged as expected."""
    rows = log.where(_within("start_time", as_of, 7)
                     & F.col("warehouse_name").isin(*WORKLOADS.values())
                     & (F.col("query_tag").isNull() | (F.col("query_tag") != EXPECTED_FAILURE_TAG)))
    failed = F.col("execution_status") != "SUCCESS"
    return rows.agg(F.count_if(failed & _within("start_time", as_of, 1)).alias("failed_query_count_24h"),
                    F.max(F.when(failed, F.col("start_time"))).alias("last_failed_query_at"))


def usage_cost_summary(metering: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, price: float = 0.0) -> DataFrame:
    """One row: credits per workload in 24 hours, totals for 24 hours and 30 days, and cost."""
    rows = metering.where(F.col("warehouse_name").isin(*WORKLOADS.values()) & _within("start_time", as_of, 30))
    day = _within("start_time", as_of, 1)
    credits = F.col("credits_used").cast("decimal(38,9)")

    def total(cond):
        return F.round(F.coalesce(F.sum(F.when(cond, credits)), F.lit(0).cast("decimal(38,9)")), 4).cast("decimal(38,4)")

    out = rows.agg(
        total(day & (F.col("warehouse_name") == WORKLOADS["load"])).alias("load_warehouse_credits_24h"),
        total(day & (F.col("warehouse_name") == WORKLOADS["transform"])).alias("transform_warehouse_credits_24h"),
        total(day & (F.col("warehouse_name") == WORKLOADS["app"])).alias("app_warehouse_credits_24h"),
        total(day).alias("total_credits_24h"),
        total(F.lit(True)).alias("total_credits_30d"),
        F.round(F.coalesce(F.sum(credits), F.lit(0).cast("decimal(38,9)")), 9).alias("_exact_30d"))
    price_dec = F.lit(str(price)).cast("decimal(38,9)")
    cost = F.when(price_dec > 0, F.round(F.col("total_credits_30d") * price_dec, 2).cast("decimal(38,2)"))
    return out.withColumn("approximate_cost_30d", cost.cast("decimal(38,2)")).drop("_exact_30d")


def operational_health(raw: DataFrame, runs: DataFrame, history: DataFrame, log: DataFrame,
                       metering: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, price: float = 0.0) -> DataFrame:
    """One row of operational status, also on empty inputs.

    Each input is reduced to a one-row aggregate first, so the combining joins
    are between single rows.
    """
    raw_part = raw.agg(F.max(F.when(F.col("loaded_at") <= _ts(as_of), F.col("loaded_at"))).alias("_raw_last"),
                       F.count(F.lit(1)).alias("raw_row_count"))
    run_part = run_summary(audit_load_runs(runs), as_of)
    load_part = load_summary(history, as_of)
    query_part = query_failure_summary(log, as_of)
    cost_part = usage_cost_summary(metering, as_of, price).select("total_credits_30d")
    one = F.lit(1)
    combined = (raw_part.withColumn("_k", one)
                .join(run_part.withColumn("_k", one), "_k")
                .join(load_part.withColumn("_k", one), "_k")
                .join(query_part.withColumn("_k", one), "_k")
                .join(cost_part.withColumn("_k", one), "_k"))
    last_success = F.greatest(F.col("_raw_last"), F.col("last_copy_success_at"))
    last_failure = F.greatest(F.col("last_audited_failure_at"), F.col("last_copy_failure_at"))
    use_history = F.col("last_audited_failure_at").isNull() | (
        F.col("last_copy_failure_at").isNotNull() & (F.col("last_copy_failure_at") > F.col("last_audited_failure_at")))
    failed_file = F.when(use_history, F.col("last_copy_failed_file")).otherwise(F.col("last_audited_failed_file"))
    failed_7d = F.col("failed_run_count_7d") + F.col("account_failed_load_count_7d")
    stale = last_success < _ts(as_of - dt.timedelta(days=WARN_AFTER_DAYS))
    status = (F.when(last_success.isNull(), F.lit("NO_DATA"))
              .when((failed_7d > 0) | (F.col("failed_query_count_24h") > 0), F.lit("ATTENTION"))
              .when(stale, F.lit("STALE"))
              .otherwise(F.lit("HEALTHY")))
    return combined.select(status.alias("operational_status"), last_success.alias("last_successful_load_at"),
                           last_failure.alias("last_failed_load_at"), failed_file.alias("last_failed_file"),
                           failed_7d.cast("long").alias("failed_load_count_7d"),
                           F.col("failed_query_count_24h").cast("long"), F.col("raw_row_count").cast("long"),
                           F.col("total_credits_30d"))
