"""Operational jobs, each ``(spark, tables_dir) -> DataFrame`` at the default ``as_of``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import operations as ops
from cohortlens.plans.build import Build


def tenant_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trust: last load, latest source time and distinct logical events (replays included)."""
    return ops.tenant_freshness(Build(spark, tables_dir).changes)


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freshness verdict of raw history."""
    return ops.source_freshness(Build(spark, tables_dir).lines)


def audit_load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest state of each audited load run with its consistency verdict."""
    return ops.audit_load_runs(Build(spark, tables_dir).table("load_runs"))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audited-run totals over 30 days and the last failure."""
    return ops.run_summary(ops.audit_load_runs(Build(spark, tables_dir).table("load_runs")))


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Auto-load history summary."""
    return ops.load_summary(Build(spark, tables_dir).table("load_history"))


def load_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file load history of the last 14 days, newest first."""
    return ops.load_history_report(Build(spark, tables_dir).table("load_history"))


def query_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed queries of the listed workloads."""
    return ops.query_failure_summary(Build(spark, tables_dir).table("query_log"))


def usage_cost_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits per workload and totals."""
    return ops.usage_cost_summary(Build(spark, tables_dir).table("metering"))


def operational_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row operational status."""
    b = Build(spark, tables_dir)
    return ops.operational_health(b.lines, b.table("load_runs"), b.table("load_history"),
                                  b.table("query_log"), b.table("metering"))
