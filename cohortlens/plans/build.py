"""The full build from delivered lines to the response fact and the marts.

One ``Build`` holds the lazily composed DataFrames of a tables folder so each
job can take the stage it needs; Catalyst sees one plan per output and prunes
what that output does not read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.sizing import bounded_broadcast
from cohortlens.operators import cdc, cohorts, operations
from cohortlens.session import new_work_dir
from cohortlens.sources import catalog, deliveries, tables


@dataclass
class Build:
    spark: SparkSession
    tables_dir: str
    min_cohort: int = cohorts.DEFAULT_MIN_COHORT

    def __post_init__(self) -> None:
        # Calendar dates and as-of instants are UTC throughout.
        self.spark.conf.set("spark.sql.session.timeZone", "UTC")

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.tables_dir, name)

    @cached_property
    def lines(self) -> DataFrame:
        return tables.deliveries(self.spark, self.tables_dir)

    @cached_property
    def indicators(self) -> DataFrame:
        return tables.indicator_catalog(self.spark, self.tables_dir)

    @cached_property
    def scales(self) -> DataFrame:
        return tables.answer_scale(self.spark, self.tables_dir)

    @cached_property
    def rules(self) -> DataFrame:
        return catalog.question_rules(self.indicators, self.scales)

    @cached_property
    def answers_catalog(self) -> DataFrame:
        return catalog.catalog_answers(self.indicators, self.scales)

    @cached_property
    def accepted(self) -> DataFrame:
        return deliveries.accepted_lines(self.lines)

    @cached_property
    def changes(self) -> DataFrame:
        return cdc.type_envelopes(self.accepted)

    @cached_property
    def events(self) -> DataFrame:
        return cdc.dedup_events(self.changes)

    @cached_property
    def latest(self) -> DataFrame:
        return cdc.latest_state(self.events)

    @cached_property
    def current(self) -> DataFrame:
        return cdc.current_state(self.latest)

    @cached_property
    def fact(self) -> DataFrame:
        return cdc.response_fact(self.current, self.rules)

    @cached_property
    def trend(self) -> DataFrame:
        return cohorts.response_trend(self.fact)

    @cached_property
    def indicator(self) -> DataFrame:
        return cohorts.indicator_analysis(self.fact, self.indicators, self.min_cohort)

    @cached_property
    def category(self) -> DataFrame:
        return cohorts.category_analysis(self.fact, self.indicators, self.min_cohort)

    @cached_property
    def drivers(self) -> DataFrame:
        return cohorts.change_drivers(self.indicator, self.category)

    @cached_property
    def distribution(self) -> DataFrame:
        return cohorts.answer_distribution(self.fact, self.answers_catalog, self.indicator)

    @cached_property
    def signals(self) -> DataFrame:
        return cohorts.support_signals(self.fact, self.indicators, self.indicator)

    @cached_property
    def freshness(self) -> DataFrame:
        return operations.tenant_freshness(self.changes)

    def materialize(self, *names: str) -> "Build":
        """Write the named stages to the shared work folder and read them back.

        Used by jobs that read a stage several times (parameter defaults, domain
        checks, then the result): the stage is computed once, and a lost
        executor re-reads the files instead of recomputing the chain.
        """
        root = new_work_dir(self.spark, "stages")
        for name in names:
            df = getattr(self, name)
            path = f"{root}/{name}"
            df.write.mode("overwrite").parquet(path)
            self.__dict__[name] = self.spark.read.parquet(path).select(*df.columns)
        return self

    def store_changes(self) -> "Build":
        """Parse the delivered lines once and store them typed; the files to reject are found from that, without a second parse."""
        path = f"{new_work_dir(self.spark, 'stages')}/judged"
        cdc.judged_lines(self.lines).write.parquet(path)
        judged = self.spark.read.parquet(path)
        rejected = judged.where("not is_object").select("source_file").distinct()
        self.__dict__["changes"] = (
            judged.where("cast_ok").join(bounded_broadcast(rejected, deliveries.MAX_BROADCAST_FILES), "source_file", "left_anti")
            .select([c for c in judged.columns if c not in ("is_object", "cast_ok")]))
        return self


def build_from_lines(spark: SparkSession, tables_dir: str, lines: DataFrame) -> Build:
    """A build over the given delivery lines (a slice, or a stored raw history)."""
    b = Build(spark, tables_dir)
    b.__dict__["lines"] = lines
    return b


def build_from_raw_history(spark: SparkSession, tables_dir: str, raw: DataFrame) -> Build:
    """A build over stored raw history, which holds accepted files only, so the
    skip-file check (a second parse of every line) is not repeated."""
    b = build_from_lines(spark, tables_dir, raw)
    b.__dict__["accepted"] = raw
    return b


def build_from_fact(spark: SparkSession, tables_dir: str, fact: DataFrame) -> Build:
    """A build whose fact is given (for instance a stored snapshot) instead of derived."""
    b = Build(spark, tables_dir)
    b.__dict__["fact"] = fact
    return b
