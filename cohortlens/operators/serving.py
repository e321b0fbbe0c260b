"""Analyst reads over published marts: tenant scope, filter domain, slices,
rankings, pooled distributions and formula-safe CSV export.

Selections are parameters; they are validated against the tenant's domain
before any slice is returned. Filters on periods are applied after the marts
are computed, so previous-period and benchmark values use every period and school.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import rates as R
from cohortlens.functions.periods import period_key, period_order_desc, period_year, season_rank
from cohortlens.functions.text import csv_cell, plain_decimal_text
from cohortlens.session import shared_root


LAST_PERIOD_KEY = 2 ** 31 - 1


class SelectionError(ValueError):
    """A tenant, question, school or period outside the allowed domain."""


def default_tenant(current: DataFrame) -> str | None:
    """The trust with most current documents (ties: smallest id)."""
    row = (current.where(F.col("trust_id").isNotNull()).groupBy("trust_id").count()
           .orderBy(F.col("count").desc(), F.col("trust_id").asc()).select("trust_id").first())
    return None if row is None else row[0]


def allowed_tenants(current: DataFrame) -> DataFrame:
    """Default allow-list: every non-null trust of the current state."""
    return current.where(F.col("trust_id").isNotNull()).select("trust_id").distinct()


def require_tenant(trust_id: str, allowed: DataFrame) -> None:
    """Fail unless ``trust_id`` is on the allow-list (exact text)."""
    if allowed.where(F.col("trust_id") == F.lit(trust_id)).limit(1).count() == 0:
        raise SelectionError(f"unknown tenant: {trust_id!r}")


def tenant_scope(mart: DataFrame, trust_id: str, allowed: DataFrame, keep_trust: bool = False) -> DataFrame:
    """Rows of one allow-listed tenant; an unknown tenant is an error."""
    require_tenant(trust_id, allowed)
    scoped = mart.where(F.col("trust_id") == F.lit(trust_id))
    return scoped if keep_trust else scoped.drop("trust_id")


def publish_by_tenant(mart: DataFrame, path: str) -> None:
    """Write a mart to a new path with one folder per tenant, so each reader sees only its own.

    The files keep ``trust_id``; folder names carry it behind a letter, since a folder without a name
    would lose an empty id.
    """
    named = mart.withColumn("_tenant", F.concat(F.lit("t"), "trust_id"))
    # Brings a tenant's rows together, so that it gets few files; a very large tenant is still split.
    named.hint("rebalance", F.col("_tenant")).write.partitionBy("_tenant").parquet(path)


def published_by_tenant(mart: DataFrame, path: str) -> DataFrame:
    """The published rows with ``_tenant``, the tenant in whose folder they lie."""
    schema = T.StructType([*mart.schema.fields, T.StructField("_tenant", T.StringType())])
    stored = mart.sparkSession.read.schema(schema).parquet(path)
    return stored.withColumn("_tenant", F.substring("_tenant", 2, 2 ** 31 - 1))


def filter_domain(scoped_indicator: DataFrame) -> DataFrame:
    """Selectable schools, periods, categories and questions, each ordered from 1."""
    def values(domain: str, column: str) -> DataFrame:
        return scoped_indicator.select(F.lit(domain).alias("domain"), F.col(column).alias("value")).distinct()

    domains = (values("school", "school_id").unionByName(values("period", "survey_period"))
               .unionByName(values("category", "category_code")).unionByName(values("question", "question_code")))
    is_period = F.col("domain") == "period"
    w = Window.partitionBy("domain").orderBy(
        F.when(is_period, period_year(F.col("value"))).asc_nulls_last(),
        F.when(is_period, season_rank(F.col("value"))).asc_nulls_last(),
        F.col("value").asc_nulls_last())
    return domains.withColumn("sort_key", F.row_number().over(w).cast("int"))


def check_selected(domain: DataFrame, name: str, value) -> None:
    if value is None:
        return
    hit = domain.where((F.col("domain") == name) & (F.col("value") == F.lit(value))).limit(1).count()
    if hit == 0:
        raise SelectionError(f"{name} {value!r} is outside the selectable domain")


def period_place(label: Column) -> Column:
    """Orders periods as the domain does: labels without a year come after all others."""
    return F.coalesce(period_key(label), F.lit(LAST_PERIOD_KEY))


def series_slice(mart: DataFrame, domain: DataFrame, item_domain: str, item_column: str, item_value: str,
                 school_id: str | None = None, start: str | None = None, end: str | None = None) -> DataFrame:
    """One item's series for an optional school within an inclusive period range.

    ``mart`` is already restricted to one tenant. Sorted by period key then school.
    """
    check_selected(domain, item_domain, item_value)
    check_selected(domain, "school", school_id)
    check_selected(domain, "period", start)
    check_selected(domain, "period", end)
    rows = mart.where(F.col(item_column) == F.lit(item_value))
    if school_id is not None:
        rows = rows.where(F.col("school_id") == F.lit(school_id))
    if start is not None:
        rows = rows.where(period_place(F.col("survey_period")) >= period_place(F.lit(start)))
    if end is not None:
        rows = rows.where(period_place(F.col("survey_period")) <= period_place(F.lit(end)))
    return rows.orderBy(period_place(F.col("survey_period")), F.col("survey_period").asc_nulls_last(),
                        F.col("school_id").asc_nulls_first())


def latest_period(rows: DataFrame) -> str | None:
    """The latest period label present (chronological order, then label)."""
    row = rows.select("survey_period").where(F.col("survey_period").isNotNull()).distinct() \
        .orderBy(*period_order_desc()).first()
    return None if row is None else row[0]


def pooled_distribution(distribution: DataFrame) -> DataFrame:
    """Answer counts pooled across the given distribution rows (one tenant, question, period).

    A share is hidden if any contributing row is suppressed; the denominator is
    the total of the pooled counts over all answers.
    """
    pooled = distribution.groupBy("answer_value", "answer_display_order").agg(
        F.bool_or("is_suppressed").alias("is_suppressed"),
        F.sum("response_count").alias("response_count"))
    # One row per scale answer, so the total is a window over a handful of rows.
    total = F.sum("response_count").over(Window.partitionBy(F.lit(1)))
    out = pooled.withColumn("answered_response_count", total)
    return (out.withColumn("response_rate", F.when(~F.col("is_suppressed"),
                                                  R.rate(F.col("response_count"), F.col("answered_response_count")))
                           .cast("double"))
            .select("answer_value", "answer_display_order", "is_suppressed", "response_count",
                    "answered_response_count", "response_rate")
            .orderBy("answer_display_order", "answer_value"))


def top_drivers(drivers: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` largest absolute contributions, nulls last, then school and question."""
    order = [F.abs(F.col("category_change_contribution_pp")).desc_nulls_last(),
             F.col("school_id").asc_nulls_first(), F.col("question_code").asc()]
    top = drivers.orderBy(*order).limit(n)
    # At most n rows remain, so numbering them in one partition is bounded.
    w = Window.partitionBy(F.lit(1)).orderBy(*order)
    return (top.withColumn("rank_in_result", F.row_number().over(w).cast("int"))
            .select("rank_in_result", "school_id", "question_code", "category_change_contribution_pp",
                    "indicator_change_pp", "driver_rank"))


def school_drivers(drivers: DataFrame, school_id: str | None = None, survey_period: str | None = None) -> DataFrame:
    """The drivers of one school and period, by rank; ``drivers`` holds one tenant's category.

    What is not given comes from the latest contribution that is known (ties: smallest school).
    """
    rows = drivers
    if school_id is not None:
        rows = rows.where(F.col("school_id") == school_id)
    if survey_period is not None:
        rows = rows.where(F.col("survey_period") == survey_period)
    if school_id is None or survey_period is None:
        latest = (rows.where(F.col("category_change_contribution_pp").isNotNull())
                  .orderBy(*period_order_desc(), F.col("school_id").asc_nulls_last())
                  .select("school_id", "survey_period").first())
        if latest is None:
            return rows.limit(0)
        rows = rows.where(F.col("school_id").eqNullSafe(F.lit(latest.school_id))
                          & (F.col("survey_period") == latest.survey_period))
    return rows.orderBy("driver_rank")


def _positioned(rows: DataFrame, order: list) -> DataFrame:
    """Number the rows in one order without bringing them to one task.

    They are dealt to partitions by ranges of that order and numbered there; each partition then adds the number of
    rows in those before it, of which only one count for each partition is sorted. The dealt rows are stored first,
    so that both steps see the same ranges.
    """
    spark = rows.sparkSession
    shared_root(spark)
    dealt = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before, total = [], 0
    for part, count in sorted(map(tuple, dealt.groupBy("_part").count().collect())):
        before.append((part, total))
        total += count
    offsets = F.broadcast(spark.createDataFrame(before, "_part int, _before long"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    numbered = dealt.withColumn("_place", place).join(offsets, "_part")
    return numbered.withColumn("position", (F.col("_place") + F.col("_before")).cast("int")).drop("_part", "_place", "_before")


def worsening_schools(indicator: DataFrame, question_code: str, survey_period: str) -> DataFrame:
    """All schools for a question and period, by period change descending, nulls last."""
    rows = indicator.where((F.col("question_code") == question_code) & (F.col("survey_period") == survey_period))
    out = _positioned(rows, [F.col("period_change_pp").desc_nulls_last(), F.col("trust_id").asc(),
                             F.col("school_id").asc_nulls_first()])
    return out.select("position", "trust_id", "school_id", "adverse_response_rate",
                      "previous_adverse_response_rate", "period_change_pp", "movement_status").orderBy("position")


def benchmark_gaps(indicator: DataFrame, survey_period: str) -> DataFrame:
    """Unsuppressed rows of a period by gap to the trust benchmark, then by change."""
    rows = indicator.where((F.col("survey_period") == survey_period) & ~F.col("is_suppressed"))
    out = _positioned(rows, [F.col("trust_gap_pp").desc_nulls_last(), F.col("period_change_pp").desc_nulls_last(),
                             F.col("trust_id").asc(), F.col("school_id").asc_nulls_first(),
                             F.col("question_code").asc()])
    return out.select("position", "trust_id", "school_id", "question_code", "adverse_response_rate",
                      "trust_adverse_response_rate", "trust_gap_pp", "period_change_pp").orderBy("position")


def latest_ranking(slice_rows: DataFrame) -> DataFrame:
    """Latest period row per school of a slice, ranked by period change."""
    w_latest = Window.partitionBy("school_id").orderBy(*period_order_desc())
    latest = slice_rows.withColumn("_rn", F.row_number().over(w_latest)).where(F.col("_rn") == 1).drop("_rn")
    return _positioned(latest, [F.col("period_change_pp").desc_nulls_last(), F.col("school_id").asc_nulls_first()])


def headline_metrics(ranking: DataFrame) -> DataFrame:
    """One row: schools worsening and the leader, largest trust gap and its school,
    answered total and coverage warnings. Always one row, also on empty input."""
    worsening = F.col("movement_status") == "worsening"
    lead_key = F.when(worsening & F.col("period_change_pp").isNotNull(),
                      F.struct((-F.col("period_change_pp")).alias("k"), F.col("school_id").alias("s")))
    gap_key = F.when(F.col("trust_gap_pp").isNotNull(),
                     F.struct((-F.col("trust_gap_pp")).alias("k"), F.col("school_id").alias("s")))
    return ranking.agg(
        F.count_if(worsening).alias("worsening_count"),
        F.min_by(F.col("school_id"), lead_key).alias("leading_school_id"),
        F.max("trust_gap_pp").alias("largest_gap_pp"),
        F.min_by(F.col("school_id"), gap_key).alias("largest_gap_school_id"),
        F.coalesce(F.sum("answered_response_count"), F.lit(0)).cast("long").alias("answered_total"),
        F.count_if(F.col("coverage_status") != "adequate").alias("coverage_warning_count"))


def panel(rows: DataFrame, name: str, order: list, item: str | Column, value: str, school_id: str | Column = "school_id",
          survey_period: str | Column = "survey_period") -> DataFrame:
    """The rows of one dashboard panel in a common shape, numbered in ``order``."""
    as_column = lambda c: F.col(c) if isinstance(c, str) else c
    return _positioned(rows, order).select(
        F.lit(name).alias("panel"), "position", as_column(school_id).cast("string").alias("school_id"),
        as_column(survey_period).alias("survey_period"), as_column(item).alias("item_code"),
        F.col(value).cast("double").alias("value"))


def write_snapshot(panels: DataFrame, domain: DataFrame, freshness: DataFrame, selection: dict, path: str) -> None:
    """Write one JSON document: the selection, its choices, the panels and the tenant's freshness."""
    trust_id = selection["trust_id"]

    def grouped(rows: DataFrame, key: str, order: str, name: str) -> DataFrame:
        items = F.sort_array(F.collect_list(F.struct(order, *[c for c in rows.columns if c not in (key, order)])))
        return (rows.groupBy(key).agg(items.alias("items"))
                .agg(F.map_from_entries(F.collect_list(F.struct(key, "items"))).alias(name))
                .withColumn("trust_id", F.lit(trust_id)))

    chosen = F.struct(*[F.lit(value).cast("string").alias(name) for name, value in selection.items()])
    document = (freshness.where(F.col("trust_id") == trust_id)
                .select("trust_id", F.struct("last_loaded_at", "latest_source_updated_at", "logical_event_count").alias("freshness"))
                .join(grouped(domain, "domain", "sort_key", "choices"), "trust_id", "left")
                .join(grouped(panels, "panel", "position", "panels"), "trust_id", "left"))
    document.select(chosen.alias("selection"), "choices", "panels", "freshness").coalesce(1).write.json(path)


def trend_matrix(slice_rows: DataFrame, schools: list[str]) -> DataFrame:
    """One row per period, one rate column per school, plus the trust benchmark."""
    base = slice_rows.withColumn("_key", period_key(F.col("survey_period")))
    pivot = (base.groupBy("survey_period", "_key").pivot("school_id", schools)
             .agg(F.first("adverse_response_rate")))
    bench = base.groupBy("survey_period").agg(F.max("trust_adverse_response_rate").alias("trust_benchmark"))
    return pivot.join(bench, "survey_period", "left").orderBy(F.col("_key").asc_nulls_last(), "survey_period").drop("_key")


EXPORT_COLUMNS = [
    "school_id", "school_classification", "survey_period", "category_code", "question_code",
    "indicator_label", "eligible_submission_count", "answered_response_count", "missing_response_count",
    "is_suppressed", "adverse_response_count", "adverse_response_rate", "previous_adverse_response_rate",
    "period_change_pp", "trust_adverse_response_rate", "trust_gap_pp", "coverage_status",
    "movement_status", "interpretation_note",
]


def _cell_text(df: DataFrame, column: str):
    dtype = dict(df.dtypes)[column]
    c = F.col(column)
    if dtype in ("double", "float") or dtype.startswith("decimal"):
        return F.when(c.isNotNull(), plain_decimal_text(c, 4))
    if dtype == "boolean":
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def export_lines(slice_rows: DataFrame, order: list) -> DataFrame:
    """CSV lines of a slice: a header line, then one line per row in ``order``.

    The slice is one tenant's series for one question, so numbering its rows in
    one ordered window is bounded by schools x periods.
    """
    spark = slice_rows.sparkSession
    line = F.concat_ws(",", *[csv_cell(_cell_text(slice_rows, c)) for c in EXPORT_COLUMNS])
    body = (slice_rows.withColumn("line", line)
            .withColumn("line_number", (F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)) + 1).cast("long"))
            .select("line_number", "line"))
    header = spark.createDataFrame([(1, ",".join(EXPORT_COLUMNS))], "line_number long, line string")
    return header.unionByName(body)


def write_csv(lines: DataFrame, path: str) -> str:
    """Write CSV lines as one text file with CRLF line ends; return the folder."""
    (lines.orderBy("line_number").coalesce(1).select("line")
     .write.mode("overwrite").option("lineSep", "\r\n").text(path))
    return path
