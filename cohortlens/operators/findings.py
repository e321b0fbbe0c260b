"""Findings that people read: groups compared within a trust, cards with the main changes, and restated figures.

All three start from counts per cohort. Only :func:`restated_cohorts` goes back to single submissions, and only to
those of cohorts whose figures changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import rates as R
from cohortlens.functions.periods import period_order
from cohortlens.functions.sizing import bounded_broadcast
from cohortlens.functions.text import plain_decimal_text
from cohortlens.operators import cohorts

DIMENSIONS = ("year_group", "school_classification")
COMPARISON_COLUMNS = [
    "trust_id", "survey_period", "question_code", "dimension", "dimension_value", "eligible_submission_count",
    "answered_response_count", "is_suppressed", "adverse_response_count", "adverse_response_rate",
    "missing_response_rate", "trust_adverse_response_rate", "trust_gap_pp",
]


def cohort_comparison(fact: DataFrame, indicators: DataFrame, k: int = cohorts.DEFAULT_MIN_COHORT,
                      dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Answers to catalogued questions by each value of each dimension, beside the benchmark of the whole trust.

    The fact is counted once for all combinations of the dimensions; each dimension then sums those counts.
    NULL is a value like any other. Groups below ``k`` submissions keep their row but hide their adverse answers.
    """
    catalogued = bounded_broadcast(indicators.select("question_code").distinct())
    keys = ["trust_id", "survey_period", "question_code"]
    counted = (fact.where("trust_id is not null and survey_period is not null")
               .join(catalogued, "question_code", "left_semi")
               .groupBy(*keys, *dimensions).agg(*cohorts.count_measures()))
    measures = [c for c in counted.columns if c.endswith("_count")]
    values = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(name).alias("dimension_value")) for name in dimensions])
    groups = (counted.select(*keys, *measures, F.inline(values)).groupBy(*keys, "dimension", "dimension_value")
              .agg(*[F.sum(c).alias(c) for c in measures]))
    trust = cohorts.parent_benchmark(groups.where(F.col("dimension") == dimensions[0]), k).select(*keys, "trust_adverse_response_rate")
    gap = R.points_change(F.col("adverse_response_rate"), F.col("trust_adverse_response_rate"))
    return cohorts.publish_doubles(cohorts.suppress_small_cohorts(groups, k).join(trust, keys)
                                   .withColumn("trust_gap_pp", gap).select(*COMPARISON_COLUMNS))


PERSISTENT_RATE = "0.20"
PERSISTENT_PERIODS = 2
CARD_COLUMNS = ["trust_id", "survey_period", "card", "school_id", "category_code", "question_code", "value",
                "adverse_response_rate", "answered_response_count", "interpretation_note", "headline"]


def _with_high_rate_runs(rated: DataFrame) -> DataFrame:
    """Add `_run`: for how many periods in a row, up to its own, the row's school and question had a high rate."""
    series = ["trust_id", "school_id", "question_code"]
    history = Window.partitionBy(*series).orderBy(*period_order())
    is_low = F.col("adverse_response_rate").cast(R.RATE_TYPE) < F.lit(PERSISTENT_RATE).cast(R.RATE_TYPE)
    placed = rated.withColumn("_place", F.row_number().over(history)).withColumn("_low", is_low)
    last_low = F.max(F.when(F.col("_low"), F.col("_place"))).over(history)
    return placed.withColumn("_run", F.col("_place") - F.coalesce(last_low, F.lit(0))).drop("_place", "_low")


def insight_cards(indicator: DataFrame) -> DataFrame:
    """The most telling school and question of each trust and period, as at most four cards.

    Cards: the largest worsening, the largest improvement, the longest run of high rates and the largest gap above the
    trust. Equal values go to the higher rate, then the smaller school and question. Hidden rates give no card.
    """
    rated = _with_high_rate_runs(indicator.where(F.col("adverse_response_rate").isNotNull()))
    movement, change, gap = F.col("movement_status"), F.col("period_change_pp"), F.col("trust_gap_pp")
    school = F.coalesce("school_id", F.lit("a school without id"))
    question = F.concat(F.coalesce("indicator_label", "question_code"), F.lit(" ("), F.col("question_code"), F.lit(")"))

    def card(name: str, applies: Column, value: Column, order: Column, sentence: str) -> Column:
        value = value.cast("double")
        words = F.format_string(sentence, school, question, plain_decimal_text(F.abs(value), 2), F.col("survey_period"))
        return F.when(applies, F.struct(F.lit(name).alias("card"), value.alias("value"), order.cast("double").alias("order"),
                                        words.alias("headline")))

    cards = F.array_compact(F.array(
        card("largest_worsening", movement == "worsening", change, -change,
             "%s: adverse answers on %s rose by %s percentage points in %s."),
        card("largest_improvement", movement == "improving", change, change,
             "%s: adverse answers on %s fell by %s percentage points in %s."),
        card("persistent_high", F.col("_run") >= PERSISTENT_PERIODS, F.col("_run"), -F.col("_run"),
             "%s: adverse answers on %s have been high for %s periods in a row up to %s."),
        card("benchmark_gap", gap > 0, gap, -gap,
             "%s: adverse answers on %s are %s percentage points above the trust in %s.")))
    shown = ["category_code", "adverse_response_rate", "answered_response_count", "interpretation_note"]
    found = rated.select("trust_id", "survey_period", "school_id", "question_code", *shown, F.inline(cards))
    # The least of these rows is the card's: no sort, and partial results before the shuffle.
    best = F.min(F.struct("order", -F.col("adverse_response_rate"), F.col("school_id").isNull(), "school_id", "question_code",
                          "value", "headline", *shown))
    return (found.groupBy("trust_id", "survey_period", "card").agg(best.alias("best"))
            .select("trust_id", "survey_period", "card", "best.*").select(*CARD_COLUMNS))


COHORT = ["trust_id", "school_id", "survey_period", "question_code"]
_COMPARED = ["eligible_submission_count", "answered_response_count", "adverse_response_count", "adverse_response_rate",
             "is_suppressed"]
RESTATED_COLUMNS = [
    *COHORT, "published_eligible_submission_count", "current_eligible_submission_count",
    "published_answered_response_count", "current_answered_response_count", "published_adverse_response_rate",
    "current_adverse_response_rate", "revision_pp", "added_submission_count", "removed_submission_count",
    "corrected_submission_count",
]


def _same_cohort(left: DataFrame, right: DataFrame) -> Column:
    same = F.lit(True)
    for name in COHORT:
        same = same & left[name].eqNullSafe(right[name])
    return same


def restated_cohorts(published: DataFrame, current: DataFrame) -> DataFrame:
    """Cohorts of one indicator mart whose figures differ in a later one, or which it lacks."""
    before = published.select(*COHORT, *[F.col(c).alias(f"published_{c}") for c in _COMPARED])
    now = current.select(*COHORT, F.lit(True).alias("_found"), *[F.col(c).alias(f"current_{c}") for c in _COMPARED])
    joined = before.join(now, _same_cohort(before, now), "left").drop(*[now[c] for c in COHORT])
    differs = F.col("_found").isNull()
    for name in _COMPARED:
        differs = differs | ~F.col(f"published_{name}").eqNullSafe(F.col(f"current_{name}"))
    revision = R.points_change(F.col("current_adverse_response_rate"), F.col("published_adverse_response_rate"))
    return joined.where(differs).withColumn("revision_pp", revision.cast("double")).drop("_found")


def explain_restatements(restated: DataFrame, fact_before: DataFrame, fact_now: DataFrame) -> DataFrame:
    """Add how many submissions joined, left or changed their answer in each restated cohort.

    ``restated`` is read three times, so callers store it first. Only submissions of its cohorts are shuffled.
    """
    cohort = bounded_broadcast(restated.select(*COHORT))

    def answers(fact: DataFrame, side: str) -> DataFrame:
        return fact.join(cohort, _same_cohort(fact, cohort), "left_semi").select(
            *COHORT, "document_id", F.lit(side).alias("side"), "answer_value")

    both = answers(fact_before, "before").unionByName(answers(fact_now, "now"))
    at = lambda side: F.max(F.when(F.col("side") == side, F.struct("answer_value")))
    documents = both.groupBy(*COHORT, "document_id").agg(at("before").alias("before"), at("now").alias("now"))
    old, new = F.col("before"), F.col("now")
    reasons = documents.groupBy(*COHORT).agg(
        F.count_if(old.isNull()).alias("added_submission_count"), F.count_if(new.isNull()).alias("removed_submission_count"),
        F.count_if(old.isNotNull() & new.isNotNull() & ~old["answer_value"].eqNullSafe(new["answer_value"]))
        .alias("corrected_submission_count"))
    counts = [c for c in reasons.columns if c not in COHORT]
    return (restated.join(reasons, _same_cohort(restated, reasons), "left").drop(*[reasons[c] for c in COHORT])
            .na.fill(0, counts).select(*RESTATED_COLUMNS))
