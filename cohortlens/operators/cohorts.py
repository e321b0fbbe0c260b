"""Suppression-aware cohort analytics over the response fact.

All marts start from one aggregation of the fact (map-side partial
aggregation, then a shuffle of per-cohort counts only). Everything after that
-- trust benchmark, suppression, previous period, status -- runs on the
aggregated rows, which are orders of magnitude smaller than the fact.

Ratios are exact decimals (see :mod:`cohortlens.functions.rates`) and are cast
to double only on output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import rates as R
from cohortlens.functions.periods import period_order
from cohortlens.functions.sizing import bounded_broadcast

MIXED_CLASSIFICATIONS = "Mixed source classifications"
DEFAULT_MIN_COHORT = 10
LIMITED_MISSING_RATE = "0.20"
MOVEMENT_THRESHOLD_PP = 1
ELEVATED_RATE = (1, 5)   # adverse / answered >= 1/5
WATCH_RATE = (1, 10)     # adverse / answered >= 1/10

SCHOOL_KEYS = ["trust_id", "school_id", "survey_period"]


def _classification_label(min_col: str = "_cls_min", max_col: str = "_cls_max"):
    """The single distinct non-null classification, else the mixed label (also if all NULL)."""
    return F.when(F.col(min_col) == F.col(max_col), F.col(min_col)).otherwise(F.lit(MIXED_CLASSIFICATIONS))


def count_measures():
    # The fact has one row per (document, question), so within a question-level
    # cohort the distinct documents are the rows: count(*) avoids a distinct shuffle.
    return [
        F.count(F.lit(1)).alias("eligible_submission_count"),
        F.count_if(F.col("is_answered")).alias("answered_response_count"),
        F.count_if(~F.col("is_answered")).alias("missing_response_count"),
        F.count_if(F.col("is_answered") & F.coalesce(F.col("is_adverse_response"), F.lit(False)))
         .alias("adverse_response_count"),
    ]


def response_trend(fact: DataFrame) -> DataFrame:
    """Unsuppressed counts and adverse rate per trust, school, classification, period and question."""
    keys = ["trust_id", "school_id", "school_classification", "survey_period", "question_code"]
    agg = fact.groupBy(*keys).agg(*count_measures())
    return agg.withColumn("adverse_response_rate",
                          R.rate(F.col("adverse_response_count"), F.col("answered_response_count")))


def cohort_counts(fact: DataFrame) -> DataFrame:
    """Counts per (trust, school, period, question) across classifications, with one label.

    Two levels: the fact is hash-aggregated per (cohort, classification) with
    map-side partial aggregation; the label (min == max over non-null values)
    is then taken over those few rows per cohort, so no string min/max ever
    runs over fact rows (that would force a sort-based aggregate).
    """
    keys = ["trust_id", "school_id", "survey_period", "question_code"]
    per_class = fact.groupBy(*keys, "school_classification").agg(*count_measures())
    agg = per_class.groupBy(*keys).agg(
        F.min("school_classification").alias("_cls_min"),
        F.max("school_classification").alias("_cls_max"),
        *[F.sum(c).alias(c) for c in ["eligible_submission_count", "answered_response_count",
                                      "missing_response_count", "adverse_response_count"]])
    return agg.select(*keys, _classification_label().alias("school_classification"),
                      *[F.col(c).cast("long").alias(c) for c in ["eligible_submission_count",
                                                                 "answered_response_count",
                                                                 "missing_response_count",
                                                                 "adverse_response_count"]])


def parent_benchmark(cohorts: DataFrame, k: int = DEFAULT_MIN_COHORT,
                     item: str = "question_code", prefix: str = "trust_",
                     answered: str = "answered_response_count",
                     adverse: str = "adverse_response_count",
                     eligible: str = "eligible_submission_count") -> DataFrame:
    """Trust benchmark per (trust, period, item) from summed school counts.

    Suppressed schools are included; the rate is a ratio of sums, not a mean of
    rates. The adverse count and rate are NULL when the trust total is below ``k``.
    """
    sums = cohorts.groupBy("trust_id", "survey_period", item).agg(
        F.sum(eligible).alias(f"{prefix}{eligible}"),
        F.sum(answered).alias(f"{prefix}{answered}"),
        F.sum(adverse).alias(f"_{prefix}adverse_raw"))
    return _mask_benchmark(sums, k, prefix, answered, adverse, eligible)


def _mask_benchmark(df: DataFrame, k: int, prefix: str, answered: str, adverse: str, eligible: str) -> DataFrame:
    small = F.col(f"{prefix}{eligible}") < k
    rate_name = adverse.replace("_count", "_rate")
    return (df.withColumn(f"{prefix}{adverse}", F.when(~small, F.col(f"_{prefix}adverse_raw")))
              .withColumn(f"{prefix}{rate_name}",
                          F.when(~small, R.rate(F.col(f"_{prefix}adverse_raw"), F.col(f"{prefix}{answered}"))))
              .drop(f"_{prefix}adverse_raw"))


def _trust_window_benchmark(df: DataFrame, item: str, k: int, answered: str, adverse_raw: str,
                            adverse: str, eligible: str) -> DataFrame:
    """Trust sums as partition sums over (trust, period, item): no self-join, no extra scan."""
    w = Window.partitionBy("trust_id", "survey_period", item)
    with_sums = (df.withColumn(f"trust_{eligible}", F.sum(eligible).over(w))
                   .withColumn(f"trust_{answered}", F.sum(answered).over(w))
                   .withColumn("_trust_adverse_raw", F.sum(adverse_raw).over(w)))
    return _mask_benchmark(with_sums, k, "trust_", answered, adverse, eligible)


def suppress_small_cohorts(cohorts: DataFrame, k: int = DEFAULT_MIN_COHORT,
                           adverse: str = "adverse_response_count",
                           answered: str = "answered_response_count",
                           missing: str = "missing_response_count",
                           eligible: str = "eligible_submission_count",
                           missing_denominator=None, keep_raw: bool = False) -> DataFrame:
    """Flag cohorts with fewer than ``k`` eligible submissions and mask their
    adverse count, adverse rate and missing rate. No row is dropped.

    ``missing_denominator`` defaults to the eligible count; category marts pass
    answered + missing instead.
    """
    suppressed = F.col(eligible) < k
    denominator = F.col(eligible) if missing_denominator is None else missing_denominator
    rate_name = adverse.replace("_count", "_rate")
    missing_rate_name = missing.replace("_count", "_rate")
    out = (cohorts.withColumn("is_suppressed", suppressed)
           .withColumn("_adverse_raw", F.col(adverse))
           .withColumn(rate_name, F.when(~suppressed, R.rate(F.col(adverse), F.col(answered))))
           .withColumn(missing_rate_name, F.when(~suppressed, R.rate(F.col(missing), denominator)))
           .withColumn(adverse, F.when(~suppressed, F.col(adverse))))
    return out if keep_raw else out.drop("_adverse_raw")


def period_change(df: DataFrame, item: str = "question_code",
                  adverse: str = "adverse_response_count",
                  answered: str = "answered_response_count",
                  rate_col: str = "adverse_response_rate") -> DataFrame:
    """Previous observed period's masked values and the change in points.

    Previous = the nearest earlier row of the same (trust, school, item) in
    chronological period order; absent periods are skipped. The change uses
    the rounded rates.
    """
    w = Window.partitionBy("trust_id", "school_id", item).orderBy(*period_order())
    return (df.withColumn(f"previous_{adverse}", F.lag(adverse).over(w))
              .withColumn(f"previous_{answered}", F.lag(answered).over(w))
              .withColumn(f"previous_{rate_col}", F.lag(rate_col).over(w))
              .withColumn("period_change_pp", R.points_change(F.col(rate_col), F.col(f"previous_{rate_col}"))))


def classify_status(df: DataFrame, missing_rate: str = "missing_response_rate",
                    rate_col: str = "adverse_response_rate") -> DataFrame:
    """Coverage (suppressed / limited / adequate) and movement
    (no_comparison / worsening / improving / stable) labels."""
    coverage = (F.when(F.col("is_suppressed"), F.lit("suppressed"))
                .when(F.col(missing_rate) >= F.lit(LIMITED_MISSING_RATE).cast(R.RATE_TYPE), F.lit("limited"))
                .otherwise(F.lit("adequate")))
    change = R.points_change(F.col(rate_col), F.col(f"previous_{rate_col}"))
    movement = (F.when(F.col(f"previous_{rate_col}").isNull(), F.lit("no_comparison"))
                .when(change >= MOVEMENT_THRESHOLD_PP, F.lit("worsening"))
                .when(change <= -MOVEMENT_THRESHOLD_PP, F.lit("improving"))
                .otherwise(F.lit("stable")))
    return df.withColumn("coverage_status", coverage).withColumn("movement_status", movement)


INDICATOR_COLUMNS = [
    "trust_id", "school_id", "school_classification", "survey_period", "question_code",
    "indicator_label", "category_code", "category_label", "direction", "interpretation_note",
    "eligible_submission_count", "answered_response_count", "missing_response_count",
    "is_suppressed", "adverse_response_count", "adverse_response_rate", "missing_response_rate",
    "trust_eligible_submission_count", "trust_answered_response_count",
    "trust_adverse_response_count", "trust_adverse_response_rate",
    "previous_adverse_response_count", "previous_answered_response_count",
    "previous_adverse_response_rate", "period_change_pp", "trust_gap_pp",
    "coverage_status", "movement_status",
]

DOUBLE_SUFFIXES = ("_rate", "_pp")


def publish_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal rate and points columns to double for publication."""
    return df.select(*[F.col(c).cast("double").alias(c) if c.endswith(DOUBLE_SUFFIXES) else F.col(c)
                       for c in df.columns])


def indicator_analysis(fact: DataFrame, indicators: DataFrame, k: int = DEFAULT_MIN_COHORT,
                       publish: bool = True) -> DataFrame:
    """Flagship mart: per school, period and catalogued question, suppressed rates
    with labels, trust benchmark, previous period, change, gap and status.

    Cohorts whose trust or period is NULL have no trust benchmark and are left
    out, as an equi-join on those keys would leave them out.
    """
    labels = bounded_broadcast(indicators.select(
        "question_code", "indicator_label", "category_code", "category_label",
        "direction", "interpretation_note"))
    cohorts = (cohort_counts(fact)
               .where(F.col("trust_id").isNotNull() & F.col("survey_period").isNotNull())
               .join(labels, "question_code", "inner"))
    protected = suppress_small_cohorts(cohorts, k, keep_raw=True)
    benchmarked = _trust_window_benchmark(protected, "question_code", k, "answered_response_count",
                                          "_adverse_raw", "adverse_response_count",
                                          "eligible_submission_count")
    changed = period_change(benchmarked)
    out = classify_status(changed).withColumn(
        "trust_gap_pp", R.points_change(F.col("adverse_response_rate"), F.col("trust_adverse_response_rate")))
    out = out.select(*INDICATOR_COLUMNS)
    return publish_doubles(out) if publish else out


CATEGORY_COLUMNS = [
    "trust_id", "school_id", "school_classification", "survey_period", "category_code",
    "category_label", "eligible_submission_count", "indicator_count", "is_suppressed",
    "answered_question_response_count", "missing_question_response_count",
    "missing_question_response_rate", "adverse_question_response_count",
    "adverse_question_response_rate", "trust_answered_question_response_count",
    "trust_adverse_question_response_count", "trust_adverse_question_response_rate",
    "previous_answered_question_response_count", "previous_adverse_question_response_count",
    "previous_adverse_question_response_rate", "period_change_pp", "trust_gap_pp",
]


def category_analysis(fact: DataFrame, indicators: DataFrame, k: int = DEFAULT_MIN_COHORT,
                      publish: bool = True) -> DataFrame:
    """Per school, period and category: pooled question responses with suppression,
    trust benchmark and period change (no status columns).

    Eligible submissions are distinct documents across the category's questions. Only they are
    counted over documents; everything else comes from counts per question and classification.
    """
    keys = ["trust_id", "school_id", "survey_period"]
    known = fact.where(F.col("trust_id").isNotNull() & F.col("survey_period").isNotNull())
    categories = bounded_broadcast(indicators.select("question_code", "category_code", "category_label"))
    groups = [*keys, "category_code", "category_label"]
    by_question = (known.groupBy(*keys, "question_code", "school_classification").agg(*count_measures())
                   .join(categories, "question_code").withColumn("eligible_submission_count", F.lit(0)))
    documents = (known.join(categories, "question_code").select(*groups, "document_id").distinct()
                 .groupBy(*groups).agg(F.count("document_id").alias("eligible_submission_count")))
    pooled = (by_question.unionByName(documents, allowMissingColumns=True).groupBy(*groups)
              .agg(F.min("school_classification").alias("_cls_min"),
                   F.max("school_classification").alias("_cls_max"),
                   F.sum("eligible_submission_count").alias("eligible_submission_count"),
                   F.size(F.collect_set("question_code")).cast("long").alias("indicator_count"),
                   F.sum("answered_response_count").alias("answered_question_response_count"),
                   F.sum("missing_response_count").alias("missing_question_response_count"),
                   F.sum("adverse_response_count").alias("adverse_question_response_count"))
              .withColumn("school_classification", _classification_label()))
    protected = suppress_small_cohorts(
        pooled, k, adverse="adverse_question_response_count",
        answered="answered_question_response_count", missing="missing_question_response_count",
        missing_denominator=F.col("answered_question_response_count") + F.col("missing_question_response_count"),
        keep_raw=True)
    benchmarked = _trust_window_benchmark(protected, "category_code", k, "answered_question_response_count",
                                          "_adverse_raw", "adverse_question_response_count",
                                          "eligible_submission_count")
    changed = period_change(benchmarked, item="category_code", adverse="adverse_question_response_count",
                            answered="answered_question_response_count",
                            rate_col="adverse_question_response_rate")
    out = changed.withColumn("trust_gap_pp", R.points_change(
        F.col("adverse_question_response_rate"), F.col("trust_adverse_question_response_rate")))
    out = out.select(*CATEGORY_COLUMNS)
    return publish_doubles(out) if publish else out


DRIVER_COLUMNS = [
    "trust_id", "school_id", "school_classification", "survey_period", "category_code",
    "category_label", "question_code", "indicator_label", "interpretation_note",
    "eligible_submission_count", "is_suppressed", "adverse_response_rate",
    "previous_adverse_response_rate", "indicator_change_pp", "category_change_pp",
    "category_change_contribution_pp", "driver_rank",
]


def change_drivers(indicator: DataFrame, category: DataFrame) -> DataFrame:
    """Each question's contribution to its category's period change, ranked.

    contribution = 100 x (adverse / category answered - previous adverse /
    previous category answered), exact and half-up to 2 places; NULL when the
    question is suppressed or any term is missing. Both inputs are aggregates
    keyed by school cohort, so the join is between small tables.
    """
    cat = category.select(
        "trust_id", "school_id", "survey_period", "category_code",
        F.col("period_change_pp").alias("category_change_pp"),
        F.col("answered_question_response_count").alias("_cat_answered"),
        F.col("previous_answered_question_response_count").alias("_cat_prev_answered"))
    joined = indicator.join(cat, ["trust_id", "school_id", "survey_period", "category_code"], "inner")
    contribution = F.when(
        ~F.col("is_suppressed") & F.col("_cat_prev_answered").isNotNull(),
        R.share_change_points(F.col("adverse_response_count"), F.col("_cat_answered"),
                              F.col("previous_adverse_response_count"), F.col("_cat_prev_answered")))
    w = Window.partitionBy("trust_id", "school_id", "survey_period", "category_code").orderBy(
        F.abs(F.col("category_change_contribution_pp")).desc_nulls_last(), F.col("question_code").asc())
    return (joined.withColumn("indicator_change_pp", F.col("period_change_pp"))
            .withColumn("category_change_contribution_pp", contribution.cast("double"))
            .withColumn("driver_rank", F.rank().over(w))
            .select(*DRIVER_COLUMNS))


DISTRIBUTION_COLUMNS = [
    "trust_id", "school_id", "school_classification", "survey_period", "question_code",
    "indicator_label", "category_code", "category_label", "answer_value", "answer_display_order",
    "eligible_submission_count", "is_suppressed", "response_count", "answered_response_count",
    "response_rate",
]


def answer_distribution(fact: DataFrame, answers_catalog: DataFrame, indicator: DataFrame) -> DataFrame:
    """Count and share of each observed scale answer per school cohort and question.

    Answers match the scale case-insensitively and show the scale's spelling;
    off-scale answers have no row but count in the denominator, which is the
    cohort's answered count from the indicator mart. Suppression comes from there too.
    """
    scale = bounded_broadcast(answers_catalog.select(
        "question_code", F.lower("answer_value").alias("_answer_key"), "answer_value",
        "answer_display_order", "indicator_label", "category_code", "category_label"))
    counts = (fact.where(F.col("is_answered"))
              .select("trust_id", "school_id", "survey_period", "question_code",
                      F.lower("answer_value").alias("_answer_key"))
              .join(scale, ["question_code", "_answer_key"], "inner")
              .groupBy("trust_id", "school_id", "survey_period", "question_code", "answer_value",
                       "answer_display_order", "indicator_label", "category_code", "category_label")
              .agg(F.count(F.lit(1)).alias("_count")))
    cohort = indicator.select("trust_id", "school_id", "survey_period", "question_code",
                              "school_classification", "eligible_submission_count", "is_suppressed",
                              "answered_response_count")
    joined = counts.join(cohort, ["trust_id", "school_id", "survey_period", "question_code"], "inner")
    return (joined.withColumn("response_count", F.when(~F.col("is_suppressed"), F.col("_count")))
            .withColumn("response_rate", F.when(~F.col("is_suppressed"),
                                                R.rate(F.col("_count"), F.col("answered_response_count")))
                        .cast("double"))
            .select(*DISTRIBUTION_COLUMNS))


SIGNAL_COLUMNS = [
    "trust_id", "school_id", "school_classification", "survey_period", "support_signal_category",
    "question_code", "answered_response_count", "is_suppressed", "adverse_response_count",
    "adverse_response_rate", "product_signal_level",
]


def support_signals(fact: DataFrame, indicators: DataFrame, indicator: DataFrame) -> DataFrame:
    """Signal level per classification cohort and question from the unrounded rate.

    elevated if adverse/answered >= 0.20, watch if >= 0.10, else lower; compared
    in integers so exact thresholds are met exactly. Suppression is the school's.
    """
    categories = bounded_broadcast(indicators.select(
        "question_code", F.col("category_code").alias("support_signal_category")))
    agg = (fact.where(F.col("is_answered"))
           .join(categories, "question_code", "inner")
           .groupBy("trust_id", "school_id", "school_classification", "survey_period",
                    "support_signal_category", "question_code")
           .agg(F.count(F.lit(1)).alias("answered_response_count"),
                F.count_if(F.coalesce(F.col("is_adverse_response"), F.lit(False))).alias("_adverse")))
    flags = indicator.select("trust_id", "school_id", "survey_period", "question_code", "is_suppressed")
    joined = agg.join(flags, ["trust_id", "school_id", "survey_period", "question_code"], "inner")
    a, n = F.col("_adverse"), F.col("answered_response_count")
    level = (F.when(F.col("is_suppressed"), F.lit(None).cast("string"))
             .when(a * ELEVATED_RATE[1] >= n * ELEVATED_RATE[0], F.lit("elevated"))
             .when(a * WATCH_RATE[1] >= n * WATCH_RATE[0], F.lit("watch"))
             .otherwise(F.lit("lower")))
    return (joined.withColumn("adverse_response_count", F.when(~F.col("is_suppressed"), a))
            .withColumn("adverse_response_rate", F.when(~F.col("is_suppressed"), R.rate(a, n)).cast("double"))
            .withColumn("product_signal_level", level)
            .select(*SIGNAL_COLUMNS))


def rising_rates(trend: DataFrame) -> DataFrame:
    """Trend rows whose rate rose on the previous observed period, largest rise first."""
    keys = ["trust_id", "school_id", "school_classification", "question_code"]
    w = Window.partitionBy(*keys).orderBy(*period_order())
    prev = (trend.withColumn("previous_survey_period", F.lag("survey_period").over(w))
            .withColumn("previous_adverse_response_rate", F.lag("adverse_response_rate").over(w)))
    rising = prev.where(F.col("adverse_response_rate").isNotNull()
                        & F.col("previous_adverse_response_rate").isNotNull()
                        & (F.col("adverse_response_rate") > F.col("previous_adverse_response_rate")))
    out = rising.withColumn("rate_rise", (F.col("adverse_response_rate").cast(R.RATE_TYPE)
                                          - F.col("previous_adverse_response_rate").cast(R.RATE_TYPE)))
    return (out.orderBy(F.col("rate_rise").desc(), *[F.col(c).asc_nulls_first() for c in
                                                      ["trust_id", "school_id", "school_classification",
                                                       "survey_period", "question_code"]])
            .select("trust_id", "school_id", "school_classification", "survey_period", "question_code",
                    "previous_survey_period",
                    F.col("adverse_response_rate").cast("double").alias("adverse_response_rate"),
                    F.col("previous_adverse_response_rate").cast("double").alias("previous_adverse_response_rate"),
                    F.col("rate_rise").cast("double").alias("rate_rise")))
