"""The indicator catalogue and its ordered answer scales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.sizing import bounded_broadcast

# The 18 catalogued questions, in catalogue order (positions 10-27 of a survey record).
CATALOGUE_QUESTIONS = (
    "sad_or_upset", "lonely", "confident", "stressed_or_anxious", "happy",
    "bad_tempered_or_angry", "happiness_with_number_of_good_friends", "bullying_frequency",
    "school_belonging", "school_helps_when_worried", "enjoys_school",
    "school_is_welcoming_and_caring", "relationship_with_school_staff",
    "safety_school_toilets", "safety_travelling_to_from_school", "safety_during_lessons",
    "safety_outside_lessons", "healthy_lifestyle_encouragement",
)


def catalog_answers(indicators: DataFrame, scales: DataFrame) -> DataFrame:
    """One row per (question, answer): the catalogue joined to its ordered scale.

    Questions whose scale has no answers drop out (inner join on ``scale_code``).
    """
    return (indicators.join(bounded_broadcast(scales), "scale_code", "inner")
            .select("question_code", "indicator_label", "category_code", "category_label",
                    "scale_code", "direction", "interpretation_note", "answer_value",
                    "answer_display_order", "is_adverse_answer"))


def question_rules(indicators: DataFrame, scales: DataFrame) -> DataFrame:
    """One row per catalogued question with the lower-cased adverse answers of its scale.

    This is the single rule table for classifying answers; its size is bounded
    by the catalogue, not by the data.
    """
    adverse = (scales.where(F.col("is_adverse_answer"))
               .groupBy("scale_code")
               .agg(F.collect_set(F.lower("answer_value")).alias("adverse_answers")))
    return (indicators.select("question_code", "scale_code", "category_code", "category_label")
            .join(adverse, "scale_code", "left")
            .select("question_code", "category_code", "category_label",
                    F.coalesce("adverse_answers", F.array().cast("array<string>")).alias("adverse_answers")))
