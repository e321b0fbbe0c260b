"""Change-data capture: typed envelopes to the classified response fact.

The chain is ``type_envelopes -> dedup_events -> latest_state -> current_state
-> flatten_answers -> classify_responses``. Each step is a narrow projection or
one keyed shuffle (``event_id``, then ``document_id``); the top-1-per-key
windows are planned with a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import jsonlines as J
from cohortlens.functions.sizing import bounded_broadcast

LINEAGE_COLUMNS = ["source_file", "source_file_row_number", "loaded_at", "load_run_id"]

CHANGE_COLUMNS = [
    "event_id", "collection_name", "document_id", "operation", "source_version",
    "source_updated_at", "extracted_at", "batch_id", "region", "schema_version",
    "trust_id", "school_id", "school_classification", "year_group", "survey_period",
    "submitted_at", "answers",
] + LINEAGE_COLUMNS

STATE_COLUMNS = [
    "document_id", "event_id", "operation", "source_version", "source_updated_at",
    "trust_id", "school_id", "school_classification", "year_group", "survey_period",
    "submitted_at", "answers",
]

FACT_COLUMNS = [
    "document_id", "trust_id", "school_id", "school_classification", "year_group",
    "survey_period", "submitted_at", "question_code", "answer_value", "is_answered",
    "is_adverse_response",
]

# Columns whose change makes a stored fact row stale (the adverse flag is derived).
FACT_BUSINESS_COLUMNS = [
    "trust_id", "school_id", "school_classification", "year_group", "survey_period",
    "submitted_at", "answer_value",
]

UPSERT = "upsert"
DELETE = "delete"


def _parsed_envelopes(raw: DataFrame) -> DataFrame:
    """Parse each line once and read every field from the variant.

    ``cast_ok`` is false when the line is not a JSON object, when
    ``source_version`` is not an integer, or when a present timestamp is not a
    valid ISO-8601 instant.
    """
    v = F.col("_v")
    staged = raw.select(*[c for c in raw.columns if c in LINEAGE_COLUMNS], "envelope",
                        J.parse_line(F.col("envelope")).alias("_v"))
    texts = {
        "source_updated_at": J.get_text(v, "$.source_updated_at"),
        "extracted_at": J.get_text(v, "$.extracted_at"),
        "submitted_at": J.get_text(v, "$.payload.submitted_at"),
    }
    version = J.get_long(v, "$.source_version")
    version_ok = version.isNotNull() & (version.cast("double") == J.get_field(v, "$.source_version", "double"))
    times_ok = F.lit(True)
    for text in texts.values():
        times_ok = times_ok & (text.isNull() | J.instant(text).isNotNull())
    is_object = J.is_json_object_text(F.col("envelope"), v)
    cast_ok = is_object & F.coalesce(version_ok & times_ok, F.lit(False))
    return staged.select(
        J.get_text(v, "$.event_id").alias("event_id"),
        J.get_text(v, "$.collection").alias("collection_name"),
        J.get_text(v, "$.document_id").alias("document_id"),
        J.get_text(v, "$.operation").alias("operation"),
        version.alias("source_version"),
        J.instant(texts["source_updated_at"]).alias("source_updated_at"),
        J.instant(texts["extracted_at"]).alias("extracted_at"),
        J.get_text(v, "$.batch_id").alias("batch_id"),
        J.get_text(v, "$.region").alias("region"),
        J.get_text(v, "$.schema_version").alias("schema_version"),
        J.get_text(v, "$.payload.trust_id").alias("trust_id"),
        J.get_text(v, "$.payload.school_id").alias("school_id"),
        J.get_text(v, "$.payload.school_classification").alias("school_classification"),
        J.get_text(v, "$.payload.year_group").alias("year_group"),
        J.get_text(v, "$.payload.survey_period").alias("survey_period"),
        J.instant(texts["submitted_at"]).alias("submitted_at"),
        J.get_field(v, "$.payload.answers", "map<string,string>").alias("answers"),
        *[F.col(c) for c in LINEAGE_COLUMNS if c in raw.columns],
        F.col("envelope").isNotNull().alias("has_text"),
        is_object.alias("is_object"),
        cast_ok.alias("cast_ok"),
    )


def _typed_or_quarantined(raw: DataFrame, keep_valid: bool) -> DataFrame:
    """Keep the rows whose ``cast_ok`` equals ``keep_valid``.

    The choice is made inside one expression, ``inline(filter(array(row), ...))``,
    rather than with a filter: a filter would be pushed below the projection
    and repeat the JSON parse for every field it tests.
    """
    parsed = _parsed_envelopes(raw)
    cols = [c for c in CHANGE_COLUMNS if c in parsed.columns] + ["cast_ok"]
    row = F.struct(*[F.col(c) for c in cols])
    kept = F.filter(F.array(row), lambda r: r["cast_ok"] == F.lit(keep_valid))
    return parsed.select(F.inline(kept)).drop("cast_ok")


def type_envelopes(raw: DataFrame) -> DataFrame:
    """Typed change rows with lineage, one per raw line whose casts succeed.

    Strings are kept as delivered (no trimming or case folding); the answers
    object becomes a map in which JSON null stays a NULL value.
    """
    return _typed_or_quarantined(raw, True)


def quarantined_envelopes(raw: DataFrame) -> DataFrame:
    """Raw lines that fail parsing or a cast, with their lineage and text."""
    bad = _typed_or_quarantined(raw, False).select("source_file", "source_file_row_number").distinct()
    return (raw.join(bad, ["source_file", "source_file_row_number"], "left_semi")
            .withColumn("reason", F.when(J.is_malformed(F.col("envelope")), F.lit("malformed_json"))
                        .otherwise(F.lit("bad_cast"))))


def dedup_events(changes: DataFrame) -> DataFrame:
    """One logical change per ``event_id``: the earliest physical delivery by
    (``loaded_at``, ``source_file``, ``source_file_row_number``)."""
    w = Window.partitionBy("event_id").orderBy(
        F.col("loaded_at").asc_nulls_last(), F.col("source_file").asc_nulls_last(),
        F.col("source_file_row_number").asc_nulls_last())
    return changes.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def winner_order():
    """Ranking of changes of one document: version, then source time, then event id,
    all descending; NULLs rank lowest. Arrival time never counts."""
    return [F.col("source_version").desc_nulls_last(), F.col("source_updated_at").desc_nulls_last(),
            F.col("event_id").desc_nulls_last()]


def latest_state(changes: DataFrame) -> DataFrame:
    """The winning change per ``document_id``; deletes compete and are kept as tombstones."""
    w = Window.partitionBy("document_id").orderBy(*winner_order())
    return changes.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_state(latest: DataFrame) -> DataFrame:
    """Live documents: winners whose operation is exactly ``upsert`` (filtered after ranking)."""
    return latest.where(F.col("operation") == UPSERT)


def checked_lines(raw: DataFrame) -> DataFrame:
    """What decides the fate of each delivered line, without its text and answers."""
    return _parsed_envelopes(raw).select(
        "source_file", "source_file_row_number", "loaded_at", "event_id", "collection_name", "document_id", "operation",
        "source_version", "source_updated_at", "has_text", "is_object", "cast_ok")


def judged_lines(raw: DataFrame) -> DataFrame:
    """Every delivered line as a typed change, and whether it is an object (``is_object``) whose casts succeed (``cast_ok``)."""
    parsed = _parsed_envelopes(raw)
    return parsed.select(*[c for c in CHANGE_COLUMNS if c in parsed.columns], "is_object", "cast_ok")


def delivery_outcomes(checked: DataFrame) -> DataFrame:
    """Per delivered file, how many of its lines met each fate.

    A line is rejected with its file, quarantined for a bad cast, a repeat of an event, superseded by a
    newer change of its document, a withdrawal, or current. ``checked`` is read several times, so callers
    store it first.
    """
    files = checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"), F.bool_or(~F.col("is_object")).alias("is_rejected"))
    rejected = files.where("is_rejected").select("source_file")
    typed = checked.where("cast_ok").join(rejected, "source_file", "left_anti")
    place = F.row_number().over(Window.partitionBy("document_id").orderBy(*winner_order()))
    wins = F.col("place") == 1
    logical = dedup_events(typed).withColumn("place", place).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("event_count"), F.count_if(wins).alias("winner_count"),
        F.count_if(wins & (F.col("operation") == UPSERT)).alias("current_count"))
    physical = typed.groupBy("source_file").agg(F.count(F.lit(1)).alias("typed_count"))
    counted = files.join(physical, "source_file", "left").join(logical, "source_file", "left").na.fill(0)
    rejected_count = F.when(F.col("is_rejected"), F.col("row_count")).otherwise(0)
    return counted.select(
        "source_file", "row_count", rejected_count.alias("rejected_count"),
        (F.col("row_count") - rejected_count - F.col("typed_count")).alias("quarantined_count"),
        (F.col("typed_count") - F.col("event_count")).alias("repeated_count"),
        (F.col("event_count") - F.col("winner_count")).alias("superseded_count"),
        (F.col("winner_count") - F.col("current_count")).alias("withdrawn_count"), "current_count")


def flatten_answers(current: DataFrame, kept: tuple[str, ...] = ()) -> DataFrame:
    """One row per current document and answer key; JSON null and the text ``null`` give NULL.

    Columns named in ``kept`` come along.
    """
    exploded = current.select(
        "document_id", "trust_id", "school_id", "school_classification", "year_group",
        "survey_period", "submitted_at", *kept, F.explode("answers").alias("question_code", "raw_answer"))
    return exploded.select(
        "document_id", "trust_id", "school_id", "school_classification", "year_group",
        "survey_period", "submitted_at", *kept, "question_code",
        F.nullif(F.col("raw_answer"), F.lit("null")).alias("answer_value"))


def rule_lookup(rules: DataFrame) -> DataFrame:
    """The question rules as ``classify_responses`` joins them; callers that classify often prepare them once."""
    return bounded_broadcast(rules.select("question_code", "adverse_answers", F.lit(True).alias("_catalogued")))


def classify_responses(answers: DataFrame, rules: DataFrame, kept: tuple[str, ...] = ()) -> DataFrame:
    """Add ``is_answered`` and ``is_adverse_response`` from the question rule table.

    Adverse when the lower-cased answer equals a lower-cased adverse answer of
    the question's scale; NULL for a blank answer to a catalogued question;
    false for everything else (uncatalogued questions, off-scale or padded text).
    """
    lookup = rules if "_catalogued" in rules.columns else rule_lookup(rules)
    joined = answers.join(lookup, "question_code", "left")
    answer = F.col("answer_value")
    catalogued = F.coalesce(F.col("_catalogued"), F.lit(False))
    matches = F.coalesce(F.array_contains(F.col("adverse_answers"), F.lower(answer)), F.lit(False))
    adverse = F.when(answer.isNull() & catalogued, F.lit(None).cast("boolean")).otherwise(matches)
    return joined.select(*[c for c in FACT_COLUMNS if c not in ("is_answered", "is_adverse_response")],
                         answer.isNotNull().alias("is_answered"), adverse.alias("is_adverse_response"), *kept)


def response_fact(current: DataFrame, rules: DataFrame, kept: tuple[str, ...] = ()) -> DataFrame:
    """Classified response fact, one row per current document and question; columns named in ``kept`` come along."""
    return classify_responses(flatten_answers(current, kept), rules, kept).select(*FACT_COLUMNS, *kept)


def changed_facts(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh fact rows with no stored row equal on the key and, null-safely, on every
    business column. A change in the adverse flag alone is not a change."""
    keys = ["document_id", "question_code"]
    cond = [fresh[k] == stored[k] for k in keys] + \
           [fresh[c].eqNullSafe(stored[c]) for c in FACT_BUSINESS_COLUMNS]
    return fresh.join(stored, cond, "left_anti")
