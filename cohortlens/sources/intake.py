"""Intake of survey exports: judge every delivered file, and turn the records of accepted ones into change events.

Inputs are the parsed records of all files (:func:`cohortlens.sources.survey.records`), which callers store once.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.hashing import document_id, version_event_id
from cohortlens.functions.sizing import bounded_broadcast
from cohortlens.functions.text import normalize_distinct
from cohortlens.sources import survey as S

UNEXPECTED, INVALID, RESENT, LANDED = "unexpected", "invalid", "resent", "landed"


def file_checksums(extracts: DataFrame) -> DataFrame:
    """(extract_file, source_file_sha256): SHA-256 of the lines of each file in their order, joined by LF.

    Lines stream through the hash in sorted order, so that a task holds one batch of them and never a whole file.
    """
    def hashed(batches):
        name, digest = None, None
        for batch in batches:
            for file, line in zip(batch["extract_file"], batch["line"]):
                if digest is None or file != name:
                    if digest is not None:
                        yield pd.DataFrame({"extract_file": [name], "source_file_sha256": [digest.hexdigest()]})
                    name, digest = file, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update((line or "").encode())
        if digest is not None:
            yield pd.DataFrame({"extract_file": [name], "source_file_sha256": [digest.hexdigest()]})

    lines = extracts.select("extract_file", "line_number", "line").distinct()
    return (lines.repartition("extract_file").sortWithinPartitions("extract_file", "line_number")
            .select("extract_file", "line").mapInPandas(hashed, "extract_file string, source_file_sha256 string"))


def file_fields(headers: DataFrame, indicators: DataFrame) -> DataFrame:
    """(extract_file, field_names, question_fields, question_positions) for every file.

    ``field_names`` lists the fields in their order. The maps give, for each catalogued question, the first field
    whose item label is the question's; questions without such a field are absent.
    """
    names = headers.groupBy("extract_file").agg(
        F.array_sort(F.collect_list(F.struct("position", "normalized_field_name"))).alias("_fields"))
    labels = bounded_broadcast(indicators.select("question_code", F.col("indicator_label").alias("item_label")))
    questions = (headers.join(labels, "item_label").groupBy("extract_file", "question_code")
                 .agg(F.min(F.struct("position", "normalized_field_name")).alias("_field"))
                 .groupBy("extract_file").agg(F.collect_list(F.struct("question_code", "_field")).alias("_questions")))

    def by_question(field: str, kind: str) -> Column:
        pairs = F.transform("_questions", lambda q: F.struct(q["question_code"], q["_field"][field]))
        return F.coalesce(F.map_from_entries(pairs), F.create_map().cast(f"map<string,{kind}>"))

    return names.join(questions, "extract_file", "left").select(
        "extract_file", F.transform("_fields", lambda f: f["normalized_field_name"]).alias("field_names"),
        by_question("normalized_field_name", "string").alias("question_fields"),
        by_question("position", "int").alias("question_positions"))


def judge_files(checks: DataFrame, checksums: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """(extract_file, source_file_sha256, response_count, outcome, batch_id) for every file.

    ``expected`` has extract_file, source_file_sha256 and response_count as announced by the sender; values that are
    NULL, and files that it does not name, are not compared. Of files with one content, the first by name lands.
    """
    files = checks.select("extract_file", F.col("record_count").alias("response_count"), "valid").join(checksums, "extract_file")
    differs = F.lit(False)
    if expected is not None:
        files = files.join(expected.select("extract_file", F.lower("source_file_sha256").alias("_sha256"),
                                           F.col("response_count").alias("_count")), "extract_file", "left")
        differs = F.coalesce((F.col("_sha256") != F.col("source_file_sha256")) | (F.col("_count") != F.col("response_count")),
                             F.lit(False))
    refused = F.when(differs, F.lit(UNEXPECTED)).when(~F.col("valid"), F.lit(INVALID))
    first = F.min(F.when(F.col("_refused").isNull(), F.col("extract_file"))).over(Window.partitionBy("source_file_sha256"))
    outcome = F.coalesce("_refused", F.when(F.col("extract_file") == first, F.lit(LANDED)).otherwise(F.lit(RESENT)))
    batch = F.concat(F.lit("batch_m1_"), F.substring("source_file_sha256", 1, 12))
    return (files.withColumn("_refused", refused).withColumn("outcome", outcome)
            .select("extract_file", "source_file_sha256", "response_count", "outcome",
                    F.when(F.col("outcome") == LANDED, batch).alias("batch_id")))


def submissions(recs: DataFrame, landed: DataFrame, questions: list[str]) -> DataFrame:
    """Version-1 upserts of the records of landed files, with an answer (or NULL) for each of ``questions``.

    ``landed`` has extract_file, batch_id and question_positions. Ids derive from the batch and the respondent, so a
    respondent who returns in another file gives a new submission.
    """
    answers = F.map_from_arrays(F.array(*[F.lit(q) for q in questions]), F.array(*[
        S.cell(F.try_element_at("question_positions", F.lit(q))) for q in questions]))
    doc = document_id(F.concat_ws(":", "batch_id", "respondent_id"))
    rows = S.data_records(recs).join(landed.select("extract_file", "batch_id", "question_positions"), "extract_file").select(
        "extract_file", "record_number", "respondent_id", "batch_id", doc.alias("document_id"), "school_classification",
        F.col("year_group").alias("_year_text"), answers.alias("answers"))
    return normalize_distinct(rows, "_year_text", "year_group").drop("_year_text").select(
        "*", version_event_id(F.col("document_id"), 1).alias("event_id"), F.lit("upsert").alias("operation"),
        F.lit(1).cast("long").alias("source_version"))


def field_profile(recs: DataFrame) -> DataFrame:
    """Per field name over all files: files with it, values, filled values and distinct filled values.

    Blank and absent cells are missing values. Equal values are merged before the shuffle, and only counts leave it.
    """
    headers = S.header_fields(recs)
    files = headers.groupBy("normalized_field_name").agg(F.count_distinct("extract_file").alias("file_count"))
    names = headers.groupBy("extract_file").agg(F.array_sort(F.collect_list(F.struct("position", "normalized_field_name"))).alias("fields"))
    cells = F.transform("fields", lambda f: F.struct(f["normalized_field_name"].alias("normalized_field_name"),
                                                     S.cell(f["position"]).alias("value")))
    values = (recs.where(F.col("record_index") > S.HEADER_RECORDS).join(names, "extract_file").select(F.inline(cells))
              .groupBy("normalized_field_name", "value").agg(F.count(F.lit(1)).alias("times")))
    filled = F.col("value").isNotNull()
    counts = values.groupBy("normalized_field_name").agg(
        F.sum("times").alias("value_count"), F.sum(F.when(filled, F.col("times"))).alias("filled_count"),
        F.count_if(filled).alias("distinct_value_count"))
    return files.join(counts, "normalized_field_name", "left").na.fill(0)
