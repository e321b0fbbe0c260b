"""Wide CSV survey extracts stored as physical lines: records, headers, checks and
conversion into version-1 change envelopes.

A record can span lines when a quoted cell holds a line break, so record
boundaries depend on every earlier line of the file. They are found with a
running count of quote characters computed in two levels (per block of
lines, then within a block), so no file has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.hashing import document_id, stable_bucket, version_event_id
from cohortlens.functions.text import normalize_distinct
from cohortlens.sources.catalog import CATALOGUE_QUESTIONS

EXPECTED_WIDTH = 39
HEADER_RECORDS = 2
ANSWER_POSITIONS = range(10, 28)  # the 18 catalogued questions, in catalogue order
BLOCK_LINES = 4096
CELL_END = "\x1f"  # the unit separator, which exports do not use
BOM = "﻿"


def running_total(df: DataFrame, part: str, order: str, value: str, out: str, block: int = BLOCK_LINES) -> DataFrame:
    """Inclusive running sum of ``value`` per ``part`` in ``order``, without one task per part.

    Block totals are summed per part over blocks (a handful of rows per part),
    then each block adds its offset to a running sum within the block.
    """
    with_block = df.withColumn("_blk", F.floor(F.col(order) / block))
    totals = with_block.groupBy(part, "_blk").agg(F.sum(value).alias("_bs"))
    before = Window.partitionBy(part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_bs").over(before), F.lit(0))).drop("_bs")
    within = Window.partitionBy(part, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (with_block.join(offsets, [part, "_blk"])
            .withColumn(out, F.col("_off") + F.sum(value).over(within)).drop("_blk", "_off"))


def _clean_lines(extracts: DataFrame) -> DataFrame:
    line = F.col("line")
    no_bom = F.when(F.col("line_number") == 1, F.regexp_replace(line, "^" + BOM, "")).otherwise(line)
    no_cr = F.regexp_replace(no_bom, "\r$", "")
    cleaned = extracts.select("extract_file", "line_number", no_cr.alias("line")).distinct()
    quotes = F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    return cleaned.withColumn("_q", quotes.cast("long"))


def records(extracts: DataFrame) -> DataFrame:
    """One row per CSV record: (extract_file, record_index from 1, text, cells).

    A line break inside a quoted cell reads as LF, whatever line ends the file has.
    """
    lines = running_total(_clean_lines(extracts), "extract_file", "line_number", "_q", "_qcum")
    lines = lines.withColumn("_end", (F.pmod(F.col("_qcum"), F.lit(2)) == 0).cast("long"))
    lines = running_total(lines, "extract_file", "line_number", "_end", "_ecum")
    lines = lines.withColumn("record_index", F.col("_ecum") - F.col("_end") + 1)
    grouped = (lines.groupBy("extract_file", "record_index")
               .agg(F.array_sort(F.collect_list(F.struct("line_number", "line"))).alias("_parts")))
    text = F.array_join(F.transform("_parts", lambda p: p["line"]), "\n")
    recs = grouped.select("extract_file", "record_index", text.alias("text"))
    # Every second stretch between quote characters lies outside quotes; only commas there part cells.
    stretches = F.transform(F.split(F.replace(F.col("text"), F.lit(CELL_END), F.lit("")), '"', -1), lambda part, k: F.when(
        k % 2 == 0, F.replace(part, F.lit(","), F.lit(CELL_END))).otherwise(part))
    cells = F.transform(F.split(F.array_join(stretches, '"'), CELL_END, -1), _unquote)
    return recs.withColumn("cells", cells)


def _unquote(cell):
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(cell)


def cell(position: int | Column) -> Column:
    """The trimmed cell at a position counted from 0; NULL if it is blank or absent, or the position is NULL."""
    place = F.lit(position + 1) if isinstance(position, int) else position + 1
    value = F.trim(F.try_element_at(F.col("cells"), place))
    return F.when(value != "", value)


def read_wide_survey(extracts: DataFrame) -> DataFrame:
    """Data records (after the two header records) with their identifying cells."""
    return data_records(records(extracts))


def data_records(recs: DataFrame) -> DataFrame:
    """As :func:`read_wide_survey`, from the output of :func:`records`."""
    return recs.where(F.col("record_index") > HEADER_RECORDS).select(
        "extract_file", (F.col("record_index") - HEADER_RECORDS).cast("long").alias("record_number"),
        F.size("cells").cast("int").alias("cell_count"),
        cell(1).alias("respondent_id"), cell(2).alias("school_classification"),
        cell(3).alias("local_authority"), cell(4).alias("year_group"), "cells")


def reconstruct_headers(extracts: DataFrame) -> DataFrame:
    """Field names from header records 1 and 2, normalised, with repeats suffixed."""
    return header_fields(records(extracts))


def header_fields(recs: DataFrame) -> DataFrame:
    """As :func:`reconstruct_headers`, from the output of :func:`records`."""
    headers = recs.where(F.col("record_index") <= HEADER_RECORDS)
    cells = headers.select("extract_file", "record_index", F.posexplode("cells").alias("position", "cell"))
    broad = cells.where(F.col("record_index") == 1).select("extract_file", "position", F.trim("cell").alias("_broad"))
    item = cells.where(F.col("record_index") == 2).select("extract_file", "position", F.trim("cell").alias("item_label"))
    both = broad.join(item, ["extract_file", "position"], "full")
    usable = F.when((F.col("_broad") != "") & ~F.col("_broad").startswith("Unnamed:"), F.col("_broad"))
    fill = Window.partitionBy("extract_file").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    labelled = both.withColumn("broad_label", F.last(usable, ignorenulls=True).over(fill))
    labelled = labelled.withColumn("_base_text", F.concat_ws(" ", "broad_label", F.nullif("item_label", F.lit(""))))
    normalized = normalize_distinct(labelled, "_base_text", "_base")
    base = F.when(F.coalesce(F.col("_base"), F.lit("")) == "", F.concat(F.lit("column_"), F.col("position").cast("string"))) \
        .otherwise(F.col("_base"))
    with_base = normalized.withColumn("_base2", base)
    repeat = Window.partitionBy("extract_file", "_base2").orderBy("position")
    nth = F.row_number().over(repeat)
    name = F.when(nth >= 2, F.concat(F.col("_base2"), F.lit("_"), nth.cast("string"))).otherwise(F.col("_base2"))
    return with_base.select("extract_file", F.col("position").cast("int"), "broad_label", "item_label",
                            name.alias("normalized_field_name"))


def validate_survey_extract(extracts: DataFrame, width: int = EXPECTED_WIDTH) -> DataFrame:
    """Per file: record count, width, identifier and local-authority checks."""
    return extract_checks(records(extracts), width)


def extract_checks(recs: DataFrame, width: int = EXPECTED_WIDTH) -> DataFrame:
    """As :func:`validate_survey_extract`, from the output of :func:`records`."""
    is_data = F.col("record_index") > HEADER_RECORDS
    cells = recs.select("extract_file", is_data.alias("_data"), F.size("cells").alias("_width"),
                        F.when(is_data, cell(1)).alias("_id"), F.when(is_data, F.coalesce(cell(3), F.lit(""))).alias("_authority"))
    per_id = Window.partitionBy("extract_file", "_id")
    counted = cells.withColumn("_id_n", F.when(F.col("_id").isNotNull(), F.count(F.lit(1)).over(per_id)))
    out = counted.groupBy("extract_file").agg(
        F.count_if("_data").alias("record_count"),
        F.count_if(F.col("_width") != width).alias("bad_width_count"),
        F.count_if(F.col("_data") & F.col("_id").isNull()).alias("blank_id_count"),
        F.count_if(F.col("_id_n") > 1).alias("duplicate_id_count"),
        F.count_distinct("_authority").alias("authority_count"))
    valid = ((F.col("bad_width_count") == 0) & (F.col("blank_id_count") == 0)
             & (F.col("duplicate_id_count") == 0) & (F.col("authority_count") == 1))
    return out.withColumn("valid", valid)


def pseudonymize_ids(survey: DataFrame, salt: str = "survey") -> DataFrame:
    """Salted hash document ids and version-1 event ids for records with an identifier."""
    rows = survey.where(F.col("respondent_id").isNotNull())
    doc = document_id(F.col("respondent_id"), salt)
    return rows.select("extract_file", "record_number", doc.alias("document_id"),
                       version_event_id(doc, 1).alias("event_id"))


def stable_assign(survey: DataFrame, seed: str | int = 42, purpose: str = "school", n: int = 4) -> DataFrame:
    """A deterministic bucket per distinct respondent id."""
    ids = survey.where(F.col("respondent_id").isNotNull()).select("respondent_id").distinct()
    return ids.select("respondent_id", stable_bucket(F.col("respondent_id"), seed, purpose, n).alias("bucket"))


def survey_to_envelopes(extracts: DataFrame, valid_files: DataFrame, salt: str = "survey",
                        questions: tuple[str, ...] = CATALOGUE_QUESTIONS) -> DataFrame:
    """Version-1 upserts from records of valid files, with all 18 answers (blank as NULL)."""
    survey = read_wide_survey(extracts).join(valid_files.select("extract_file"), "extract_file", "left_semi")
    answers = F.map_from_arrays(
        F.array(*[F.lit(q) for q in questions]),
        F.array(*[cell(p) for p in list(ANSWER_POSITIONS)[:len(questions)]]))
    doc = document_id(F.col("respondent_id"), salt)
    rows = survey.where(F.col("respondent_id").isNotNull()).select(
        "extract_file", "record_number", "respondent_id", doc.alias("document_id"),
        "school_classification", F.col("year_group").alias("_year_text"), answers.alias("answers"))
    rows = normalize_distinct(rows, "_year_text", "year_group")
    return rows.select(version_event_id(F.col("document_id"), 1).alias("event_id"), "document_id",
                       F.lit("upsert").alias("operation"), F.lit(1).cast("long").alias("source_version"),
                       "school_classification", "year_group", "answers", "respondent_id", "extract_file",
                       "record_number")
