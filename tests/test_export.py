from pyspark.sql import functions as F

from cohortlens.operators import serving


def test_csv_cells_guard_quote_and_null(spark, tmp_path):
    cols = serving.EXPORT_COLUMNS
    row = {c: None for c in cols}
    # Made-up cell values that a spreadsheet would treat as formulas or need quoting.
    row.update({"school_id": "=unsafe", "school_classification": 'Say "hi", ok', "survey_period": "2024_spring",
                "indicator_label": "line\nbreak", "adverse_response_rate": 0.1, "period_change_pp": -2.5,
                "eligible_submission_count": 12, "is_suppressed": False, "interpretation_note": "@note"})
    schema = ", ".join(f"{c} {'double' if c.endswith(('_rate', '_pp')) else ('bigint' if c.endswith('_count') else ('boolean' if c == 'is_suppressed' else 'string'))}" for c in cols)
    df = spark.createDataFrame([tuple(row[c] for c in cols)], schema)
    lines = serving.export_lines(df, [F.col("school_id")]).orderBy("line_number").collect()
    assert lines[0].line == ",".join(cols)
    cells = lines[1].line
    assert cells.startswith("'=unsafe,\"Say \"\"hi\"\", ok\",2024_spring,")
    assert ",\"line\nbreak\"," in cells and ",12," in cells and ",false," in cells
    assert ",0.1," in cells and ",'-2.5," in cells and cells.endswith(",'@note")
    path = serving.write_csv(spark.createDataFrame(lines), str(tmp_path / "out"))
    raw = b"".join(p.read_bytes() for p in sorted((tmp_path / "out").glob("part-*")))
    assert raw.count(b"\r\n") == 2 and raw.startswith(b"school_id,")
    assert path.endswith("out")
