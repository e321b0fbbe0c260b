"""Two-way differences between a merged table and its rebuild."""

from cohortlens.operators.incremental import differing_ranges, set_difference


def table(spark, rows):
    return spark.createDataFrame(rows, "document_id string, version int")


def test_planted_differences_are_found_on_both_sides(spark):
    rows = [(f"d{k}", k) for k in range(5000)] + [(None, 1), (None, None)]
    expected = table(spark, [*rows, ("only here", 1), ("d7", 7)])
    actual = table(spark, [*[r for r in rows if r != ("d9", 9)], ("d9", None), ("d8", 8)])
    found = sorted((r.side, r.document_id, r.version) for r in set_difference(expected, actual, ["document_id", "version"]).collect())
    assert found == [("actual_only", "d9", None), ("expected_only", "d9", 9), ("expected_only", "only here", 1)]
    assert len(differing_ranges(expected, actual, ["document_id", "version"])) == 4  # two for rows that repeat


def test_equal_tables_compare_no_rows(spark):
    rows = table(spark, [(f"d{k}", k) for k in range(100)])
    assert differing_ranges(rows, rows.repartition(3), ["document_id", "version"]) == []
    found = set_difference(rows, rows.repartition(3), ["document_id", "version"])
    assert found.count() == 0 and "RDD" not in found._jdf.queryExecution().optimizedPlan().toString()
