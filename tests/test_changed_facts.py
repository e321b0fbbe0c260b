"""Change detection between a stored fact and fresh answers (made-up documents)."""

from cohortlens.operators import cdc

SCHEMA = ("document_id string, trust_id string, school_id string, school_classification string, year_group string, "
          "survey_period string, submitted_at timestamp, question_code string, answer_value string, "
          "is_answered boolean, is_adverse_response boolean")


def row(doc, q, answer, adverse, cls="Academy"):
    return (doc, "t", "s", cls, "y7", "2024_spring", None, q, answer, answer is not None, adverse)


def test_only_business_columns_count(spark):
    stored = spark.createDataFrame([row("d1", "q1", "Never", False), row("d1", "q2", None, None),
                                    row("d2", "q1", "Often", True, cls=None)], SCHEMA)
    fresh = spark.createDataFrame([row("d1", "q1", "Never", True),      # adverse flag only: not a change
                                   row("d1", "q2", None, None),         # NULL equals NULL
                                   row("d2", "q1", "Often", True, cls="Academy"),  # classification changed
                                   row("d3", "q1", "Never", False)], SCHEMA)        # new key
    got = sorted((r.document_id, r.question_code) for r in cdc.changed_facts(stored, fresh).collect())
    assert got == [("d2", "q1"), ("d3", "q1")]
