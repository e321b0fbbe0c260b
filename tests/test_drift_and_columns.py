"""Schema drift and column rules on made-up envelopes."""

from pyspark.sql import functions as F

from builders import envelope, file_key, lines_frame
from cohortlens.operators import cdc
from cohortlens.operators import quality as Q


def test_column_rules_find_bad_values(spark):
    rows = [(file_key("b1"), 1, "2024-03-02T08:00:00", envelope("d1", 1, op="Upsert", batch="b1")),
            (file_key("b1"), 2, "2024-03-02T08:00:00",
             envelope("d2", 1, batch="b1", extra={"collection": "other_things"}))]
    typed = cdc.type_envelopes(lines_frame(spark, rows))
    clean = Q.violations(typed, {"named": F.col("event_id").isNotNull()}, {"operation": ("operation", ["upsert", "delete"]),
                                                                           "collection": ("collection_name", ["wellbeing_submissions"])})
    assert sorted(map(tuple, clean.collect())) == [("collection", "other_things", 1), ("operation", "Upsert", 1)]
    rules = Q.violations(typed.withColumn("event_id", F.lit(None)), {"named": F.col("event_id").isNotNull(), "dated": F.col("loaded_at").isNotNull()},
                         {"operation": ("operation", ["upsert", "delete"]), "free": ("event_id", ["x"])})
    assert sorted(map(tuple, rules.collect())) == [("named", None, 2), ("operation", "Upsert", 1)]
