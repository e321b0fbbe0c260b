"""The one-row health status reaches each of its four states (made-up logs)."""

import datetime as dt

from cohortlens.operators import operations as ops
from cohortlens.sources.tables import SCHEMAS

AS_OF = dt.datetime(2024, 11, 1)


def frames(spark, raw_loaded=None, history=(), queries=(), runs=()):
    raw = spark.createDataFrame([("{}", "f", 1, raw_loaded, "run")] if raw_loaded else [], SCHEMAS["submission_events"])
    return (raw, spark.createDataFrame(list(runs), SCHEMAS["load_runs"]),
            spark.createDataFrame(list(history), SCHEMAS["load_history"]),
            spark.createDataFrame(list(queries), SCHEMAS["query_log"]),
            spark.createDataFrame([], SCHEMAS["metering"]))


def status(spark, **kw):
    return ops.operational_health(*frames(spark, **kw), as_of=AS_OF).collect()


def test_four_states(spark):
    empty = status(spark)
    assert len(empty) == 1 and empty[0].operational_status == "NO_DATA" and empty[0].raw_row_count == 0
    recent = dt.datetime(2024, 10, 31, 12)
    assert status(spark, raw_loaded=recent)[0].operational_status == "HEALTHY"
    assert status(spark, raw_loaded=dt.datetime(2024, 10, 1))[0].operational_status == "STALE"
    failed = [("f_bad", "Partially loaded", 3, 1, "bad line", dt.datetime(2024, 10, 30))]
    row = status(spark, raw_loaded=recent, history=failed)[0]
    assert row.operational_status == "ATTENTION" and row.failed_load_count_7d == 1 and row.last_failed_file == "f_bad"
    query = [("q1", dt.datetime(2024, 10, 31, 20), "FAILED_WITH_ERROR", "SURVEY_APP_WH", None)]
    assert status(spark, raw_loaded=recent, queries=query)[0].operational_status == "ATTENTION"
    expected = [("q2", dt.datetime(2024, 10, 31, 20), "FAILED_WITH_ERROR", "SURVEY_APP_WH",
                 "survey_acceptance_expected_failure")]
    assert status(spark, raw_loaded=recent, queries=expected)[0].operational_status == "HEALTHY"


def test_usage_cost_needs_a_price(spark):
    metering = spark.createDataFrame([(dt.datetime(2024, 10, 31, 10), "SURVEY_LOAD_WH", 1.23456789)],
                                     "start_time timestamp, warehouse_name string, credits_used double")
    metering = metering.selectExpr("start_time", "warehouse_name", "CAST(credits_used AS DECIMAL(38,9)) AS credits_used")
    free = ops.usage_cost_summary(metering, AS_OF).first()
    assert str(free.load_warehouse_credits_24h) == "1.2346" and free.approximate_cost_30d is None
    priced = ops.usage_cost_summary(metering, AS_OF, price=3.0).first()
    assert str(priced.approximate_cost_30d) == "3.70"
