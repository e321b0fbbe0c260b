"""Reference SQL (DuckDB dialect) that states what the main jobs return.

Each constant is one self-contained query over the stored tables registered as
views under their own names. Rates are computed in integer arithmetic,
``(20000 * n + d) // (2 * d)`` being ``n / d`` in units of 0.0001 rounded
half-up, so thresholds compare exactly. Tests run these next to the Spark jobs.
Duplicate JSON keys are not detected by DuckDB's JSON reader; tests cover them
separately.
"""

from __future__ import annotations

# Lines of accepted files typed into change rows, logical events, latest and
# current state, flattened answers and the classified fact.
FACT_CTES = r"""
lines AS (
    SELECT *,
           COALESCE(CASE WHEN json_valid(envelope) THEN json_type(envelope::JSON) = 'OBJECT' END, FALSE)
           AND trim(envelope) LIKE '{%}' AS ok_json
    FROM submission_events
),
rejected AS (SELECT DISTINCT source_file FROM lines WHERE NOT ok_json),
accepted AS (SELECT * FROM lines WHERE source_file NOT IN (SELECT source_file FROM rejected)),
typed AS (
    SELECT
        envelope->>'$.event_id' AS event_id,
        envelope->>'$.collection' AS collection_name,
        envelope->>'$.document_id' AS document_id,
        envelope->>'$.operation' AS operation,
        TRY_CAST(envelope->>'$.source_version' AS BIGINT) AS source_version,
        TRY_CAST(envelope->>'$.source_updated_at' AS TIMESTAMPTZ) AS source_updated_at,
        TRY_CAST(envelope->>'$.extracted_at' AS TIMESTAMPTZ) AS extracted_at,
        envelope->>'$.batch_id' AS batch_id,
        envelope->>'$.payload.trust_id' AS trust_id,
        envelope->>'$.payload.school_id' AS school_id,
        envelope->>'$.payload.school_classification' AS school_classification,
        envelope->>'$.payload.year_group' AS year_group,
        envelope->>'$.payload.survey_period' AS survey_period,
        TRY_CAST(envelope->>'$.payload.submitted_at' AS TIMESTAMPTZ) AS submitted_at,
        envelope->'$.payload.answers' AS answers_json,
        source_file, source_file_row_number, loaded_at, load_run_id,
        (envelope->>'$.source_version' IS NULL OR TRY_CAST(envelope->>'$.source_version' AS BIGINT) IS NOT NULL)
        AND (envelope->>'$.source_updated_at' IS NULL
             OR TRY_CAST(envelope->>'$.source_updated_at' AS TIMESTAMPTZ) IS NOT NULL)
        AND (envelope->>'$.extracted_at' IS NULL OR TRY_CAST(envelope->>'$.extracted_at' AS TIMESTAMPTZ) IS NOT NULL)
        AND (envelope->>'$.payload.submitted_at' IS NULL
             OR TRY_CAST(envelope->>'$.payload.submitted_at' AS TIMESTAMPTZ) IS NOT NULL) AS cast_ok
    FROM accepted
),
changes AS (SELECT * FROM typed WHERE cast_ok),
events AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY event_id
                               ORDER BY loaded_at, source_file, source_file_row_number) = 1
),
latest AS (
    SELECT * FROM events
    QUALIFY row_number() OVER (PARTITION BY document_id
                               ORDER BY source_version DESC NULLS LAST, source_updated_at DESC NULLS LAST,
                                        event_id DESC NULLS LAST) = 1
),
current_docs AS (SELECT * FROM latest WHERE operation = 'upsert'),
answers AS (
    SELECT c.document_id, c.trust_id, c.school_id, c.school_classification, c.year_group, c.survey_period,
           c.submitted_at, j.key AS question_code, NULLIF(j.value->>'$', 'null') AS answer_value
    FROM current_docs c, json_each(c.answers_json) j
),
fact AS (
    SELECT a.*, a.answer_value IS NOT NULL AS is_answered,
           CASE
               WHEN a.answer_value IS NULL AND a.question_code IN (SELECT question_code FROM indicator_catalog) THEN NULL
               WHEN EXISTS (SELECT 1 FROM indicator_catalog c JOIN answer_scale s USING (scale_code)
                            WHERE c.question_code = a.question_code AND s.is_adverse_answer
                              AND lower(s.answer_value) = lower(a.answer_value)) THEN TRUE
               ELSE FALSE
           END AS is_adverse_response
    FROM answers a
)
"""

# Chronological period order: integer year (NULL last), season rank, then label.
PERIOD_ORDER = (
    "TRY_CAST(split_part(survey_period, '_', 1) AS INTEGER) NULLS LAST, "
    "CASE lower(split_part(survey_period, '_', 2)) WHEN 'winter' THEN 1 WHEN 'spring' THEN 2 "
    "WHEN 'summer' THEN 3 WHEN 'autumn' THEN 4 ELSE 5 END, survey_period"
)

RESPONSE_FACT_SQL = "WITH " + FACT_CTES + """
SELECT document_id, trust_id, school_id, school_classification, year_group, survey_period, submitted_at,
       question_code, answer_value, is_answered, is_adverse_response
FROM fact
"""

LOGICAL_EVENTS_SQL = "WITH " + FACT_CTES + """
SELECT event_id, document_id, operation, source_version, source_updated_at, batch_id, trust_id, school_id,
       survey_period, source_file, source_file_row_number, loaded_at
FROM events
"""

LATEST_STATE_SQL = "WITH " + FACT_CTES + """
SELECT document_id, event_id, operation, source_version, source_updated_at, trust_id, school_id, survey_period
FROM latest
"""

CURRENT_STATE_SQL = "WITH " + FACT_CTES + """
SELECT document_id, event_id, source_version, trust_id, school_id, school_classification, year_group,
       survey_period, submitted_at
FROM current_docs
"""

RESPONSE_TREND_SQL = "WITH " + FACT_CTES + """
SELECT trust_id, school_id, school_classification, survey_period, question_code,
       count(DISTINCT document_id) AS eligible_submission_count,
       count(*) FILTER (WHERE is_answered) AS answered_response_count,
       count(*) FILTER (WHERE NOT is_answered) AS missing_response_count,
       count(*) FILTER (WHERE is_answered AND is_adverse_response) AS adverse_response_count,
       CASE WHEN count(*) FILTER (WHERE is_answered) > 0 THEN
           ((20000 * count(*) FILTER (WHERE is_answered AND is_adverse_response)
             + count(*) FILTER (WHERE is_answered)) // (2 * count(*) FILTER (WHERE is_answered))) / 10000.0
       END AS adverse_response_rate
FROM fact
GROUP BY trust_id, school_id, school_classification, survey_period, question_code
"""

COHORT_CTES = FACT_CTES + """,
cohorts AS (
    SELECT trust_id, school_id, survey_period, question_code,
           CASE WHEN count(DISTINCT school_classification) = 1 THEN max(school_classification)
                ELSE 'Mixed source classifications' END AS school_classification,
           count(DISTINCT document_id) AS e,
           count(*) FILTER (WHERE is_answered) AS n,
           count(*) FILTER (WHERE NOT is_answered) AS m,
           count(*) FILTER (WHERE is_answered AND is_adverse_response) AS a
    FROM fact
    GROUP BY trust_id, school_id, survey_period, question_code
),
trust AS (
    SELECT trust_id, survey_period, question_code, sum(e) AS te, sum(n) AS tn, sum(a) AS ta
    FROM cohorts GROUP BY trust_id, survey_period, question_code
),
protected AS (
    SELECT c.*, i.indicator_label, i.category_code, i.category_label, i.direction, i.interpretation_note,
           c.e < 10 AS is_suppressed,
           CASE WHEN c.e >= 10 THEN c.a END AS adverse_response_count,
           CASE WHEN c.e >= 10 AND c.n > 0 THEN (20000 * c.a + c.n) // (2 * c.n) END AS r4,
           CASE WHEN c.e >= 10 AND c.e > 0 THEN (20000 * c.m + c.e) // (2 * c.e) END AS m4,
           t.te, t.tn,
           CASE WHEN t.te >= 10 THEN t.ta END AS tac,
           CASE WHEN t.te >= 10 AND t.tn > 0 THEN (20000 * t.ta + t.tn) // (2 * t.tn) END AS t4
    FROM cohorts c
    JOIN trust t USING (trust_id, survey_period, question_code)
    JOIN indicator_catalog i USING (question_code)
),
indicator AS (
    SELECT *,
           lag(adverse_response_count) OVER w AS pa,
           lag(n) OVER w AS pn,
           lag(r4) OVER w AS p4
    FROM protected
    WINDOW w AS (PARTITION BY trust_id, school_id, question_code ORDER BY """ + PERIOD_ORDER + """)
)
"""

COHORT_COUNTS_SQL = "WITH " + COHORT_CTES + """
SELECT trust_id, school_id, survey_period, question_code, school_classification,
       e AS eligible_submission_count, n AS answered_response_count, m AS missing_response_count,
       a AS adverse_response_count
FROM cohorts
"""

INDICATOR_ANALYSIS_SQL = "WITH " + COHORT_CTES + """
SELECT trust_id, school_id, school_classification, survey_period, question_code, indicator_label,
       category_code, category_label, direction, interpretation_note,
       e AS eligible_submission_count, n AS answered_response_count, m AS missing_response_count,
       is_suppressed, adverse_response_count, r4 / 10000.0 AS adverse_response_rate,
       m4 / 10000.0 AS missing_response_rate,
       te AS trust_eligible_submission_count, tn AS trust_answered_response_count,
       tac AS trust_adverse_response_count, t4 / 10000.0 AS trust_adverse_response_rate,
       pa AS previous_adverse_response_count, pn AS previous_answered_response_count,
       p4 / 10000.0 AS previous_adverse_response_rate,
       (r4 - p4) / 100.0 AS period_change_pp, (r4 - t4) / 100.0 AS trust_gap_pp,
       CASE WHEN is_suppressed THEN 'suppressed' WHEN m4 >= 2000 THEN 'limited' ELSE 'adequate' END
           AS coverage_status,
       CASE WHEN p4 IS NULL THEN 'no_comparison' WHEN r4 - p4 >= 100 THEN 'worsening'
            WHEN r4 - p4 <= -100 THEN 'improving' ELSE 'stable' END AS movement_status
FROM indicator
"""

CATEGORY_CTES = COHORT_CTES + """,
cat_cohorts AS (
    SELECT f.trust_id, f.school_id, f.survey_period, i.category_code, i.category_label,
           CASE WHEN count(DISTINCT f.school_classification) = 1 THEN max(f.school_classification)
                ELSE 'Mixed source classifications' END AS school_classification,
           count(DISTINCT f.document_id) AS e, count(DISTINCT f.question_code) AS q,
           count(*) FILTER (WHERE f.is_answered) AS n,
           count(*) FILTER (WHERE NOT f.is_answered) AS m,
           count(*) FILTER (WHERE f.is_answered AND f.is_adverse_response) AS a
    FROM fact f JOIN indicator_catalog i USING (question_code)
    GROUP BY f.trust_id, f.school_id, f.survey_period, i.category_code, i.category_label
),
cat_trust AS (
    SELECT trust_id, survey_period, category_code, sum(e) AS te, sum(n) AS tn, sum(a) AS ta
    FROM cat_cohorts GROUP BY trust_id, survey_period, category_code
),
cat_protected AS (
    SELECT c.*, c.e < 10 AS is_suppressed,
           CASE WHEN c.e >= 10 THEN c.a END AS ac,
           CASE WHEN c.e >= 10 AND c.n > 0 THEN (20000 * c.a + c.n) // (2 * c.n) END AS r4,
           CASE WHEN c.e >= 10 AND c.n + c.m > 0 THEN (20000 * c.m + c.n + c.m) // (2 * (c.n + c.m)) END AS m4,
           t.tn, CASE WHEN t.te >= 10 THEN t.ta END AS tac,
           CASE WHEN t.te >= 10 AND t.tn > 0 THEN (20000 * t.ta + t.tn) // (2 * t.tn) END AS t4
    FROM cat_cohorts c JOIN cat_trust t USING (trust_id, survey_period, category_code)
),
category AS (
    SELECT *, lag(n) OVER w AS pn, lag(ac) OVER w AS pa, lag(r4) OVER w AS p4
    FROM cat_protected
    WINDOW w AS (PARTITION BY trust_id, school_id, category_code ORDER BY """ + PERIOD_ORDER + """)
)
"""

CATEGORY_ANALYSIS_SQL = "WITH " + CATEGORY_CTES + """
SELECT trust_id, school_id, school_classification, survey_period, category_code, category_label,
       e AS eligible_submission_count, q AS indicator_count, is_suppressed,
       n AS answered_question_response_count, m AS missing_question_response_count,
       m4 / 10000.0 AS missing_question_response_rate, ac AS adverse_question_response_count,
       r4 / 10000.0 AS adverse_question_response_rate, tn AS trust_answered_question_response_count,
       tac AS trust_adverse_question_response_count, t4 / 10000.0 AS trust_adverse_question_response_rate,
       pn AS previous_answered_question_response_count, pa AS previous_adverse_question_response_count,
       p4 / 10000.0 AS previous_adverse_question_response_rate,
       (r4 - p4) / 100.0 AS period_change_pp, (r4 - t4) / 100.0 AS trust_gap_pp
FROM category
"""

# 100 x (a/b - c/d) rounded half-up (away from zero) at 2 places, from integers.
CHANGE_DRIVERS_SQL = "WITH " + CATEGORY_CTES + """,
joined AS (
    SELECT i.trust_id, i.school_id, i.survey_period, i.category_code, i.question_code,
           i.e AS eligible_submission_count, i.is_suppressed, i.r4, i.p4,
           (i.r4 - i.p4) / 100.0 AS indicator_change_pp, (c.r4 - c.p4) / 100.0 AS category_change_pp,
           CASE WHEN NOT i.is_suppressed AND c.pn IS NOT NULL AND c.n > 0 AND c.pn > 0
                     AND i.adverse_response_count IS NOT NULL AND i.pa IS NOT NULL THEN
                (i.adverse_response_count * c.pn - i.pa * c.n) * 100
           END AS num,
           c.n * c.pn AS den
    FROM indicator i JOIN category c USING (trust_id, school_id, survey_period, category_code)
),
contrib AS (
    SELECT *, CASE WHEN num IS NOT NULL THEN
                  sign(num) * ((2 * abs(num) * 100 + den) // (2 * den)) / 100.0 END AS category_change_contribution_pp
    FROM joined
)
SELECT trust_id, school_id, survey_period, category_code, question_code, eligible_submission_count,
       is_suppressed, r4 / 10000.0 AS adverse_response_rate, p4 / 10000.0 AS previous_adverse_response_rate,
       indicator_change_pp, category_change_pp, category_change_contribution_pp,
       CAST(rank() OVER (PARTITION BY trust_id, school_id, survey_period, category_code
                         ORDER BY abs(category_change_contribution_pp) DESC NULLS LAST, question_code) AS INTEGER)
           AS driver_rank
FROM contrib
"""

ANSWER_DISTRIBUTION_SQL = "WITH " + COHORT_CTES + """,
scale AS (
    SELECT c.question_code, s.answer_value, s.answer_display_order
    FROM indicator_catalog c JOIN answer_scale s USING (scale_code)
),
counts AS (
    SELECT f.trust_id, f.school_id, f.survey_period, f.question_code, s.answer_value, s.answer_display_order,
           count(*) AS k
    FROM fact f JOIN scale s ON s.question_code = f.question_code AND lower(s.answer_value) = lower(f.answer_value)
    WHERE f.is_answered
    GROUP BY f.trust_id, f.school_id, f.survey_period, f.question_code, s.answer_value, s.answer_display_order
)
SELECT k.trust_id, k.school_id, k.survey_period, k.question_code, i.category_code, k.answer_value,
       k.answer_display_order, i.e AS eligible_submission_count, i.is_suppressed,
       CASE WHEN NOT i.is_suppressed THEN k.k END AS response_count,
       i.n AS answered_response_count,
       CASE WHEN NOT i.is_suppressed AND i.n > 0 THEN ((20000 * k.k + i.n) // (2 * i.n)) / 10000.0 END AS response_rate
FROM counts k JOIN indicator i USING (trust_id, school_id, survey_period, question_code)
"""

SUPPORT_SIGNALS_SQL = "WITH " + COHORT_CTES + """,
agg AS (
    SELECT f.trust_id, f.school_id, f.school_classification, f.survey_period, c.category_code AS support_signal_category,
           f.question_code, count(*) AS n, count(*) FILTER (WHERE f.is_adverse_response) AS a
    FROM fact f JOIN indicator_catalog c USING (question_code)
    WHERE f.is_answered
    GROUP BY f.trust_id, f.school_id, f.school_classification, f.survey_period, c.category_code, f.question_code
)
SELECT g.trust_id, g.school_id, g.school_classification, g.survey_period, g.support_signal_category,
       g.question_code, g.n AS answered_response_count, i.is_suppressed,
       CASE WHEN NOT i.is_suppressed THEN g.a END AS adverse_response_count,
       CASE WHEN NOT i.is_suppressed THEN ((20000 * g.a + g.n) // (2 * g.n)) / 10000.0 END AS adverse_response_rate,
       CASE WHEN i.is_suppressed THEN NULL WHEN 5 * g.a >= g.n THEN 'elevated'
            WHEN 10 * g.a >= g.n THEN 'watch' ELSE 'lower' END AS product_signal_level
FROM agg g JOIN indicator i USING (trust_id, school_id, survey_period, question_code)
"""

REJECTED_FILES_SQL = "WITH " + FACT_CTES + """,
per_line AS (
    SELECT source_file, source_file_row_number, bool_or(NOT ok_json) AS bad
    FROM lines GROUP BY source_file, source_file_row_number
)
SELECT source_file, count(*) AS line_count, count(*) FILTER (WHERE bad) AS malformed_line_count,
       min(source_file_row_number) FILTER (WHERE bad) AS first_bad_row_number
FROM per_line GROUP BY source_file HAVING count(*) FILTER (WHERE bad) > 0
"""

CATALOG_ANSWERS_SQL = """
SELECT c.question_code, c.indicator_label, c.category_code, c.scale_code, s.answer_value,
       s.answer_display_order, s.is_adverse_answer
FROM indicator_catalog c JOIN answer_scale s USING (scale_code)
"""

AUDIT_LOAD_RUNS_SQL = """
SELECT run_id, batch_id, source_file, status, expected_row_count, observed_batch_row_count, started_at,
       completed_at, exit_code,
       NOT COALESCE(
           (status = 'RUNNING' AND (completed_at IS NOT NULL OR exit_code IS NOT NULL))
           OR (status IN ('SUCCEEDED', 'FAILED') AND (completed_at IS NULL OR exit_code IS NULL))
           OR (status = 'SUCCEEDED' AND (observed_batch_row_count IS NULL
                                         OR observed_batch_row_count <> expected_row_count))
           OR expected_row_count < 0, FALSE) AS consistent
FROM load_runs
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY completed_at DESC NULLS LAST,
    CASE status WHEN 'SUCCEEDED' THEN 3 WHEN 'FAILED' THEN 2 WHEN 'RUNNING' THEN 1 ELSE 0 END DESC) = 1
"""

PUBLISH_PLAN_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY published_at NULLS LAST,
                                 data_file_sha256 NULLS LAST) AS rn
    FROM batch_manifests
)
SELECT batch_id, published_at, data_file_sha256,
       CASE WHEN rn = 1 THEN 'publish'
            WHEN min(rn) OVER (PARTITION BY batch_id, data_file_sha256) < rn AND data_file_sha256 IS NOT NULL
                THEN 'noop'
            ELSE 'conflict' END AS action
FROM ranked
"""

QUERY_FAILURES_SQL = """
SELECT count(*) FILTER (WHERE execution_status <> 'SUCCESS'
                        AND start_time >= TIMESTAMPTZ '2024-11-01 00:00:00+00' - INTERVAL 1 DAY)
           AS failed_query_count_24h,
       max(start_time) FILTER (WHERE execution_status <> 'SUCCESS') AS last_failed_query_at
FROM query_log
WHERE start_time BETWEEN TIMESTAMPTZ '2024-11-01 00:00:00+00' - INTERVAL 7 DAY AND TIMESTAMPTZ '2024-11-01 00:00:00+00'
  AND warehouse_name IN ('SURVEY_LOAD_WH', 'SURVEY_TRANSFORM_WH', 'SURVEY_APP_WH')
  AND (query_tag IS NULL OR query_tag <> 'survey_acceptance_expected_failure')
"""

LOAD_SUMMARY_SQL = """
WITH h AS (
    SELECT *, replace(upper(status), ' ', '_') AS s FROM load_history
    WHERE last_load_time <= TIMESTAMPTZ '2024-11-01 00:00:00+00'
)
SELECT max(last_load_time) FILTER (WHERE s = 'LOADED') AS last_copy_success_at,
       max(last_load_time) FILTER (WHERE s IN ('LOAD_FAILED', 'PARTIALLY_LOADED')) AS last_copy_failure_at,
       arg_max(file_name, (last_load_time, file_name)) FILTER (WHERE s IN ('LOAD_FAILED', 'PARTIALLY_LOADED'))
           AS last_copy_failed_file,
       count(*) FILTER (WHERE s IN ('LOAD_FAILED', 'PARTIALLY_LOADED')
                        AND last_load_time >= TIMESTAMPTZ '2024-11-01 00:00:00+00' - INTERVAL 7 DAY)
           AS account_failed_load_count_7d
FROM h
"""

TENANT_FRESHNESS_SQL = "WITH " + FACT_CTES + """
SELECT trust_id, max(loaded_at) AS last_loaded_at, max(source_updated_at) AS latest_source_updated_at,
       count(DISTINCT event_id) AS logical_event_count
FROM changes WHERE trust_id IS NOT NULL GROUP BY trust_id
"""

PARENT_BENCHMARK_SQL = "WITH " + COHORT_CTES + """
SELECT trust_id, survey_period, question_code, te AS trust_eligible_submission_count,
       tn AS trust_answered_response_count, CASE WHEN te >= 10 THEN ta END AS trust_adverse_response_count,
       CASE WHEN te >= 10 AND tn > 0 THEN ((20000 * ta + tn) // (2 * tn)) / 10000.0 END AS trust_adverse_response_rate
FROM trust
"""

# Suppression and period change over every cohort (uncatalogued questions and NULL keys included).
SUPPRESSED_CTES = COHORT_CTES + """,
masked AS (
    SELECT trust_id, school_id, survey_period, question_code, e, n, e < 10 AS is_suppressed,
           CASE WHEN e >= 10 THEN a END AS ac,
           CASE WHEN e >= 10 AND n > 0 THEN (20000 * a + n) // (2 * n) END AS r4,
           CASE WHEN e >= 10 AND e > 0 THEN (20000 * m + e) // (2 * e) END AS m4
    FROM cohorts
),
changed AS (
    SELECT *, lag(ac) OVER w AS pa, lag(n) OVER w AS pn, lag(r4) OVER w AS p4
    FROM masked
    WINDOW w AS (PARTITION BY trust_id, school_id, question_code ORDER BY """ + PERIOD_ORDER + """)
)
"""

SUPPRESS_SMALL_COHORTS_SQL = "WITH " + SUPPRESSED_CTES + """
SELECT trust_id, school_id, survey_period, question_code, e AS eligible_submission_count,
       n AS answered_response_count, is_suppressed, ac AS adverse_response_count,
       r4 / 10000.0 AS adverse_response_rate, m4 / 10000.0 AS missing_response_rate
FROM masked
"""

PERIOD_CHANGE_SQL = "WITH " + SUPPRESSED_CTES + """
SELECT trust_id, school_id, survey_period, question_code, pa AS previous_adverse_response_count,
       pn AS previous_answered_response_count, p4 / 10000.0 AS previous_adverse_response_rate,
       (r4 - p4) / 100.0 AS period_change_pp
FROM changed
"""

CLASSIFY_STATUS_SQL = "WITH " + SUPPRESSED_CTES + """
SELECT trust_id, school_id, survey_period, question_code,
       CASE WHEN is_suppressed THEN 'suppressed' WHEN m4 >= 2000 THEN 'limited' ELSE 'adequate' END
           AS coverage_status,
       CASE WHEN p4 IS NULL THEN 'no_comparison' WHEN r4 - p4 >= 100 THEN 'worsening'
            WHEN r4 - p4 <= -100 THEN 'improving' ELSE 'stable' END AS movement_status
FROM changed
"""

TREND_CTES = FACT_CTES + """,
trend AS (
    SELECT trust_id, school_id, school_classification, survey_period, question_code,
           CASE WHEN count(*) FILTER (WHERE is_answered) > 0 THEN
               (20000 * count(*) FILTER (WHERE is_answered AND is_adverse_response)
                + count(*) FILTER (WHERE is_answered)) // (2 * count(*) FILTER (WHERE is_answered))
           END AS r4,
           count(*) AS rows_in_cell
    FROM fact
    GROUP BY trust_id, school_id, school_classification, survey_period, question_code
)
"""

RISING_RATES_SQL = "WITH " + TREND_CTES + """,
prev AS (
    SELECT *, lag(survey_period) OVER w AS previous_survey_period, lag(r4) OVER w AS p4
    FROM trend
    WINDOW w AS (PARTITION BY trust_id, school_id, school_classification, question_code ORDER BY """ + PERIOD_ORDER + """)
)
SELECT trust_id, school_id, school_classification, survey_period, question_code, previous_survey_period,
       r4 / 10000.0 AS adverse_response_rate, p4 / 10000.0 AS previous_adverse_response_rate,
       (r4 - p4) / 10000.0 AS rate_rise
FROM prev WHERE r4 IS NOT NULL AND p4 IS NOT NULL AND r4 > p4
"""

MEAN_RATE_SQL = "WITH " + TREND_CTES + """
SELECT trust_id, school_id, survey_period, avg(r4 / 10000.0) AS mean_adverse_response_rate, count(*) AS row_count
FROM trend GROUP BY trust_id, school_id, survey_period
"""

USAGE_COST_SQL = """
WITH m AS (
    SELECT * FROM metering
    WHERE warehouse_name IN ('SURVEY_LOAD_WH', 'SURVEY_TRANSFORM_WH', 'SURVEY_APP_WH')
      AND start_time BETWEEN TIMESTAMPTZ '2024-11-01 00:00:00+00' - INTERVAL 30 DAY
                         AND TIMESTAMPTZ '2024-11-01 00:00:00+00'
),
d AS (SELECT * FROM m WHERE start_time >= TIMESTAMPTZ '2024-11-01 00:00:00+00' - INTERVAL 1 DAY)
SELECT round(COALESCE((SELECT sum(credits_used) FROM d WHERE warehouse_name = 'SURVEY_LOAD_WH'), 0), 4)
           AS load_warehouse_credits_24h,
       round(COALESCE((SELECT sum(credits_used) FROM d WHERE warehouse_name = 'SURVEY_TRANSFORM_WH'), 0), 4)
           AS transform_warehouse_credits_24h,
       round(COALESCE((SELECT sum(credits_used) FROM d WHERE warehouse_name = 'SURVEY_APP_WH'), 0), 4)
           AS app_warehouse_credits_24h,
       round(COALESCE((SELECT sum(credits_used) FROM d), 0), 4) AS total_credits_24h,
       round(COALESCE((SELECT sum(credits_used) FROM m), 0), 4) AS total_credits_30d,
       CAST(NULL AS DECIMAL(38, 2)) AS approximate_cost_30d
"""

RUN_SUMMARY_SQL = """
WITH latest AS (
    SELECT * FROM load_runs
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY completed_at DESC NULLS LAST,
        CASE status WHEN 'SUCCEEDED' THEN 3 WHEN 'FAILED' THEN 2 WHEN 'RUNNING' THEN 1 ELSE 0 END DESC) = 1
),
w AS (
    SELECT *,
           started_at BETWEEN TIMESTAMPTZ '2024-11-01 00:00:00+00' - INTERVAL 30 DAY
                          AND TIMESTAMPTZ '2024-11-01 00:00:00+00' AS in30,
           started_at BETWEEN TIMESTAMPTZ '2024-11-01 00:00:00+00' - INTERVAL 7 DAY
                          AND TIMESTAMPTZ '2024-11-01 00:00:00+00' AS in7
    FROM latest
)
SELECT count(*) FILTER (WHERE in30) AS audited_run_count_30d,
       count(*) FILTER (WHERE in30 AND status = 'SUCCEEDED') AS successful_run_count_30d,
       count(*) FILTER (WHERE in30 AND status = 'FAILED') AS failed_run_count_30d,
       count(*) FILTER (WHERE in7 AND status = 'FAILED') AS failed_run_count_7d,
       max(completed_at) FILTER (WHERE status = 'FAILED' AND completed_at <= TIMESTAMPTZ '2024-11-01 00:00:00+00')
           AS last_audited_failure_at,
       arg_max(source_file, (completed_at, source_file))
           FILTER (WHERE status = 'FAILED' AND completed_at <= TIMESTAMPTZ '2024-11-01 00:00:00+00')
           AS last_audited_failed_file
FROM w
"""

SOURCE_FRESHNESS_SQL = """
WITH last AS (
    SELECT max(loaded_at) AS last_loaded_at FROM submission_events
    WHERE loaded_at <= TIMESTAMPTZ '2024-11-01 00:00:00+00'
)
SELECT last_loaded_at,
       CAST(floor(epoch(TIMESTAMPTZ '2024-11-01 00:00:00+00') - epoch(last_loaded_at)) // 3600 AS BIGINT) AS age_hours,
       CASE WHEN last_loaded_at IS NULL THEN 'error'
            WHEN last_loaded_at < TIMESTAMPTZ '2024-11-01 00:00:00+00' - INTERVAL 30 DAY THEN 'error'
            WHEN last_loaded_at < TIMESTAMPTZ '2024-11-01 00:00:00+00' - INTERVAL 7 DAY THEN 'warn'
            ELSE 'pass' END AS freshness_status
FROM last
"""

BUILD_MANIFESTS_SQL = "WITH " + FACT_CTES + """,
per_line AS (
    SELECT source_file, source_file_row_number,
           CASE WHEN ok_json THEN envelope->>'$.event_id' END AS event_id,
           CASE WHEN ok_json THEN TRY_CAST(envelope->>'$.source_updated_at' AS TIMESTAMPTZ) END AS ts
    FROM lines
)
SELECT source_file, NULLIF(regexp_extract(source_file, '(^|/)batch_id=([^/]*)/', 2), '') AS batch_id,
       count(DISTINCT source_file_row_number) AS row_count, count(DISTINCT event_id) AS distinct_event_count,
       min(ts) AS min_source_updated_at, max(ts) AS max_source_updated_at
FROM per_line GROUP BY source_file
"""

SCHEMA_DRIFT_SQL = "WITH " + FACT_CTES + """
SELECT envelope->>'$.batch_id' AS batch_id, count(*) AS raw_row_count,
       count(*) FILTER (WHERE envelope->>'$.producer_metadata.contract_revision' = '1.1') AS drift_row_count,
       count(*) FILTER (WHERE len(list_filter(json_keys(envelope), lambda k: k NOT IN ('event_id', 'collection',
           'document_id', 'operation', 'source_version', 'source_updated_at', 'extracted_at', 'batch_id', 'region',
           'schema_version', 'payload', 'producer_metadata'))) > 0) AS unknown_field_row_count
FROM lines WHERE ok_json GROUP BY envelope->>'$.batch_id'
"""


# Query name -> reference SQL, for the jobs whose result these queries state exactly.
# Answers by each value of two dimensions, with the trust benchmark of the same question and period.
COHORT_COMPARISON_SQL = "WITH " + COHORT_CTES + """,
valued AS (
    SELECT *, 'year_group' AS dimension, year_group AS dimension_value FROM fact
    UNION ALL
    SELECT *, 'school_classification', school_classification FROM fact
),
grouped AS (
    SELECT trust_id, survey_period, question_code, dimension, dimension_value, count(DISTINCT document_id) AS e,
           count(*) FILTER (WHERE is_answered) AS n, count(*) FILTER (WHERE NOT is_answered) AS m,
           count(*) FILTER (WHERE is_answered AND is_adverse_response) AS a
    FROM valued
    WHERE question_code IN (SELECT question_code FROM indicator_catalog)
    GROUP BY ALL
),
rated AS (
    SELECT g.*, CASE WHEN e >= 10 AND n > 0 THEN (20000 * a + n) // (2 * n) END AS r4,
           CASE WHEN te >= 10 AND tn > 0 THEN (20000 * ta + tn) // (2 * tn) END AS t4
    FROM grouped g JOIN trust USING (trust_id, survey_period, question_code)
)
SELECT trust_id, survey_period, question_code, dimension, dimension_value, e AS eligible_submission_count,
       n AS answered_response_count, e < 10 AS is_suppressed, CASE WHEN e >= 10 THEN a END AS adverse_response_count,
       r4 / 10000.0 AS adverse_response_rate,
       CASE WHEN e >= 10 THEN ((20000 * m + e) // (2 * e)) / 10000.0 END AS missing_response_rate,
       t4 / 10000.0 AS trust_adverse_response_rate, (r4 - t4) / 100.0 AS trust_gap_pp
FROM rated
"""

# The headline is free text and left out.
INSIGHT_CARDS_SQL = "WITH " + COHORT_CTES + """,
rated AS (
    SELECT *, count(*) FILTER (WHERE r4 < 2000) OVER (PARTITION BY trust_id, school_id, question_code
                                                      ORDER BY """ + PERIOD_ORDER + """) AS lows
    FROM indicator WHERE r4 IS NOT NULL
),
runs AS (
    SELECT *, count(*) FILTER (WHERE r4 >= 2000) OVER (PARTITION BY trust_id, school_id, question_code, lows
                                                       ORDER BY """ + PERIOD_ORDER + """) AS run
    FROM rated
),
cards AS (
    SELECT *, 'largest_worsening' AS card, (r4 - p4) / 100.0 AS value, p4 - r4 AS place FROM runs WHERE r4 - p4 >= 100
    UNION ALL
    SELECT *, 'largest_improvement', (r4 - p4) / 100.0, r4 - p4 FROM runs WHERE r4 - p4 <= -100
    UNION ALL
    SELECT *, 'persistent_high', run, -run FROM runs WHERE r4 >= 2000 AND run >= 2
    UNION ALL
    SELECT *, 'benchmark_gap', (r4 - t4) / 100.0, t4 - r4 FROM runs WHERE r4 > t4
)
SELECT trust_id, survey_period, card, school_id, category_code, question_code, value,
       r4 / 10000.0 AS adverse_response_rate, n AS answered_response_count, interpretation_note
FROM cards
QUALIFY row_number() OVER (PARTITION BY trust_id, survey_period, card
                           ORDER BY place, r4 DESC, school_id NULLS LAST, question_code) = 1
"""

# Figures as published on 3 June 2024 against those of all deliveries.
PUBLISHED_CTES = COHORT_CTES.replace("FROM submission_events", "FROM delivered_by_then")
_COHORT_AND_ANSWER = "trust_id, school_id, survey_period, question_code, document_id, answer_value"
RESTATED_FIGURES_SQL = """WITH delivered_by_then AS (
    SELECT * FROM submission_events WHERE loaded_at::TIMESTAMPTZ <= '2024-06-03T00:00:00Z'::TIMESTAMPTZ
),
fact_then AS (WITH """ + PUBLISHED_CTES + " SELECT " + _COHORT_AND_ANSWER + """ FROM fact),
fact_now AS (WITH """ + COHORT_CTES + " SELECT " + _COHORT_AND_ANSWER + """ FROM fact),
published AS (WITH """ + PUBLISHED_CTES + """ SELECT * FROM indicator),
present AS (WITH """ + COHORT_CTES + """ SELECT *, TRUE AS found FROM indicator),
moves AS (
    SELECT COALESCE(o.trust_id, w.trust_id) AS trust_id, COALESCE(o.school_id, w.school_id) AS school_id,
           COALESCE(o.survey_period, w.survey_period) AS survey_period, COALESCE(o.question_code, w.question_code) AS question_code,
           count(*) FILTER (WHERE o.question_code IS NULL) AS added, count(*) FILTER (WHERE w.question_code IS NULL) AS removed,
           count(*) FILTER (WHERE o.question_code IS NOT NULL AND w.question_code IS NOT NULL
                            AND o.answer_value IS DISTINCT FROM w.answer_value) AS corrected
    FROM fact_then o FULL JOIN fact_now w
      ON o.document_id = w.document_id AND o.question_code = w.question_code AND o.trust_id = w.trust_id
         AND o.survey_period = w.survey_period AND COALESCE(o.school_id, '') = COALESCE(w.school_id, '')
    GROUP BY ALL
)
SELECT p.trust_id, p.school_id, p.survey_period, p.question_code,
       p.e AS published_eligible_submission_count, c.e AS current_eligible_submission_count,
       p.n AS published_answered_response_count, c.n AS current_answered_response_count,
       p.r4 / 10000.0 AS published_adverse_response_rate, c.r4 / 10000.0 AS current_adverse_response_rate,
       (c.r4 - p.r4) / 100.0 AS revision_pp, COALESCE(m.added, 0) AS added_submission_count,
       COALESCE(m.removed, 0) AS removed_submission_count, COALESCE(m.corrected, 0) AS corrected_submission_count
FROM published p
LEFT JOIN present c ON p.trust_id = c.trust_id AND p.school_id IS NOT DISTINCT FROM c.school_id
     AND p.survey_period = c.survey_period AND p.question_code = c.question_code
LEFT JOIN moves m ON p.trust_id = m.trust_id AND p.school_id IS NOT DISTINCT FROM m.school_id
     AND p.survey_period = m.survey_period AND p.question_code = m.question_code
WHERE c.found IS NULL OR (p.e, p.n, p.adverse_response_count, p.r4, p.is_suppressed)
      IS DISTINCT FROM (c.e, c.n, c.adverse_response_count, c.r4, c.is_suppressed)
"""

REFERENCE_SQL = {
    "cohort_comparison": COHORT_COMPARISON_SQL,
    "insight_cards": INSIGHT_CARDS_SQL,
    "restated_figures": RESTATED_FIGURES_SQL,
    "dedup_events": LOGICAL_EVENTS_SQL,
    "latest_state": LATEST_STATE_SQL,
    "current_state": CURRENT_STATE_SQL,
    "audit_load_runs": AUDIT_LOAD_RUNS_SQL,
    "query_failure_summary": QUERY_FAILURES_SQL,
    "load_summary": LOAD_SUMMARY_SQL,
    "tenant_freshness": TENANT_FRESHNESS_SQL,
    "usage_cost_summary": USAGE_COST_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "source_freshness": SOURCE_FRESHNESS_SQL,
}
