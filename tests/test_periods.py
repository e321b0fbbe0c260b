from cohortlens.functions.periods import period_order, period_order_desc


def test_period_order_handles_case_unknown_seasons_and_bad_years(spark):
    labels = ["2024_term1", "2023_autumn", "abc_spring", "2024_Summer", "2023_spring", "2024_winter", None, "2024_summer"]
    df = spark.createDataFrame([(x,) for x in labels], "survey_period string")
    ordered = [r.survey_period for r in df.orderBy(*period_order()).collect()]
    assert ordered == ["2023_spring", "2023_autumn", "2024_winter", "2024_Summer", "2024_summer", "2024_term1",
                       "abc_spring", None]
    latest_first = [r.survey_period for r in df.orderBy(*period_order_desc()).collect()]
    assert latest_first[:3] == ["2024_term1", "2024_summer", "2024_Summer"]
