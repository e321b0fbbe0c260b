from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from cohortlens.functions import rates as R


def _half_up(n, d, places):
    return (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_half_up_ratio_matches_decimal_arithmetic(spark):
    pairs = [(n, d) for d in range(1, 120) for n in range(0, d + 1)] + [(1, 8), (5, 16), (123457, 1000000)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = {(r.n, r.d): r.q for r in df.select("n", "d", R.half_up_ratio(F.col("n"), F.col("d"), 4).alias("q")).collect()}
    for n, d in pairs:
        assert got[(n, d)] == _half_up(n, d, 4), (n, d)


def test_zero_denominator_is_null(spark):
    row = spark.range(1).select(R.rate(F.lit(0), F.lit(0)).alias("r")).first()
    assert row.r is None


def test_points_change_is_exact_on_rounded_rates(spark):
    row = spark.range(1).select(R.points_change(F.lit(Decimal("0.11")), F.lit(Decimal("0.10"))).alias("pp")).first()
    assert row.pp == Decimal("1.00")


def test_signed_contribution_rounds_away_from_zero(spark):
    # 100 * (1/8 - 2/8) = -12.5 -> half-up away from zero at 2 places is exact; 1/3 - 1/2 -> -16.67
    df = spark.createDataFrame([(1, 8, 2, 8), (1, 3, 1, 2), (2, 3, 1, 3)], "a long, b long, c long, d long")
    got = [r.pp for r in df.select(R.share_change_points(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("pp")).collect()]
    assert got == [Decimal("-12.50"), Decimal("-16.67"), Decimal("33.33")]
