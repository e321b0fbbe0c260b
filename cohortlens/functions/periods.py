"""Survey period labels (``YYYY_season``) and their chronological order.

Labels are text and are never ordered as text (autumn would sort before spring).
The order is: integer year before the first underscore (unparsable years last),
then the season after it, case-insensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season rank within a year; any other season text ranks after these.
SEASON_RANK = {"winter": 1, "spring": 2, "summer": 3, "autumn": 4}
OTHER_SEASON_RANK = 5


def period_year(label: Column) -> Column:
    return F.split_part(label, F.lit("_"), F.lit(1)).try_cast("int")


def season_rank(label: Column) -> Column:
    season = F.lower(F.split_part(label, F.lit("_"), F.lit(2)))
    expr = F.lit(OTHER_SEASON_RANK)
    for name, rank in sorted(SEASON_RANK.items(), key=lambda kv: -kv[1]):
        expr = F.when(season == name, F.lit(rank)).otherwise(expr)
    return expr


def period_key(label: Column) -> Column:
    """A single integer that sorts periods chronologically; NULL if the year is not a number."""
    return period_year(label) * 10 + season_rank(label)


def period_order(label_name: str = "survey_period") -> list[Column]:
    """Sort expressions: year (NULL last), season, then label as a tie-break."""
    label = F.col(label_name)
    return [period_year(label).asc_nulls_last(), season_rank(label).asc(), label.asc_nulls_last()]


def period_order_desc(label_name: str = "survey_period") -> list[Column]:
    """The reverse of :func:`period_order` (latest first, unparsable years last)."""
    label = F.col(label_name)
    return [period_year(label).desc_nulls_last(), season_rank(label).desc(), label.desc_nulls_last()]
