"""Incremental maintenance of logical events, latest state and the response fact.

A slice of deliveries may hold any lines in any order: later copies of an event before
the first one, or the malformed line of a file whose other lines came earlier. So every
event is stored with the lineage of its earliest delivery, which a slice compares with its own. All
deliveries are kept as well; they are read again only when a file is withdrawn.
The result depends on what was delivered and not on how it was cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators import cdc

# Stored in place of a missing document or event id, so that joins match such rows too.
NO_ID = "\0"


def with_stored_ids(rows: DataFrame) -> DataFrame:
    ids = [c for c in ("document_id", "event_id") if c in rows.columns]
    return rows.withColumns({c: F.coalesce(c, F.lit(NO_ID)) for c in ids})


def with_delivered_ids(rows: DataFrame) -> DataFrame:
    ids = [c for c in ("document_id", "event_id") if c in rows.columns]
    return rows.withColumns({c: F.nullif(F.col(c), F.lit(NO_ID)) for c in ids})


def bucket_of(column: str, buckets: int):
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")


def merged_events(stored: DataFrame, deliveries: DataFrame, touched: DataFrame, buckets: int,
                  rejected: DataFrame | None = None) -> DataFrame:
    """The logical events of some buckets of documents after a run of slices, each with the slice ``since`` which it is
    known and the slice in which a better change of its document had ``beaten`` it.

    ``stored`` holds these buckets before the run, each event as its earliest delivery. The ``touched`` events are judged
    anew from that and from ``deliveries``; those of ``rejected`` files count for nothing.
    """
    judged = stored.join(touched, "event_id", "left_semi").unionByName(deliveries)
    if rejected is not None:
        judged = judged.join(rejected, "source_file", "left_anti")
    events = (stored.join(touched, "event_id", "left_anti").unionByName(cdc.dedup_events(judged))
              .repartition(buckets, "bucket"))
    better = Window.partitionBy("bucket", "document_id").orderBy(*cdc.winner_order()).rowsBetween(Window.unboundedPreceding, -1)
    return events.withColumn("beaten", F.min("since").over(better))


def wins_in(name: Column) -> Column:
    """Whether an event known in the slice ``name`` is then the winner of its document."""
    return F.col("beaten").isNull() | (F.col("beaten") > name)


RANGES = 1024


def differing_ranges(expected: DataFrame, actual: DataFrame, columns: list[str]) -> list[int]:
    """Ranges of the hashed first column in which the two tables differ, by row counts and sums of row hashes.

    Only one row for each range leaves a task.
    """
    def summed(rows: DataFrame, side: str) -> DataFrame:
        return (rows.select(bucket_of(columns[0], RANGES).alias("range"), F.xxhash64(*columns).cast("decimal(38,0)").alias("hash"))
                .groupBy("range").agg(F.struct(F.count(F.lit(1)), F.sum("hash")).alias(side)))
    both = summed(expected, "expected").join(summed(actual, "actual"), "range", "full")
    return [row[0] for row in both.where(~F.col("expected").eqNullSafe(F.col("actual"))).select("range").collect()]


def set_difference(expected: DataFrame, actual: DataFrame, columns: list[str]) -> DataFrame:
    """Rows in one table and not the other (distinct), tagged ``expected_only`` / ``actual_only``.

    Rows are compared only in ranges whose checksums differ, so equal tables are never shuffled.
    """
    ranges = differing_ranges(expected, actual, columns)
    inside = bucket_of(columns[0], RANGES).isin(ranges) if ranges else F.lit(False)
    e = expected.where(inside).select(*columns).distinct()
    a = actual.where(inside).select(*columns).distinct()
    return (e.exceptAll(a).withColumn("side", F.lit("expected_only"))
            .unionByName(a.exceptAll(e).withColumn("side", F.lit("actual_only")))
            .select("side", *columns))
