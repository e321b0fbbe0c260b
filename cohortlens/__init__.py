"""cohortlens: survey change-event ingestion, current-state resolution and
suppression-aware cohort analytics on Apache Spark.

Layers
------
``sources``    read deliveries, manifests, survey extracts and the catalogue.
``functions``  Column-level helpers (exact rates, period order, hashing, CSV cells).
``operators``  DataFrame-in, DataFrame-out building blocks (CDC, cohorts, serving,
               operations, data quality).
``plans``      whole jobs that wire tables to operators; each takes
               ``(spark, tables_dir)`` and returns a DataFrame.
``streaming``  Structured Streaming versions of the load and the state resolution.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
