"""countylens: county-level indicator analytics on Spark.

The library links county indicator tables (mobility, inequality), monthly
labour statistics, daily case reports, geocodes, a mask-use poll and sprawl
indices, then measures change between periods, ranks indicators by
correlation, fits and scores classifiers, clusterings and regressions, and
produces plot-ready tables.  Everything is a DataFrame or Column operator, so
Catalyst plans the work and it runs unchanged from a laptop to a cluster.

Layout:

* ``sources``   – declared schemas, readers for parquet / CSV / TSV, the
  cleaning loaders (with quarantine outputs) and table writers.
* ``functions`` – Column expressions: text keys, numeric parsing, labels,
  calendar helpers and colour scales.
* ``operators`` – reusable DataFrame operators: correlations, ranking,
  winners per key, quantiles, exact global positions, model fitting and
  evaluation, plot data.
* ``plans``     – the analyses, one function per job, each taking
  ``(spark, base)`` where ``base`` is the folder holding the input tables.
* ``streaming`` – Structured Streaming jobs that keep tables current as
  reports arrive, restart-safe through checkpoints.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
