"""panelspark: Spark jobs for entity-by-period panels of public transfer data.

The package turns a long yearly indicator feed into an entity-by-year panel,
spreads it over months, reconciles payments against withdrawals, produces the
reports built on those tables and fits the forecast, segmentation and anomaly
models, all as DataFrame plans that run on a Spark cluster.

Subpackages:

* ``functions``  column expressions (rounding, number parsing, exact sums)
* ``sources``    declared schemas, table readers, sinks and the output workspace
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``plans``      one job per report or table, taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
