"""featurekit: turn raw tabular records into machine-learning features on Spark.

Subpackages:

* ``sources``   -- raw tables, CSV ingest, schema inference, sinks, feature views
* ``functions`` -- column builders for cleaning, typing and encoding
* ``operators`` -- generic DataFrame operators: time buckets, rolling windows,
  encoders, exploration, snapshots and point-in-time joins, quality checks
* ``plans``     -- the loan and contact pipelines built from those operators
* ``streaming`` -- the same pipelines kept current with Structured Streaming
"""

__version__ = "0.1.0"
