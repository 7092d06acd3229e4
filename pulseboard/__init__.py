"""pulseboard: product analytics and experimentation jobs on Apache Spark.

Subpackages:

- ``sources``: declared schemas, file and JDBC readers, partitioned and outbox sinks.
- ``functions``: column expressions (normalisation, periods, salted hashes, tests).
- ``operators``: DataFrame-to-DataFrame building blocks (metrics, cohorts, funnels,
  anomaly bands, experiment statistics, regression).
- ``plans``: ready-made jobs that read the app's tables from a folder.
- ``streaming``: Structured Streaming jobs over the same logs.
"""

__version__ = "0.1.0"
