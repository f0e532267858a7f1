"""gridcast: hourly weather observations to a star schema, delay features and predictions on Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (tables, API
responses, scoring payloads, fetch and JDBC), ``operators`` (reusable
DataFrame steps), ``plans`` (the jobs, each ``(spark, data_dir) ->
DataFrame``), ``streaming`` (Structured Streaming versions) and ``model``
(the delay forest).
"""

__version__ = "0.1.0"
