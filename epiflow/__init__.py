"""epiflow: outbreak-surveillance analytics and service-table jobs on Spark.

Sub-packages:

* ``sources``   declared-schema scans and snapshot writes
* ``functions`` column expressions shared by the jobs (event times, text
                normalisation, JSON decoding and masking)
* ``operators`` reusable DataFrame operators (anchored windows, paging,
                hot-key-safe ranking, last-value folds, the rate-limit fold)
* ``plans``     the metric queries and the jobs over the service tables
* ``streaming`` Structured Streaming twins of the batch jobs
* ``entrypoints`` one function ``(spark, data_dir) -> DataFrame`` per query
"""

__version__ = "0.1.0"
