"""tally: revenue, clickstream and performance-counter analytics on Spark.

Three workloads, each a set of composable ``DataFrame -> DataFrame`` operators
built from Spark's own expressions:

* revenue   - monthly recurring revenue (MRR) movements per user
* web       - landing-page sessions, funnel flags and engagement correlations
              over nested clickstream events
* counters  - catalog-driven loading of performance-counter samples into a
              minute-grain star schema with rolling metrics, duplicate
              rejection and an error log, in batch or as a stream

Layout: ``functions`` holds Column expressions, ``operators`` DataFrame
transformations, ``sources`` readers and table writers, ``plans`` the
composed jobs that take ``(spark, data_dir)``, and ``streaming`` the
Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
