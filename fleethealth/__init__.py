"""fleethealth: equipment condition and failure-risk analytics on Spark.

Every job is a plain function from DataFrames to a DataFrame, so the whole
pipeline stays one lazy Catalyst plan per query:

* ``sources``   typed readers for the raw tables, CSV landing files and sinks
* ``functions`` column expressions (health formulas, risk bands, seeded draws)
* ``operators`` health, alerts, schedule, remaining life, reports, hierarchy,
  anomaly models, document search and text generation
* ``streaming`` Structured Streaming ingest, current-health and alert jobs
* ``plans``     named end-to-end jobs that read a table folder and compose the
  operators, plus DuckDB reference SQL used to test them
"""

__version__ = "0.1.0"
