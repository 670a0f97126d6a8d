"""pallas: batch and streaming analytics jobs on Spark DataFrames.

The package is organised by layer:

* ``pallas.sources``   - readers that turn raw text, CSV, mail folders and
  Parquet tables into typed DataFrames, and the sinks that write results.
* ``pallas.functions`` - Column expressions (text rules, calendar parts,
  statistics) shared by the operators.
* ``pallas.operators`` - DataFrame -> DataFrame building blocks, composable
  with ``DataFrame.transform``.
* ``pallas.plans``     - end-to-end jobs: each takes a session and a folder of
  tables and returns the result DataFrame.
* ``pallas.streaming`` - Structured Streaming versions of the jobs that keep
  a result table current while input arrives.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
