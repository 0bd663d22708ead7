"""Batch and streaming analytics over police incident reports and ZIP-code demographics.

The package is organised the way a Spark job is written:

* ``functions``  - column expressions (date parsing, money parsing, code-book splitting,
  distances, status flags, age bands). They return ``Column`` objects and stay inside
  whole-stage code generation.
* ``operators``  - reusable DataFrame operators (size-checked dimension joins, counting,
  ranking, distributed top-k, token explosion, connected components, quantiles).
* ``sources``    - readers and writers: CSV, text, Parquet, the one-time ingest job and
  partitioned exports.
* ``plans``      - the analyses themselves, one function per question, each taking
  DataFrames and returning a DataFrame.
* ``streaming``  - Structured Streaming versions of the ingest, counting, de-duplication,
  alerting and revision-merge jobs.
* ``jobs``       - one entry point per analysis taking ``(spark, folder)``, which loads the
  tables from ``folder`` and runs the plan.
"""

__version__ = "0.1.0"
