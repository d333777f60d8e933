"""issuemart: Spark jobs that turn nested issue-tracker exports into star-schema marts.

The package is organised by role:

* ``sources``   - table readers, JSON document parsing and table writers.
* ``functions`` - column-expression builders (timestamp normalisation, dates, flags).
* ``operators`` - reusable DataFrame -> DataFrame operators (unnesting, dedup, keys,
  quality checks, incremental merges).
* ``plans``     - the jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming variants of the ingestion and audit jobs.
"""

__version__ = "0.1.0"
