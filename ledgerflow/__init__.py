"""ledgerflow: invoice documents to a reportable star schema, as Spark jobs.

Layers:
  sources    reading the landing table, stored tables and document folders
  functions  column expressions (text labels, PDF streams, money, calendar)
  operators  DataFrame-to-DataFrame transforms (extraction, silver, gold, measures, checks)
  plans      jobs over a table root: (spark, root) -> DataFrame, plus publishing jobs
  streaming  Structured Streaming versions of the extraction and dashboard jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
