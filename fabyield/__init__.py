"""fabyield: factory test-data cleaning and yield analytics on Apache Spark.

The package turns raw tester export rows into a validated unit fact with a
quarantine of rejected rows, resolves it against plant, line, product, lot,
station and failure-mode dimensions, and computes yield, Pareto, cycle-time,
trend, KPI and data-quality datasets as composable DataFrame operations.

Layout:
  functions/  column expressions (normalization, parsing, exact rounding, measures)
  sources/    reading extracts, staging with load-order ids, workspaces, publishing
  operators/  DataFrame -> DataFrame operators (conform, clean, detail, reports, checks)
  plans/      end-to-end jobs over a folder of source tables
  streaming/  Structured Streaming variants of the cleaning and daily-yield jobs
"""

__version__ = "0.1.0"
