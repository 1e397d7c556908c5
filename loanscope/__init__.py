"""loanscope: loan-portfolio risk analytics on Spark.

The package turns raw extracts of an education-loan book (loan snapshot rows,
versioned borrower rows, partner institutions, cities, states and a change feed
of loan statuses) into risk reports. Every report is a function from DataFrames
to a DataFrame built from native Spark expressions, so Catalyst plans the joins,
aggregations and sorts and the same code runs on a laptop or a cluster.

Layout:

- ``sources``: explicit schemas, table and CSV readers, ingestion jobs.
- ``functions``: column expressions (exact rounding, labels, text keys).
- ``operators``: reusable table operators (current book, joins, measures,
  ranking, as-of lookup).
- ``plans``: the reports, grouped by subject.
- ``streaming``: Structured Streaming jobs over the change feed and snapshots.
- ``jobs``: one ``(spark, data_dir)`` entry point per report.
"""

__version__ = "0.1.0"
