"""fjord: subscriber and last-mile delivery analytics as Spark DataFrame jobs.

Layout:
  sources/    readers for the raw tables, file and archive ingestion, table sinks
  functions/  Column-level helpers (cleaning, time, geography, rule lists)
  operators/  reusable DataFrame operators (as-of and range joins, allocation, pivots)
  plans/      the analyses: subscriber cleaning and facts, delivery facts and scorecards
  streaming/  the fraud call stream
  queries/    one function per published query, taking (spark, data_dir)
"""

__version__ = "0.1.0"
