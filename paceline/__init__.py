"""paceline: activity sync and goal-progress analytics on Spark.

The package loads exercise activities (landed API pages or staged batches)
into a keyed Parquet table and reports distance rollups, cumulative curves,
goal pace and progress texts from it, for one athlete or many.

Layout:
  sources/    table reads, the versioned activity table, page parsing
  functions/  column expressions: calendars, zones, typing, number text
  operators/  DataFrame -> DataFrame building blocks
  plans/      named jobs that read a data folder and compose operators
  streaming/  Structured Streaming jobs over staged batches and pages
"""

__all__ = ["settings"]
