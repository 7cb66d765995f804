"""earshot: listening-history and audio-feature analytics as Spark DataFrame jobs.

The package is organised by layer:

* ``earshot.sources``    readers for the raw inputs (match logs, feature description
  files, delimited exports, Parquet tables) and file profiling.
* ``earshot.functions``  column expressions shared by the operators (keyed random
  draws, safe ratios, ranked-list helpers).
* ``earshot.operators``  DataFrame-to-DataFrame building blocks: cleaning, activity
  statistics, pruning, sampling, correlation, metrics, classifiers and ALS.
* ``earshot.plans``      the named jobs, each a function of ``(spark, root)`` that
  reads the tables under ``root`` and returns a DataFrame.
* ``earshot.streaming``  the incremental form of listens cleaning and statistics.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
