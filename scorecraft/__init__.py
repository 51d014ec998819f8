"""scorecraft: entity-performance analytics on Spark DataFrames.

Event logs, match results, roster tables, stored web pages and API replies
become rate tables, percentile and z-score indices, quantile tiers, outlier
flags, correlations, logistic win probabilities and daily snapshots.

Layout:
  sources    declared table schemas and readers/writers (Parquet, CSV, HTML, JSON)
  functions  Column -> Column expressions (safe rates, score parsing, logistic, ...)
  operators  DataFrame -> DataFrame building blocks (dedup, ranks, quantiles, models)
  plans      domain jobs composed from the operators, one function per report
  streaming  incremental upserts and ingests built on Structured Streaming
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python tasks (pandas UDFs, grouped maps) are
# shipped by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
