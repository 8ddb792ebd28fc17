"""eventide: keyed, time-aware analytics on event tables and streams, built on Spark SQL.

Operators are plain functions from DataFrames to DataFrames. They are written with the
DataFrame API so Catalyst can prune columns, push filters into the Parquet scan and plan
shuffles; Python runs only inside a few per-key folds (Arrow batches) and stream processors.

Layout:
    sources    table loaders, text files, landing directories, directory listings
    functions  column expressions: line parsing, strict casts, tokens, IPv4, money, time buckets
    operators  batch operators: as-of joins, ordered scans, co-groups, count windows,
               patterns, missing follow-ups, bid matching, lateness audits, key profiles
    streaming  Structured Streaming jobs over landing directories, with checkpoints
    plans      the named jobs: each takes (spark, tables_dir) and returns a DataFrame
"""

import sys

from pyspark import cloudpickle

# Python tasks (Arrow folds, stream processors) are defined in this package. Shipping them
# by value means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
