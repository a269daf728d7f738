"""tessera: hospital analytics, exact k-nearest-neighbour classification and
job-run analytics, written as PySpark DataFrame jobs.

Subpackages:

* ``functions``  column expressions (time parsing, guards, labels, counters, distances)
* ``operators``  reusable DataFrame operators (top-n, votes, quantiles, skew-safe windows)
* ``sources``    readers and writers (CSV, text, JSON, Parquet, catalog registration)
* ``plans``      the jobs themselves: hospital reports, k-NN, run analytics
* ``streaming``  incremental versions of some jobs on Structured Streaming
"""

__version__ = "0.1.0"
