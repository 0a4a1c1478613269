"""lakecraft: batch and streaming data-engineering jobs on Apache Spark.

The package is a set of plain functions that take and return Spark
DataFrames (or Columns).  Sub-packages:

* ``functions``  - column expressions: text parsing, UTC calendar helpers,
  pattern extraction, user-defined functions.
* ``operators``  - reusable relational building blocks: newest row per key,
  sequence deltas, local outlier factor, expectations, profiling.
* ``sources``    - readers for Parquet, CSV and JSON files and file listings.
* ``sinks``      - table writes, appends, upserts and copy-on-write updates.
* ``streaming``  - incremental file ingestion and view refresh.
* ``plans``      - the jobs themselves, one module per business area.
"""

__version__ = "0.1.0"
