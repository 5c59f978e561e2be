"""lakemart: a lake-to-report analytics toolkit on Spark DataFrames.

It lands and catalogs CSV files, bulk-loads a star schema, computes and
safely refreshes sales reports, applies upserts and updates in bulk, serves
keyed JSON items, exports partitioned Parquet, tunes table layout, raises
metric alarms over tables or streams and runs data-quality checks.

Sub-packages:

- ``functions``: Column expressions (dates, strict number parsing, CSV fields).
- ``sources``: reading and writing tables, lake folders, CSV lines, JSON items.
- ``operators``: reusable DataFrame transforms (joins, top-k, mutations, checks).
- ``plans``: the jobs, each a function of ``(spark, base)`` over input tables.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
