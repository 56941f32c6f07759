"""lakecheck: lakehouse loading and data-quality checks on Apache Spark.

Loads raw deliveries through bronze, silver and gold layers, flattens JSON
payloads, streams appends into gold, profiles tables, proposes checks and
validates tables against suites of checks.  Every operator is a function over
DataFrames built from Spark's own expressions, so Catalyst plans the work and
it scales with the cluster.
"""

__version__ = "0.1.0"
