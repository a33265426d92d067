"""ferry: copy a relational database estate into Spark tables and prove that every row arrived.

The library is a set of functions over DataFrames, grouped by stage:

* ``ferry.sources``   - where rows and catalog views come from (JDBC, exported files, listings)
* ``ferry.functions`` - column expressions: name and type conversion, filters, sampling keys
* ``ferry.operators`` - discovery, conforming, loading, publishing and auditing
* ``ferry.plans``     - whole jobs that chain the operators over a source estate

Every operator keeps its work inside Spark: catalogs, listings and tables are DataFrames,
pruning is a join, reporting is an aggregation. Only per-table work lists (a few rows per
table) are brought to the driver, to launch one Spark job per table.
"""

__all__ = ["functions", "operators", "plans", "sources"]
