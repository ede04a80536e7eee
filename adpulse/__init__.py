"""adpulse: a Spark-native reporting warehouse for a marketing agency.

The package turns delivered text feeds (client and campaign snapshots, daily
advertising statistics and daily site checks) into typed dimensions, daily
facts and reporting marts, and builds a client spend report from order
tables. Every job is a DataFrame plan; only job orchestration (the order of
run dates) happens on the Spark driver.

Sub-packages:

- ``sources``: readers and writers for feed tables, CSV files and JDBC.
- ``functions``: column expressions (strict text parsing, exact rounding,
  stable hashing).
- ``operators``: reusable building blocks (delivery validation, snapshot
  replay, fact loading, table maintenance, ranking, graphs, clustering).
- ``plans``: the jobs and reports, each a function of a SparkSession and
  the folder holding the input tables.
- ``streaming``: Structured Streaming versions of the loads.
"""

__version__ = "0.1.0"
