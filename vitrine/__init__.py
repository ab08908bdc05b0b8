"""Marketplace seller analytics on Spark.

Landed marketplace API responses, order history, listing snapshots, seller uploads and a
load ledger are turned into typed daily tables, sales profiles, product groups and ranked
competitor offers with the DataFrame, SQL and Structured Streaming APIs.

Subpackages:

* ``sources``   readers of the stored tables and landed files, and the table sinks;
* ``functions`` column expressions shared by the operators (JSON, text, time, scoring);
* ``operators`` ``DataFrame -> DataFrame`` transformations, one module per domain;
* ``plans``     jobs that read tables from a folder and chain operators and sinks;
* ``streaming`` the incremental loads written as Structured Streaming queries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
