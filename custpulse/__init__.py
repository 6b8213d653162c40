"""custpulse: customer purchase and review analytics on Apache Spark.

The library turns raw retail purchases and vendor movie reviews into a
per-customer behaviour table (net spend, positive reviews, review count) and
the reports around it.  Every job is a DataFrame plan that Spark optimises and
distributes; paths, run dates and connection options are arguments.

Subpackages:

* ``functions``  – Column -> Column building blocks (tokenizing, money, parsing)
* ``sources``    – readers for delivered files, staged JSON, JDBC and tables
* ``operators``  – DataFrame -> DataFrame analytics (metrics, reports, baskets)
* ``plans``      – writers and the end-to-end batch flows
* ``streaming``  – Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
