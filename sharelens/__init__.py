"""sharelens: account-by-month sales and CRM features on Spark.

The library turns delivered sales export files and a CRM activity log into an
account-by-month feature table: canonical product names, monthly market
totals, the focal product's market share with trailing means, CRM event counts
with trailing and weighted windows, and the join of both. Every step is a
lazy ``DataFrame -> DataFrame`` function built from native Spark expressions.

Packages:

* ``sources``   -- readers and writers: export files, CRM log, order-table views, CSV.
* ``functions`` -- column expressions: white-space trimming, date parsing, ratios.
* ``operators`` -- reusable table operators: column contracts, monthly gap filling,
  trailing windows, statistics.
* ``plans``     -- the feature jobs and their reports, composed from the above.
* ``streaming`` -- incremental and streaming upkeep of the sales and CRM tables.
* ``jobs``      -- entry points taking ``(spark, base_dir)`` that read the input
  tables from ``base_dir`` and return a result DataFrame.
"""

__version__ = "0.1.0"
