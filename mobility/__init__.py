"""Tract-level taxi demand on Spark.

The package turns raw taxi trips and census tract estimates into a monthly
demand table per census tract, publishes it as Parquet, CSV and a catalog
table, and answers the dashboard questions asked of that table (scatter
views, binned comparisons, trend lines, box summaries, maps and linked
selections) as ordinary DataFrame queries.

Layout:

* ``mobility.schemas``     column contracts and checks
* ``mobility.functions``   Column builders (ratios, bins, id formatting)
* ``mobility.operators``   DataFrame -> DataFrame steps, views and the linked dashboard
* ``mobility.sources``     Parquet, CSV and catalog reads and writes
* ``mobility.plans``       end-to-end jobs over a folder of input tables
* ``mobility.streaming``   incremental versions of the cleaning jobs
"""

__version__ = "0.1.0"
