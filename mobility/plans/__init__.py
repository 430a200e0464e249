"""End-to-end jobs over a folder of input tables, each returning a DataFrame.

* ``cleaning``    extracts, cleaning, rule reports, duplicates and join gaps
* ``publishing``  demand table, CSV export and strict load, full refresh, profiles
* ``dashboard``   views, trends, box summaries, maps, selections, linked refresh
* ``streams``     streaming cleaning and tract-month aggregate
* ``planning``    hot spots, segments, shifts, flows, fares and levels of demand
* ``inputs``      where the input tables live and the shared derived frames

Jobs that have reference SQL keep it beside them as ``<NAME>_SQL`` constants
(DuckDB dialect, over the input tables registered as views under their names).
"""
