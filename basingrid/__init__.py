"""basingrid: gridded climate archives to watershed tables, as Spark jobs.

The package turns a long table of decoded weather-archive values (one row per
file, variable, time step and grid cell) into the tables a hydrologist needs:
clipped watershed grids, per-cell climate summaries, nearest-cell point
series, terrain elevation at cells and points, station catalogs and
per-station precipitation files, and the bookkeeping around the archive
(inventory, missing months, download requests, fetch outcomes).

Sub-packages:

* ``functions``  column expressions (cell keys, units, projections, text)
* ``sources``    loaders and sinks (tables, DEM tiles, watersheds, slabs, files)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs taking ``(spark, folder)``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
