"""firegrid: spatio-temporal fire-spread datasets built from Spark DataFrame operations.

The package turns satellite fire detections, a grid of land cells, a multi-band land
raster, a weather-station catalogue and daily observations into a labelled training
table: for every burning cell-day and each neighbour, the neighbour's next-day fire
intensity plus land statistics, weather and a wind term.

Layout:

- ``functions``: column expressions (WKT geometry, dates, wind terms, text packing).
- ``operators``: DataFrame -> DataFrame steps (spatial joins, zonal statistics, spread
  tuples, stations and weather, nearest-station search, audits).
- ``sources``: readers and writers (Parquet tables, delimited text, JSON,
  GeoJSON, GeoTIFF tiles).
- ``plans``: end-to-end jobs and named queries that read a folder of source tables.
- ``streaming``: Structured Streaming versions of the detection and weather jobs.
"""

__version__ = "0.1.0"
