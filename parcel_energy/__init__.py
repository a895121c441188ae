"""Property and building-energy analytics on Spark.

The package turns county appraisal exports, a simulated building catalogue,
load profiles, meter readings and parcel / footprint geometry into typed tables
and answers one question end to end: what does each single-family home look
like, which footprint and simulated archetype does it match, and how does the
modelled electricity load of a ZIP code compare with its metered load?

Layout:

* ``sources``   -- readers and writers (fixed-width exports, GeoJSON, WKB, meters)
* ``functions`` -- column expressions (bins, recodes, geometry, hashing, calendar)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- end-to-end jobs of ``(spark, data_dir)`` that read the tables
* ``streaming`` -- the incremental meter series job
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
