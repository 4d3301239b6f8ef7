"""Traffic and air-quality analytics on Spark.

The package turns raw traffic-sensor readings and fixed-width air measurements
into daily per-station tables, matches every traffic sensor to its nearest air
station, fits a regression of pollution on traffic, scores new traffic in batch
or as a live stream, and keeps running word counts over a text feed.

Layout:

* ``functions`` – column expressions (parsing, geodesy, classes, folding).
* ``sources``   – readers and writers for the raw and prepared tables.
* ``operators`` – DataFrame-to-DataFrame building blocks (joins, sums, fits).
* ``plans``     – end-to-end jobs over a folder of tables.
* ``streaming`` – Structured Streaming versions of the live jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
