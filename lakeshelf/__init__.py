"""lakeshelf: rental, shop and out-of-stock analytics and lake ingestion on Spark.

The package is organised as

* ``sources``   -- readers for lake tables, CSV / JSON zones, JDBC and the feed
* ``sinks``     -- writers for the bronze, silver and export zones
* ``functions`` -- column expressions shared by many jobs
* ``operators`` -- reusable DataFrame building blocks (ranking, joins, graphs, ...)
* ``plans``     -- the analytical reports, each a function of DataFrames
* ``pipelines`` -- ingestion jobs (database and feed to bronze and silver)
* ``streaming`` -- Structured Streaming jobs over arriving rows

Every job is plain DataFrame code: Catalyst plans the joins, pushes filters and
prunes columns; nothing is collected to the driver.
"""

__version__ = "0.1.0"
