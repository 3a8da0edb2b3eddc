"""panelcast: weekly sales forecasting for many series at once, on Apache Spark.

Raw workbook rows are cleaned, summed to Monday-labelled weeks, densified and
turned into lag, rolling, calendar and holiday features. Several model families
are fitted to every series in parallel, the best one per series is chosen on a
holdout, and forecasts, accuracy tables and exploratory reports come back as
Spark DataFrames.

Layout:

* ``sources``   - declared-schema readers and writers (tables, CSV, JSON, snapshots)
* ``functions`` - column expressions (parsing, calendar, rounding, key matching)
* ``operators`` - DataFrame-in, DataFrame-out building blocks
* ``models``    - per-series estimators run inside grouped pandas functions
* ``plans``     - whole jobs that read the input tables and compose operators
* ``streaming`` - Structured Streaming versions of ingest and request handling
"""

__version__ = "0.1.0"
