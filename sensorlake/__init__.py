"""sensorlake: air-quality sensor time series as Spark DataFrame jobs.

Two feeds are handled: a low-cost sensor network delivered as CSV lines
(``aq_readings``) and hourly reference-station workbooks (``station_sheet``).
The package lands raw deliveries, cleans both feeds into silver tables,
checks them against expectation rules, builds dashboard aggregates, trains a
PM2.5 regressor with Spark ML and turns readings and predictions into riding
advice.

Layout:

* ``functions``  column-level helpers (parsing, calendar, rounding, labels)
* ``operators``  ``DataFrame -> DataFrame`` building blocks
* ``sources``    table loading, file landing, workbook extraction, sinks
* ``plans``      composite jobs: silver, gold, quality, model, runs
* ``streaming``  Structured Streaming versions of the row-wise and keyed jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
