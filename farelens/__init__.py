"""farelens: trip-fare analytics and drift monitoring on Spark.

The package turns monthly taxi trip deliveries into profiles, data-quality
reports, cleaned tables, model features, exploratory summaries, fitted fare
models, error breakdowns and drift verdicts. Every step is a Spark job over
DataFrames; only small statistics and model parameters reach the driver.

Layout:

* ``sources``    readers for the trip, zone and request tables, ingest and stores
* ``functions``  column expressions (calendar, geography, tariff, statistics)
* ``operators``  DataFrame-to-DataFrame steps and fitted estimators
* ``plans``      end-to-end jobs, one function per named job
* ``streaming``  Structured Streaming versions of the cleaning, summary and pricing jobs
"""

__version__ = "0.1.0"
