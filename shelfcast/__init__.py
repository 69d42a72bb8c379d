"""shelfcast: weekly retail demand forecasting on Spark.

The package turns a point-of-sale feed (one row per reported sale line) into
weekly unit forecasts per store and product.  Every step is a DataFrame
transformation that Spark plans and distributes:

* ``sources``    reading the sales feed, the masters and submitted forecasts
* ``functions``  column expressions (calendar parts, clean quantities, units, WMAPE)
* ``operators``  DataFrame -> DataFrame building blocks (weekly sums, baselines,
                 window features, id codes, horizon expansion, row caps, scoring)
* ``plans``      complete jobs that read a folder of tables and return a result
* ``streaming``  Structured Streaming versions of the running aggregates
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
