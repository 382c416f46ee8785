"""peakwise: daily peak-hour series analytics and forecasting on Spark.

Each day a series reports the hour (0-23) at which its load peaked. The
package turns raw deliveries of such readings into dense daily series,
derives calendar, lag, rolling and seasonal features, profiles the hour
distributions, finds density anomalies, trains a multiclass boosted-tree
model of the hour and forecasts whole months recursively, all as Spark
DataFrame plans keyed by ``series_id``.

Subpackages:

- ``functions``: column expressions (text cleaning, day-first dates, months).
- ``sources``: typed table readers, line and feed parsers, CSV sink.
- ``operators``: DataFrame -> DataFrame steps (densify, features, profiles,
  density clustering, splits, metrics, boosted trees).
- ``plans``: composed pipelines (dense series, training, forecasting).
- ``jobs``: one function per named job, taking ``(spark, root)`` where
  ``root`` is the folder holding the input tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "jobs"]
