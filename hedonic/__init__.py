"""hedonic: resale-flat valuation as Spark jobs.

Cleans delivered sale records, enriches them with amenity distances, matched
place data, demographics and economic series, profiles the result, trains and
explains regression models, and scores valuation requests in batch or as a
stream. Every step is a DataFrame function or a ``pyspark.ml`` stage.
"""

__version__ = "0.1.0"
