"""rosterspark: hiring-data ETL on Spark.

Raw delivered CSV lines are validated and staged (bronze), conformed and
upserted into two dimensions and one fact (silver), and reported on
(gold).  Every step is a DataFrame transformation built from Spark's own
functions, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
