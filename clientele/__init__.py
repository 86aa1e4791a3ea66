"""Customer analytics on Spark.

Cleans raw customer and point-of-sale transaction tables, reports on their
quality, converts amounts to euros and builds one row of recency, frequency
and monetary features per customer.  Every step is a DataFrame transformation
built from Spark's own functions, so the same code runs on a laptop or on a
large cluster.
"""

from clientele.settings import Settings

__all__ = ["Settings"]
