"""ridegap: find destinations with high ride demand and poor public transit, on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``ridegap.operators``)
over typed sources (``ridegap.sources``), built from column expressions
(``ridegap.functions``) and composed into named analyses (``ridegap.plans``).
Incremental variants of the trip jobs live in ``ridegap.streaming``.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
