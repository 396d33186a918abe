"""shelfwise: retail purchase analytics and recommendations on Apache Spark.

The library turns a customer register, a product catalog and a raw purchase
log into a small warehouse, analytic reports, customer segments and
per-customer product recommendations. Every operator is a plain function over
Spark DataFrames; nothing is collected to the driver except tiny, size-bounded
results (model centroids, partition offsets, a chosen parameter).
"""

__version__ = "0.1.0"
