"""Delivery-delay analytics on Spark.

Loads marketplace order exports through bronze, silver and gold layers,
derives order-level features, trains and backtests delay models with
Spark MLlib, scores open orders and reports SLA compliance and business
KPIs, all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
