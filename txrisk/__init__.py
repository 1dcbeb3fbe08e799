"""txrisk: payment-transaction risk analytics on Spark.

Layers raw card transactions into bronze, silver and gold tables, derives
per-user behavioural features, audits data quality, evaluates fraud scores and
trains a boosted-tree classifier, all as Spark DataFrame, MLlib and Structured
Streaming jobs.
"""

__all__ = ["schema"]
