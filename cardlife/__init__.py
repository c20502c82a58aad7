"""cardlife: customer-lifecycle analytics for a corporate-card business, on Spark.

The library audits and cleans raw company, card, transaction and support-ticket
tables, derives per-company activation and recency features, flags churn,
scores young accounts against mature retained ones, grades monthly engagement,
compares cohorts and builds monthly reporting tables.  Every operator is a
lazy ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst can prune, push down and plan the work for the whole cluster.
"""

__all__ = ["schemas", "session"]
