"""Track daily changes to a job board with Apache Spark.

Captured pages are parsed into typed snapshots, each snapshot is compared with the previous one,
the changes are recorded, and aggregates are published for a dashboard.
"""

__version__ = "0.1.0"
