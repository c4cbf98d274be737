"""Business operations analytics on Spark.

Provides revenue pacing, deal assignment, derived table reconciliation and experiment statistics as
DataFrame transformations, batch jobs and streaming jobs.
"""

__version__ = "0.1.0"
