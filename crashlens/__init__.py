"""crashlens: road-crash analytics on Spark.

Ingests crash and person records from landed API pages, keeps typed staging
tables partitioned by crash year up to date, checks them, and computes the
injury, driver and weather reports, all as Spark DataFrame and SQL jobs.
"""

__version__ = "0.1.0"
