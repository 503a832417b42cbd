"""millrace: warehouse ELT and analytics on Apache Spark.

Loading with bad-record quarantine, cleansing and data-quality checks, change
capture, incremental merges and slowly changing dimensions, star-schema marts
and their reports, and governance transforms, all written with DataFrames,
Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
