"""clickweave: click-through-rate analytics for content feeds on Apache Spark.

Every operator is a plain function from DataFrames (or Columns) to a DataFrame
(or Column).  Jobs in :mod:`clickweave.plans` compose them over a folder of
Parquet tables and write their outputs under the session's shared folder.
"""

__all__ = ["codes", "days", "session"]
