"""Jobs: each reads the input tables under a data folder and returns a DataFrame.

Every job takes ``(spark, root)`` first, where ``root`` is the folder holding
one Parquet file per table, followed by keyword parameters with the defaults
the workflow uses.  Jobs that publish tables write them under a fresh folder
inside the session's shared folder and return what they wrote, read back.
"""
