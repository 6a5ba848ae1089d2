"""Whole jobs: read a folder of raw tables, run the operators, write results.

Every public function here takes ``(spark, folder, ...)``, where ``folder`` holds the raw
tables as ``<name>.parquet``, and returns a DataFrame. Jobs that write put their tables in a
new folder under the session's shared folder (``spark.checkpoint.dir``) unless ``out`` names one.
"""
