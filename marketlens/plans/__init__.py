"""Whole jobs over a folder of input tables.

Each public function takes ``(spark, data_dir)`` plus keyword parameters
with the platform's defaults, reads the tables it needs from ``data_dir``
and returns a DataFrame.  Jobs that store results write them under the
shared folder named by ``spark.checkpoint.dir``.
"""
