"""Batch reports and jobs over a directory of gateway tables.

A report takes ``(spark, input_dir)`` and returns a DataFrame. A job also takes ``output_dir``,
writes its tables there and returns the main one. Without ``output_dir`` it writes to a new
directory under ``spark.checkpoint.dir``.
"""
