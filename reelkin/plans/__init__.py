"""Batch jobs over a directory of tables.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write tables also
take an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
