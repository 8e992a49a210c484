"""Predefined queries and jobs, each a function of ``(spark, source_dir)`` that returns a DataFrame.

Jobs that write output also accept ``output_dir``. If it is omitted, they write to a new directory under
``spark.checkpoint.dir`` and log its path.
"""
