"""Job entry points.

Each job is called as ``job(spark, data_dir)`` and returns a DataFrame. All jobs accept ``settings``. Jobs that
write output also accept ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
