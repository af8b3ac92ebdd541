"""Streaming jobs that update tables incrementally as files arrive.

Each job takes ``(spark, data_dir, output_dir)``, processes the files added since its last run with
that ``output_dir``, and returns the current result. Schedule it at the required refresh interval,
or set ``spark.tablewright.triggerSeconds`` to keep it running. No job sets a watermark, so late
data is never dropped.
"""
