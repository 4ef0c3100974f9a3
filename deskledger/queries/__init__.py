"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that publish output write to a new directory under ``spark.checkpoint.dir``. To choose the
output directory, call the job in ``deskledger.jobs`` or ``deskledger.streaming`` directly.
"""
