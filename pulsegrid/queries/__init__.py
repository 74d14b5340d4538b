"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new directory
under ``spark.checkpoint.dir``; call the job in ``pulsegrid.plans`` directly to set the output path. The ``*_sql``
modules provide simple DuckDB SQL reference implementations that the tests compare against.
"""
