"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL where possible; the tests compare the two.
Queries that write tables use a new directory under ``spark.checkpoint.dir``. To set the output directory, call the job
in ``reviewloom.jobs`` or ``reviewloom.streaming`` directly.
"""
