"""Predefined queries that run the jobs on a directory of extracts (see `sources.dataset`).

Each query takes `(spark, data_dir)` and returns a DataFrame. It never writes to `data_dir`: tables, topics and
checkpoints go to a new directory under `spark.checkpoint.dir`. Each module has a companion `<module>_sql` with
equivalent DuckDB SQL, which the tests use as a reference.
"""
