"""Predefined jobs for the water point tables.

Each job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output also take an `output_dir`,
which defaults to a new directory under the session's shared checkpoint directory. Where a result can be reproduced
exactly, a companion `<name>_sql` module provides a DuckDB reference query that the tests compare against.
"""
